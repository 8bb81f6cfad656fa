"""Cardinality changes: roll-ups, top-1 per parent and many-to-many collapses.

Top-1 is computed as ``min`` of a struct of sort keys and payload, a partial
aggregate: a parent with millions of children is combined on the map side
instead of being sorted whole in one task, as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshift.functions import null_as_false, sorted_entries
from snapshift.operators.ids import positions


def first_if(cond: Column) -> Column:
    """Sort key placing rows where ``cond`` holds first (NULL counts as false)."""
    return F.when(null_as_false(cond), F.lit(0)).otherwise(F.lit(1))


def nulls_last(c: Column) -> Column:
    """Sort key placing NULL values after all others."""
    return c.isNull()


def latest_date(c: Column) -> list[Column]:
    """Sort keys for "latest first, NULL last" on a date."""
    return [c.isNull(), -F.unix_date(c)]


def latest_timestamp(c: Column) -> list[Column]:
    """Sort keys for "latest first, NULL last" on a timestamp without time zone."""
    return [c.isNull(), -micros_since_epoch(c)]


def micros_since_epoch(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz"))


def top_per_group(order: list[Column], payload: Mapping[str, Column], where: Column | None = None) -> Column:
    """Aggregate expression: payload of the row with the smallest ``order`` tuple.

    With ``where``, only rows satisfying it compete; the result is NULL when
    none does.  Callers append a unique key to ``order`` to make ties stable.
    """
    row = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], *[v.alias(k) for k, v in payload.items()])
    if where is not None:
        row = F.when(null_as_false(where), row)
    return F.min(row)


def fill_from_best_child(
    t: DataFrame,
    s: DataFrame,
    on: str | tuple[str, str],
    groups: list[tuple[Mapping[str, str], Column | None]],
    order: list[Column],
    mode: str = "overwrite",
) -> DataFrame:
    """Copy attributes from each parent's best child.

    ``groups`` is a list of (target-to-source column map, filter).  The filter
    runs before ranking and per group, so attributes may come from different
    children.  ``mode`` is ``overwrite`` or ``if_null``.  Parents without
    children keep their values.
    """
    t_key, s_key = (on, on) if isinstance(on, str) else on
    aggs = []
    for i, (cols, where) in enumerate(groups):
        aggs.append(top_per_group(order, {d: F.col(v) for d, v in cols.items()}, where).alias(f"__g{i}"))
    best = s.groupBy(F.col(s_key).alias("__k")).agg(*aggs)
    joined = t.join(best, t[t_key] == best["__k"], "left")
    new = {}
    for i, (cols, _) in enumerate(groups):
        for d in cols:
            picked = F.col(f"__g{i}").getField(d)
            cur = F.col(d) if d in t.columns else F.lit(None)
            if mode == "overwrite":
                new[d] = F.when(F.col(f"__g{i}").isNotNull(), picked).otherwise(cur)
            else:
                new[d] = F.coalesce(cur, picked)
    return joined.withColumns(new).select(*t.columns, *[c for c in new if c not in t.columns])


def rollup_children(
    t: DataFrame,
    s: DataFrame,
    on: str | tuple[str, str],
    agg: str,
    value: str,
    dst: str,
    where: Column | None = None,
) -> DataFrame:
    """Store ``min`` or ``max`` of qualifying children on parents whose value is NULL."""
    t_key, s_key = (on, on) if isinstance(on, str) else on
    fn = {"min": F.min, "max": F.max}[agg]
    kids = s if where is None else s.filter(where)
    rolled = kids.groupBy(F.col(s_key).alias("__k")).agg(fn(value).alias("__v"))
    joined = t.join(rolled, t[t_key] == rolled["__k"], "left")
    cur = F.col(dst) if dst in t.columns else F.lit(None)
    return joined.withColumn(dst, F.coalesce(cur, F.col("__v"))).select(*t.columns, *([] if dst in t.columns else [dst]))


def collapse_if_single(
    t: DataFrame, bridge: DataFrame, owner: str, member: str, dst: str, count_col: str, key: str = "id"
) -> DataFrame:
    """Many-to-many to many-to-one where there is exactly one partner.

    ``count_col`` holds the number of distinct partners (0 when none) and
    ``dst`` the partner when that number is 1, else NULL.
    """
    agg = bridge.groupBy(F.col(owner).alias("__o")).agg(
        F.count_distinct(member).alias("__n"), F.min(member).alias("__m")
    )
    joined = t.join(agg, t[key] == agg["__o"], "left")
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("int")
    return joined.withColumns({dst: F.when(n == 1, F.col("__m")), count_col: n}).select(*t.columns, dst, count_col)


def collapse_by_preference(
    bridge: DataFrame, owner: str, member: str, dim: DataFrame, order: list[Column], dim_key: str = "id"
) -> DataFrame:
    """One preferred member per owner of a bridge, with the candidates.

    ``order`` is evaluated on the dimension row of the member (for example
    active first); the member id breaks ties.  Returns ``owner``, ``member``,
    ``candidates`` (distinct members) and ``candidate_ids`` (sorted, only when
    there are several).
    """
    ranked = dim.select(F.col(dim_key).alias("__d"), *[o.alias(f"__o{i}") for i, o in enumerate(order)])
    pairs = bridge.select(F.col(owner).alias("__owner"), F.col(member).alias("__member")).distinct()
    joined = pairs.join(ranked, pairs["__member"] == ranked["__d"], "left")
    best = F.min(F.struct(*[F.col(f"__o{i}") for i in range(len(order))], F.col("__member"))).getField("__member")
    out = joined.groupBy("__owner").agg(
        best.alias(member),
        F.count(F.lit(1)).cast("int").alias("candidates"),
        F.sort_array(F.collect_set("__member")).alias("__ids"),
    )
    return out.select(
        F.col("__owner").alias(owner),
        member,
        "candidates",
        F.when(F.col("candidates") > 1, F.col("__ids")).alias("candidate_ids"),
    )


def dedupe_names(t: DataFrame, col: str, key: str = "id") -> DataFrame:
    """Make translated names distinct in one pass.

    Among rows whose maps are identical (same keys and values, compared
    exactly), ordered by ``key``, the first keeps its map and the n-th gets
    `` (n)`` appended to every value.  A suffixed name may still equal another
    existing name; the pass is not repeated.
    """
    grouped = t.withColumn("__entries", sorted_entries(col))
    ranked = positions(grouped, key, ["__entries"], out="__n")
    suffix = F.concat(F.lit(" ("), F.col("__n").cast("string"), F.lit(")"))
    renamed = F.transform_values(F.col(col), lambda k, v: F.concat(v, suffix))
    return ranked.withColumn(col, F.when(F.col("__n") > 1, renamed).otherwise(F.col(col))).select(*t.columns)
