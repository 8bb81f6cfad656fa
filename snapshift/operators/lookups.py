"""Join operators that never change the target's row count.

Each lookup side is reduced to one row per key before the left join (unless
the caller knows the key is unique), and carries a ``__hit`` marker so that
"matched a NULL value" differs from "no match".  Lookup sides that grow with
the data are joined by shuffle; adaptive execution turns them into broadcasts
when they turn out small and splits skewed keys of the target side.  Only
sides with a proven size bound (one aggregated row, a literal table) are
broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshift.functions import null_as_false
from snapshift.operators.columns import _is_unset, _lit
from snapshift.operators.issues import issue_rows


def one_per_key(s: DataFrame, key: str | list[str], value_cols: list[str] | None = None) -> DataFrame:
    """Reduce ``s`` to one row per key: the smallest value tuple wins.

    ``min`` of a struct is a partial aggregate, so a hot key is combined on the
    map side instead of landing whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    vals = value_cols if value_cols is not None else [c for c in s.columns if c not in keys]
    if not vals:
        return s.select(*keys).distinct()
    return s.groupBy(*keys).agg(F.min(F.struct(*vals)).alias("__v")).select(*keys, "__v.*")


def spread_probe(t: DataFrame, probe: Column, salt: list[str] | None = None) -> DataFrame:
    """Add the probe key ``__pk`` and its flag ``__pok`` for a left lookup join.

    In a shuffle join every NULL key hashes to the same partition, so a large
    table whose rows mostly do not probe (other entities, empty keys) would
    land in one task.  Rows with a NULL probe get a hash of their own columns
    as key instead, which spreads them over all partitions, and ``__pok``
    false, which keeps them from matching.  Join with ``probe_matches``.
    ``salt`` names the columns hashed (default: the row's ``id`` when it has
    one, else every non-map column); identical copies of a row still share a
    partition, which adaptive skew handling splits when it grows large.
    """
    if salt:
        hashable = salt
    elif "id" in t.columns:
        hashable = ["id"]
    else:
        hashable = [c for c, dtype in t.dtypes if not dtype.startswith("map")]
    return t.withColumns(
        {"__pk": F.coalesce(probe.cast("bigint"), F.xxhash64(*hashable)), "__pok": probe.isNotNull()}
    )


def probe_matches(key: Column) -> Column:
    """Join condition between a ``spread_probe`` frame and a lookup key column."""
    return F.col("__pok") & (F.col("__pk") == key)


def fill_from(
    t: DataFrame,
    s: DataFrame,
    on: str | tuple[str, str],
    cols: Mapping[str, str],
    mode: str = "if_null",
    flag: str | None = None,
    fallback: Mapping[str, Any] | None = None,
    source_unique: bool = True,
    unset_values: Iterable[Any] = (0,),
) -> DataFrame:
    """Copy attributes from a related row of ``s`` into ``t``.

    ``on`` is a shared key name or ``(t_key, s_key)``.  ``cols`` maps a target
    column to a source column.  ``mode`` chooses which targets may be written
    (``overwrite``, ``if_null``, ``if_unset``).  ``flag`` names a new boolean
    column that is true exactly where a NULL target became non-NULL.
    ``fallback`` gives constants for targets still NULL afterwards.
    """
    t_key, s_key = (on, on) if isinstance(on, str) else on
    src = s.select(F.col(s_key).alias("__k"), *[F.col(v).alias(f"__v_{d}") for d, v in cols.items()])
    if not source_unique:
        src = one_per_key(src, "__k")
    src = src.withColumn("__hit", F.lit(True))
    joined = spread_probe(t, F.col(t_key)).join(src, probe_matches(F.col("__k")), "left")
    fallback = fallback or {}
    new, changed = {}, None
    for d in cols:
        cur = F.col(d) if d in t.columns else F.lit(None)
        value = F.when(F.col("__hit") & _is_unset(cur, mode, unset_values), F.col(f"__v_{d}")).otherwise(cur)
        if d in fallback:
            value = F.coalesce(value, _lit(fallback[d]))
        if d in t.columns:
            value = value.cast(t.schema[d].dataType)
        new[d] = value
        term = cur.isNull() & value.isNotNull()
        changed = term if changed is None else changed | term
    if flag:
        new[flag] = changed
    out = joined.withColumns(new)
    return out.select(*t.columns, *[c for c in new if c not in t.columns])


def best_at_end(hops: list[tuple[DataFrame, str, str, Column | None]]) -> DataFrame:
    """Follow keys through several tables: ``(key, value)``, one row for each key from which a value can be reached.

    Each hop is ``(table, join_key, next_col, where)``: rows of ``table`` that satisfy ``where`` lead from
    ``join_key`` to ``next_col``, which the next hop takes as its key.  What the last hop gives is the value.
    Where several paths leave a key, the smallest value at their ends counts.  The search runs backwards and keeps
    one value a key after each hop, so paths don't multiply and dead ends don't matter.
    """
    best = None
    for table, join_key, next_col, where in reversed(hops):
        side = table if where is None else table.filter(where)
        side = side.select(F.col(join_key).alias("key"), F.col(next_col).alias("value")).dropna()
        if best is not None:
            onward = best.select(F.col("key").alias("__next"), F.col("value").alias("__end"))
            side = side.join(onward, F.col("value") == F.col("__next")).select("key", F.col("__end").alias("value"))
        best = side.groupBy("key").agg(F.min("value").alias("value"))
    return best


def remap_keys(
    t: DataFrame,
    col: str,
    crosswalk: DataFrame,
    old: str,
    new: str,
    on_miss: str = "keep",
    key: str = "id",
    table: str = "",
    where: Column | None = None,
    matched: str | None = None,
    carry: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rewrite ``col`` from old ids to new ids through ``crosswalk`` only.

    An old id that happens to equal some new id is not a match: only the
    crosswalk decides.  ``on_miss``: ``keep`` the old value or set ``null``.
    Rows outside ``where`` are left alone.  ``carry`` maps further columns of ``t`` to
    crosswalk columns whose values, unless NULL, matched rows take over in the same join.
    Returns the rows and an issue per non-NULL key that found no entry.
    """
    carry = carry or {}
    carried = [F.col(source).alias(f"__v_{c}") for c, source in carry.items()]
    cw = crosswalk.select(F.col(old).alias("__old"), F.col(new).alias("__new"), F.lit(True).alias("__hit"), *carried)
    probe = F.col(col) if where is None else F.when(where, F.col(col))
    joined = spread_probe(t, probe).withColumn("__probe", probe).join(cw, probe_matches(F.col("__old")), "left")
    hit = null_as_false("__hit")
    miss_value = F.col(col) if on_miss == "keep" else F.lit(None).cast(t.schema[col].dataType)
    value = F.when(hit, F.col("__new")).when(F.col("__probe").isNotNull(), miss_value).otherwise(F.col(col))
    out = joined.withColumns({col: value.cast(t.schema[col].dataType), **{c: F.coalesce(f"__v_{c}", c) for c in carry}})
    if matched:
        out = out.withColumn(matched, hit)
    missed = joined.filter(F.col("__probe").isNotNull() & ~hit)
    issues = issue_rows(missed, "remap_keys", table, key, f"no crosswalk entry for {col}", F.col("__probe"))
    keep = [*t.columns, *([matched] if matched else [])]
    return out.select(*keep), issues


def retarget_refs(
    t: DataFrame,
    entity_col: str,
    id_col: str,
    old_entity: str,
    new_entity: str,
    crosswalk: DataFrame,
    old: str,
    new: str,
) -> DataFrame:
    """Rewrite a polymorphic reference's entity and id together.

    Only rows of ``old_entity`` whose id is in the crosswalk change; other
    entities and unmatched rows keep both values.  Rows of other entities take
    no part in the join, so they are not shuffled.
    """
    cw = crosswalk.select(F.col(old).alias("__old"), F.col(new).alias("__new"), F.lit(True).alias("__hit"))
    probing = null_as_false((F.col(entity_col) == F.lit(old_entity)) & F.col(id_col).isNotNull())
    joined = t.filter(probing).join(cw, F.col(id_col) == F.col("__old"), "left")
    hit = null_as_false("__hit")
    retargeted = joined.withColumns(
        {
            entity_col: F.when(hit, F.lit(new_entity)).otherwise(F.col(entity_col)),
            id_col: F.when(hit, F.col("__new")).otherwise(F.col(id_col)),
        }
    ).select(*t.columns)
    return retargeted.unionByName(t.filter(~probing))


def resolve_codes(
    t: DataFrame,
    col: str,
    catalog: DataFrame,
    code_col: str,
    id_col: str,
    dst: str,
    ignore: Iterable[str] = ("", "0"),
    key: str = "id",
    table: str = "",
    catalog_unique: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Trimmed free-text code to a catalog id, into NULL targets.

    Adds ``unmatched``: no entry matches and the trimmed code is not NULL and
    not one of ``ignore``.  Those rows are also returned as issues.
    """
    cat = catalog.select(F.col(code_col).alias("__code"), F.col(id_col).alias("__id"))
    if not catalog_unique:
        cat = one_per_key(cat, "__code")
    trimmed = F.trim(F.col(col))
    joined = t.withColumn("__tc", trimmed).join(cat.withColumn("__hit", F.lit(True)), F.col("__tc") == F.col("__code"), "left")
    current = F.col(dst) if dst in t.columns else F.lit(None).cast("bigint")
    unmatched = F.col("__hit").isNull() & F.col("__tc").isNotNull() & ~F.col("__tc").isin(list(ignore))
    out = joined.withColumns({dst: F.coalesce(current, F.col("__id")), "unmatched": unmatched})
    issues = issue_rows(out.filter("unmatched"), "resolve_codes", table, key, "unknown code", F.col("__tc"))
    return out.select(*[c for c in t.columns if c != dst], dst, "unmatched"), issues


def link_parents(
    t: DataFrame, scope: str, key: str, parent_key: str, id_col: str, dst: str
) -> DataFrame:
    """A parent's text key becomes its id, looked up within the same scope.

    Unknown or empty parent keys give NULL.  Should a key repeat within one
    scope, the lowest id is used.
    """
    ids = one_per_key(
        t.select(F.col(scope).alias("__s"), F.col(key).alias("__k"), F.col(id_col).alias("__pid")), ["__s", "__k"]
    )
    probe = F.when(F.col(parent_key).isNotNull() & F.col(scope).isNotNull(), F.xxhash64(scope, parent_key))
    keyed = ids.withColumn("__h", F.xxhash64("__s", "__k"))
    joined = spread_probe(t, probe).join(
        keyed, probe_matches(F.col("__h")) & (F.col(scope) == F.col("__s")) & (F.col(parent_key) == F.col("__k")), "left"
    )
    return joined.withColumn(dst, F.col("__pid")).select(*t.columns, dst)


def convert_units(
    t: DataFrame,
    value: str,
    unit: str,
    factors: Mapping[str, str],
    target: str,
    missing_unit: str,
    precision: int = 38,
    scale: int = 12,
) -> DataFrame:
    """Convert ``value`` into the ``target`` unit.

    ``factors`` are units per base unit, as decimal text.  A NULL unit means
    ``missing_unit``.  Rows already in the target unit keep their value.  The
    others are divided by the source factor and multiplied by the target's, in
    decimals, rounded half up, floored at 1; a NULL value becomes 1.  Rows in
    an unknown unit are left as they are.
    """
    dec = f"decimal({precision},{scale})"
    table = F.create_map(*[x for u, f in factors.items() for x in (F.lit(u), F.lit(f).cast(dec))])
    src_unit = F.coalesce(F.col(unit), F.lit(missing_unit))
    src_factor = F.try_element_at(table, src_unit)
    converted = F.round(F.col(value).cast(dec) / src_factor * F.lit(factors[target]).cast(dec), 0)
    converted = F.greatest(F.lit(1).cast(dec), converted)
    vtype = t.schema[value].dataType
    keep = (src_unit == F.lit(target)) | src_factor.isNull()
    return t.withColumns(
        {
            value: F.when(keep, F.col(value)).otherwise(converted.cast(vtype)),
            unit: F.when(src_factor.isNull() & F.col(unit).isNotNull(), F.col(unit)).otherwise(F.lit(target)),
        }
    )


def apply_settings(
    t: DataFrame,
    settings: DataFrame,
    columns: Mapping[str, str],
    where: Column | None = None,
    allowed: Iterable[str] | None = None,
    ignore_blank: bool = True,
    mode: str = "overwrite",
) -> DataFrame:
    """Push global settings into columns of eligible rows.

    ``settings`` has ``key`` and ``value``; ``columns`` maps a key to a column
    of ``t`` (created as NULL when absent).  An absent, blank or disallowed
    value leaves the old one.  The listed keys are pivoted into exactly one
    row, which is broadcast.
    """
    keys = list(columns)
    one_row = (
        settings.filter(F.col("key").isin(keys))
        .groupBy()
        .pivot("key", keys)
        .agg(F.max("value"))
    )
    one_row = one_row.select(*[F.col(f"`{k}`").alias(f"__set_{i}") for i, k in enumerate(keys)])
    joined = t.crossJoin(F.broadcast(one_row))
    allowed = list(allowed) if allowed is not None else None
    new = {}
    for i, (k, c) in enumerate(columns.items()):
        v = F.col(f"__set_{i}")
        ok = v.isNotNull()
        if ignore_blank:
            ok = ok & (F.trim(v) != F.lit(""))
        if allowed is not None:
            ok = ok & v.isin(allowed)
        cur = F.col(c) if c in t.columns else F.lit(None).cast("string")
        cond = ok & _is_unset(cur, mode, ())
        if where is not None:
            cond = cond & null_as_false(where)
        new[c] = F.when(cond, v).otherwise(cur)
    return joined.withColumns(new).select(*t.columns, *[c for c in new if c not in t.columns])


def selected_ids(registry: DataFrame, namespace: str | None = None, entity: str | None = None, names: Column | None = None) -> DataFrame:
    """Distinct row ids named by registry rows of a namespace and entity."""
    cond = F.lit(True)
    if namespace is not None:
        cond = cond & (F.col("namespace") == namespace)
    if entity is not None:
        cond = cond & (F.col("entity") == entity)
    if names is not None:
        cond = cond & names
    return registry.filter(cond).select(F.col("row_id").alias("__sel")).distinct()


def update_by_registry(
    t: DataFrame,
    registry: DataFrame,
    assignments: Mapping[str, Any],
    namespace: str | None = None,
    entity: str | None = None,
    names: Column | None = None,
    where: Column | None = None,
    key: str = "id",
) -> DataFrame:
    """Update rows chosen by external id, optionally only while ``where`` holds
    (for example while they still hold the old shipped value, so user edits
    survive).  A row named several times is updated once.
    """
    sel = selected_ids(registry, namespace, entity, names).withColumn("__hit", F.lit(True))
    joined = t.join(sel, t[key] == sel["__sel"], "left")
    cond = null_as_false("__hit")
    if where is not None:
        cond = cond & null_as_false(where)
    return joined.withColumns({c: F.when(cond, _lit(v)).otherwise(F.col(c)) for c, v in assignments.items()}).select(
        *t.columns
    )


def registry_row_id(registry: DataFrame, namespace: str, name: str, entity: str) -> DataFrame:
    """Exactly one row: the row id named by one external id, NULL when absent."""
    return registry.filter(
        (F.col("namespace") == namespace) & (F.col("name") == name) & (F.col("entity") == entity)
    ).groupBy().agg(F.max("row_id").alias("__named"))


def fill_from_registry(
    t: DataFrame, registry: DataFrame, namespace: str, name: str, entity: str, dst: str
) -> DataFrame:
    """Fill NULLs of ``dst`` with the row id named by a constant external id.

    A missing external id changes nothing.  The lookup is one aggregated row.
    """
    named = registry_row_id(registry, namespace, name, entity)
    return (
        t.crossJoin(F.broadcast(named))
        .withColumn(dst, F.coalesce(F.col(dst), F.col("__named")).cast(t.schema[dst].dataType))
        .select(*t.columns)
    )


def flag_if_exists(t: DataFrame, s: DataFrame, on: str | tuple[str, str], dst: str) -> DataFrame:
    """True where at least one row of ``s`` has the key, else false (never NULL)."""
    t_key, s_key = (on, on) if isinstance(on, str) else on
    keys = s.select(F.col(s_key).alias("__k")).distinct().withColumn("__hit", F.lit(True))
    joined = spread_probe(t, F.col(t_key)).join(keys, probe_matches(F.col("__k")), "left")
    return joined.withColumn(dst, null_as_false("__hit")).select(*t.columns, dst)


def flag_any(t: DataFrame, s: DataFrame, condition: Column, dst: str) -> DataFrame:
    """One existence test over ``s`` sets ``dst`` on every row of ``t``."""
    test = s.groupBy().agg(F.coalesce(F.max(condition.cast("int")) == 1, F.lit(False)).alias(dst))
    return t.crossJoin(F.broadcast(test))


def repoint_to_representative(
    t: DataFrame,
    fk: str,
    s: DataFrame,
    group: Column,
    order: list[Column],
    where: Column | None = None,
    key: str = "id",
) -> DataFrame:
    """Move ``fk`` from any member of a group of ``s`` to the group's preferred
    member: the smallest ``order`` tuple (then lowest ``key``).

    Rows of ``s`` whose group is NULL form no group and are not moved; rows of
    ``t`` whose member is missing keep their key.  The representative is a
    partial aggregate, so a huge group does not sit in one task.
    """
    members = s.select(F.col(key).alias("__member"), group.alias("__g"), *[o.alias(f"__o{i}") for i, o in enumerate(order)])
    members = members.filter(F.col("__g").isNotNull())
    reps = members.groupBy("__g").agg(
        F.min(F.struct(*[F.col(f"__o{i}") for i in range(len(order))], F.col("__member"))).alias("__best")
    ).select("__g", F.col("__best.__member").alias("__rep"))
    mapping = members.select("__member", "__g").join(reps, "__g").select("__member", "__rep")
    probe = F.col(fk) if where is None else F.when(where, F.col(fk))
    joined = spread_probe(t, probe).join(mapping, probe_matches(F.col("__member")), "left")
    return joined.withColumn(fk, F.coalesce(F.col("__rep"), F.col(fk))).select(*t.columns)
