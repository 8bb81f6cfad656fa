"""Deterministic new ids and in-group positions without a global sort.

A global ``row_number`` puts every row through one task, and
``monotonically_increasing_id`` depends on partitioning.  Instead rows are cut
into at most ``MAX_BUCKETS`` ranges of the order key; a small table of counts
per (group, range) gives each range its offset, and ``row_number`` runs only
inside one range of one group.  A hot group is therefore spread over many
ranges, and the result does not depend on partitioning or task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshift.session import persist

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 14


def _bucket_expr(df: DataFrame, order_col: str) -> Column:
    if not isinstance(df.schema[order_col].dataType, T.NumericType):
        raise TypeError(f"order column {order_col!r} must be numeric, not {df.schema[order_col].dataType.simpleString()}")
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(order_col).alias("n")).first()
    if not stats or stats["n"] == 0:
        return F.lit(0).cast("bigint")
    buckets = max(1, min(MAX_BUCKETS, math.ceil(stats["n"] / ROWS_PER_BUCKET)))
    width = (stats["hi"] - stats["lo"]) // buckets + 1
    return F.floor((F.col(order_col) - F.lit(stats["lo"])) / F.lit(width)).cast("bigint")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in cols])


def positions(
    df: DataFrame,
    order_col: str,
    group_cols: list[str] | None = None,
    out: str = "position",
    tie_break: list[str] | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row by ``order_col`` within its group.

    ``order_col`` must not be NULL.  Rows equal in ``order_col`` are ordered by
    ``tie_break``; without it their relative order is unspecified.
    """
    groups = list(group_cols or [])
    keyed = df.withColumn("__bkt", _bucket_expr(df, order_col))
    counts = keyed.groupBy(*groups, "__bkt").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*groups).orderBy("__bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "__bkt", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    if groups:
        joined = _null_safe_join(keyed, offsets, [*groups, "__bkt"])
    else:
        # At most MAX_BUCKETS rows: a proven bound, safe to broadcast.
        joined = keyed.join(F.broadcast(offsets), "__bkt")
    order = [F.col(order_col)] + [F.col(c) for c in (tie_break or [])]
    rank = F.row_number().over(Window.partitionBy(*groups, "__bkt").orderBy(*order))
    return joined.withColumn(out, (F.col("__off") + rank).cast("bigint")).drop("__bkt", "__off")


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest id of a table, 0 when it is empty (one aggregated row)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def allocate_ids(
    rows: DataFrame,
    id_col: str,
    above: int,
    new_col: str = "new_id",
    keep: bool = True,
) -> DataFrame:
    """Give each row the id ``above + n``, where n is its rank by ``id_col``.

    Returns the old-to-new crosswalk (``id_col``, ``new_col``), persisted in the
    checkpoint folder so that everything that reads it sees the same ids.
    ``keep`` also carries the other columns of ``rows``.
    """
    ranked = positions(rows, id_col, out="__pos")
    ranked = ranked.withColumn(new_col, F.lit(above).cast("bigint") + F.col("__pos")).drop("__pos")
    if not keep:
        ranked = ranked.select(id_col, new_col)
    return persist(ranked)
