"""Issue reports: rows an operator could not carry over, returned as data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ISSUE_SCHEMA = "operator STRING, table_name STRING, row_key STRING, reason STRING, detail STRING"
ISSUE_COLUMNS = ["operator", "table_name", "row_key", "reason", "detail"]


def issue_rows(
    df: DataFrame,
    operator: str,
    table: str | Column,
    key: str | Column,
    reason: str | Column,
    detail: str | Column | None = None,
) -> DataFrame:
    """One issue row per row of ``df``."""
    key = F.col(key) if isinstance(key, str) else key
    reason = F.lit(reason) if isinstance(reason, str) else reason
    detail = F.lit(None) if detail is None else (F.col(detail) if isinstance(detail, str) else detail)
    return df.select(
        F.lit(operator).alias("operator"),
        (F.lit(table) if isinstance(table, str) else table).alias("table_name"),
        key.cast("string").alias("row_key"),
        reason.cast("string").alias("reason"),
        detail.cast("string").alias("detail"),
    )


def no_issues(spark: SparkSession) -> DataFrame:
    """An empty issues frame, for steps that found nothing to report."""
    return spark.createDataFrame([], ISSUE_SCHEMA)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union frames of the same columns by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
