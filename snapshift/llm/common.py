"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps read the written rows, so they are computed once, stay the
    same and survive the loss of executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(col: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(col), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def row_key(id_col: str, text_col: str) -> Column:
    """Names a row by id and content, so null and repeated ids do no harm.

    Rows that share a key are repeats of each other: any result computed
    from id and text is the same for all of them.
    """
    text = text_of(text_col)
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes"))


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str, distinct: bool = False) -> DataFrame:
    """The rows of ``docs`` whose key is in ``keys`` (column ``key``), columns unchanged.

    With ``distinct``, one of several repeated rows stays.
    """
    keyed = docs.withColumn("__row_key", row_key(id_col, text_col))
    kept = keyed.join(keys.select(F.col("key").alias("__row_key")), "__row_key", "left_semi")
    if distinct:
        kept = kept.dropDuplicates(["__row_key"])
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_rows(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose key is not in ``keys`` (column ``key``), columns unchanged."""
    keyed = docs.withColumn("__row_key", row_key(id_col, text_col))
    left = keyed.join(keys.select(F.col("key").alias("__row_key")), "__row_key", "left_anti")
    return left.select(*(F.col(f"`{c}`") for c in docs.columns))


def text_slices(batches: Iterator[pa.RecordBatch], text_col: str, size: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of ``batches`` with their UTF-8 texts, about ``size`` bytes of text at a time; null is read as empty."""
    for rows in batches:
        sizes = pc.fill_null(pc.binary_length(rows.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), rows.num_rows]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end > begin:
                piece = rows.slice(begin, end - begin)
                yield piece, [t or b"" for t in piece.column(text_col).cast(pa.large_binary()).to_pylist()]
