"""Attachment bytes kept as files in a file store instead of in a column.

The store holds one file per content, named by the SHA-1 hex of its bytes and
usually placed in a folder named by the first two hex digits.  Files are read
with Spark's ``binaryFile`` source, in parallel, and joined to attachment
rows by checksum; rows that carry their bytes inline keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_file_store(spark: SparkSession, root: str, verify: bool = True) -> DataFrame:
    """``(checksum, content)`` for every file below ``root``.

    The checksum is the file name.  With ``verify``, a file whose bytes do not
    hash to its name is dropped, so a damaged store entry never masquerades as
    the attachment it names.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("checksum"), "content")
    if verify:
        named = named.filter(F.sha1("content") == F.col("checksum"))
    return named.dropDuplicates(["checksum"])


def attach_store_content(attachments: DataFrame, store: DataFrame, checksum: str = "checksum") -> DataFrame:
    """Fill NULL ``content`` from the store by checksum; inline bytes win."""
    side = store.select(F.col("checksum").alias("__sum"), F.col("content").alias("__stored"))
    joined = attachments.join(side, attachments[checksum] == side["__sum"], "left")
    return joined.withColumn("content", F.coalesce(F.col("content"), F.col("__stored"))).select(*attachments.columns)
