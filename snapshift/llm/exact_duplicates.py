"""Exact deduplication by merging sorted runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.common import keep_rows, read, row_key, stored, text_of

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """One row per input row: its group of equal texts and the row that stays.

    Texts are equal when they are identical without white space; a null text
    is empty.  Of a group the row with the longest original text stays, then
    the one with the smallest id (a null id comes last), then one of the
    repeated rows.

    Every partition first reduces its rows to one entry per digest.  These
    runs are merged ``fan_in`` at a time, level by level, and each merge keeps
    the best entry of a digest.  No task thus meets more than ``fan_in``
    entries of one digest, however many copies there are.  The winners
    go back to the runs first and from there to the rows, for the same reason.

    Columns: ``key`` (see ``common.row_key``), ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``.  An empty table gives no rows.
    """
    text = text_of(text_col)
    rows = stored(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
            F.length(text).alias("n_chars"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    doc_id = F.col("key.id")
    rank = F.struct((-F.col("n_chars")).alias("longest"), doc_id.isNull().alias("no_id"), doc_id.alias("id"), "row")
    runs = rows.groupBy("run", "text_sha256").agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))
    merged = runs
    left = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        left = -(-left // fan_in)
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "text_sha256").agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
    winners = merged.drop("run")
    per_run = runs.select("run", "text_sha256").join(winners, "text_sha256")
    return rows.join(per_run, ["run", "text_sha256"]).select(
        "key",
        doc_id.alias("doc_id"),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    kept = exact_groups(docs, id_col, text_col).where("kept")
    return keep_rows(docs, kept, id_col, text_col, distinct=True)


def dedup_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every document, the copy that stays, the group's size and the digest."""
    return exact_groups(read(spark, table_dir, "documents")).drop("key")


#: ``dedup_documents`` in SQL.
DEDUP_DOCUMENTS_SQL = r"""
WITH d AS (
    SELECT doc_id, coalesce(text, '') AS original,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM d
WINDOW best AS (PARTITION BY text_sha256 ORDER BY length(original) DESC, doc_id NULLS LAST)
"""
