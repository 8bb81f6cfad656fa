"""The chat reply window kept up to date while messages stream in.

Messages arrive as a stream of Parquet files in any order and batch split,
with repeated and late rows.  The last customer message of a chat is a
maximum of message ids, which repeated rows and late dates cannot change, so
no watermark is needed: Structured Streaming keeps one (chat, max id) row of
state per chat in its checkpointed state store, and each micro-batch emits
only the chats it changed (update mode).

The sink is an upsert by chat: each micro-batch merges its changed chats into
the previous version of the result table and writes the merged table as a new
version folder ``epoch=<n>/attempt=<id>``.  Nothing is overwritten: replaying
an epoch after a failure writes another attempt of the same epoch from the
same inputs.  Readers take the highest epoch and merge its attempts by
maximum, which is exact because every attempt holds final values, so the
result neither loses nor double counts rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapshift.plans.messages import customer_messages
from snapshift.session import scratch_path
from snapshift.sources import SNAPSHOT_SCHEMAS, read_table, table_path

# Every batch reads the customers and the result anew, so a backlog is cut by its volume, however many files it has.
BACKLOG_BATCH = 1 << 30
RESULT_SCHEMA = "row_id BIGINT, last_message_id BIGINT, epoch BIGINT, attempt STRING"


def read_reply_window(spark: SparkSession, sink_dir: str, before_epoch: int | None = None) -> DataFrame | None:
    """The latest version of the result table (below ``before_epoch`` if given)."""
    try:
        versions = spark.read.schema(RESULT_SCHEMA).option("basePath", sink_dir).parquet(sink_dir)
    except AnalysisException:
        return None
    if before_epoch is not None:
        versions = versions.filter(F.col("epoch") < before_epoch)
    latest = versions.agg(F.max("epoch")).first()[0]
    if latest is None:
        return None
    newest = versions.filter(F.col("epoch") == latest)
    return newest.groupBy("row_id").agg(F.max("last_message_id").alias("last_message_id"))


def _upsert(sink_dir: str):
    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        changed = batch.select("row_id", "last_message_id")
        previous = read_reply_window(spark, sink_dir, before_epoch=epoch)
        merged = changed if previous is None else previous.unionByName(changed)
        merged = merged.groupBy("row_id").agg(F.max("last_message_id").alias("last_message_id"))
        merged.write.mode("errorifexists").parquet(f"{sink_dir}/epoch={epoch}/attempt={uuid.uuid4().hex}")

    return merge


def start_reply_window(
    spark: SparkSession,
    messages_path: str,
    users: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream from ``messages_path``, a folder of Parquet files.

    A single-file table is streamed from its parent folder with a file-name
    filter.  ``checkpoint_dir`` holds the stream's offsets and state;
    restarting with the same folder resumes where the last run stopped.
    ``bytes_per_batch`` bounds a batch by its volume instead of its files.
    """
    reader = spark.readStream.schema(SNAPSHOT_SCHEMAS["messages"])
    if bytes_per_batch is None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    local = messages_path[len("file:"):] if messages_path.startswith("file:") else messages_path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        reader = reader.option("pathGlobFilter", name)
        messages_path = folder
    stream = reader.parquet(messages_path)
    per_chat = customer_messages(stream, users).groupBy("row_id").agg(F.max("id").alias("last_message_id"))
    writer = (
        per_chat.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_upsert(sink_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_last_customer_message(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the stream over the snapshot's message log to the end; return the result table."""
    run = scratch_path(spark, "reply-window")
    query = start_reply_window(
        spark, table_path(snapshot_dir, "messages"), read_table(spark, snapshot_dir, "users"),
        f"{run}/result", f"{run}/checkpoint", bytes_per_batch=BACKLOG_BATCH,
    )
    query.awaitTermination()
    result = read_reply_window(spark, f"{run}/result")
    if result is None:
        return spark.createDataFrame([], "row_id BIGINT, last_message_id BIGINT")
    return result
