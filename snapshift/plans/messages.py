"""Message log upgrade: the last customer message of each chat (reply window)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.sources import read_table

CHAT_ENTITY = "chat"


def customer_messages(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Chat messages written by a customer-side (external) user: (row_id, id).

    The semi join against external users keeps one output row per message
    row; repeated message rows do not change a maximum.
    """
    customers = users.filter(F.col("external") == F.lit(True)).select(F.col("id").alias("author_id"))
    chats = messages.filter(F.col("entity") == CHAT_ENTITY).select("row_id", "id", "author_id")
    return chats.join(customers, "author_id", "left_semi").select("row_id", "id")


def last_customer_message(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per chat, the highest id among messages its customer wrote."""
    msgs = customer_messages(read_table(spark, snapshot_dir, "messages"), read_table(spark, snapshot_dir, "users"))
    return msgs.groupBy("row_id").agg(F.max("id").alias("last_message_id"))


LAST_CUSTOMER_MESSAGE_SQL = """
SELECT m.row_id, max(m.id) AS last_message_id
FROM messages m JOIN users u ON u.id = m.author_id
WHERE m.entity = 'chat' AND u.external = true
GROUP BY m.row_id
"""
