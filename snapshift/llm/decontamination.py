"""Benchmark passages in documents, found by a prefix-filtered join on rare words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.common import ascii_lower, drop_rows, read, row_key, stored, text_of

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text_col: str) -> Column:
    """The text's words: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(text_of(text_col)), SEPARATORS), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """The distinct windows of all items, each with the ids of its items.

    An item of fewer words than ``window`` is one window; one without words has none.
    """
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(text_col).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), F.lit(window)).alias("passage"))
        .agg(F.collect_set("item").alias("items"))
    )


def _occurrences(docs: DataFrame, windows: DataFrame, text_col: str) -> DataFrame:
    """Where the windows occur in the documents: key, start, length, items.

    Exact containment needs every word of a window, so the prefix that has to
    be joined is one word: the one that the documents hold least often.
    """
    terms = windows.select(F.explode("passage").alias("word")).distinct()
    words = docs.select(row_key("id", text_col).alias("key"), words_of(text_col).alias("words"))
    # the outer form keeps the optimizer from splitting every text twice
    counts = (
        words.select(F.explode_outer("words").alias("word"))
        .join(F.broadcast(terms), "word", "left_semi")
        .groupBy("word").count()
    )
    rarest = (
        windows.select("passage", "items", F.posexplode("passage").alias("offset", "word"))
        .join(counts, "word")  # a window with a word that no document holds occurs nowhere, wherever its prefix lies
        .groupBy("passage").agg(
            F.min(F.struct("count", "word", "offset")).alias("rarest"), F.first("items").alias("items"), F.count("*").alias("known")
        )
        .where(F.col("known") == F.size("passage"))
        .select(F.col("rarest.word").alias("anchor"), F.col("rarest.offset").alias("offset"), "passage", "items")
    )
    at = F.col("place") - F.col("offset")
    length = F.size("passage")
    return (
        words.select("key", "words", F.posexplode_outer("words").alias("place", "word"))
        .join(
            F.broadcast(rarest),
            (F.col("word") == F.col("anchor"))
            & (at >= 0)
            & (at + length <= F.size("words"))
            & (F.slice("words", F.greatest(at, F.lit(0)) + 1, length) == F.col("passage")),
        )
        .select("key", at.alias("start"), length.alias("length"), "items")
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block: int = 200_000,
) -> DataFrame:
    """The documents that hold a window of consecutive words of an item.

    One row per such document: ``key`` (see ``common.row_key``), ``n_hit``
    (document words inside any occurrence) and ``item_ids`` (sorted as
    strings).  Every window is looked up, ``block`` windows at a time; that
    bounds what is broadcast, whatever the size of the benchmark.  Null texts
    have no words, the windows of an item with a null id count but name no item, and repeated items or
    documents change nothing.  An empty table on either side gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = stored(item_windows(items, item_id_col, item_text_col, window), "windows")
    blocks = max(1, -(-windows.count() // block))
    found = [
        _occurrences(docs, windows.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == i), "text") for i in range(blocks)
    ]
    start = F.struct(F.lit(0).cast("bigint").alias("covered"), F.lit(0).alias("end"))

    def cover(done: Column, place: Column) -> Column:
        end = place["start"] + place["length"]
        return F.struct(
            (done["covered"] + F.greatest(end - F.greatest(place["start"], done["end"]), F.lit(0))).alias("covered"),
            F.greatest(end, done["end"]).alias("end"),
        )

    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("places"), F.collect_set("items").alias("items"))
        .select(
            "key",
            F.aggregate("places", start, cover)["covered"].alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that hold a window of an item, columns unchanged."""
    return drop_rows(docs, find_passages(docs, items, id_col, text_col, **options), id_col, text_col)


def screen_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every document, the words that benchmark passages cover and the items they come from."""
    docs = read(spark, table_dir, "documents")
    hits = find_passages(docs, read(spark, table_dir, "benchmark"))
    sizes = docs.select("doc_id", row_key("doc_id", "text").alias("key"), F.size(words_of("text")).cast("bigint").alias("n_words"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return sizes.join(hits, "key", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
