"""Credentials in texts, told apart from copied examples by who owns them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.common import read, stored, text_of

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Other long runs that may be keys: letters and digits mixed.
OPAQUE = r"[A-Za-z0-9+/_-]{20,}"
#: kind, pattern, group that holds the value, least length of the value; in the order of equal starts.
PATTERNS = [("assign", ASSIGNED, 2, 6), ("access", ACCESS_KEY, 0, 20), ("hex", HEX, 0, 24), ("opaque", OPAQUE, 0, 20)]

_FOUND = "array<struct<start:bigint,rank:int,end:bigint,value:string>>"


def _matches(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """All non-overlapping matches with code point offsets; short values are dropped afterwards.

    The pieces between the matches and the matches themselves, laid end to
    end, are the text, which gives each match its offset.
    """
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_FOUND).alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        value = F.regexp_extract(pair["hit"], pattern, group)
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), value.alias("value"))
        keep = F.length(value) >= least
        return F.struct(
            F.coalesce(end, begin).alias("at"),
            F.when(keep, F.concat(done["found"], F.array(span))).otherwise(done["found"]).cast(_FOUND).alias("found"),
        )

    scanned = F.aggregate(pairs, start, step)["found"]
    return F.when(text.rlike(pattern), scanned).otherwise(F.array().cast(_FOUND))


def _listed(spans: Column, names: list[str]) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, names))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repo_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = 1,
    max_repos: int = 10,
) -> DataFrame:
    """Per row: credentials that follow a known pattern, and other ones that only one owner has.

    Each candidate value is hashed and counted over the whole corpus by the
    distinct repositories and owners that hold it.  A value in at most
    ``max_repos`` repositories of at most ``max_owners`` owners looks live;
    one that many share is a copied example.  Long opaque values outside
    the known patterns count as secrets (kind ``opaque``) only if they look
    live.  Known patterns are always reported.

    Columns: ``doc_id``; ``base`` and ``spans`` (arrays of start, rank, end,
    live, by start; offsets in code points); ``n_live`` and ``n_copied``,
    the reported values that look live and those that don't.  Null texts are
    empty, a null owner or repository is one of its own, and repeated rows
    give repeated results.
    """
    text = text_of(text_col)
    known = [_matches(F.col("text"), p, g, n, i) for i, (_, p, g, n) in enumerate(PATTERNS[:-1])]
    opaque = _matches(F.col("text"), *PATTERNS[-1][1:], len(PATTERNS) - 1)
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"), text.alias("text")
    ).select("doc_id", "repo", "owner", F.concat(*known).alias("base"), opaque.alias("more"))
    outside = F.filter(
        "more",
        lambda m: m["value"].rlike("[0-9]")
        & m["value"].rlike("[A-Za-z]")
        & ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    rows = stored(
        found.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "repo", "owner", F.concat("base", outside).alias("found")
        ),
        "candidates",
    )
    values = rows.where(F.size("found") > 0).select("row", "repo", "owner", F.explode("found").alias("span"))
    values = values.withColumn("hash", F.sha2("span.value", 256))
    owned = (
        values.groupBy("hash", "owner", "repo").agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner").agg(F.count("*").alias("repos"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repos").alias("repos"))
    )
    live = (F.col("owners") <= max_owners) & (F.col("repos") <= max_repos)
    span = F.struct("span.start", "span.rank", "span.end", live.alias("live"))
    judged = values.join(owned, "hash").select("row", span.alias("span"))
    other = len(PATTERNS) - 1
    per_row = (
        judged.where((F.col("span.rank") < other) | F.col("span.live"))
        .groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,rank:int,end:bigint,live:boolean>>"))
    return rows.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id",
        F.filter(spans, lambda s: s["rank"] < other).alias("base"),
        spans.alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("bigint").alias("n_live"),
        F.size(F.filter(spans, lambda s: ~s["live"])).cast("bigint").alias("n_copied"),
    )


def scan_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of those of known patterns."""
    found = find_secrets(read(spark, table_dir, "documents"))
    names = [name for name, *_ in PATTERNS]

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint")

    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{name}") for i, name in enumerate(names[:-1])),
        F.sha2(_listed(F.col("base"), names), 256).alias("base_sha256"),
        _listed(F.col("spans"), names).alias("spans"),
        "n_live",
        "n_copied",
    )
