"""Token counts through a cache keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.common import read, text_of
from snapshift.session import scratch_path

#: Session setting that names the folder of a lasting cache.
CACHE_CONF = "spark.snapshift.tokenCache"
CACHE_SCHEMA = "tokenizer string, digest string, n_tokens bigint"
#: Distinct pieces whose counts a task remembers before it starts anew; bounds its memory.
REMEMBERED = 1_000_000

# a single space or line end before a visible character starts a new token in byte-level BPE
_PIECE = re.compile("(?=[ \n][!-~¡-˿])")
# so does punctuation after a letter, except an apostrophe
_TAIL = re.compile(r"(.*[A-Za-zÀ-ÖØ-ö])([!-&(-/:-@\[-`{-~]+)", re.DOTALL)


def _splits_into_pieces(config: dict) -> bool:
    """Whether counts of pieces add up: byte-level BPE that neither normalises nor alters starts of texts."""
    before = config.get("pre_tokenizer") or {}
    return (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and config.get("normalizer") is None
        and config.get("truncation") is None
        and config.get("padding") is None
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
    )


def token_counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, for a ``.json`` or ``.model`` tokenizer file.

    Nothing is added, cut or padded; special strings inside texts are read as
    the tokenizer's library does by default.  Where pieces of a text can be
    counted on their own, each distinct piece is encoded once per task.
    """
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
    from tokenizers import Tokenizer

    tokenizer, config = Tokenizer.from_str(content.decode()), json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encoded(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not _splits_into_pieces(config):
        return encoded
    special = [t["content"] for t in config.get("added_tokens", [])]
    known: dict[str, int] = {}

    def learn(pieces: set[str]) -> None:
        new = [p for p in pieces if p not in known]
        if new:
            known.update(zip(new, encoded(new), strict=True))

    def count(texts: list[str]) -> list[int]:
        out = []
        for text in texts:
            if any(s in text for s in special):
                out.extend(encoded([text]))
                continue
            if len(known) > REMEMBERED:
                known.clear()
            pieces = _PIECE.split(text)
            new = {p for p in pieces if p not in known}
            tails = {p: m for p in new if (m := _TAIL.fullmatch(p))}
            learn((new - tails.keys()) | {part for m in tails.values() for part in m.groups()})
            known.update({p: known[m[1]] + known[m[2]] for p, m in tails.items()})
            out.append(sum(map(known.__getitem__, pieces)))
        return out

    return count


def _read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text", batch: int = 256
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    The cache holds one count per digest of a text and digest of a tokenizer
    file.  Only texts that it lacks are encoded, each distinct one once, and
    their counts are appended before the result is joined from the cache.  A
    run that stops halfway leaves the cache usable; counts that two runs add at
    the same time agree and are read as one.

    A null text is empty and has no tokens.  Repeated rows give repeated
    results, an empty table none.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    name, version = os.path.basename(tokenizer_file), hashlib.sha256(content).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(name, content)
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                part = rows.slice(start, batch)
                counts = pa.array(count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("digest"), counts], ["digest", "n_tokens"])

    text = text_of(text_col)
    digest = F.sha2(text, 256).alias("digest")
    held = _read_cache(spark, cache_dir).where(F.col("tokenizer") == version)
    distinct = docs.select(digest, text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    missing = distinct.join(held, "digest", "left_anti").select("digest", "text")
    counted = missing.mapInArrow(encode, "digest string, n_tokens bigint")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)

    held = _read_cache(spark, cache_dir).where(F.col("tokenizer") == version)
    counts = held.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("bigint").alias("n_bytes"), digest)
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def count_document_tokens(spark: SparkSession, table_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed a context of ``limit`` tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR
    names.  Without a lasting cache in the session's settings the run fills one of its own.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache_dir = spark.conf.get(CACHE_CONF, None) or scratch_path(spark, "token-cache")
    counts = count_tokens(read(spark, table_dir, "documents"), tokenizer, cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
