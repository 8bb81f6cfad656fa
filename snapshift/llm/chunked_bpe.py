"""BPE tokens of texts, encoding passages that documents share only once.

A rolling hash cuts texts where their content says so, so that a passage is cut alike
wherever it stands.  The chunks that most text repeats are encoded once for the whole corpus and sent to
all tasks; of the others, a task encodes each once.  Most chunks begin at
white space.  Where a joint lies inside a word, the word is encoded anew from its
parts until it is whole, so the tokens are those of the uncut text.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.common import read, text_slices

#: Bytes of text that are cut and encoded together.
PORTION = 2 << 20
#: Bytes that the rolling hash looks back.
WINDOW = 32
#: Shared chunks that are sent to all tasks, and the length up to which one is; together at most 16 MB of text.
SHARED, LONGEST = 4096, 4096
#: Words and chunks whose tokens a task remembers before it starts anew.
REMEMBERED = 400_000

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def chunks_of(texts: list[bytes], space_bits: int = 6, other_bits: int = 16) -> list[list[bytes]]:
    """Every text cut into chunks where the hash of the bytes before is zero in its leading bits.

    Fewer bits are asked at white space, so that few joints lie inside words and texts without white space are cut as well.
    """
    gap = bytes(WINDOW)
    data = np.frombuffer(gap.join([b"", *texts]), dtype=np.uint8)
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        rolled[step:] += rolled[:-step] << np.uint32(step)
    cut = (rolled >> np.uint32(32 - other_bits) == 0) & (data & 0xC0 != 0x80)
    cut |= _SPACE[data] & (rolled >> np.uint32(32 - space_bits) == 0)
    places, begin, found = np.flatnonzero(cut), 0, []
    ends = np.cumsum([len(t) + WINDOW for t in texts])
    bounds = np.searchsorted(places, ends)
    for text, low, high, end in zip(texts, np.concatenate([[0], bounds[:-1]]), bounds, ends, strict=True):
        begin = end - len(text)
        at = [0, *(places[low:high][places[low:high] > begin] - begin).tolist(), len(text)]
        found.append([text[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
    return found


def _digest(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


class ChunkEncoder:
    """Encodes and decodes with a tokenizer that drops white space, such as BPE with word ends.

    ``shared`` maps digests of chunks to their tokens.  Tokens are held as 32-bit numbers in bytes.
    """

    def __init__(self, content: str, shared: dict[bytes, bytes] | None = None, **cut_bits: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task has one core
        from tokenizers import Tokenizer

        config = json.loads(content)
        first = (config.get("pre_tokenizer") or {}).get("pretokenizers", [config.get("pre_tokenizer") or {}])[0]
        drops = first.get("behavior") == "Removed" and first.get("invert") and "Regex" in first.get("pattern", {})
        if not drops or regex.search(first["pattern"]["Regex"], " \t\n\v\f\r"):
            raise ValueError("the tokenizer must drop white space between words")
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.shared, self.cut_bits = shared or {}, cut_bits
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        # without a decoder the library joins the tokens' names by spaces
        self.names = None if config.get("decoder") else np.array([n or "" for n in names], dtype=object)
        self.words: dict[bytes, bytes] = {}
        self.chunks = dict(self.shared)

    def _learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self.words]
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.words.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, found, strict=True))

    def _word(self, word: bytes) -> bytes:
        self._learn({word})
        return self.words[word]

    def _joined(self, chunks: list[bytes], tokens: list[bytes]) -> bytes:
        """The tokens of a text from those of its chunks; a word across a joint is encoded again with each part that comes."""
        out, word = bytearray(), b""
        for place, (chunk, ids) in enumerate(zip(chunks, tokens, strict=True)):
            inside = bool(word) and not chunk[:1].isspace()
            if inside:
                part = chunk.split(None, 1)[0]
                del out[len(out) - len(self._word(word)) :]
                out += self._word(word + part)
                ids = ids[len(self._word(part)) :]
            out += ids
            if place + 1 < len(chunks) and not chunks[place + 1][:1].isspace() and not chunk[-1:].isspace():
                last = chunk.rsplit(None, 1)[-1]
                word = word + last if inside and last == chunk else last
            else:
                word = b""
        return bytes(out)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each whole text."""
        if len(self.words) > REMEMBERED or len(self.chunks) > REMEMBERED:
            self.words, self.chunks = {}, dict(self.shared)
        cut = chunks_of(texts, **self.cut_bits)
        names = [[_digest(c) for c in chunks] for chunks in cut]
        new = {n: c for of_text, chunks in zip(names, cut, strict=True) for n, c in zip(of_text, chunks, strict=True) if n not in self.chunks}
        self._learn(set(b" ".join(new.values()).split()))
        self.chunks.update((n, b"".join(map(self.words.__getitem__, c.split()))) for n, c in new.items())
        joined = (self._joined(chunks, [self.chunks[n] for n in of_text]) for of_text, chunks in zip(names, cut, strict=True))
        return [np.frombuffer(tokens, dtype=np.uint32) for tokens in joined]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        if self.names is not None:
            return [" ".join(self.names[i]) for i in ids]
        return self.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)


def shared_chunks(docs: DataFrame, text_col: str, content: str) -> dict[bytes, bytes]:
    """Tokens of the chunks that repeat most text in the corpus, each encoded once.

    Tasks count their chunks and send digests; the text goes along where a task saw a chunk twice.
    At most ``SHARED`` chunks of at most ``LONGEST`` bytes come back.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(seen: Counter[bytes]) -> pa.RecordBatch:
            texts = [c if n > 1 else None for c, n in seen.items()]
            columns = [pa.array(map(_digest, seen), pa.binary()), pa.array(seen.values(), pa.int64()), pa.array(texts, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["digest", "times", "chunk"])

        seen: Counter[bytes] = Counter()
        for _, texts in text_slices(batches, text_col, PORTION):
            seen.update(c for chunks in chunks_of(texts) for c in chunks if len(c) <= LONGEST)
            if len(seen) > REMEMBERED // 4:
                yield sent(seen)
                seen = Counter()
        if seen:
            yield sent(seen)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(content)
        for rows in batches:
            ids = [i.tobytes() for i in encoder.encode(rows.column("chunk").to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column("digest"), pa.array(ids, pa.binary())], ["digest", "ids"])

    chunks = docs.select(text_col).mapInArrow(counted, "digest binary, times bigint, chunk binary")
    chunks = chunks.groupBy("digest").agg(F.sum("times").alias("times"), F.max("chunk").alias("chunk")).where(F.col("chunk").isNotNull())
    saved = (F.col("times") - 1) * F.octet_length("chunk")
    most = chunks.orderBy(saved.desc(), "digest").limit(SHARED).select("digest", "chunk")
    return {bytes(r["digest"]): bytes(r["ids"]) for r in most.mapInArrow(encoded, "digest binary, ids binary").collect()}


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, the token ``ids`` of the whole text and the text ``decoded`` from them.

    The ids are those of the tokenizer's library without added special tokens; special strings inside
    texts are read as it does by default.  With ``as_text`` they come as decimal numbers joined by spaces, the form of
    plain token files, which is far cheaper to pass on than arrays.  The tokenizer must drop white space, else ValueError.

    A null text is empty and has no tokens.  Repeated rows give repeated results, an empty table none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    ChunkEncoder(content)  # refuses an unfit tokenizer before any work is done
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(shared_chunks(rows, "text", content))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(content, shared.value)
        numbers = np.array([str(i) for i in range(encoder.tokenizer.get_vocab_size())], dtype=object)
        for part, texts in text_slices(batches, "text", PORTION):
            ids = encoder.encode(texts)
            sizes = [len(i) for i in ids]
            if as_text:
                lists = pa.array([" ".join(numbers[i]) for i in ids], pa.string())
            else:
                lists = pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), pa.array(np.concatenate(ids).view(np.int32)))
            columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), lists, pa.array(encoder.decode(ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"doc_id {kind}, n_tokens bigint, ids {'string' if as_text else 'array<int>'}, decoded string")


def encode_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens of every document under ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, and digests of them and of the text they give back."""
    encoded = encode_texts(read(spark, table_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), as_text=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
