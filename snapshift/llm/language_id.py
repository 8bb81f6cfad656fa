"""Language identification with string kernels on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.common import read

#: Lengths of the n-grams that the kernel blends.
LENGTHS = (1, 2, 3, 4)
#: N-grams are told apart by a hash of this many bits.
BITS = 17
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """The distinct n-grams of a text, as hashes: lower-cased letters, anything else a space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = ((codes >= 97) & (codes <= 122)) | (codes >= 0xAA)
    codes = np.where(letter, codes, np.uint32(32))
    present = np.zeros(1 << BITS, dtype=bool)
    hashed = np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if len(codes) < n:
            break
        hashed = (hashed[: len(codes) - n + 1] + np.uint32(n)) * np.uint32(0x9E3779B1) ^ codes[n - 1 :] * np.uint32(0x85EBCA6B)
        if n in LENGTHS:
            present[(hashed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(present)


@dataclass
class LanguageModel:
    """Weights of every n-gram for every language; ``languages`` names the columns."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row per text: the ridge regression's output for each language.

        This is one product of the batch's presence matrix, which is sparse,
        with the weights.
        """
        found = [ngrams(t) for t in texts]
        sizes = np.array([len(f) for f in found])
        out = np.zeros((len(texts), len(self.languages)), dtype=np.float32)
        full = np.flatnonzero(sizes)
        if len(full):
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            sums = np.add.reduceat(self.weights[np.concatenate([found[i] for i in full])], starts, axis=0)
            out[full] = sums / np.sqrt(sizes[full])[:, None]
        return out


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1e-2, seed: int = 5) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features.

    The kernel of two texts is the number of n-grams that both have, over the
    root of the product of their numbers.  The features of a text are its
    kernels with ``landmarks`` of the texts, whitened by the landmarks' own
    kernel matrix.  As both steps are linear in the presence of n-grams,
    the fitted coefficients fold into one weight per n-gram and language.
    """
    names = sorted(set(languages))
    if not names:
        raise ValueError("no labelled text to learn from")
    found = [ngrams(t) for t in texts]
    chosen = np.random.default_rng(seed).permutation(len(texts))[:landmarks]
    marks = np.zeros((1 << BITS, len(chosen)), dtype=np.float32)
    for column, i in enumerate(chosen):
        marks[found[i], column] = 1 / np.sqrt(max(len(found[i]), 1))
    kernel = np.stack([marks[f].sum(axis=0) / np.sqrt(max(len(f), 1)) for f in found]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[chosen])
    usable = values > 1e-6 * max(values[-1], 1e-12)
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    features = kernel @ whiten
    wanted = np.array([[float(name == language) for name in names] for language in languages])
    # every language weighs the same, however many texts it has
    balance = (1 / (wanted.sum(axis=0) * len(names)))[wanted.argmax(axis=1)][:, None]
    gram = features.T @ (features * balance) + ridge / len(chosen) * np.eye(features.shape[1])
    fitted = np.linalg.solve(gram, features.T @ (wanted * balance))
    return LanguageModel(names, marks @ (whiten @ fitted).astype(np.float32))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500, seed: int = 5) -> LanguageModel:
    """A model from about ``per_language`` texts of every language in ``lang_col``.

    That is the only sample that is taken, and it bounds what the driver holds.  Distinct texts of a language are drawn
    by a hash, so copies neither crowd out other texts nor leave a language without any.  Null
    languages and texts are not learned from; without any others the model knows no language.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    labelled = labelled.withColumn("digest", F.xxhash64(F.lit(seed), "text"))
    distinct = labelled.select("lang", "digest").distinct()
    sizes = distinct.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("part"))
    draw = F.pmod("digest", F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = labelled.join(F.broadcast(sizes), "lang").where(draw < F.col("part"))
    rows = drawn.dropDuplicates(["lang", "digest"]).select("text", "lang").collect()
    if not rows:
        return LanguageModel([], np.zeros((1 << BITS, 0), dtype=np.float32))
    rows.sort(key=lambda r: (r["lang"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep_text: bool = False, batch: int = 256) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), and without ``text_col`` unless ``keep_text``.

    A text that is null or has no letter is ``und`` with score 0, and so is any text if the model knows no language.  Only the
    text is looked at, all of it.  Repeated rows and other columns pass through, but for columns named as the new ones, which are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    others = [c for c in docs.columns if keep_text or c != text_col]
    if not model.languages:
        return docs.select(*(F.col(f"`{c}`") for c in others), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    languages = pa.array([*model.languages, UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                part = rows.slice(start, batch)
                texts = [t or "" for t in part.column(text_col).to_pylist()]
                scores = model.scores(texts)
                best = scores.argmax(axis=1)
                score = np.clip(scores.max(axis=1), 0, 1).astype(np.float64)
                for i, text in enumerate(texts):
                    if not any(map(str.isalpha, text)):
                        best[i], score[i] = len(model.languages), 0
                columns = [part.column(c) for c in others] + [languages.take(pa.array(best)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [*others, "lang_pred", "score"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in others)
    return docs.mapInArrow(predict, f"{kept}, lang_pred string, score double")


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without texts of no language, with the predicted language in ``lang_col``.

    The model learns from the rows of ``docs`` that have a language.  If there are none, no row
    can be judged and all of them stay as they are.
    """
    if docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).isEmpty():
        return docs
    # numbered columns can't clash with the new ones
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    judged = identify(docs.toDF(*names.values()), train(docs, text_col, lang_col), names[text_col], keep_text=True)
    known = judged.where(F.col("lang_pred") != UNKNOWN)
    return known.select(*(F.col("lang_pred" if c == lang_col else name).alias(c) for c, name in names.items()))


def held_out(id_col: str) -> Column:
    """A fixed quarter of the rows, kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them take no part in the training."""
    docs = read(spark, table_dir, "documents")
    model = train(docs.where(~held_out("doc_id")))
    return identify(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model)
