"""Passages of a text that repeat one sequence of words several times in a row.

A run is a stretch of words that equals itself moved by ``period`` words.
Every position looks back at earlier occurrences of what begins there; the
distance is a diagonal, and a diagonal that goes on over neighbouring positions
grows a match.  Where it ends, a match of sufficient length is a run.

Looking back at single words would keep a diagonal for each earlier
occurrence, which is quadratic in frequent words.  Blocks of words keep one: in a
run whose period is at most the block's length, the latest earlier occurrence
of a block lies exactly one period back.  Blocks of 1, 2, 4, ... words cover
all periods, and blocks that occur once are left out of the longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshift.llm.common import text_slices

#: Bytes of text that are searched together; bounds the working memory of a task.
PORTION = 4 << 20

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _looked_back(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For blocks named by ``keys`` at ascending ``places``: dense names, distances to the latest earlier equal block, and whether a block repeats."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    names, back, repeated = np.empty(len(keys), np.int64), np.zeros(len(keys), np.int64), np.empty(len(keys), bool)
    names[order] = np.cumsum(~same[:-1])
    back[order[1:]] = np.where(same[1:-1], places[order[1:]] - places[order[:-1]], 0)
    repeated[order] = same[:-1] | same[1:]
    return names, back, repeated


def runs_of(codes: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """All runs of a sequence of word codes as rows (start, length, period), by start, then period.

    A run has the smallest period that fits, at least ``min_length`` words and ``min_repeats``
    periods, and no neighbouring word continues it.  ``min_repeats`` is 3 or more: shorter
    repetitions may have several blocks between two periods.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    places, names, found, block = np.arange(len(codes)), codes, [], 1
    while len(places):
        names, back, repeated = _looked_back(names, places)
        at = np.flatnonzero((back > block // 2) & (back <= block))
        if len(at):
            place, period = places[at], back[at]
            ends = np.flatnonzero(np.concatenate([(np.diff(place) != 1) | (np.diff(period) != 0), [True]]))
            begins = np.concatenate([[0], ends[:-1] + 1])
            start, period = place[begins] - period[begins], period[begins]
            length = place[ends] + block - start
            long = length >= np.maximum(min_length, min_repeats * period)
            found.append(np.stack([start, length, period], axis=1)[long])
        # a block of twice the length begins where a repeated one is followed by a repeated one
        places, names = places[repeated], names[repeated]
        after = np.searchsorted(places, places + block)
        both = np.flatnonzero(places[np.minimum(after, len(places) - 1)] == places + block) if len(places) else after
        names = names[both] * (len(codes) + 1) + names[after[both]]
        places, block = places[both], 2 * block
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[bytes], min_length: int, min_repeats: int) -> Iterator[tuple[int, list[dict], bytes]]:
    """Words, runs and collapsed text of every text.

    The texts are searched as one sequence; a code of its own behind each keeps runs within a text.
    """
    words = [text.split() for text in texts]
    ends = np.cumsum([len(w) + 1 for w in words])
    every = pa.array([w for of_text in words for w in of_text], pa.large_binary()).dictionary_encode()
    codes, inside = np.empty(ends[-1], np.int64), np.ones(ends[-1], bool)
    inside[ends - 1] = False
    codes[inside] = every.indices.to_numpy()
    codes[ends - 1] = -np.arange(1, len(texts) + 1)
    runs = runs_of(codes, min_length, min_repeats)
    repeats = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    bounds = np.searchsorted(runs[:, 0], np.concatenate([[0], ends]))
    for number, (of_text, end) in enumerate(zip(words, ends, strict=True)):
        begin = end - len(of_text) - 1
        rows = runs[bounds[number] : bounds[number + 1]] - [begin, 0, 0]
        left = compress(of_text, kept[begin:end].tolist()) if len(rows) else of_text
        yield len(of_text), [dict(zip(("start", "length", "period"), r, strict=True)) for r in rows.tolist()], b" ".join(left)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` lists start, length
    and period of every run, by start, then period (see ``runs_of``).  The collapsed text
    keeps one period of each run: a word goes if any run holds it behind its
    first period.  Its words are joined by single spaces.

    A null text is empty: no runs and an empty collapsed text.  Repeated rows give
    repeated results, an empty table none.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", PORTION):
            counts, runs, collapsed = zip(*_searched(texts, min_length, min_repeats), strict=True)
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(searched, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, runs {RUNS}, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per text the number of runs, the one with most repeats, and digests of all runs and of the collapsed text.

    ``found`` is a result of ``find_runs``.  Of runs that repeat equally often the first stays, then the
    one of the smaller period; without runs its four columns are null.
    """
    more = "r.length * m.period > m.length * r.period"
    best = F.expr(f"reduce(runs, get(runs, 0), (m, r) -> if({more}, r, m))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
