"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; bounds the working memory of a task.
PORTION = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTORS = np.random.default_rng(41).integers(1, 1 << 63, 1 << 16, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(43).integers(1, 1 << 63, 64, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hashed_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of ``text`` (bytes) start, and their hashes."""
    space = np.concatenate([[True], _SPACE[text], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    letters = text[~space[1:-1]]
    at = np.arange(len(letters)) - np.repeat(first, lengths)
    factors = _FACTORS[at & 0xFFFF]
    if lengths.max() > 0xFFFF:
        factors = mix(factors + (at >> 16).astype(np.uint64))
    sums = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * factors, first)
    return starts, mix(sums + lengths.astype(np.uint64))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """For each UTF-8 text the sorted distinct hashes of its runs of ``words`` words.

    Words are separated by ASCII white space and A-Z is lower-cased.  A
    text of fewer words is one shingle; one without words has none.
    """
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts, hashes = _hashed_words(np.frombuffer(b" ".join(texts).lower(), dtype=np.uint8))
    bounds = np.searchsorted(starts, offsets)
    count = max(0, len(hashes) - words + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for place in range(words if count else 0):
        runs += mix(hashes[place : place + count] + _PLACES[place])
    runs = mix(runs)
    sets = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= words:
            sets.append(np.unique(runs[begin : end - words + 1]))
        elif end > begin:
            short = mix(hashes[begin:end] + _PLACES[: end - begin]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(short + _PLACES[-1:] * np.uint64(end - begin)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def portions(batches: Iterator[pa.RecordBatch], text_col: str, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The rows of ``batches`` with their shingle sets, a bounded amount of text at a time."""
    for rows in batches:
        sizes = pc.fill_null(pc.binary_length(rows.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // PORTION
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), rows.num_rows]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end > begin:
                piece = rows.slice(begin, end - begin)
                texts = piece.column(text_col).cast(pa.large_binary()).to_pylist()
                yield piece, shingle_sets([t or b"" for t in texts], words)
