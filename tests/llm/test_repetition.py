import random

import numpy as np
import pytest

from snapshift.llm.repetition import find_runs, runs_of, summarise_runs


def brute_force(words, min_length, min_repeats):
    """Every maximal stretch for every period, the smallest period first."""
    found, spans = [], set()
    for period in range(1, len(words) // min_repeats + 1):
        end = period
        while end < len(words):
            begin = end
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = begin - period, end - begin + period
            if length >= max(min_length, min_repeats * period) and (start, length) not in spans:
                spans.add((start, length))
                found.append((start, length, period))
            end += end == begin
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("letters", "min_repeats"), [(1, 4), (2, 4), (2, 3), (3, 4), (6, 5)])
def test_runs_match_brute_force(letters, min_repeats):
    rng = random.Random(letters)
    for _ in range(400):
        words = [rng.randrange(letters) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.6:
            begin, period = rng.randrange(len(words)), rng.randrange(1, 14)
            words = words[:begin] + (words[begin : begin + period] * 70)[: len(words) - begin]
        found = runs_of(np.array(words, dtype=np.int64), 6, min_repeats)
        assert [tuple(r) for r in found.tolist()] == brute_force(words, 6, min_repeats), words


def test_too_few_repeats_are_refused():
    with pytest.raises(ValueError):
        runs_of(np.zeros(9, np.int64), min_repeats=2)


def test_texts(spark, odd_documents, no_documents):
    rows = [(1, "so  it\ngoes so it goes so it goes so it goes on"), (2, "no no no no no no"), (3, "no no no no no"), (4, "a b")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    found = {r["doc_id"]: r for r in find_runs(docs).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 12, 3)]
    assert [found[i]["collapsed"] for i in (1, 2, 3, 4)] == ["so it goes on", "no", "no no no no no", "a b"]
    best = {r["doc_id"]: r for r in summarise_runs(find_runs(docs)).collect()}
    assert tuple(best[2])[1:6] == (1, 0, 6, 1, 6000)
    assert tuple(best[3])[1:6] == (0, None, None, None, None)

    odd = find_runs(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert {r["doc_id"]: (r["n_words"], len(r["runs"])) for r in odd if r["doc_id"] in (3, 4, 6)} == {3: (0, 0), 4: (0, 0), 6: (60_000, 1)}
    assert summarise_runs(find_runs(no_documents)).count() == 0
