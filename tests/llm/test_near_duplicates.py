import random

import pytest

from snapshift.llm import near_duplicates
from snapshift.llm.components import connected


def brute_force(rows, words=5, percent=75):
    """Size and smallest reachable id of every row, by comparing all pairs."""
    sets = {}
    for key, text in rows:
        found = (text or "").encode().lower().split()
        whole = {tuple(found)} if found else set()
        sets[key] = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or whole
    up = {key: key for key in sets}

    def root(key):
        while up[key] != key:
            key = up[key]
        return key

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                up[high] = low
    return {key: (len(sets[key]), root(key)) for key in sets}


def family(rng, start, size, words, edits):
    """Made-up near copies of one text: each changes a few words."""
    base = [f"w{rng.randrange(4000)}" for _ in range(words)]
    for i in range(size):
        copy = list(base)
        for _ in range(rng.randrange(edits)):
            copy[rng.randrange(words)] = f"e{rng.randrange(9)}"
        yield start + i, " ".join(copy)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [*family(rng, 0, 150, 80, 6), *family(rng, 200, 60, 30, 4), *family(rng, 300, 10, 8, 2)]
    rows += [(400, "One two THREE"), (401, "one\ttwo  three"), (402, "one two four"), (403, None), (404, " \n"), (405, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = near_duplicates.similar_documents(docs)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute_force(rows)


def listed(spark, rows):
    """The list of one token: groups of the given size, place and component, all different."""
    rows = [(7, (size, i), place, float(i), (0, component)) for i, (size, place, component) in enumerate(rows)]
    pair = "struct<size: bigint, hash: bigint>"
    return spark.createDataFrame(rows, f"token bigint, `group` {pair}, place bigint, weight double, component {pair}")


def test_typical_group_meets_the_next_span_of_sizes(spark):
    # sizes up to 99 and from 100 on lie in different spans
    sizes = [104, 103, 102, 101, 100, 96, 97, 98, 99]
    pairs = near_duplicates._pivot_pairs(listed(spark, [(s, 0, i) for i, s in enumerate(sizes)]), 0, 75).collect()
    assert {r["group"]["size"] for r in pairs if r["other"]["size"] == 99} == set(sizes) - {99}


def test_joined_groups_are_not_paired_again(spark):
    # 40 groups of one component and one of another, all of one size and place, and one too far behind to be similar
    lists = listed(spark, [(100, 2, 1)] * 40 + [(100, 2, 2), (100, 20, 3)])
    pairs = near_duplicates._open_pairs(lists, 75)
    assert sorted((r["group"]["hash"], r["other"]["hash"]) for r in pairs.collect()) == [(i, 40) for i in range(40)]


def test_drop_keeps_one_of_each_component(odd_documents, no_documents):
    kept = near_duplicates.drop_near_copies(odd_documents)
    assert kept.schema == odd_documents.schema
    # the row without an id copies document 1
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [1, 3, 4, 5, 6]
    assert near_duplicates.drop_near_copies(no_documents).count() == 0


def test_near_copies_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text + " end"), (None, "of other words"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [r["text"] for r in near_duplicates.drop_near_copies(docs).collect()]
    assert len(kept) == 3 and "of other words" in kept and len([t for t in kept if t and t.startswith("w0")]) == 1
    named = docs.unionByName(spark.createDataFrame([(7, "start " + text)], "doc_id bigint, text string"))
    assert [r["doc_id"] for r in near_duplicates.drop_near_copies(named).collect() if r["text"] and "w5" in r["text"]] == [7]


def test_components(spark):
    order = random.Random(3).sample(range(100), 100)
    chain = list(zip(order[:-1], order[1:], strict=True)) + [(200, 201), (201, 200), (300, 300)]
    found = connected(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == dict.fromkeys(range(100), 0) | {200: 200, 201: 200}
    assert len(found) == 102
