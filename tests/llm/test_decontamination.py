import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapshift.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, window):
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(str(item))
    found = {}
    for doc, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        hit, ids = set(), set()
        for passage, of in windows.items():
            for i in range(len(words) - len(passage) + 1):
                if tuple(words[i : i + len(passage)]) == passage:
                    hit.update(range(i, i + len(passage)))
                    ids |= of
        if hit:
            found[doc] = (len(hit), sorted(ids))
    return found


texts = st.one_of(st.none(), st.lists(st.sampled_from(["a", "B", "b", "É", "é", "9", ",", "x-y"]), max_size=14).map(" ".join))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=8), st.lists(texts, min_size=1, max_size=5), st.sampled_from([1, 200_000]))
def test_matches_brute_force(spark, docs, items, block):
    docs, items = list(enumerate(docs)), list(enumerate(items))
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
        window=4,
        block=max(block, 20),
    )
    assert {r["key"]["id"]: (r["n_hit"], r["item_ids"]) for r in found.collect()} == brute_force(docs, items, 4)


def test_blocks_find_the_same(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, "7 8 9")], "doc_id bigint, text string")
    items = spark.createDataFrame([(i, " ".join(map(str, range(i, i + 12)))) for i in range(30)], "item_id bigint, text string")
    whole, parts = (
        decontamination.find_passages(docs, items, block=block).select("n_hit", "item_ids").collect() for block in (1000, 12)
    )
    assert whole == parts and whole[0]["n_hit"] == 41


@pytest.mark.parametrize("empty", ["docs", "items", "neither"])
def test_odd_rows(spark, odd_documents, no_documents, empty):
    docs = no_documents if empty == "docs" else odd_documents
    items = spark.createDataFrame([(7, "over the LAZY dog"), (None, "quick"), (8, None)], "item_id bigint, text string")
    kept = decontamination.drop_contaminated(docs, items.limit(0) if empty == "items" else items)
    assert kept.schema == docs.schema
    assert kept.count() == {"docs": 0, "items": 8, "neither": 4}[empty]
