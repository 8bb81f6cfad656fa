"""The stages of the corpus pipeline, on made-up documents with known copies and a benchmark passage."""

import random

import pytest

import corpus_pipeline

PASSAGE = "which of these seven rivers carries the most water into the northern sea each spring"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    words = {
        "en": "the of and to in is was that for it with as his on be at by had are but from or have an they which".split(),
        "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus".split(),
    }
    rows = [(i, " ".join(rng.choice(words[lang]) + rng.choice("abcdefgh") for _ in range(60)), lang, f"s{i % 3}") for i in range(40) for lang in [("en", "de")[i % 2]]]
    text = {i: t for i, t, *_ in rows}
    rows += [
        (100, text[1].replace(" ", "\n"), "de", "s1"),
        (101, text[2] + " and a few more", "en", "s2"),
        (102, text[3] + " " + PASSAGE.upper() + " " + text[4], "en", "s0"),
        (103, "1234 5678", None, "s0"), (104, None, "en", None), (105, "", None, None), (None, text[5], "de", "s1"), (6, text[6], "en", "s0"),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, lang string, source string, score string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_is_for(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = [[r["doc_id"] for r in docs.collect()]]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, corpus)
        assert after.columns == docs.columns and {r["score"] for r in after.select("score").collect()} == {"own"}
        docs = spark.createDataFrame(after.collect(), after.schema)
        kept.append([r["doc_id"] for r in docs.collect()])
    dropped = [sorted(set(a) - set(b), key=str) for a, b in zip(kept[:-1], kept[1:], strict=True)]
    copies = {1, 100}
    assert dropped[0] == [103, 104, 105]
    assert len(copies & set(dropped[1])) == 1 and set(dropped[1]) - copies == {None}
    assert len(dropped[2]) == 1 and dropped[2][0] in (2, 101)
    assert dropped[3] == [102]
    assert sorted(kept[-1]).count(6) == 1


def test_whole_pipeline(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus)
    rows = mixed.collect()
    assert {"doc_id", "text", "lang", "source", "mix_topic", "mix_rate"} <= set(mixed.columns)
    assert 0 < len(rows) <= 40 and all(0 < r["mix_rate"] <= 1 for r in rows)
    assert not {102, 103, 104, 105, None} & {r["doc_id"] for r in rows}


def test_empty_corpus(spark, corpus, tmp_path):
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{corpus}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
