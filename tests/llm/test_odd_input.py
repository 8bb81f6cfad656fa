"""Inputs that are legal but unusual: clashing columns, no labels, rows without ids, long blank texts."""

from pyspark.sql import functions as F

from snapshift.llm import decontamination, language_id, mixing, page_labels, pseudonyms

GERMAN = "der Hund und die Katze gehen heute wieder in den Garten"
ENGLISH = "the dog and the cat are going back into the garden today"


def test_no_language_to_learn(spark, no_documents, odd_documents):
    model = language_id.train(no_documents)
    assert model.languages == []
    assert language_id.identify(no_documents, model).count() == 0
    judged = language_id.identify(odd_documents, model).collect()
    assert len(judged) == odd_documents.count() and {(r["lang_pred"], r["score"]) for r in judged} == {("und", 0.0)}


def test_language_of_copies_is_learned(spark):
    docs = spark.createDataFrame([(GERMAN, "de")] * 3000 + [(ENGLISH, "en")], "text string, lang string")
    assert language_id.train(docs, per_language=5).languages == ["de", "en"]


def test_clashing_columns(spark):
    rows = [(1, GERMAN, "de", "a"), (2, ENGLISH, "en", "b"), (3, "12 34", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    docs = docs.withColumns({c: F.lit("own") for c in ("score", "lang_pred", "c1", "personal", "mix_topic", "good")})
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["lang"], r["score"], r["c1"]) for r in kept.collect()} == {(1, "de", "own", "own"), (2, "en", "own", "own")}
    assert {tuple(r["personal"]) for r in pseudonyms.pseudonymise(docs, "made up").collect()} == {()}
    mixed = mixing.sample_mix(docs, mixing.TEMPER)
    assert len(set(mixed.columns)) == len(mixed.columns) and mixed.where("mix_topic != 'own'").count() == mixed.count()
    pages = docs.select("good", F.col("text").alias("html"), F.col("doc_id").alias("page_id"))
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, good int")
    found = {r["page_id"]: r["good"] for r in page_labels.label_pages(pages, docs, labels).collect()}
    assert found == {1: 1, 2: 0, 3: None}


def test_benchmark_item_without_id(spark):
    words = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "other words")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, " ".join(words[5:15])), ("b", " ".join(words[10:20]))], "item_id string, text string")
    found = decontamination.find_passages(docs, items).collect()
    assert [(r["key"]["id"], r["n_hit"], r["item_ids"]) for r in found] == [(1, 15, ["b"])]


def test_topic_of_long_blank_text(spark):
    """A megabyte of blank lines takes a moment, not hours."""
    texts = spark.createDataFrame([("\n" * 1_000_000,), ("a\n \n\n  - item",), ("- " + "b" * 600,), ("B\n\n-item",)], "text string")
    assert [r[0] for r in texts.select(mixing.topic_of("text")).collect()] == ["notice", "list", "list", "note"]
