import pytest
from pyspark.sql import functions as F

from snapshift.llm import mixing


def test_sample_meets_the_marginals(spark):
    # made-up corpus: one source holds most rows, topics follow from the texts' form
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 > 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.when(F.col("id") % 7 > 1, "en").otherwise("fr").alias("lang"),
        F.when(F.col("id") % 11 > 2, "some words here").otherwise("a | b | c").alias("text"),
    )
    temper = {"source": 0.5, "lang": 0.3, "topic": 1.0}
    rows = mixing.sample_mix(docs, temper).cache()
    total = rows.agg(F.sum("mix_tokens")).first()[0]
    weighed = docs.withColumns({"mix_topic": mixing.topic_of("text"), "mix_tokens": mixing.token_weight("text")})
    for column, power in (("source", 0.5), ("lang", 0.3), ("mix_topic", 1.0)):
        sizes = {r[0]: r[1] ** power for r in weighed.groupBy(column).agg(F.sum("mix_tokens")).collect()}
        held = {r[0]: r[1] / total for r in rows.groupBy(column).agg(F.sum("mix_tokens")).collect()}
        assert held == pytest.approx({k: v / sum(sizes.values()) for k, v in sizes.items()}, abs=0.02)
    assert 0.99 < rows.agg(F.max("mix_rate")).first()[0] <= 1


def test_equal_values_have_equal_rates(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 2900, "big").otherwise(F.col("id").cast("string")).alias("source"), F.lit("x").alias("text")
    )
    rates = mixing.sample_mix(docs, {"source": 0.5}).groupBy(F.col("source") == "big").agg(F.count_distinct("mix_rate")).collect()
    assert [r[1] for r in rates] == [1, 1]


def test_many_small_sources_are_levelled(spark):
    # made-up corpus: one source holds a third of the rows, 2,000 others share the rest; half of those are twice as large as the others
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 3000, "hot").otherwise(F.when(F.col("id") < 7000, F.col("id") % 1000).otherwise(1000 + F.col("id") % 1000).cast("string")).alias("source"),
        F.lit("x").alias("text"),
    )
    rates = {r[0]: r[1] for r in mixing.sample_mix(docs, {"source": 0.5}).groupBy("source").agg(F.max("mix_rate")).collect()}
    assert rates["1500"] == pytest.approx(1) and rates["500"] == pytest.approx(0.5**0.5)
    assert rates["hot"] == pytest.approx((2 / 3000) ** 0.5)


def test_odd_rows(odd_documents, no_documents):
    mixed = mixing.sample_mix(odd_documents, mixing.TEMPER)
    assert mixed.columns[: len(odd_documents.columns)] == odd_documents.columns
    assert mixed.count() == mixing.sample_mix(odd_documents, mixing.TEMPER).count() > 0
    assert mixing.sample_mix(no_documents, mixing.TEMPER).count() == 0
