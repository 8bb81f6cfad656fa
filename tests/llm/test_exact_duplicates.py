import pytest
from conftest import data_dir
from sqlcompare import compare

from snapshift.llm import exact_duplicates


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, scale):
    found = exact_duplicates.dedup_documents(spark, data_dir(scale))
    assert not compare(found, exact_duplicates.DEDUP_DOCUMENTS_SQL, data_dir(scale))


def test_longest_text_then_smallest_id_stays(odd_documents):
    rows = exact_duplicates.exact_groups(odd_documents).collect()
    assert len(rows) == 8
    foxes = [r for r in rows if r["group_size"] == 4]
    assert {r["keep_id"] for r in foxes} == {2}
    assert [r["doc_id"] for r in foxes if r["kept"]] == [2]
    assert {(r["doc_id"], r["keep_id"]) for r in rows if r["group_size"] == 2} == {(3, 3), (4, 3)}


def test_drop_keeps_columns_and_one_row_per_group(odd_documents, no_documents):
    kept = exact_duplicates.drop_exact_copies(odd_documents)
    assert kept.schema == odd_documents.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 6]
    assert exact_duplicates.drop_exact_copies(no_documents).count() == 0


def test_result_does_not_depend_on_runs(spark):
    rows = [(i, f"text {i % 7}{' ' * (i % 3)}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    results = [
        sorted(map(tuple, exact_duplicates.exact_groups(docs.repartition(n), fan_in=2).drop("key").collect())) for n in (1, 9)
    ]
    assert results[0] == results[1]
