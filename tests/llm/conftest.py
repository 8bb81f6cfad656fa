import pytest
from pyspark import cloudpickle

import snapshift.llm

# the workers need no copy of the library on their path
cloudpickle.register_pickle_by_value(snapshift.llm)

#: Made-up documents with the odd cases that every operator has to bear.
ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a", "x"),
    (2, "The  quick brown fox jumps over\nthe lazy dog near the river bank today ", "en", "b", None),
    (2, "The  quick brown fox jumps over\nthe lazy dog near the river bank today ", "en", "b", None),
    (3, None, "de", "a", "x"),
    (4, "", None, None, None),
    (None, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a", "x"),
    (5, "12345 !!", "en", "a", "key"),
    (6, "Übung ÄÖ " * 30_000, "de", "c", "hash"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The rows above, with a column whose name an operator might use itself."""
    return spark.createDataFrame(ODD, "doc_id bigint, text string, lang string, source string, key string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
