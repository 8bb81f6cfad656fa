"""From raw documents to a training mix, in stages that each write their result.

``STAGES`` names the stages in order.  Each takes the session, the documents that the
stage before it kept, and the folder of tables, and returns the documents it keeps.
All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshift.llm import decontamination, exact_duplicates, language_id, mixing, near_duplicates
from snapshift.llm.common import read, stored


def identify_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents without any language and sets ``lang`` to the identified one."""
    return language_id.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_duplicates.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one document of each component of similar ones."""
    return near_duplicates.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, table_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics meet their target shares."""
    return mixing.sample_mix(docs, mixing.TEMPER)


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("drop contaminated", drop_contaminated),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The training mix of the ``documents`` in ``table_dir``."""
    docs = read(spark, table_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, table_dir)
