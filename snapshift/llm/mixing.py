"""Sampling a corpus towards target shares, with weights raked to several marginals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshift.llm.common import read, stored, text_of

UNKNOWN = "(none)"


def token_weight(text_col: str) -> Column:
    """A text's size in white-space separated tokens; at least 1, so that no row is without weight."""
    return F.greatest(F.regexp_count(text_of(text_col), F.lit(r"\S+")), F.lit(1)).cast("bigint")


def topic_of(text_col: str) -> Column:
    """A coarse topic from the text's form: ``table``, ``code``, ``notice``, ``list``, ``note`` or ``article``."""
    text = text_of(text_col)
    head = F.when(text.rlike(r"\|[^|\n]*\|"), "table").when(text.rlike(r"[{};]\s*\n"), "code")
    head = head.when(text == F.upper(text), "notice").when(text.rlike(r"(?m)^[ \t\x0B\f]*[-*#] "), "list")
    return head.when(F.length(text) < 500, "note").otherwise("article")


def rake(
    cells: DataFrame, targets: dict[str, Column], weight: str = "tokens", tolerance: float = 1e-3, max_passes: int = 60
) -> DataFrame:
    """Iterative proportional fitting: ``cells`` with a factor per dimension that makes all marginals right.

    ``targets`` gives for each dimension the wanted share of the cell's value
    as a column expression.  Every pass scales the shares to one marginal
    after the other.  It ends when no marginal is off by more than
    ``tolerance``, or after ``max_passes`` where the marginals contradict each other.
    A few passes make one job.

    Adds ``share``, the cell's part of the mix, and ``<dimension>_factor``; the share
    is the cell's part of all tokens times its factors.  ``off`` tells how far marginals of the
    cell were from their targets in the last pass.
    """
    total = F.sum(weight).over(Window.partitionBy())
    factors = {f"{dimension}_factor": F.lit(1.0) for dimension in targets}
    fitted = stored(cells.withColumns({"share": F.col(weight) / total} | factors), "cells")
    per_job = 4
    for _ in range(-(-max_passes // per_job)):
        for _ in range(per_job):
            off = F.lit(0.0)
            for dimension, wanted in targets.items():
                factor = f"{dimension}_factor"
                fitted = fitted.withColumn("held", F.sum("share").over(Window.partitionBy(dimension)))
                fitted = fitted.withColumns({
                    "off": F.greatest(off, F.abs(F.col("held") - wanted)),
                    "share": F.col("share") * wanted / F.col("held"),
                    factor: F.col(factor) * wanted / F.col("held"),
                })
                off = F.col("off")
        fitted = stored(fitted, "cells")
        worst = fitted.agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return fitted.drop("held")


def calibrate(docs: DataFrame, weight: str, temper: dict[str, float]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The factors of every dimension's values, and the largest product of factors of any cell.

    The wanted share of a value is its own share of the tokens to the power
    ``temper[dimension]`` (1 keeps it, 0 makes all values equal), scaled to 1.
    """
    cells = raw = stored(docs.groupBy(*temper).agg(F.sum(weight).alias("tokens")), "marginals")
    for d, power in temper.items():
        parts = raw.groupBy(d).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
        whole = F.broadcast(parts.agg(F.sum("part").alias("whole")))
        cells = cells.join(parts.crossJoin(whole).select(d, (F.col("part") / F.col("whole")).alias(f"{d}_share")), d)
    fitted = rake(cells, {d: F.col(f"{d}_share") for d in temper})
    # stored, so that their size is known when they are joined
    factors = {d: stored(fitted.groupBy(d).agg(F.first(f"{d}_factor").alias("factor")), "factors") for d in temper}
    largest = fitted.agg(F.max(reduce(Column.__mul__, (F.col(f"{d}_factor") for d in temper))).alias("__largest"))
    return factors, largest


def sample_mix(
    docs: DataFrame,
    temper: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """A sample of ``docs`` whose tokens meet the target shares of every dimension in ``temper``.

    ``temper`` maps a column, or ``topic`` for the form of the text, to its
    exponent (see ``calibrate``).  The rate of a row is the product of the
    factors of its values, scaled so that the scarcest cell is kept whole.
    Values that are far rarer than others thus make the sample small, unless their exponent is near 1.
    Texts are moved only if a dimension has too many values to send its factors to every task.  A row is
    drawn by a hash of its id and text: a repeat of the job draws the same rows,
    and rows of the same id and text share their fate.

    Returns the columns of ``docs`` and ``mix_topic``, ``mix_tokens`` and
    ``mix_rate``, which replace columns of these names.  Null values of a dimension are a value of their own, null
    texts weigh one token, and an empty table gives an empty sample.
    """
    docs = docs.drop("mix_topic", "mix_tokens", "mix_rate")
    names = {d: f"__{d}" for d in temper}
    values = {names[d]: topic_of(text_col) if d == "topic" else F.coalesce(F.col(d).cast("string"), F.lit(UNKNOWN)) for d in temper}
    keyed = docs.withColumns(values | {"__tokens": token_weight(text_col)})
    factors, largest = calibrate(
        keyed.select(*names.values(), "__tokens"), "__tokens", {names[d]: x for d, x in temper.items()}
    )
    rated, rate = keyed.crossJoin(F.broadcast(largest)), F.lit(1.0)
    for name, table in factors.items():
        rated = rated.join(table.select(name, F.col("factor").alias(f"{name}_factor")), name)
        rate = rate * F.col(f"{name}_factor")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text_of(text_col)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    topic = F.col(names["topic"]) if "topic" in names else F.lit(None).cast("string")
    return (
        rated.withColumn("__rate", rate / F.col("__largest"))
        .where(draw < F.col("__rate"))
        .select(
            *(F.col(f"`{c}`") for c in docs.columns),
            topic.alias("mix_topic"),
            F.col("__tokens").alias("mix_tokens"),
            F.col("__rate").alias("mix_rate"),
        )
    )


#: Sources are levelled most, languages a little less; topics keep nearly their shares.
TEMPER = {"source": 0.6, "lang": 0.7, "topic": 0.9}


def mix_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The documents drawn for the mix, with their topic, tokens and sampling rate."""
    mixed = sample_mix(read(spark, table_dir, "documents").select("doc_id", "text", "lang", "source"), TEMPER)
    return mixed.drop("text")
