"""External-id registry operators: (namespace, name) -> (entity, row_id, pinned).

Mappings passed in by callers are small literal tables (a release's rename
list), broadcast explicitly; the registry itself is joined by shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshift.operators.columns import map_values
from snapshift.operators.issues import issue_rows
from snapshift.operators.lookups import probe_matches, spread_probe


@dataclass(frozen=True)
class NamespaceStep:
    """Move the entries of ``source``, or of one entity there, to ``target``.

    An entry whose name ``target`` already has is dropped, or stays where it
    is with ``keep_taken``.
    """

    source: str
    target: str
    entity: str | None = None
    keep_taken: bool = False


def _hashed(name: Column) -> Column:
    return F.when(name.isNotNull(), F.xxhash64(name))


def rename_entities(t: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Rewrite entity names in a registry or polymorphic column; exact matching."""
    return map_values(t, col, mapping)


def _mapping_frame(spark: SparkSession, namespace: str, mapping: Mapping[str, str]) -> DataFrame:
    rows = [(namespace, old, new) for old, new in mapping.items()]
    return spark.createDataFrame(rows, "namespace STRING, __old STRING, __new STRING")


def rename_external_ids(
    registry: DataFrame, namespace: str, mapping: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Rename names within a namespace while rows keep their ids.

    When the new name is already taken in the namespace, the old entry is
    dropped (and reported) and the existing one kept.
    """
    m = F.broadcast(_mapping_frame(registry.sparkSession, namespace, mapping))
    joined = registry.join(m, (registry["namespace"] == m["namespace"]) & (registry["name"] == m["__old"]), "left").drop(
        m["namespace"]
    )
    taken = registry.select(F.col("namespace").alias("__tns"), F.col("name").alias("__taken")).distinct()
    taken = taken.withColumn("__th", F.xxhash64("__tns", "__taken"))
    probe = F.when(F.col("__new").isNotNull(), F.xxhash64("namespace", "__new"))
    joined = spread_probe(joined, probe, ["namespace", "name"]).join(
        taken, probe_matches(F.col("__th")) & (F.col("namespace") == F.col("__tns")) & (F.col("__new") == F.col("__taken")), "left"
    )
    conflict = F.col("__new").isNotNull() & F.col("__taken").isNotNull()
    issues = issue_rows(
        joined.filter(conflict), "rename_external_ids", "registry", F.concat_ws(".", "namespace", "name"),
        "new name already taken; old entry dropped", F.col("__new"),
    )
    out = joined.filter(~conflict).withColumn("name", F.coalesce(F.col("__new"), F.col("name")))
    return out.select(*registry.columns), issues


def merge_namespaces(registry: DataFrame, source: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Move entries of ``source`` into ``target`` under the same name.

    On a collision the target's entry wins and the source entry is dropped and
    reported.  Other namespaces are untouched.
    """
    names = registry.filter(F.col("namespace") == target).select(F.col("name").alias("__taken")).distinct()
    names = names.withColumn("__th", F.xxhash64("__taken"))
    probe = F.when(F.col("namespace") == source, F.col("name"))
    joined = spread_probe(registry.withColumn("__probe", probe), _hashed(probe), ["namespace", "name"]).join(
        names, probe_matches(F.col("__th")) & (F.col("__probe") == F.col("__taken")), "left"
    )
    lost = F.col("__taken").isNotNull()
    issues = issue_rows(
        joined.filter(lost), "merge_namespaces", "registry", F.concat_ws(".", "namespace", "name"),
        f"name exists in {target}; entry dropped",
    )
    out = joined.filter(~lost).withColumn(
        "namespace", F.when(F.col("namespace") == source, F.lit(target)).otherwise(F.col("namespace"))
    )
    return out.select(*registry.columns), issues


def apply_namespace_steps(registry: DataFrame, steps: list[NamespaceStep], moved_to: str = "new_namespace") -> DataFrame:
    """Add the namespace in which each entry ends up after all ``steps``, or NULL when it is dropped.

    Every step sees the result of the steps before it.  Only entries of one name
    can be in each other's way, so all steps share one shuffle by name.
    """
    of_name = Window.partitionBy("name")
    out = registry.withColumn(moved_to, F.col("namespace"))
    for step in steps:
        now = F.col(moved_to)
        chosen = now == step.source
        if step.entity is not None:
            chosen = chosen & (F.col("entity") == step.entity)
        taken = F.col("name").isNotNull() & F.coalesce(F.max(now == step.target).over(of_name), F.lit(False))
        loser = now if step.keep_taken else F.lit(None).cast("string")
        out = out.withColumn("__taken", taken).withColumn(
            moved_to, F.when(chosen & F.col("__taken"), loser).when(chosen, F.lit(step.target)).otherwise(now)
        )
    return out.drop("__taken")


def park_external_ids(
    registry: DataFrame, namespace: str, entity: str, pattern: str, prefix: str, tenant_pattern: str
) -> tuple[DataFrame, DataFrame]:
    """Free names a new schema reuses by prefixing them.

    Entries of ``namespace`` and ``entity`` whose name matches ``pattern`` are
    renamed to ``prefix + name`` unless that name exists in the namespace.
    Returns the registry and, per matched entry, ``tenant_id`` (the first
    group of ``tenant_pattern``) and whether it was ``parked``.
    """
    matched = (F.col("namespace") == namespace) & (F.col("entity") == entity) & F.col("name").rlike(pattern)
    names = registry.filter(F.col("namespace") == namespace).select(F.col("name").alias("__taken")).distinct()
    names = names.withColumn("__th", F.xxhash64("__taken"))
    probe = F.when(matched, F.concat(F.lit(prefix), F.col("name")))
    joined = spread_probe(registry.withColumn("__probe", probe), _hashed(probe), ["namespace", "name"]).join(
        names, probe_matches(F.col("__th")) & (F.col("__probe") == F.col("__taken")), "left"
    )
    parked = F.col("__probe").isNotNull() & F.col("__taken").isNull()
    joined = joined.withColumn("__parked", parked)
    out = joined.withColumn("name", F.when(parked, F.col("__probe")).otherwise(F.col("name"))).select(*registry.columns)
    entries = joined.filter(F.col("__probe").isNotNull()).select(
        F.regexp_extract("name", tenant_pattern, 1).try_cast("bigint").alias("tenant_id"), F.col("__parked").alias("parked")
    )
    return out, entries


def release_external_ids(registry: DataFrame, selector: Column) -> DataFrame:
    """Remove registry entries chosen by ``selector``; the named rows stay."""
    return registry.filter(~F.coalesce(selector, F.lit(False)))
