"""External-id registry upgrade: renamed entities, prefixes, names and namespaces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.operators import checks, columns, registry as reg
from snapshift.operators.issues import issue_rows
from snapshift.operators.registry import NamespaceStep
from snapshift.session import persist
from snapshift.sources import REGISTRY_COLUMNS, publish, read_table

# entity names the new schema calls differently: old -> new
ENTITY_RENAMES = {"folder": "document", "chat": "whatsapp_chat"}
OLD_NAME_PREFIX = "folder_"
NEW_NAME_PREFIX = "document_"
# base namespace renames: department groups 5-40 and the administrator user
RENAMED_GROUP_IDS = range(5, 41)
BASE_NAME_RENAMES = {**{f"group_{n}": f"dept_group_{n}" for n in RENAMED_GROUP_IDS}, "user_admin": "user_administrator"}
PARKED_NAME_PATTERN = "^[0-9]+_product_[0-9]+$"
PARKED_TENANT_PATTERN = "^([0-9]+)_"
PARK_PREFIX = "old_"
RELEASED_NAMESPACE = "__export__"
# the new release's module map, in the order in which it applies
NAMESPACE_MAP = [
    NamespaceStep("stock", "docs", entity="folder", keep_taken=True),
    NamespaceStep("docs_legacy", "docs"),
    NamespaceStep("payroll_au", "payroll"),
    NamespaceStep("payroll_be", "payroll"),
    NamespaceStep("catalog", "code_lists"),
]


def _registry(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return read_table(spark, snapshot_dir, "registry")


def rename_entity_name_tables(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    """Registry, messages and files with renamed entity names."""
    return {
        "registry": reg.rename_entities(_registry(spark, snapshot_dir), "entity", ENTITY_RENAMES),
        "messages": reg.rename_entities(read_table(spark, snapshot_dir, "messages"), "entity", ENTITY_RENAMES),
        "files": reg.rename_entities(read_table(spark, snapshot_dir, "files"), "res_entity", ENTITY_RENAMES),
    }


def rename_entity_names(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The registry with entity names renamed for the new schema.

    Messages and files, whose entity columns are renamed alike, are written with it.
    """
    return publish(rename_entity_name_tables(spark, snapshot_dir), "entity-names")["registry"].select(*REGISTRY_COLUMNS)


RENAME_ENTITY_NAMES_SQL = """
SELECT namespace, name, CASE entity WHEN 'folder' THEN 'document' WHEN 'chat' THEN 'whatsapp_chat' ELSE entity END
       AS entity, row_id, pinned
FROM registry
"""


def rewrite_registry_prefix(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Names starting with the literal old prefix get the new prefix."""
    r = _registry(spark, snapshot_dir).withColumn("old_name", F.col("name"))
    out = columns.rewrite_prefix(r, "old_name", OLD_NAME_PREFIX, NEW_NAME_PREFIX, dst="name")
    return out.select("namespace", "old_name", "name", "entity", "row_id")


REWRITE_REGISTRY_PREFIX_SQL = """
SELECT namespace, name AS old_name,
       CASE WHEN starts_with(name, 'folder_') THEN 'document_' || substr(name, 8) ELSE name END AS name,
       entity, row_id
FROM registry
"""


def rename_external_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Base names renamed; an old entry whose new name is taken is dropped."""
    out, _issues = reg.rename_external_ids(_registry(spark, snapshot_dir), "base", BASE_NAME_RENAMES)
    return out.select(*REGISTRY_COLUMNS)


RENAME_EXTERNAL_IDS_SQL = """
WITH m AS (
  SELECT 'group_' || n AS old, 'dept_group_' || n AS new FROM range(5, 41) t(n)
  UNION ALL SELECT 'user_admin', 'user_administrator'
), j AS (
  SELECT r.*, m.new FROM registry r LEFT JOIN m ON r.namespace = 'base' AND r.name = m.old
)
SELECT namespace, coalesce(new, name) AS name, entity, row_id, pinned FROM j
WHERE new IS NULL OR NOT EXISTS (SELECT 1 FROM registry x WHERE x.namespace = j.namespace AND x.name = j.new)
"""


def merge_namespaces(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The legacy document namespace merged into the current one."""
    out, _issues = reg.merge_namespaces(_registry(spark, snapshot_dir), "docs_legacy", "docs")
    return out.select(*REGISTRY_COLUMNS)


MERGE_NAMESPACES_SQL = """
SELECT CASE WHEN namespace = 'docs_legacy' THEN 'docs' ELSE namespace END AS namespace, name, entity, row_id, pinned
FROM registry r
WHERE NOT (namespace = 'docs_legacy' AND name IN (SELECT name FROM registry WHERE namespace = 'docs'))
"""


def apply_namespace_map(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where each external id ends up under the new release's module map; NULL when it is dropped.

    Writes the mapped registry, and as issues the entries that were dropped or
    stayed because their name was taken.
    """
    mapped = persist(reg.apply_namespace_steps(_registry(spark, snapshot_dir), NAMESPACE_MAP))
    held = [(F.col("new_namespace") == s.source) & (F.col("entity") == s.entity) for s in NAMESPACE_MAP if s.keep_taken]
    dropped = F.col("new_namespace").isNull()
    stayed = reduce(Column.__or__, held, F.lit(False))
    issues = issue_rows(
        mapped.filter(dropped | stayed), "apply_namespace_map", "registry", F.concat_ws(".", "namespace", "name"),
        F.when(dropped, "name taken; entry dropped").otherwise("name taken; entry stays"),
    )
    after = mapped.filter(~dropped).withColumn("namespace", F.col("new_namespace")).drop("new_namespace")
    publish({"registry": after, "issues": issues}, "namespace-map", out_dir)
    return mapped.select("namespace", "name", "new_namespace")


APPLY_NAMESPACE_MAP_SQL = """
WITH a AS (
  SELECT *, CASE WHEN namespace = 'stock' AND entity = 'folder'
                  AND name NOT IN (SELECT name FROM registry WHERE namespace = 'docs') THEN 'docs' ELSE namespace END AS ns
  FROM registry
), b AS (
  SELECT * REPLACE (CASE WHEN ns <> 'docs_legacy' THEN ns
                         WHEN name NOT IN (SELECT name FROM a WHERE ns = 'docs') THEN 'docs' END AS ns) FROM a
), c AS (
  SELECT * REPLACE (CASE WHEN ns IS DISTINCT FROM 'payroll_au' THEN ns
                         WHEN name NOT IN (SELECT name FROM b WHERE ns = 'payroll') THEN 'payroll' END AS ns) FROM b
), d AS (
  SELECT * REPLACE (CASE WHEN ns IS DISTINCT FROM 'payroll_be' THEN ns
                         WHEN name NOT IN (SELECT name FROM c WHERE ns = 'payroll') THEN 'payroll' END AS ns) FROM c
)
SELECT namespace, name,
       CASE WHEN ns IS DISTINCT FROM 'catalog' THEN ns
            WHEN name NOT IN (SELECT name FROM d WHERE ns = 'code_lists') THEN 'code_lists' END AS new_namespace
FROM d
"""


def park_tenant_external_id_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """The registry with parked names, and per tenant id how many were parked."""
    out, entries = reg.park_external_ids(
        _registry(spark, snapshot_dir), "stock", "product", PARKED_NAME_PATTERN, PARK_PREFIX, PARKED_TENANT_PATTERN
    )
    per_tenant = entries.groupBy("tenant_id").agg(F.count_if(F.col("parked")).cast("bigint").alias("parked"))
    return out, per_tenant


def park_tenant_external_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per embedded tenant id, how many reused product names were parked."""
    return park_tenant_external_id_tables(spark, snapshot_dir)[1]


PARK_TENANT_EXTERNAL_IDS_SQL = """
SELECT CAST(regexp_extract(name, '^([0-9]+)_', 1) AS BIGINT) AS tenant_id,
       count_if(NOT EXISTS (SELECT 1 FROM registry x WHERE x.namespace = 'stock' AND x.name = 'old_' || r.name)) AS parked
FROM registry r
WHERE namespace = 'stock' AND entity = 'product' AND regexp_full_match(name, '[0-9]+_product_[0-9]+')
GROUP BY 1
"""


def release_external_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Registry without the exported entries; the named rows stay."""
    out = reg.release_external_ids(_registry(spark, snapshot_dir), F.col("namespace") == RELEASED_NAMESPACE)
    return out.select(*REGISTRY_COLUMNS)


RELEASE_EXTERNAL_IDS_SQL = "SELECT namespace, name, entity, row_id, pinned FROM registry WHERE namespace <> '__export__'"


RETIRED_NAMESPACES = ["docs", "docs_legacy"]
#: Every fourth group belongs to a module that stays.
KEPT_GROUP_STEP = 4


def release_retired_rules(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pinned access rules of retired modules, and whether the upgrade may delete them.

    A rule is released when it has groups and all of them belong to retired modules; one without groups
    applies to everybody and stays.  Writes the registry with the released rules unpinned.
    """
    registry = _registry(spark, snapshot_dir)
    rules = registry.where((F.col("entity") == "folder") & F.col("namespace").isin(RETIRED_NAMESPACES) & F.col("pinned"))
    rules = rules.groupBy("namespace", "name").agg(F.min("row_id").alias("row_id"))
    grants = read_table(spark, snapshot_dir, "group_grants")
    counted = checks.count_outsiders(rules, "row_id", grants, "folder_id", "group_id", F.col("group_id") % KEPT_GROUP_STEP != 0)
    judged = persist(counted.withColumn("released", (F.col("members") > 0) & (F.col("outsiders") == 0)))
    free = judged.where("released").select(F.col("namespace").alias("__ns"), F.col("name").alias("__name"))
    pinned = registry.join(free, (F.col("namespace") == F.col("__ns")) & (F.col("name") == F.col("__name")) & (F.col("entity") == "folder"), "left")
    pinned = pinned.withColumn("pinned", F.when(F.col("__ns").isNotNull(), F.lit(False)).otherwise(F.col("pinned")))
    publish({"registry": pinned.select(*registry.columns)}, "released-rules", out_dir)
    return judged.select("namespace", "name", F.col("members").alias("groups"), F.col("outsiders").alias("other_groups"), "released")


RELEASE_RETIRED_RULES_SQL = """
WITH rules AS (
  SELECT namespace, name, min(row_id) AS row_id FROM registry
  WHERE entity = 'folder' AND namespace IN ('docs', 'docs_legacy') AND pinned GROUP BY ALL
)
SELECT namespace, name, count(DISTINCT group_id) AS groups, count(DISTINCT group_id) FILTER (group_id % 4 = 0) AS other_groups,
       count(DISTINCT group_id) > 0 AND count(DISTINCT group_id) FILTER (group_id % 4 = 0) = 0 AS released
FROM rules LEFT JOIN group_grants ON folder_id = row_id GROUP BY namespace, name
"""
