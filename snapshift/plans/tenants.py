"""Jobs on whole tenants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapshift.operators.graph import Keys, delete_owned
from snapshift.session import scratch_path
from snapshift.sources import read_table, write_snapshot


def _ref(entity: str | Column, key: str) -> Column:
    return F.concat(F.lit(entity) if isinstance(entity, str) else entity, F.lit(","), F.col(key).cast("string"))


def tenant_keys() -> dict[str, Keys]:
    """What belongs to what in a snapshot, down from its tenants."""
    tenant, owner = _ref("tenant", "tenant_id"), {"owner_id": _ref("user", "owner_id")}
    record = _ref(F.col("entity"), "row_id")
    product, folder = F.col("record_ref").startswith("product,"), F.col("value_reference").startswith("folder,")
    return {
        "tenants": Keys([_ref("tenant", "id")], [], {"parent_id": _ref("tenant", "parent_id")}),
        "users": Keys([_ref("user", "id"), _ref("person", "person_id")], [tenant]),
        "folders": Keys([_ref("folder", "id")], [tenant, _ref("folder", "parent_id")], owner),
        "files": Keys([_ref("file", "id")], [tenant, _ref("folder", "folder_id"), _ref(F.col("res_entity"), "res_id")], owner),
        "group_grants": Keys([], [_ref("folder", "folder_id")]),
        "products": Keys([_ref("product", "id")], [tenant]),
        "properties": Keys(
            [_ref("property", "id")], [tenant, F.when(product, F.col("record_ref"))],
            {"value_reference": F.when(folder, F.col("value_reference"))},
        ),
        "contracts": Keys([_ref("contract", "id")], [tenant]),
        "messages": Keys([_ref("message", "id")], [record], {"author_id": _ref("user", "author_id")}),
        "attachments": Keys([_ref("attachment", "id")], [record]),
        "registry": Keys([], [record]),
        "person_access": Keys([], [_ref("person", "person_id"), _ref(F.col("kind"), "doc_id")]),
    }


def remove_archived_tenant(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove archived tenants with all their records, and the records of those, from every table.

    Keys of remaining rows to removed ones are emptied.  Writes the tables to ``out_dir`` (default: a fresh
    folder below the shared checkpoint folder) and returns the rows deleted and cleared per table, counted while writing.
    """
    keys = tenant_keys()
    tables = {name: read_table(spark, snapshot_dir, name) for name in keys}
    marked = delete_owned(tables, keys, {"tenants": F.col("active") == F.lit(False)})
    seen = {name: Observation() for name in marked}
    counts = [F.count_if(F.col(c)).alias(c) for c in ("deleted", "cleared")]
    kept = {n: t.observe(seen[n], *counts).where(~F.col("deleted")).drop("deleted", "cleared") for n, t in marked.items()}
    write_snapshot(kept, out_dir or scratch_path(spark, "without-archived-tenants"))
    rows = [(name, seen[name].get["deleted"], seen[name].get["cleared"]) for name in marked]
    return spark.createDataFrame(rows, "table_name STRING, deleted BIGINT, cleared BIGINT")


REMOVE_ARCHIVED_TENANT_SQL = """
WITH RECURSIVE refs AS (
  SELECT 'tenants' AS t, rowid AS r, active = false AS dead, ['tenant,' || id] AS names, []::VARCHAR[] AS owners,
         ['tenant,' || parent_id] AS others FROM (SELECT *, row_number() OVER () AS rowid FROM tenants)
  UNION ALL SELECT 'users', row_number() OVER (), false, ['user,' || id, 'person,' || person_id], ['tenant,' || tenant_id], [] FROM users
  UNION ALL SELECT 'folders', row_number() OVER (), false, ['folder,' || id], ['tenant,' || tenant_id, 'folder,' || parent_id],
         ['user,' || owner_id] FROM folders
  UNION ALL SELECT 'files', row_number() OVER (), false, ['file,' || id],
         ['tenant,' || tenant_id, 'folder,' || folder_id, res_entity || ',' || res_id], ['user,' || owner_id] FROM files
  UNION ALL SELECT 'group_grants', row_number() OVER (), false, [], ['folder,' || folder_id], [] FROM group_grants
  UNION ALL SELECT 'products', row_number() OVER (), false, ['product,' || id], ['tenant,' || tenant_id], [] FROM products
  UNION ALL SELECT 'properties', row_number() OVER (), false, ['property,' || id],
         ['tenant,' || tenant_id, CASE WHEN record_ref LIKE 'product,%' THEN record_ref END],
         [CASE WHEN value_reference LIKE 'folder,%' THEN value_reference END] FROM properties
  UNION ALL SELECT 'contracts', row_number() OVER (), false, ['contract,' || id], ['tenant,' || tenant_id], [] FROM contracts
  UNION ALL SELECT 'messages', row_number() OVER (), false, ['message,' || id], [entity || ',' || row_id], ['user,' || author_id] FROM messages
  UNION ALL SELECT 'attachments', row_number() OVER (), false, ['attachment,' || id], [entity || ',' || row_id], [] FROM attachments
  UNION ALL SELECT 'registry', row_number() OVER (), false, [], [entity || ',' || row_id], [] FROM registry
  UNION ALL SELECT 'person_access', row_number() OVER (), false, [], ['person,' || person_id, kind || ',' || doc_id], [] FROM person_access
), links AS (
  SELECT unnest(names) AS name, owner FROM (SELECT names, unnest(owners) AS owner FROM refs)
), gone(name) AS (
  SELECT unnest(names) FROM refs WHERE dead UNION SELECT l.name FROM links l JOIN gone g ON l.owner = g.name
), deleted AS (
  SELECT t, r FROM refs WHERE dead
  UNION SELECT t, r FROM (SELECT t, r, unnest(owners) AS name FROM refs) WHERE name IN (SELECT name FROM gone WHERE name IS NOT NULL)
), cleared AS (
  SELECT DISTINCT t, r FROM (SELECT t, r, unnest(others) AS name FROM refs) WHERE name IN (SELECT name FROM gone WHERE name IS NOT NULL)
  EXCEPT SELECT t, r FROM deleted
)
SELECT t AS table_name, (SELECT count(*) FROM deleted d WHERE d.t = a.t) AS deleted, (SELECT count(*) FROM cleared c WHERE c.t = a.t) AS cleared
FROM (SELECT DISTINCT t FROM refs) a
"""
