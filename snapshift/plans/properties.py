"""Per-tenant property conversion: entity-attribute-value rows to per-tenant values.

``convert_tenant_properties`` is the main computation: every record row of
every field becomes one value per (record, field, tenant), with defaults and
a ledger as side outputs.  The other jobs are single-field views of the same
rules and the checks around it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.functions import ref_entity
from snapshift.operators import checks, collapse, properties as props_ops
from snapshift.operators.properties import pending_work
from snapshift.sources import publish, read_table
from snapshift.sources.snapshot import is_missing_path

# record entities that must exist in a table of the snapshot
RECORD_TABLES = {"product": "products"}
# many2one fields whose target rows must exist; a dangling reference keeps its key with a NULL value
REFERENCE_TARGETS = {"default_folder": "folders"}
LEDGER_KEYS = ["entity", "field"]


def _t(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    return read_table(spark, snapshot_dir, name)


def valid_record_rows(spark: SparkSession, snapshot_dir: str, properties: DataFrame | None = None) -> DataFrame:
    """Record rows whose reference is well formed and whose record exists."""
    props = properties if properties is not None else _t(spark, snapshot_dir, "properties")
    records = {e: _t(spark, snapshot_dir, t) for e, t in RECORD_TABLES.items()}
    targets = {f: _t(spark, snapshot_dir, t) for f, t in REFERENCE_TARGETS.items()}
    return props_ops.record_rows(props, records, targets)


def convert_tenant_properties(spark: SparkSession, snapshot_dir: str, fields: DataFrame | None = None) -> DataFrame:
    """One value per (entity, record, field, tenant) of every tenant.

    ``fields`` optionally restricts the conversion to some (entity, field) pairs.
    """
    props = _t(spark, snapshot_dir, "properties")
    if fields is not None:
        # fields come from the schema, so their list is short; a shuffle would send all rows to a task per field
        props = props.join(F.broadcast(fields.select(*LEDGER_KEYS).distinct()), LEDGER_KEYS, "left_semi")
    rows = valid_record_rows(spark, snapshot_dir, props)
    return props_ops.spread_to_tenants(rows, _t(spark, snapshot_dir, "tenants"))


PROPERTY_RECORD_ROWS_SQL = """
WITH p AS (
  SELECT *, split_part(record_ref, ',', 1) AS e,
         trim(substr(record_ref, strpos(record_ref, ',') + 1)) AS n_text
  FROM properties WHERE record_ref IS NOT NULL AND strpos(record_ref, ',') > 0
), r AS (
  SELECT id, entity, field, tenant_id, value_type, CAST(n_text AS BIGINT) AS record_id,
    CASE WHEN value_type = 'integer' THEN value_integer END AS value_integer,
    CASE WHEN value_type = 'float' THEN value_float END AS value_float,
    CASE WHEN value_type = 'text' THEN value_text END AS value_text,
    CASE WHEN value_type = 'datetime' THEN value_datetime END AS value_datetime,
    CASE WHEN value_type = 'many2one' AND regexp_full_match(trim(substr(value_reference, strpos(value_reference, ',') + 1)), '[+-]?[0-9]+')
              AND strpos(value_reference, ',') > 0
         THEN CAST(trim(substr(value_reference, strpos(value_reference, ',') + 1)) AS BIGINT) END AS value_id
  FROM p WHERE e = entity AND regexp_full_match(n_text, '[+-]?[0-9]+')
)
SELECT * REPLACE (CASE WHEN field = 'default_folder' AND value_id NOT IN (SELECT id FROM folders) THEN NULL
                       ELSE value_id END AS value_id)
FROM r WHERE entity <> 'product' OR record_id IN (SELECT id FROM products)
"""

CONVERT_TENANT_PROPERTIES_SQL = f"""
WITH v AS ({PROPERTY_RECORD_ROWS_SQL}), c AS (
  SELECT v.*, 1 AS prio FROM v WHERE tenant_id IN (SELECT id FROM tenants)
  UNION ALL
  SELECT v.* REPLACE (t.id AS tenant_id), 0 AS prio FROM v, tenants t WHERE v.tenant_id IS NULL
)
SELECT DISTINCT ON (entity, record_id, field, tenant_id)
  entity, record_id, field, tenant_id, value_integer, value_float, value_text, value_datetime, value_id
FROM c ORDER BY entity, record_id, field, tenant_id, prio DESC, id DESC
"""


def properties_to_tenant_map(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cost price rows to a tenant-to-value map on each product."""
    fields = spark.createDataFrame([("product", "cost_price")], "entity STRING, field STRING")
    values = convert_tenant_properties(spark, snapshot_dir, fields)
    out = props_ops.to_tenant_map(values, "value_float")
    return out.select(F.col("record_id").alias("id"), F.col("value_float").alias("cost_price"))


PROPERTIES_TO_TENANT_MAP_SQL = f"""
WITH conv AS ({CONVERT_TENANT_PROPERTIES_SQL})
SELECT record_id AS id, map_from_entries(list(struct_pack(key := tenant_id, value := value_float) ORDER BY tenant_id))
       AS cost_price
FROM conv WHERE entity = 'product' AND field = 'cost_price' GROUP BY record_id
"""


def property_default_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """Field defaults and the invalid default rows reported."""
    return props_ops.property_defaults(_t(spark, snapshot_dir, "properties"))


def property_defaults(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Global and per-tenant field defaults from rows without a record."""
    return property_default_tables(spark, snapshot_dir)[0]


PROPERTY_DEFAULTS_SQL = """
WITH d AS (
  SELECT id, entity, field, tenant_id, value_type, value_text AS raw_text,
    CASE WHEN value_type = 'integer' THEN value_integer END AS value_integer,
    CASE WHEN value_type = 'float' THEN value_float END AS value_float,
    CASE WHEN value_type = 'text' THEN value_text END AS value_text,
    CASE WHEN value_type = 'datetime' THEN value_datetime END AS value_datetime,
    CASE WHEN value_type = 'many2one' AND strpos(value_reference, ',') > 0
              AND regexp_full_match(trim(substr(value_reference, strpos(value_reference, ',') + 1)), '[+-]?[0-9]+')
         THEN CAST(trim(substr(value_reference, strpos(value_reference, ',') + 1)) AS BIGINT) END AS value_id
  FROM properties WHERE record_ref IS NULL
), ok AS (
  SELECT * FROM d WHERE NOT (value_integer IS NULL AND value_float IS NULL AND value_datetime IS NULL AND value_id IS NULL
                             AND value_text IS NULL AND value_type <> 'text' AND raw_text IS NOT NULL AND raw_text <> '')
)
SELECT DISTINCT ON (entity, field, tenant_id) entity, field, tenant_id,
  value_integer, value_float, value_text, value_datetime, value_id
FROM ok ORDER BY entity, field, tenant_id, id DESC
"""


def property_to_single_value(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sale delay collapsed to one plain value per product."""
    props = _t(spark, snapshot_dir, "properties").filter(
        (F.col("field") == "sale_delay") & (F.col("entity") == "product")
    )
    rows = valid_record_rows(spark, snapshot_dir, props)
    out = props_ops.properties_to_column(rows, "value_integer")
    return out.select(F.col("record_id").alias("id"), F.col("value_integer").alias("sale_delay"))


PROPERTY_TO_SINGLE_VALUE_SQL = """
WITH r AS (
  SELECT id, tenant_id, CAST(trim(substr(record_ref, strpos(record_ref, ',') + 1)) AS BIGINT) AS pid, value_integer
  FROM properties
  WHERE field = 'sale_delay' AND entity = 'product' AND value_type = 'integer' AND value_integer IS NOT NULL
    AND split_part(record_ref, ',', 1) = 'product' AND strpos(record_ref, ',') > 0
    AND regexp_full_match(trim(substr(record_ref, strpos(record_ref, ',') + 1)), '[+-]?[0-9]+')
)
SELECT DISTINCT ON (pid) pid AS id, value_integer AS sale_delay
FROM r WHERE pid IN (SELECT id FROM products)
ORDER BY pid, tenant_id ASC NULLS LAST, id DESC
"""


def default_folder_pair_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """The product-folder bridge and the default rows reported."""
    pairs, issues = props_ops.properties_to_bridge(
        _t(spark, snapshot_dir, "properties"), "default_folder",
        _t(spark, snapshot_dir, "products"), _t(spark, snapshot_dir, "folders"), "product", "folder",
    )
    return pairs.select(F.col("left_id").alias("product_id"), F.col("right_id").alias("folder_id")), issues


def default_folder_pairs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Distinct product-folder pairs from per-tenant default-folder properties; defaults are written as issues."""
    pairs, issues = default_folder_pair_tables(spark, snapshot_dir)
    return publish({"pairs": pairs, "issues": issues}, "default-folders")["pairs"]


DEFAULT_FOLDER_PAIRS_SQL = """
SELECT DISTINCT CAST(trim(substr(record_ref, strpos(record_ref, ',') + 1)) AS BIGINT) AS product_id,
       CAST(trim(substr(value_reference, strpos(value_reference, ',') + 1)) AS BIGINT) AS folder_id
FROM properties
WHERE field = 'default_folder' AND entity = 'product' AND value_type = 'many2one'
  AND split_part(record_ref, ',', 1) = 'product' AND strpos(record_ref, ',') > 0
  AND regexp_full_match(trim(substr(record_ref, strpos(record_ref, ',') + 1)), '[+-]?[0-9]+')
  AND split_part(value_reference, ',', 1) = 'folder' AND strpos(value_reference, ',') > 0
  AND regexp_full_match(trim(substr(value_reference, strpos(value_reference, ',') + 1)), '[+-]?[0-9]+')
  AND CAST(trim(substr(record_ref, strpos(record_ref, ',') + 1)) AS BIGINT) IN (SELECT id FROM products)
  AND CAST(trim(substr(value_reference, strpos(value_reference, ',') + 1)) AS BIGINT) IN (SELECT id FROM folders)
"""


def extend_default_folder_pairs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The product-folder bridge, extended from the files attached to products.

    Each file attached to an existing product, in an existing folder, gives
    the pair (product, folder) - but only for products that have no
    default-folder pair yet, so the per-tenant choice is never widened.
    """
    from snapshift.operators import rows as rows_ops

    pairs, _ = default_folder_pair_tables(spark, snapshot_dir)
    links = _t(spark, snapshot_dir, "files").filter(
        (F.col("res_entity") == "product") & F.col("res_id").isNotNull()
    ).select(F.col("res_id").alias("product_id"), "folder_id")
    links = links.join(_t(spark, snapshot_dir, "products").select(F.col("id").alias("product_id")), "product_id", "left_semi")
    links = links.join(_t(spark, snapshot_dir, "folders").select(F.col("id").alias("folder_id")), "folder_id", "left_semi")
    return rows_ops.fk_to_bridge(links, "product_id", "folder_id", pairs, skip="owner")


EXTEND_DEFAULT_FOLDER_PAIRS_SQL = f"""
WITH pairs AS ({DEFAULT_FOLDER_PAIRS_SQL})
SELECT product_id, folder_id FROM pairs
UNION
SELECT res_id, folder_id FROM files
WHERE res_entity = 'product' AND res_id IN (SELECT id FROM products) AND folder_id IN (SELECT id FROM folders)
  AND res_id NOT IN (SELECT product_id FROM pairs)
"""


def primary_default_folder(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One preferred default folder per product, with the candidates when several."""
    pairs, _ = default_folder_pair_tables(spark, snapshot_dir)
    folders = _t(spark, snapshot_dir, "folders")
    out = collapse.collapse_by_preference(pairs, "product_id", "folder_id", folders, [collapse.first_if(F.col("active"))])
    return out.select("product_id", "folder_id", "candidates", "candidate_ids")


PRIMARY_DEFAULT_FOLDER_SQL = f"""
WITH pairs AS ({DEFAULT_FOLDER_PAIRS_SQL}),
j AS (SELECT p.product_id, p.folder_id, d.active FROM pairs p JOIN folders d ON d.id = p.folder_id)
SELECT product_id,
  (SELECT folder_id FROM j j2 WHERE j2.product_id = j.product_id ORDER BY active DESC, folder_id LIMIT 1) AS folder_id,
  CAST(count(*) AS INTEGER) AS candidates,
  CASE WHEN count(*) > 1 THEN list_sort(list(folder_id)) END AS candidate_ids
FROM j GROUP BY product_id
"""


def unexplained_links(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Products whose file-level folder links have no default-folder counterpart."""
    files = _t(spark, snapshot_dir, "files").filter(
        (F.col("res_entity") == "product") & F.col("res_id").isNotNull()
    ).select(F.col("res_id").alias("product_id"), "folder_id")
    coarse, _ = default_folder_pair_tables(spark, snapshot_dir)
    return checks.unexplained_links(files, coarse, "product_id", "folder_id")


UNEXPLAINED_LINKS_SQL = f"""
WITH pairs AS ({DEFAULT_FOLDER_PAIRS_SQL}),
fine AS (SELECT DISTINCT res_id AS product_id, folder_id FROM files WHERE res_entity = 'product' AND res_id IS NOT NULL),
miss AS (SELECT * FROM fine EXCEPT SELECT * FROM pairs)
SELECT product_id, list_sort(list(DISTINCT folder_id)) AS folder_ids FROM miss GROUP BY product_id
"""


def check_property_map_coverage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per field, old per-tenant values and how many are missing after conversion."""
    rows = valid_record_rows(spark, snapshot_dir).filter(F.col("tenant_id").isNotNull())
    converted = convert_tenant_properties(spark, snapshot_dir)
    keys = ["entity", "record_id", "field", "tenant_id"]
    out = checks.check_map_coverage(rows, converted, keys, "field")
    return out.select("field", F.col("old_values").cast("bigint"), F.col("missing").cast("bigint"))


CHECK_PROPERTY_MAP_COVERAGE_SQL = f"""
WITH v AS ({PROPERTY_RECORD_ROWS_SQL}),
conv AS ({CONVERT_TENANT_PROPERTIES_SQL}),
old AS (SELECT DISTINCT entity, record_id, field, tenant_id FROM v WHERE tenant_id IS NOT NULL)
SELECT o.field, count(*) AS old_values,
       count_if(NOT EXISTS (SELECT 1 FROM conv c WHERE c.entity = o.entity AND c.record_id = o.record_id
                            AND c.field = o.field AND c.tenant_id = o.tenant_id)) AS missing
FROM old o GROUP BY o.field
"""


def resume_property_conversion(spark: SparkSession, snapshot_dir: str, ledger: DataFrame) -> DataFrame:
    """Ledger rows for the fields still to convert after a stop.

    Work items are the (entity, field) pairs of the properties; those already
    in ``ledger`` are skipped, and only the pending fields are converted.  A
    field that fails gets no row, so the next run retries it.
    """
    props = _t(spark, snapshot_dir, "properties")
    items = props.select(*LEDGER_KEYS).distinct()
    pending = pending_work(items, ledger, LEDGER_KEYS)
    converted = convert_tenant_properties(spark, snapshot_dir, pending)
    records = converted.groupBy(*LEDGER_KEYS).agg(F.count_distinct("record_id").alias("records"))
    defaults, _ = props_ops.property_defaults(props.join(F.broadcast(pending), LEDGER_KEYS, "left_semi"))
    default_counts = defaults.groupBy(*LEDGER_KEYS).agg(F.count(F.lit(1)).alias("defaults"))
    out = pending.join(records, LEDGER_KEYS, "left").join(default_counts, LEDGER_KEYS, "left")
    return out.select(
        *LEDGER_KEYS,
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("defaults"), F.lit(0)).cast("bigint").alias("defaults"),
    )


def decode_record_refs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Text references 'entity,id' of property rows split into entity and id."""
    from snapshift.functions import ref_id

    p = _t(spark, snapshot_dir, "properties")
    return p.select(
        "id",
        ref_entity("record_ref").alias("ref_entity"), ref_id("record_ref").alias("ref_id"),
        ref_entity("value_reference").alias("value_entity"), ref_id("value_reference").alias("value_id"),
    )


DECODE_RECORD_REFS_SQL = """
SELECT id,
  split_part(record_ref, ',', 1) AS ref_entity,
  CASE WHEN strpos(record_ref, ',') > 0 AND regexp_full_match(trim(substr(record_ref, strpos(record_ref, ',') + 1)), '[+-]?[0-9]+')
       THEN CAST(trim(substr(record_ref, strpos(record_ref, ',') + 1)) AS BIGINT) END AS ref_id,
  split_part(value_reference, ',', 1) AS value_entity,
  CASE WHEN strpos(value_reference, ',') > 0 AND regexp_full_match(trim(substr(value_reference, strpos(value_reference, ',') + 1)), '[+-]?[0-9]+')
       THEN CAST(trim(substr(value_reference, strpos(value_reference, ',') + 1)) AS BIGINT) END AS value_id
FROM properties
"""


def convert_tenant_property_tables(
    spark: SparkSession, snapshot_dir: str, ledger: DataFrame | None = None, fields: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The full conversion run: values, defaults, invalid-default issues and
    new ledger rows, converting only fields not yet in ``ledger`` (and only
    ``fields`` when given)."""
    props = _t(spark, snapshot_dir, "properties")
    items = props.select(*LEDGER_KEYS).distinct() if fields is None else fields.select(*LEDGER_KEYS).distinct()
    pending = items if ledger is None else pending_work(items, ledger, LEDGER_KEYS)
    restricted = ledger is not None or fields is not None
    values = convert_tenant_properties(spark, snapshot_dir, pending if restricted else None)
    # written once, since the ledger and every later step on the values would convert them again
    values = publish({"values": values}, "property-conversion")["values"]
    chosen = props.join(F.broadcast(pending), LEDGER_KEYS, "left_semi") if restricted else props
    defaults, issues = props_ops.property_defaults(chosen)
    records = values.groupBy(*LEDGER_KEYS).agg(F.count_distinct("record_id").alias("records"))
    default_counts = defaults.groupBy(*LEDGER_KEYS).agg(F.count(F.lit(1)).alias("defaults"))
    new_ledger = pending.join(records, LEDGER_KEYS, "left").join(default_counts, LEDGER_KEYS, "left").select(
        *LEDGER_KEYS,
        F.lit("properties").alias("source"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("defaults"), F.lit(0)).cast("bigint").alias("defaults"),
    )
    return {"values": values, "defaults": defaults, "issues": issues, "ledger": new_ledger}


def run_property_conversion(
    spark: SparkSession, snapshot_dir: str, out_dir: str
) -> DataFrame:
    """Convert every pending property field, one field at a time, with a ledger.

    ``out_dir`` holds ``values``, ``defaults`` and ``issues`` and the
    ``ledger``.  A field already in the ledger is skipped, so a restart
    continues where the last run stopped.  Each field's outputs are written
    under a fresh ``attempt`` before its ledger row (which names that
    attempt) is appended; a field whose conversion fails gets an issue row
    and no ledger row, so the next run retries it.  Nothing is ever deleted:
    outputs of failed attempts stay but are never read, because readers
    (``read_conversion``) keep only the attempts the ledger names.  The field
    list is as short as the schema; the per-field work runs on the cluster.  Returns the ledger.
    """
    import uuid

    from snapshift.operators.issues import ISSUE_SCHEMA

    base = out_dir.rstrip("/")
    ledger = read_ledger(spark, base)
    props = _t(spark, snapshot_dir, "properties")
    items = pending_work(props.select(*LEDGER_KEYS).distinct(), ledger, LEDGER_KEYS)
    for item in sorted(items.collect(), key=lambda r: (r["entity"], r["field"])):
        one = spark.createDataFrame([(item["entity"], item["field"])], "entity STRING, field STRING")
        attempt = uuid.uuid4().hex
        try:
            tables = convert_tenant_property_tables(spark, snapshot_dir, fields=one)
            for name in ("values", "defaults"):
                tables[name].withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(
                    *LEDGER_KEYS, "attempt"
                ).parquet(f"{base}/{name}")
            tables["issues"].write.mode("append").parquet(f"{base}/issues")
            tables["ledger"].withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{base}/ledger")
        except Exception as exc:
            failed = spark.createDataFrame(
                [("run_property_conversion", "properties", f"{item['entity']}.{item['field']}", "conversion failed", str(exc)[:1000])],
                ISSUE_SCHEMA,
            )
            failed.write.mode("append").parquet(f"{base}/issues")
    return read_ledger(spark, base)


LEDGER_SCHEMA = "entity STRING, field STRING, source STRING, records BIGINT, defaults BIGINT, attempt STRING"


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The conversion ledger under ``out_dir`` (empty when there is none yet)."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{out_dir.rstrip('/')}/ledger")
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def read_conversion(spark: SparkSession, out_dir: str, name: str = "values") -> DataFrame:
    """Converted ``values`` or ``defaults``, only from the attempts the ledger records."""
    done = read_ledger(spark, out_dir).select(*LEDGER_KEYS, "attempt")
    data = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
    return data.join(done, [*LEDGER_KEYS, "attempt"], "left_semi").drop("attempt")
