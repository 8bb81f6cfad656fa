"""Product catalog upgrade: price channels, official codes, duplicates and retirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.operators import checks, columns, lookups, rows
from snapshift.operators.collapse import first_if
from snapshift.operators.issues import issue_rows
from snapshift.operators.properties import column_to_tenant_map
from snapshift.sources import publish, read_table

PRICE_CHANNELS = ["price_web", "price_shop"]
CATALOG_CODE_PATTERN = "^[0-9]{8}$"
IGNORED_CODES = ["", "0"]
RETIRED_PRODUCT_NAMESPACE = "stock"
RETIRED_PRODUCT_PREFIX = "8_product_"


def _t(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    return read_table(spark, snapshot_dir, name)


def fan_out_price_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The list price copied into one new price column per sales channel."""
    out = columns.copy_column(_t(spark, snapshot_dir, "products"), "list_price", PRICE_CHANNELS)
    return out.select("id", "list_price", *PRICE_CHANNELS)


FAN_OUT_PRICE_COLUMNS_SQL = "SELECT id, list_price, list_price AS price_web, list_price AS price_shop FROM products"


def resolve_catalog_code_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """Products with their resolved catalog id, and the unmatched codes as issues."""
    products = _t(spark, snapshot_dir, "products")
    return lookups.resolve_codes(
        products, "catalog_code", _t(spark, snapshot_dir, "code_catalog"), "code", "id", "catalog_id",
        IGNORED_CODES, table="products",
    )


def resolve_catalog_codes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each product's free-text code resolved to the official list entry."""
    out, _issues = resolve_catalog_code_tables(spark, snapshot_dir)
    return out.select("id", "catalog_id", "unmatched")


RESOLVE_CATALOG_CODES_SQL = """
SELECT p.id, c.id AS catalog_id,
       (c.id IS NULL AND trim(p.catalog_code) IS NOT NULL AND trim(p.catalog_code) NOT IN ('', '0')) AS unmatched
FROM products p LEFT JOIN code_catalog c ON c.code = trim(p.catalog_code)
"""


def merge_code_catalog_table(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The code list after the upsert, with fresh ids for inserted codes."""
    catalog = _t(spark, snapshot_dir, "code_catalog")
    codes = _t(spark, snapshot_dir, "products").select(F.trim("catalog_code").alias("code")).filter(
        F.col("code").rlike(CATALOG_CODE_PATTERN)
    )
    return rows.merge_catalog(catalog, codes, order_col=F.col("code").try_cast("bigint"))


def merge_code_catalog(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Code list entries after enabling used codes and inserting missing ones."""
    return merge_code_catalog_table(spark, snapshot_dir).select("code", "active", "inserted")


MERGE_CODE_CATALOG_SQL = """
WITH src AS (SELECT DISTINCT trim(catalog_code) AS code FROM products
             WHERE regexp_full_match(trim(catalog_code), '[0-9]{8}'))
SELECT c.code, CASE WHEN c.code IN (SELECT code FROM src) THEN true ELSE c.active END AS active, false AS inserted
FROM code_catalog c
UNION ALL
SELECT code, true, true FROM src WHERE code NOT IN (SELECT code FROM code_catalog)
"""


def repoint_to_representative_product(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """File references moved from duplicate products to their group's representative."""
    files = _t(spark, snapshot_dir, "files").filter(F.col("res_entity") == "product")
    products = _t(spark, snapshot_dir, "products")
    out = lookups.repoint_to_representative(
        files, "res_id", products, F.upper(F.trim("code")), [first_if(F.col("active")), F.col("id")]
    )
    return out.select("id", "res_id")


REPOINT_TO_REPRESENTATIVE_PRODUCT_SQL = """
WITH g AS (SELECT id, upper(trim(code)) AS k, active FROM products WHERE code IS NOT NULL),
rep AS (SELECT DISTINCT ON (k) k, id FROM g ORDER BY k, active DESC, id)
SELECT f.id, coalesce(rep.id, f.res_id) AS res_id
FROM files f LEFT JOIN g ON g.id = f.res_id LEFT JOIN rep ON rep.k = g.k
WHERE f.res_entity = 'product'
"""


def lead_days_to_tenant_map(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Plain lead days to a per-tenant map: the owner, or every tenant when shared."""
    products = _t(spark, snapshot_dir, "products").select("id", "tenant_id", "lead_days")
    out = column_to_tenant_map(products, "lead_days", "tenant_id", _t(spark, snapshot_dir, "tenants"))
    return out.select("id", "lead_days")


LEAD_DAYS_TO_TENANT_MAP_SQL = """
SELECT p.id, map_from_entries(list(struct_pack(key := t.id, value := p.lead_days) ORDER BY t.id)) AS lead_days
FROM products p JOIN tenants t ON t.id = p.tenant_id OR p.tenant_id IS NULL
WHERE p.lead_days IS NOT NULL AND p.lead_days <> 0
GROUP BY p.id
"""


def remove_obsolete_record_tables(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    """Retired products removed with their registry rows; referenced ones kept.

    Returns ``outcomes``, the new ``products`` and ``registry`` and ``issues``.
    """
    products = _t(spark, snapshot_dir, "products")
    registry = _t(spark, snapshot_dir, "registry")
    files = _t(spark, snapshot_dir, "files")
    props = _t(spark, snapshot_dir, "properties")
    selector = (
        (F.col("namespace") == RETIRED_PRODUCT_NAMESPACE)
        & (F.col("entity") == "product")
        & F.col("name").startswith(RETIRED_PRODUCT_PREFIX)
    )
    by_files = files.filter(F.col("res_entity") == "product").select("res_id")
    # only the canonical text of an id equals 'product,' followed by that id
    by_props = props.filter(F.col("record_ref").rlike("^product,(0|-?[1-9][0-9]*)$")).select(
        F.substring("record_ref", len("product,") + 1, 1 << 30).try_cast("bigint").alias("pid")
    )
    outcome, remaining, new_registry, issues = rows.delete_by_registry(
        products, registry, selector, [by_files, by_props], table="products"
    )
    return {"outcomes": outcome, "products": remaining, "registry": new_registry, "issues": issues}


def remove_obsolete_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Outcome per retired product name: deleted, kept (still referenced) or missing."""
    out = remove_obsolete_record_tables(spark, snapshot_dir)["outcomes"]
    return out.select("namespace", "name", F.col("row_id").alias("product_id"), "outcome")


REMOVE_OBSOLETE_RECORDS_SQL = """
SELECT r.namespace, r.name, r.row_id AS product_id,
  CASE WHEN r.row_id NOT IN (SELECT id FROM products) THEN 'missing'
       WHEN r.row_id IN (SELECT res_id FROM files WHERE res_entity = 'product' AND res_id IS NOT NULL)
         OR 'product,' || CAST(r.row_id AS VARCHAR) IN (SELECT record_ref FROM properties WHERE record_ref IS NOT NULL)
       THEN 'kept' ELSE 'deleted' END AS outcome
FROM registry r
WHERE r.namespace = 'stock' AND r.entity = 'product' AND starts_with(r.name, '8_product_')
"""


def check_removed_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Verdict: none of the deleted products is left in products or the registry."""
    t = remove_obsolete_record_tables(spark, snapshot_dir)
    retired = t["outcomes"].filter(F.col("outcome") == "deleted").select("row_id")
    return checks.check_removed(retired, t["products"], t["registry"], "product")


CHECK_REMOVED_RECORDS_SQL = f"""
WITH o AS ({REMOVE_OBSOLETE_RECORDS_SQL})
SELECT count_if(outcome = 'deleted') AS retired, CAST(0 AS BIGINT) AS left_in_table,
       CAST(0 AS BIGINT) AS left_in_registry, count_if(outcome = 'deleted') > 0 AS passed
FROM o
"""


def merge_deduction_types(types: DataFrame, deductions: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Payslip input types that replace the deduction types, with the number of ``users`` linked to each and whether it was ``added``.

    ``types`` has id, code, name, in_attachments, no_end_date and active, ``deductions`` id, code, name and
    no_end_date.  Writes both tables, deductions with their ``type_id``, and as issues those without a code.
    """
    merged, linked = rows.merge_used_types(types, deductions, "code", "name", "in_attachments", "no_end_date")
    issues = issue_rows(linked.where("type_id IS NULL"), "merge_used_types", "deductions", "id", "no code", "name")
    return publish({"input_types": merged, "deductions": linked, "issues": issues}, "deduction-types", out_dir)["input_types"]
