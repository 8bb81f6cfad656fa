"""The whole upgrade: every job chained, the new snapshot written as one version.

Each table of the new version is built from the old snapshot by the jobs of
the other plan modules, in the order the upgrade needs (folders are folded
into files before the registry and messages follow them; states are derived
before they are recoded; old values are stashed before columns are renamed).
Every issue any step reports lands in one ``issues`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.functions import null_as_false
from snapshift.operators import columns, lookups
from snapshift.operators import registry as reg
from snapshift.operators.issues import issue_rows, union_all
from snapshift.plans import attachments, catalog, contracts, documents, properties, registry, users
from snapshift.session import scratch_path
from snapshift.sources import read_table, write_snapshot


def upgraded_contracts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Contracts in the new schema.

    Expired contracts are closed on the old codes before missing periods are
    filled, so an open-ended contract stays open; those still live leave the retired pay structure.  Then loadings, daily wages, pay-basis flags and rate columns are derived,
    states recoded, old values stashed, and columns renamed last.
    """
    c = read_table(spark, snapshot_dir, "contracts")
    expired = (F.col("state") == "open") & (F.col("date_end") < F.lit(contracts.CUT_OFF).cast("date"))
    c = columns.update_where(c, expired, {"state": "close"})
    c = contracts.moved_to_successor(c).drop("moved")
    c = columns.fill_period(c, "date_start", "date_end", "create_date", 12)
    c = columns.rescale(c, "wage", "daily_wage", contracts.DAILY_WAGE_DIVISOR, where=F.col("basis") == "monthly", dtype="decimal(14,4)")
    c = columns.rescale(c, "loading", "loading", 100, where=F.col("loading") > 1, dtype="decimal(9,4)")
    c = columns.enum_to_flags(c, "basis", {"is_hourly": ["hourly"], "time_based": ["hourly", "daily"]})
    c = columns.map_values(c, "state", contracts.STATE_CODES)
    c = columns.stash_columns(c, {"structure_code": True, "rate": True})
    # the rate moves to the column of its basis; the old value stays in the legacy column
    c = columns.split_by_discriminator(c, "rate", "basis", {"hourly": "hourly_rate", "daily": "daily_rate"}).drop("rate")
    return columns.rename_columns(c, {k: v for k, v in contracts.CONTRACT_RENAMES.items() if k != "rate"})


def upgraded_users(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Users with their type, the implied base group and the copied group membership."""
    _, u = users.grant_group_membership_tables(spark, snapshot_dir)
    implied = F.when(F.col("external") == F.lit(True), F.lit(users.PORTAL_GROUP)).when(
        F.col("external") == F.lit(False), F.lit(users.INTERNAL_GROUP)
    ).cast("bigint")
    u = u.withColumn("group_ids", F.array_distinct(F.concat(F.col("group_ids"), F.array_compact(F.array(implied)))))
    u = columns.recode_flag(u, "external", "user_type", "portal", "internal")
    return u.withColumn("internal", ~null_as_false("external"))


def relinked_folder_values(values: DataFrame, crosswalk: DataFrame, key: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Values of the ``default_folder`` property pointed at the file rows that replace the folders."""
    folders = null_as_false(F.col("field") == "default_folder")
    relinked, issues = lookups.remap_keys(values.filter(folders), "value_id", crosswalk, "id", "new_id", "keep", key=key, table=table)
    return relinked.unionByName(values.filter(~folders)), issues


def lost_folder_refs(t: DataFrame, entity: str, row: str, key: str, table: str) -> DataFrame:
    """References that still name a folder after retargeting: their folder no longer exists."""
    lost = t.filter(F.col(entity) == "folder")
    return issue_rows(lost, "retarget_refs", table, key, "folder no longer exists", F.col(row))


def upgrade_snapshot_tables(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    """Every table of the new version, plus ``issues``."""
    issues = []
    # files whose folder is gone get the best folder of their (tenant, owner), or a placeholder folder
    relinked, placeholders = documents.relink_orphan_files(spark, snapshot_dir)
    old_files = read_table(spark, snapshot_dir, "files")
    moved = relinked.select(F.col("id").alias("__oid"), F.col("folder_id").alias("__fid"))
    files = old_files.join(moved, old_files["id"] == moved["__oid"], "left").withColumn(
        "folder_id", F.coalesce(F.col("__fid"), F.col("folder_id"))
    ).select(*old_files.columns)
    folders = read_table(spark, snapshot_dir, "folders").unionByName(placeholders, allowMissingColumns=True)
    docs = documents.migrate_document_store_tables(spark, snapshot_dir, folders=folders, files=files, by_hand=read_table(spark, snapshot_dir, "person_access"))
    issues.append(docs["issues"])

    products_t = catalog.remove_obsolete_record_tables(spark, snapshot_dir)
    issues.append(products_t["issues"])
    code_catalog = catalog.merge_code_catalog_table(spark, snapshot_dir)
    products = columns.copy_column(products_t["products"], "list_price", catalog.PRICE_CHANNELS)
    products, code_issues = lookups.resolve_codes(
        products, "catalog_code", code_catalog, "code", "id", "catalog_id",
        catalog.IGNORED_CODES, table="products",
    )
    issues.append(code_issues)

    # registry: removed products' entries go, document entries follow their rows, then the renames
    removed = products_t["outcomes"].filter(F.col("outcome").isin("deleted", "missing")).select("namespace", "name")
    payroll = contracts.retired_structure_tables(spark, snapshot_dir, docs["registry"])
    reg_t = payroll["registry"].join(removed, ["namespace", "name"], "left_anti")
    reg_t, rename_issues = reg.rename_external_ids(reg_t, "base", registry.BASE_NAME_RENAMES)
    issues.append(rename_issues)
    reg_t, _ = reg.park_external_ids(
        reg_t, "stock", "product", registry.PARKED_NAME_PATTERN, registry.PARK_PREFIX, registry.PARKED_TENANT_PATTERN
    )
    reg_t = reg.release_external_ids(reg_t, F.col("namespace") == registry.RELEASED_NAMESPACE)
    issues.append(lost_folder_refs(reg_t, "entity", "row_id", "name", "registry"))
    reg_t = reg.rename_entities(reg_t, "entity", registry.ENTITY_RENAMES)
    reg_t = columns.rewrite_prefix(reg_t, "name", registry.OLD_NAME_PREFIX, registry.NEW_NAME_PREFIX)

    issues.append(lost_folder_refs(docs["messages"], "entity", "row_id", "id", "messages"))
    messages = reg.rename_entities(docs["messages"], "entity", registry.ENTITY_RENAMES)
    issues.append(lost_folder_refs(docs["files"], "res_entity", "res_id", "id", "files"))
    files = reg.rename_entities(docs["files"], "res_entity", registry.ENTITY_RENAMES)

    conversion = properties.convert_tenant_property_tables(spark, snapshot_dir)
    issues.append(conversion["issues"])
    values, value_issues = relinked_folder_values(conversion["values"], docs["folder_crosswalk"], "record_id", "property_values")
    defaults, default_issues = relinked_folder_values(conversion["defaults"], docs["folder_crosswalk"], "field", "property_defaults")
    issues += [value_issues, default_issues]

    certs = attachments.consolidate_certificate_tables(spark, snapshot_dir)
    issues.append(certs["issues"])

    return {
        "tenants": read_table(spark, snapshot_dir, "tenants"),
        "users": upgraded_users(spark, snapshot_dir),
        "contracts": upgraded_contracts(spark, snapshot_dir),
        "pay_structures": payroll["pay_structures"],
        "pay_rules": payroll["pay_rules"],
        "code_catalog": code_catalog,
        "products": products,
        "files": files,
        "file_access": docs["file_access"],
        "folder_crosswalk": docs["folder_crosswalk"],
        "messages": messages,
        "registry": reg_t,
        "property_values": values,
        "property_defaults": defaults,
        "property_ledger": conversion["ledger"],
        "attachments": read_table(spark, snapshot_dir, "attachments"),
        "certificates": certs["certificates"],
        "certificate_keys": certs["keys"],
        "issues": union_all(issues),
    }


def upgrade_snapshot(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole upgrade and write the new version; returns rows written per table.

    ``out_dir`` defaults to a fresh folder below the shared checkpoint folder.
    """
    out_dir = out_dir or scratch_path(spark, "upgrade")
    written = write_snapshot(upgrade_snapshot_tables(spark, snapshot_dir), out_dir)
    return union_all(
        [
            spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name, path in written.items()
        ]
    )
