"""What the upgrade leaves to a person: every record that it cannot carry over as it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.functions import null_as_false
from snapshift.operators.issues import union_all
from snapshift.plans import attachments, catalog, properties
from snapshift.sources import read_table


def list_upgrade_issues(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One row per issue and record: ``issue``, ``table_name`` and the record's ``id``."""

    def t(name: str) -> DataFrame:
        return read_table(spark, snapshot_dir, name)

    def found(rows: DataFrame, issue: str, table: str, key: str | Column = "id") -> DataFrame:
        key = F.col(key) if isinstance(key, str) else key
        return rows.select(F.lit(issue).alias("issue"), F.lit(table).alias("table_name"), key.cast("bigint").alias("id"))

    certificate = F.col("entity") == attachments.CERTIFICATE_ENTITY
    keys = t("attachments").filter(certificate & (F.col("field") == attachments.KEY_FIELD))
    linked = attachments.match_certificate_keys(spark, snapshot_dir).select(F.col("key_attachment_id").alias("id"))
    payloads = attachments.resolve_binary_payloads(spark, snapshot_dir)
    failed = payloads.filter(certificate & (F.col("field") == attachments.CERTIFICATE_FIELD) & F.col("payload").isNull())
    codes = catalog.resolve_catalog_codes(spark, snapshot_dir)

    folders, files, props = t("folders"), t("files"), t("properties")
    parents = folders.select(F.col("id").alias("__folder"))
    differ = null_as_false("own_only_read") != null_as_false("own_only_write")
    _, invalid = properties.property_default_tables(spark, snapshot_dir)
    valid = properties.valid_record_rows(spark, snapshot_dir).select("id")
    return union_all(
        [
            found(keys.join(linked, "id", "left_anti"), "unlinked_key", "attachments"),
            found(failed, "failed_certificate", "attachments", "attachment_id"),
            found(codes.filter("unmatched"), "unknown_code", "products"),
            found(folders.filter(differ), "flags_differ", "folders"),
            found(invalid, "invalid_default", "properties", "row_key"),
            found(props.filter((F.col("field") == "default_folder") & F.col("record_ref").isNull()), "folder_default", "properties"),
            found(files.join(parents, F.col("folder_id") == F.col("__folder"), "left_anti").filter("folder_id IS NOT NULL"), "missing_folder", "files"),
            found(folders.filter("parent_id IS NOT NULL").join(parents, F.col("parent_id") == F.col("__folder"), "left_anti"), "missing_folder", "folders"),
            found(props.filter("record_ref IS NOT NULL").join(valid, "id", "left_anti"), "lost_property", "properties"),
        ]
    )
