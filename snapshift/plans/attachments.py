"""Binary payloads and certificate consolidation.

Old versions stored binary field values as attachments, sometimes as base64
text; certificates and their private keys were separate attachments of the
same record.  The new version keeps one certificate record per certificate
with its key linked.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.functions import strict_base64_payload
from snapshift.operators import checks, credentials
from snapshift.session import scratch_path
from snapshift.sources import read_table
from snapshift.sources.snapshot import is_missing_path

CERTIFICATE_ENTITY = "edi_certificate"
CERTIFICATE_FIELD = "content"
KEY_FIELD = "key"
PUBLIC_PART_BYTES = 32


def _attachments(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return read_table(spark, snapshot_dir, "attachments")


def resolve_binary_payloads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Raw bytes of each binary field value, base64 text decoded."""
    return credentials.resolve_payloads(_attachments(spark, snapshot_dir)).select(
        "entity", "field", "row_id", "attachment_id", "payload", "payload_sha1"
    )


def check_attachment_payloads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Exactly one non-empty attachment per binary field value, checksum matching."""
    return checks.check_payloads(_attachments(spark, snapshot_dir), ["entity", "field", "row_id"])


CHECK_ATTACHMENT_PAYLOADS_SQL = """
SELECT entity, field, row_id,
  CAST(count_if(content IS NOT NULL AND octet_length(content) > 0) AS INTEGER) AS non_empty,
  CAST(count_if(content IS NOT NULL AND octet_length(content) > 0
                AND (checksum IS NULL OR checksum <> sha1(content))) AS INTEGER) AS bad_checksums,
  count_if(content IS NOT NULL AND octet_length(content) > 0) = 1
    AND count_if(content IS NOT NULL AND octet_length(content) > 0
                 AND (checksum IS NULL OR checksum <> sha1(content))) = 0 AS passed
FROM attachments GROUP BY entity, field, row_id
"""


def _certificate_inputs(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    att = _attachments(spark, snapshot_dir).filter(F.col("entity") == CERTIFICATE_ENTITY)
    certs = credentials.resolve_payloads(att.filter(F.col("field") == CERTIFICATE_FIELD))
    keys = att.filter(F.col("field") == KEY_FIELD).select(
        "id", "row_id", strict_base64_payload("content").alias("payload")
    )
    return certs, keys


def match_certificate_key_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """The key chosen per certificate, and the key attachments left unlinked as issues."""
    certs, keys = _certificate_inputs(spark, snapshot_dir)
    return credentials.match_keys(certs.select("row_id", "payload"), keys, "row_id", PUBLIC_PART_BYTES)


def match_certificate_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each certificate linked to its first usable private key file."""
    return match_certificate_key_tables(spark, snapshot_dir)[0]


def consolidate_certificate_tables(
    spark: SparkSession, snapshot_dir: str, crosswalk: DataFrame | None = None, live_targets: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Certificate and key records, crosswalk, issues and counts."""
    certs, keys = _certificate_inputs(spark, snapshot_dir)
    matches, key_issues = credentials.match_keys(certs.select("row_id", "payload"), keys, "row_id", PUBLIC_PART_BYTES)
    out = credentials.consolidate_certificates(certs, keys, matches, crosswalk, live_targets, CERTIFICATE_ENTITY, CERTIFICATE_FIELD)
    out["issues"] = out["issues"].unionByName(key_issues)
    return out


def consolidate_certificates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One certificate record per certificate source, with its linked key.

    Certificate and key records, the crosswalk and issues are written; see ``run_certificate_consolidation``
    for runs that reuse the records of earlier ones.
    """
    out_dir = scratch_path(spark, "certificates")
    run_certificate_consolidation(spark, snapshot_dir, out_dir)
    return consolidate_certificate_tables(spark, snapshot_dir)["certificates"].drop("payload")


def run_certificate_consolidation(spark: SparkSession, snapshot_dir: str, out_dir: str) -> DataFrame:
    """Write certificate records, key records, the crosswalk and issues to ``out_dir``.

    New certificate records get fresh ids above every existing record id.  On
    a rerun a source already in the crosswalk whose record still exists is
    reused, not created again.  Returns the number of certificates per status
    (created, reused, failed).
    """
    from snapshift.operators.ids import allocate_ids

    base = out_dir.rstrip("/")
    cw_schema = "source_entity STRING, source_field STRING, source_id BIGINT, target_entity STRING, target_id BIGINT"
    rec_schema = "id BIGINT, row_id BIGINT, payload BINARY, payload_sha1 STRING, key_attachment_id BIGINT"
    try:
        crosswalk = spark.read.schema(cw_schema).parquet(f"{base}/crosswalk")
        records = spark.read.schema(rec_schema).parquet(f"{base}/certificates")
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        crosswalk = spark.createDataFrame([], cw_schema)
        records = spark.createDataFrame([], rec_schema)
    certs, keys = _certificate_inputs(spark, snapshot_dir)
    matches, key_issues = credentials.match_keys(certs.select("row_id", "payload"), keys, "row_id", PUBLIC_PART_BYTES)
    out = credentials.consolidate_certificates(
        certs, keys, matches, crosswalk, records.select("id"), CERTIFICATE_ENTITY, CERTIFICATE_FIELD
    )
    created = out["certificates"].filter(F.col("status") == "created")
    top = records.agg(F.max("id")).first()[0] or 0
    fresh = allocate_ids(created, "row_id", top, new_col="id")
    # The crosswalk is written before the records: after a stop in between, a mapped source whose record
    # is missing is created again on the rerun, with the same id, instead of twice.
    fresh.select(
        F.lit(CERTIFICATE_ENTITY).alias("source_entity"), F.lit(CERTIFICATE_FIELD).alias("source_field"),
        F.col("row_id").alias("source_id"), F.lit("certificate").alias("target_entity"), F.col("id").alias("target_id"),
    ).write.mode("append").parquet(f"{base}/crosswalk")
    fresh.select("id", "row_id", "payload", "payload_sha1", "key_attachment_id").write.mode("append").parquet(f"{base}/certificates")
    key_schema = "key_attachment_id BIGINT, row_id BIGINT, payload BINARY, payload_sha1 STRING"
    try:
        known_keys = spark.read.schema(key_schema).parquet(f"{base}/keys").select("key_attachment_id")
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        known_keys = spark.createDataFrame([], "key_attachment_id BIGINT")
    # only keys not recorded by an earlier run are added; nothing written before is replaced
    out["keys"].join(known_keys, "key_attachment_id", "left_anti").write.mode("append").parquet(f"{base}/keys")
    out["issues"].unionByName(key_issues).write.mode("append").parquet(f"{base}/issues")
    return out["counts"]
