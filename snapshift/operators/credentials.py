"""Binary payloads, certificate-to-key matching and certificate consolidation.

Payload bytes are decoded inside the JVM (strict base64 test by regular
expression, ``try_to_binary`` to decode).  Keys are matched to certificates by
an equi-join on (owner, public-part prefix), never by pairing every key with
every certificate of an owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshift.functions import sha1_hex, strict_base64_payload
from snapshift.operators.issues import issue_rows, union_all

PAYLOAD_KEYS = ["entity", "field", "row_id"]


def resolve_payloads(attachments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per binary field value: the highest-id attachment and its decoded bytes.

    Other rows of the same value are ignored; a NULL content does not fall
    back to another row.  Returns ``keys``, ``attachment_id``, ``payload`` and
    ``payload_sha1``.
    """
    keys = keys or PAYLOAD_KEYS
    chosen = attachments.groupBy(*keys).agg(F.max(F.struct(F.col("id"), F.col("content"))).alias("__a"))
    return chosen.select(
        *keys,
        F.col("__a.id").alias("attachment_id"),
        strict_base64_payload(F.col("__a.content")).alias("payload"),
    ).withColumn("payload_sha1", sha1_hex("payload"))


def match_keys(
    certificates: DataFrame, candidates: DataFrame, owner: str = "row_id", prefix_len: int = 32
) -> tuple[DataFrame, DataFrame]:
    """Link each certificate to its first usable key.

    ``certificates`` has (``owner``, ``payload``); ``candidates`` has
    (``owner``, ``id``, ``payload``).  A candidate is usable when both
    payloads are at least ``prefix_len`` bytes and share that prefix.  The
    usable candidate with the lowest id wins.  Returns per certificate
    ``key_attachment_id`` and ``usable_keys``, and an issue per candidate
    left unlinked.
    """
    def prefix(c: str) -> Column:
        return F.when(F.length(c) >= prefix_len, F.substring(c, 1, prefix_len))

    certs = certificates.select(F.col(owner).alias("__o"), prefix("payload").alias("__p"))
    keys = candidates.select(F.col(owner).alias("__ko"), F.col("id").alias("__kid"), prefix("payload").alias("__kp"))
    usable = certs.filter(F.col("__p").isNotNull()).join(
        keys.filter(F.col("__kp").isNotNull()), (F.col("__o") == F.col("__ko")) & (F.col("__p") == F.col("__kp"))
    )
    best = usable.groupBy("__o").agg(F.min("__kid").alias("key_attachment_id"), F.count(F.lit(1)).cast("int").alias("usable_keys"))
    out = certificates.select(owner).join(best, F.col(owner) == F.col("__o"), "left").select(
        owner, "key_attachment_id", F.coalesce(F.col("usable_keys"), F.lit(0)).alias("usable_keys")
    )
    linked = best.select(F.col("key_attachment_id").alias("__linked"))
    unlinked = candidates.join(linked, candidates["id"] == linked["__linked"], "left_anti")
    issues = issue_rows(unlinked, "match_keys", "attachments", "id", "key left unlinked", F.col(owner))
    return out, issues


def consolidate_certificates(
    certificate_payloads: DataFrame,
    key_payloads: DataFrame,
    matches: DataFrame,
    crosswalk: DataFrame | None = None,
    live_targets: DataFrame | None = None,
    source_entity: str = "edi_certificate",
    source_field: str = "content",
) -> dict[str, DataFrame]:
    """Merge certificate and key sources into certificate and key records.

    One certificate record per source with a non-NULL payload (``created``),
    ``failed`` otherwise.  A source already in ``crosswalk`` whose target is in
    ``live_targets`` is ``reused`` instead of created again.  Every key with a
    non-NULL payload becomes a key record.  Returns ``certificates`` (row_id,
    status, payload, payload_sha1, key_attachment_id), ``keys``, ``crosswalk`` (new
    entries), ``issues`` and ``counts``.
    """
    src = certificate_payloads.select("row_id", "payload", "payload_sha1")
    if crosswalk is not None and live_targets is not None:
        live = crosswalk.filter(
            (F.col("source_entity") == source_entity) & (F.col("source_field") == source_field)
        ).join(live_targets.select(F.col("id").alias("target_id")), "target_id", "left_semi")
        mapped = live.select(F.col("source_id").alias("__mapped")).distinct()
        src = src.join(mapped, F.col("row_id") == F.col("__mapped"), "left").withColumn(
            "__reused", F.col("__mapped").isNotNull()
        ).drop("__mapped")
    else:
        src = src.withColumn("__reused", F.lit(False))
    status = F.when(F.col("__reused"), "reused").when(F.col("payload").isNull(), "failed").otherwise("created")
    certs = src.withColumn("status", status).join(matches.select("row_id", "key_attachment_id"), "row_id", "left")
    certificates = certs.select(
        "row_id", "status", "payload", F.when(F.col("status") != "failed", F.col("payload_sha1")).alias("payload_sha1"), "key_attachment_id"
    )
    keys = key_payloads.filter(F.col("payload").isNotNull()).select(
        F.col("id").alias("key_attachment_id"), "row_id", "payload", F.sha1("payload").alias("payload_sha1")
    )
    new_cw = certs.filter(F.col("status") == "created").select(
        F.lit(source_entity).alias("source_entity"), F.lit(source_field).alias("source_field"),
        F.col("row_id").alias("source_id"), F.lit("certificate").alias("target_entity"),
    )
    issues = union_all([
        issue_rows(certs.filter(F.col("status") == "failed"), "consolidate_certificates", "attachments", "row_id", "empty or unreadable payload"),
    ])
    counts = certificates.groupBy("status").agg(F.count(F.lit(1)).alias("records"))
    return {"certificates": certificates, "keys": keys, "crosswalk": new_cw, "issues": issues, "counts": counts}
