"""Settings of tenants and their departments that become records of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.functions import null_as_false
from snapshift.operators import rows
from snapshift.session import persist
from snapshift.sources import publish, read_table

FEEDBACK = ["employee_feedback", "manager_feedback"]


def extract_appraisal_templates(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """The appraisal template of every tenant and department, and where it comes from.

    Texts kept on tenants, and on departments that use their own, become templates; other
    departments take their tenant's.  Writes the new templates with their tenant and texts, and the units with
    their links.  A run on the written units finds every link in place and adds no template.
    """
    units = read_table(spark, snapshot_dir, "units")
    is_tenant = F.col("kind") == "tenant"
    own_texts = null_as_false("custom_feedback")
    records, linked = rows.extract_records(
        units, FEEDBACK, "template_id", may_own=is_tenant | own_texts, heirs=~is_tenant & ~own_texts, parent="tenant_id", parents=is_tenant
    )
    linked = persist(linked)
    tenants = linked.select("id", F.when(is_tenant, F.col("id")).otherwise(F.col("tenant_id")).alias("tenant_id"))
    templates = records.join(tenants, "id").select(F.col("record_id").alias("id"), "tenant_id", *FEEDBACK)
    publish({"appraisal_templates": templates, "units": linked.select(*units.columns)}, "appraisal-templates", out_dir)
    texts = records.select(F.col("id").alias("record_owner"), *FEEDBACK)
    source = F.when(F.col("source") == "parent", "tenant").otherwise(F.col("source")).alias("source")
    return linked.drop(*FEEDBACK).join(texts, "record_owner", "left").select("id", "kind", source, "template_id", *FEEDBACK)


EXTRACT_APPRAISAL_TEMPLATES_SQL = """
WITH u AS (
  SELECT id, kind, tenant_id, template_id, coalesce(custom_feedback, false) AS own_texts,
         CASE WHEN cardinality(employee_feedback) > 0 THEN employee_feedback END AS e,
         CASE WHEN cardinality(manager_feedback) > 0 THEN manager_feedback END AS m
  FROM units
), fresh AS (
  SELECT id, (SELECT coalesce(max(template_id), 0) FROM units) + row_number() OVER (ORDER BY id) AS template
  FROM u WHERE template_id IS NULL AND (e IS NOT NULL OR m IS NOT NULL) AND (kind = 'tenant' OR own_texts)
), own AS (
  SELECT u.*, coalesce(u.template_id, f.template) AS template, f.template IS NOT NULL AS is_new FROM u LEFT JOIN fresh f USING (id)
)
SELECT o.id, o.kind,
       CASE WHEN o.template_id IS NOT NULL THEN 'kept' WHEN o.is_new THEN 'new' WHEN t.template IS NOT NULL THEN 'tenant' ELSE 'none' END AS source,
       coalesce(o.template, t.template) AS template_id,
       CASE WHEN o.is_new THEN o.e WHEN o.template IS NULL AND t.is_new THEN t.e END AS employee_feedback,
       CASE WHEN o.is_new THEN o.m WHEN o.template IS NULL AND t.is_new THEN t.m END AS manager_feedback
FROM own o LEFT JOIN own t ON t.kind = 'tenant' AND t.id = o.tenant_id AND o.kind <> 'tenant' AND NOT o.own_texts AND o.template IS NULL
"""
