"""Tax closings: entries that close a tax period, their reports and reminders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.operators import lookups
from snapshift.session import scratch_path
from snapshift.sources import publish, read_table


def migrate_tax_closings(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link each tax closing to the tax report of its tenant's country and move its reminders to its journal.

    Closings are contracts with an end date, their journal is the employee.  Reports are active folders below an
    existing folder; of several for a country the lowest id counts.  Reminders are notes on the entry.  Writes
    ``contracts`` and ``messages`` to ``out_dir`` (default: a fresh folder below the shared checkpoint folder) and
    returns per entry its report and how many reminders moved.
    """
    entries, folders, messages = (read_table(spark, snapshot_dir, t) for t in ("contracts", "folders", "messages"))
    countries = read_table(spark, snapshot_dir, "units").where("kind = 'tenant'").select("id", "country")
    roots = folders.select(F.col("id").alias("parent_id"))
    reports = folders.where("active").join(roots, "parent_id", "left_semi").select("id", "tenant_id")
    reports = lookups.fill_from(reports.withColumn("country", F.lit(None).cast("string")), countries, ("tenant_id", "id"), {"country": "country"})
    report_of = lookups.best_at_end([(countries, "id", "country", None), (reports, "country", "id", None)])

    linked = entries.withColumn("closing_report_id", F.lit(None).cast("bigint"))
    linked = lookups.fill_from(linked, report_of, ("tenant_id", "key"), {"closing_report_id": "value"})
    linked = linked.withColumn("closing_report_id", F.when(F.col("date_end").isNotNull(), F.col("closing_report_id")))

    reminder = (F.col("entity") == "contract") & (F.col("message_type") == "note")
    journals = entries.select(F.col("id").alias("__entry"), F.col("employee_id").alias("__journal"))
    rows = lookups.spread_probe(messages, F.when(reminder, F.col("row_id"))).join(journals, lookups.probe_matches(F.col("__entry")), "left")
    found = F.col("__entry").isNotNull()
    # the entry stays on the written row, so that moved reminders can be counted and traced
    moved = rows.withColumns({
        "entity": F.when(found, "employee").otherwise(F.col("entity")),
        "row_id": F.when(found, F.col("__journal")).otherwise(F.col("row_id")),
        "moved_from": F.col("__entry"),
    }).select(*messages.columns, "moved_from")

    new = publish({"contracts": linked, "messages": moved}, "tax-closings", out_dir or scratch_path(spark, "tax-closings"))
    counts = new["messages"].where("moved_from IS NOT NULL").groupBy(F.col("moved_from").alias("id")).agg(F.count("*").alias("moved"))
    out = new["contracts"].select("id", "closing_report_id").join(counts, "id", "left")
    return out.select("id", "closing_report_id", F.coalesce("moved", F.lit(0)).cast("bigint").alias("moved"))


MIGRATE_TAX_CLOSINGS_SQL = """
WITH reports AS (
  SELECT u.country, min(f.id) AS report FROM folders f JOIN units u ON u.kind = 'tenant' AND u.id = f.tenant_id
  WHERE f.active AND f.parent_id IN (SELECT id FROM folders) GROUP BY u.country
)
SELECT c.id, CASE WHEN c.date_end IS NOT NULL THEN r.report END AS closing_report_id,
       (SELECT count(*) FROM messages m WHERE m.entity = 'contract' AND m.message_type = 'note' AND m.row_id = c.id) AS moved
FROM contracts c LEFT JOIN units u ON u.kind = 'tenant' AND u.id = c.tenant_id LEFT JOIN reports r ON r.country = u.country
"""
