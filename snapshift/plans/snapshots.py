"""Loading an old snapshot and writing a new snapshot version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.operators.issues import union_all
from snapshift.session import scratch_path
from snapshift.sources import SNAPSHOT_SCHEMAS, Snapshot, replace_version


def load_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One row per declared table: present, row count and missing columns.

    Required tables must exist (else the job stops); optional ones may be
    absent, and the steps needing them are skipped.
    """
    return Snapshot.load(spark, snapshot_dir).report()


def write_snapshot(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the twelve snapshot tables as a new version and count what was written.

    ``out_dir`` defaults to a fresh folder below the shared checkpoint
    folder.  A rerun into the same folder replaces the version whole (see ``replace_version``).
    """
    snap = Snapshot.load(spark, snapshot_dir)
    out_dir = out_dir or scratch_path(spark, "snapshot")
    written = replace_version({n: snap[n] for n in SNAPSHOT_SCHEMAS}, out_dir)
    return union_all(
        [
            spark.read.schema(SNAPSHOT_SCHEMAS[n]).parquet(p).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(n).alias("table_name"), "rows"
            )
            for n, p in written.items()
        ]
    )
