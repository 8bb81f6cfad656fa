"""Reading and writing snapshots: one Parquet folder per table.

``Snapshot`` reads every declared table with its declared schema.  A required
table that is absent stops the job; an absent optional table or column is
recorded, so the steps that need it can be skipped instead of failing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshift.functions import translations
from snapshift.session import scratch_path
from snapshift.sources.schemas import EXTRA_SCHEMAS, OPTIONAL_SCHEMAS, SNAPSHOT_SCHEMAS, TRANSLATED


def table_path(snapshot_dir: str, name: str) -> str:
    """Where a table of a snapshot lives: ``<snapshot_dir>/<name>.parquet``."""
    return f"{snapshot_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, snapshot_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; snapshot tables use their declared schema.

    Exports hold translated texts as maps, as JSON objects, or plain where a column was never
    translated.  All three load alike, as maps.
    """
    path = table_path(snapshot_dir, name)
    schema = schema or {**SNAPSHOT_SCHEMAS, **OPTIONAL_SCHEMAS, **EXTRA_SCHEMAS}.get(name)
    if schema is None:
        return spark.read.parquet(path)
    translated = {f.name for f in schema if f.dataType == TRANSLATED}
    # only tables with such columns are looked into first
    stored = dict(spark.read.parquet(path).dtypes) if translated else {}
    as_text = {c: translations(c) for c in translated if stored.get(c) == "string"}
    fields = [T.StructField(f.name, T.StringType() if f.name in as_text else f.dataType) for f in schema]
    table = spark.read.schema(T.StructType(fields)).parquet(path)
    return table.withColumns(as_text) if as_text else table


def is_missing_path(exc: AnalysisException) -> bool:
    """Whether a read failed because nothing is there yet, not because of the storage."""
    cls = getattr(exc, "getCondition", lambda: None)() or ""
    return "PATH_NOT_FOUND" in cls or "Path does not exist" in str(exc)


@dataclass
class TableStatus:
    """Whether a declared table was found, and which declared columns it lacks."""

    name: str
    required: bool
    present: bool
    missing_columns: list[str] | None


@dataclass
class Snapshot:
    """Tables of one snapshot version, read with declared schemas."""

    spark: SparkSession
    path: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    status: dict[str, TableStatus] = field(default_factory=dict)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        required: dict[str, T.StructType] | None = None,
        optional: dict[str, T.StructType] | None = None,
    ) -> "Snapshot":
        required = SNAPSHOT_SCHEMAS if required is None else required
        optional = OPTIONAL_SCHEMAS if optional is None else optional
        snap = cls(spark, path)
        for name, schema in [*required.items(), *optional.items()]:
            is_required = name in required
            try:
                file_columns = set(spark.read.parquet(table_path(path, name)).columns)
            except AnalysisException as exc:
                if not is_missing_path(exc):
                    raise
                if is_required:
                    raise FileNotFoundError(f"required table {name!r} is missing from {path}") from exc
                snap.status[name] = TableStatus(name, False, False, None)
                continue
            missing = sorted(c for c in schema.fieldNames() if c not in file_columns)
            snap.tables[name] = read_table(spark, path, name, schema)
            snap.status[name] = TableStatus(name, is_required, True, missing)
        return snap

    def has(self, name: str, *columns: str) -> bool:
        """True when the table exists and holds every listed column."""
        st = self.status.get(name)
        return bool(st and st.present and not set(columns) & set(st.missing_columns or []))

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def report(self) -> DataFrame:
        """One row per declared table: present, row count, missing columns."""
        schema = "table_name STRING, present BOOLEAN, rows BIGINT, missing_columns ARRAY<STRING>"
        parts = []
        for name, st in self.status.items():
            if st.present:
                parts.append(
                    self.tables[name].groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
                        F.lit(name).alias("table_name"),
                        F.lit(True).alias("present"),
                        F.col("rows"),
                        F.array(*[F.lit(c) for c in st.missing_columns]).cast("array<string>").alias("missing_columns"),
                    )
                )
            else:
                parts.append(
                    self.spark.createDataFrame([(name, False, None, None)], schema)
                )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def write_snapshot(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table to ``out_dir/<name>.parquet`` as a new snapshot version.

    The source snapshot is never touched: the new version goes to its own
    folder.  Rows are written as they are, repeated rows included.  A table
    that already exists there is never deleted or appended to; the write
    fails instead.  ``replace_version`` is for a version that is written again.
    """
    written = {}
    for name, df in tables.items():
        path = table_path(out_dir, name)
        df.write.mode("errorifexists").parquet(path)
        written[name] = path
    return written


MANIFEST_SCHEMA = "number BIGINT, attempt STRING, tables ARRAY<STRING>"


def _manifest(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{version_dir.rstrip('/')}/manifest")


def current_version(spark: SparkSession, version_dir: str) -> str:
    """The folder that holds the tables of a version written by ``replace_version``."""
    try:
        last = _manifest(spark, version_dir).orderBy(F.desc("number"), F.desc("attempt")).first()
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        last = None
    if last is None:
        raise FileNotFoundError(f"no complete version in {version_dir}")
    return f"{version_dir.rstrip('/')}/{last['attempt']}"


def replace_version(tables: dict[str, DataFrame], version_dir: str) -> dict[str, str]:
    """Write ``tables`` as the whole content of a version, whatever it held before.

    Every run writes to an attempt of its own and names it in the version's manifest once all
    tables are there.  Readers follow the manifest (``current_version``), so they see the old
    tables until that moment and the new ones from then on; a run that stops halfway
    changes nothing.  Earlier attempts are not deleted, and jobs that still read them go on undisturbed.
    """
    spark = next(iter(tables.values())).sparkSession
    attempt = f"attempt-{uuid.uuid4().hex}"
    written = write_snapshot(tables, f"{version_dir.rstrip('/')}/{attempt}")
    try:
        number = _manifest(spark, version_dir).agg(F.max("number")).first()[0] or 0
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        number = 0
    entry = spark.createDataFrame([(number + 1, attempt, sorted(tables))], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{version_dir.rstrip('/')}/manifest")
    return written


def publish(tables: dict[str, DataFrame], name: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` as a new version and return them as read back from it.

    ``out_dir`` defaults to a fresh folder, named after ``name``, below the shared
    checkpoint folder.  What a job returns and what it wrote are then the same rows,
    computed once.
    """
    spark = next(iter(tables.values())).sparkSession
    written = write_snapshot(tables, out_dir or scratch_path(spark, name))
    return {table: spark.read.schema(tables[table].schema).parquet(path) for table, path in written.items()}
