"""Reading snapshot tables straight from the old version's database over JDBC.

Each table is read in parallel slices of a numeric column (usually the id),
so no single task pulls a whole table; columns are then cast to the declared
schema, so the rest of the library sees the same types as from Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshift.sources.schemas import SNAPSHOT_SCHEMAS


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    schema: T.StructType | None = None,
    partition_column: str = "id",
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One table read in ``num_partitions`` slices of ``partition_column``.

    The slice bounds come from one ``min``/``max`` query run by the database.
    ``properties`` carries user, password and driver.  ``schema`` defaults to
    the declared schema of ``table``; declared columns the table lacks come
    back as NULL.
    """
    schema = schema or SNAPSHOT_SCHEMAS.get(table)
    bounds = spark.read.jdbc(
        url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}) AS b", properties=properties
    ).first()
    opts = dict(properties, fetchsize=str(fetch_size))
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=opts)
    else:
        df = spark.read.jdbc(
            url, table, column=partition_column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions, properties=opts,
        )
    if schema is None:
        return df
    types = dict(df.dtypes)

    def column(f: T.StructField) -> Column:
        if f.name not in types:
            return F.lit(None).cast(f.dataType).alias(f.name)
        if isinstance(f.dataType, (T.MapType, T.ArrayType)) and types[f.name] == "string":
            # JSON text (a translation object, an id list) parsed into the declared type
            return F.from_json(F.col(f.name), f.dataType).alias(f.name)
        return F.col(f.name).cast(f.dataType).alias(f.name)

    return df.select(*[column(f) for f in schema.fields])
