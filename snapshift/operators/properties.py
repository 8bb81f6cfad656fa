"""Per-tenant properties: from entity-attribute-value rows to per-tenant values.

Old form: one row per (field, record, tenant) with one value column per type;
a row with no tenant is shared by every tenant, and a row with no record is a
field default.  New form: one value per (record, field, tenant) - a map from
tenant to value on the record - plus a table of defaults.

The spread of shared rows over tenants uses the tenant list as a literal array
when the list is small (checked), so no join is needed; beyond the bound it
falls back to a join with the tenant table.  The winner per (record, field,
tenant) is one partial aggregate over own and spread rows together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshift.functions import ref_entity, ref_id
from snapshift.operators.issues import issue_rows
from snapshift.operators.lookups import probe_matches, spread_probe

TENANT_LIST_LIMIT = 10_000

# value_type of an old row -> the typed value column it fills in the new form
VALUE_COLUMNS = {
    "integer": "value_integer",
    "float": "value_float",
    "text": "value_text",
    "datetime": "value_datetime",
    "many2one": "value_id",
}
VALUE_TYPES = {
    "value_integer": "bigint",
    "value_float": "double",
    "value_text": "string",
    "value_datetime": "timestamp_ntz",
    "value_id": "bigint",
}
VALUE_FIELDS = list(VALUE_TYPES)


def bounded_values(df: DataFrame, col: str, limit: int) -> list | None:
    """Distinct values of a small column as a Python list, or None above ``limit``."""
    rows = df.select(col).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows if r[0] is not None)


def typed_values(props: DataFrame) -> DataFrame:
    """Add the new-form value columns; only the column of the row's type is set.

    A many2one value is the integer id after the comma of ``value_reference``
    (NULL when empty).  ``has_value`` tells whether the typed value is set.
    """
    vt = F.col("value_type")
    values = {
        "value_integer": F.when(vt == "integer", F.col("value_integer")),
        "value_float": F.when(vt == "float", F.col("value_float")),
        "value_text": F.when(vt == "text", F.col("value_text")),
        "value_datetime": F.when(vt == "datetime", F.col("value_datetime")),
        "value_id": F.when(vt == "many2one", ref_id("value_reference")),
    }
    out = props.withColumns({k: v.cast(VALUE_TYPES[k]) for k, v in values.items()})
    has = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(True)) for c in VALUE_FIELDS], F.lit(False))
    return out.withColumn("has_value", has)


def _known_keys(tables: Mapping[str, DataFrame], key_name: str, id_col: str = "id") -> DataFrame | None:
    frames = [df.select(F.lit(k).alias(key_name), F.col(id_col).alias("__known")) for k, df in tables.items()]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct().withColumn("__known_hit", F.lit(True))


def record_rows(
    props: DataFrame,
    records: Mapping[str, DataFrame] | None = None,
    ref_targets: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Valid record rows with ``record_id`` and typed values.

    A record row has ``record_ref`` 'E,N' where E equals the row's entity and
    N (spaces trimmed) is an integer; other rows are dropped.  For entities in
    ``records`` the record must exist there; other entities are taken as
    given.  For fields in ``ref_targets`` a reference to a missing target row
    keeps the row with a NULL value.
    """
    rows = typed_values(props).withColumns(
        {"__ref_entity": ref_entity("record_ref"), "record_id": ref_id("record_ref")}
    )
    rows = rows.filter(
        F.col("record_ref").isNotNull() & (F.col("__ref_entity") == F.col("entity")) & F.col("record_id").isNotNull()
    ).drop("__ref_entity")
    records = records or {}
    if records:
        known = _known_keys(records, "__kent")
        checked = list(records)
        probe = F.when(F.col("entity").isin(checked), F.col("record_id"))
        rows = spread_probe(rows, probe, ["id"]).join(
            known, probe_matches(F.col("__known")) & (F.col("entity") == F.col("__kent")), "left"
        )
        rows = rows.filter(~F.col("entity").isin(checked) | F.col("__known_hit").isNotNull())
        rows = rows.drop("__pk", "__pok", "__kent", "__known", "__known_hit")
    ref_targets = ref_targets or {}
    if ref_targets:
        known = _known_keys(ref_targets, "__kfield")
        fields = list(ref_targets)
        probe = F.when(F.col("field").isin(fields), F.col("value_id"))
        rows = spread_probe(rows, probe, ["id"]).join(
            known, probe_matches(F.col("__known")) & (F.col("field") == F.col("__kfield")), "left"
        )
        dangling = F.col("field").isin(fields) & F.col("__known_hit").isNull()
        rows = rows.withColumn("value_id", F.when(dangling, F.lit(None).cast("bigint")).otherwise(F.col("value_id")))
        rows = rows.drop("__pk", "__pok", "__kfield", "__known", "__known_hit")
    return rows


def spread_to_tenants(rows: DataFrame, tenants: DataFrame, tenant_key: str = "id") -> DataFrame:
    """Per (entity, record_id, field, tenant) of ``tenants``: the winning row.

    A tenant's own row wins, even with a NULL value; otherwise the record's
    shared row (no tenant); otherwise there is no row.  Among several own or
    several shared rows the highest ``id`` wins.  Own rows of unknown tenants
    are ignored.
    """
    tenant_ids = bounded_values(tenants, tenant_key, TENANT_LIST_LIMIT)
    keep = ["entity", "record_id", "field", "tenant_id", "id", *VALUE_FIELDS]
    own = F.col("tenant_id").isNotNull()
    rows = rows.select(*keep, own.cast("int").alias("__prio"))
    if tenant_ids is not None:
        # one pass: an own row stands for its tenant, a shared row for every tenant of the list
        every = F.array(*[F.lit(t).cast("bigint") for t in tenant_ids])
        targets = F.when(own, F.array(F.col("tenant_id"))).otherwise(every)
        both = rows.withColumn("tenant_id", F.explode(targets)).filter(F.col("tenant_id").isin(tenant_ids))
    else:
        tids = tenants.select(F.col(tenant_key).alias("__t")).distinct()
        mine = rows.filter(own).join(tids, F.col("tenant_id") == F.col("__t"), "left_semi")
        shared = rows.filter(~own).drop("tenant_id").crossJoin(tids.withColumnRenamed("__t", "tenant_id"))
        both = mine.unionByName(shared.select(*keep, "__prio"))
    best = F.max(F.struct("__prio", "id", *VALUE_FIELDS)).alias("__w")
    winners = both.groupBy("entity", "record_id", "field", "tenant_id").agg(best)
    return winners.select("entity", "record_id", "field", "tenant_id", *[F.col(f"__w.{c}").alias(c) for c in VALUE_FIELDS])


def to_tenant_map(values: DataFrame, value_col: str, key_cols: list[str] | None = None) -> DataFrame:
    """Per-tenant rows to one ``tenant -> value`` map per record (at most one key per tenant)."""
    keys = key_cols or ["entity", "record_id", "field"]
    entries = F.array_sort(F.collect_list(F.struct(F.col("tenant_id").alias("key"), F.col(value_col).alias("value"))))
    return values.groupBy(*keys).agg(F.map_from_entries(entries).alias(value_col))


def property_defaults(props: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows without a record become global (tenant NULL) or per-tenant defaults.

    A row is invalid when its typed value is NULL while ``value_text`` holds
    text for a non-text type; invalid rows are reported and skipped.  Among
    valid rows the highest id wins per (entity, field, tenant).
    """
    rows = typed_values(props.filter(F.col("record_ref").isNull()).withColumn("__raw_text", F.col("value_text")))
    invalid = (
        ~F.col("has_value")
        & (F.col("value_type") != "text")
        & F.col("__raw_text").isNotNull()
        & (F.col("__raw_text") != "")
    )
    issues = issue_rows(
        rows.filter(invalid),
        "property_defaults",
        "properties",
        "id",
        F.concat(F.lit("invalid "), F.col("value_type"), F.lit(" default")),
        F.concat_ws("|", F.col("field"), F.coalesce(F.col("tenant_id").cast("string"), F.lit("global")), F.col("__raw_text")),
    )
    valid = rows.filter(~invalid)
    best = valid.groupBy("entity", "field", "tenant_id").agg(F.max(F.struct("id", *VALUE_FIELDS)).alias("__w"))
    out = best.select("entity", "field", "tenant_id", *[F.col(f"__w.{c}").alias(c) for c in VALUE_FIELDS])
    return out, issues


def column_to_tenant_map(
    t: DataFrame, col: str, owner: str, tenants: DataFrame, empty_values: tuple = (0,), tenant_key: str = "id", key: str = "id"
) -> DataFrame:
    """A plain value becomes a map for its owner, or for every tenant when it has none.

    NULL and ``empty_values`` give no map and no row.  With a small tenant
    list the map is built per row, without a shuffle; beyond it the maps are
    built per ``key`` (unique per row) from a join with the tenant table.
    """
    vtype = t.schema[col].dataType.simpleString()
    rows = t.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(empty_values)))
    tenant_ids = bounded_values(tenants, tenant_key, TENANT_LIST_LIMIT)
    if tenant_ids is not None:
        every = F.array(*[F.lit(x).cast("bigint") for x in tenant_ids])
        shared_map = F.map_from_arrays(every, F.array_repeat(F.col(col), F.lit(len(tenant_ids))))
        own_map = F.create_map(F.col(owner).cast("bigint"), F.col(col))
        value = F.when(F.col(owner).isNull(), shared_map).otherwise(own_map)
        return rows.withColumn(col, value.cast(f"map<bigint,{vtype}>"))
    tids = tenants.select(F.col(tenant_key).alias("__t")).distinct()
    slim = rows.select(key, owner, col)
    own = slim.filter(F.col(owner).isNotNull()).withColumn("__t", F.col(owner))
    shared = slim.filter(F.col(owner).isNull()).crossJoin(tids)
    entries = F.array_sort(F.collect_list(F.struct(F.col("__t").cast("bigint").alias("key"), F.col(col).alias("value"))))
    maps = own.unionByName(shared).groupBy(key).agg(F.map_from_entries(entries).alias("__map"))
    return rows.join(maps, key).withColumn(col, F.col("__map")).select(*t.columns)


def properties_to_column(rows: DataFrame, value_col: str) -> DataFrame:
    """One plain value per record: the lowest tenant's value, the shared value
    last; among equal tenants the highest id wins.  Rows with a NULL value are
    skipped.  Returns ``record_id`` and ``value_col``.
    """
    rows = rows.filter(F.col(value_col).isNotNull())
    best = F.min(F.struct(F.col("tenant_id").isNull().alias("__shared"), F.col("tenant_id"), (-F.col("id")).alias("__nid"), F.col(value_col)))
    return rows.groupBy("record_id").agg(best.alias("__w")).select("record_id", F.col(f"__w.{value_col}").alias(value_col))


def properties_to_bridge(
    props: DataFrame,
    field: str,
    left: DataFrame,
    right: DataFrame,
    left_entity: str,
    right_entity: str,
) -> tuple[DataFrame, DataFrame]:
    """Per-tenant references become distinct pairs whose two ends exist.

    Rows of ``field`` with a valid ``left_entity`` record and a
    ``value_reference`` to ``right_entity`` give (left_id, right_id), whatever
    the tenant.  Defaults (no record) have no bridge equivalent and are
    reported.
    """
    mine = props.filter(F.col("field") == field)
    defaults = mine.filter(F.col("record_ref").isNull())
    issues = issue_rows(defaults, "properties_to_bridge", "properties", "id", "default has no bridge equivalent", F.col("value_reference"))
    rows = record_rows(mine.filter(F.col("entity") == left_entity))
    rows = rows.filter(ref_entity("value_reference") == right_entity)
    pairs = rows.select(F.col("record_id").alias("left_id"), F.col("value_id").alias("right_id")).filter(
        F.col("right_id").isNotNull()
    )
    pairs = pairs.join(left.select(F.col("id").alias("left_id")), "left_id", "left_semi")
    pairs = pairs.join(right.select(F.col("id").alias("right_id")), "right_id", "left_semi")
    return pairs.select("left_id", "right_id").distinct(), issues


def pending_work(items: DataFrame, ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Work items not yet in the ledger.  A failed item is never recorded, so it is retried."""
    return items.join(ledger.select(*keys).distinct(), keys, "left_anti")
