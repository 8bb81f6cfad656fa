"""Payroll upgrade of employee contracts.

Renames and stashes columns the new schema reuses, recodes states and pay
bases, normalises loadings and daily wages, fills contract periods, moves pay
terms to employees, extracts pay structures and retires one structure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.functions import null_as_false
from snapshift.operators import collapse, columns, lookups, rows
from snapshift.operators.collapse import first_if, latest_date
from snapshift.session import persist
from snapshift.sources import publish, read_table

# old column name -> new-version name; wage_kind is optional and may be absent
CONTRACT_RENAMES = {
    "rate": "hourly_rate",
    "loading": "leave_loading",
    "structure_code": "structure_type_code",
    "wage_kind": "wage_type",
}
# old state code -> new state code
STATE_CODES = {"draft": "new", "open": "running", "close": "done", "cancel": "canceled"}
CUT_OFF = "2025-06-30"
DAILY_WAGE_DIVISOR = 25
RETIRED_STRUCTURE = "APPR"
SUCCESSOR_STRUCTURE = "STD"


def _contracts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return read_table(spark, snapshot_dir, "contracts")


def rename_contract_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Contracts under their new-version column names; values unchanged."""
    return columns.rename_columns(_contracts(spark, snapshot_dir), CONTRACT_RENAMES)


RENAME_CONTRACT_COLUMNS_SQL = """
SELECT id, employee_id, tenant_id, name, state, date_start, date_end, wage,
       rate AS hourly_rate, basis, loading AS leave_loading,
       structure_code AS structure_type_code, active, create_date
FROM contracts
"""


def stash_legacy_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Structure code moved and rate copied to legacy columns."""
    c = _contracts(spark, snapshot_dir)
    out = columns.stash_columns(c, {"structure_code": False, "rate": True})
    return out.select("id", "structure_code", "_legacy_structure_code", "rate", "_legacy_rate")


STASH_LEGACY_COLUMNS_SQL = """
SELECT id, CAST(NULL AS VARCHAR) AS structure_code, structure_code AS _legacy_structure_code,
       rate, rate AS _legacy_rate
FROM contracts
"""


def recode_contract_states(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """States recoded to the new version's codes; unmapped values stay."""
    return columns.map_values(_contracts(spark, snapshot_dir), "state", STATE_CODES).select("id", "state")


RECODE_CONTRACT_STATES_SQL = """
SELECT id, CASE state WHEN 'draft' THEN 'new' WHEN 'open' THEN 'running'
                      WHEN 'close' THEN 'done' WHEN 'cancel' THEN 'canceled' ELSE state END AS state
FROM contracts
"""


def basis_to_flags(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Pay basis split into flags; hourly sets both."""
    out = columns.enum_to_flags(
        _contracts(spark, snapshot_dir), "basis", {"is_hourly": ["hourly"], "time_based": ["hourly", "daily"]}
    )
    return out.select("id", "is_hourly", "time_based")


BASIS_TO_FLAGS_SQL = """
SELECT id, coalesce(basis = 'hourly', false) AS is_hourly,
       coalesce(basis IN ('hourly', 'daily'), false) AS time_based
FROM contracts
"""


def split_rate_by_basis(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rate routed to the column of its basis; monthly has no column."""
    out = columns.split_by_discriminator(
        _contracts(spark, snapshot_dir), "rate", "basis", {"hourly": "hourly_rate", "daily": "daily_rate"}
    )
    return out.select("id", "hourly_rate", "daily_rate")


SPLIT_RATE_BY_BASIS_SQL = """
SELECT id, CASE WHEN basis = 'hourly' THEN rate END AS hourly_rate,
       CASE WHEN basis = 'daily' THEN rate END AS daily_rate
FROM contracts
"""


def normalize_loading_and_daily_wage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Percent loadings become fractions; monthly wages give a daily wage.

    Both read the old snapshot's values, so a rerun does not divide again.
    """
    c = _contracts(spark, snapshot_dir)
    out = columns.rescale(c, "loading", "loading", 100, where=F.col("loading") > 1, dtype="decimal(9,4)")
    out = columns.rescale(
        out, "wage", "daily_wage", DAILY_WAGE_DIVISOR, where=F.col("basis") == "monthly", dtype="decimal(14,4)"
    )
    return out.select("id", "loading", "daily_wage")


NORMALIZE_LOADING_AND_DAILY_WAGE_SQL = """
SELECT id,
       CASE WHEN loading > 1 THEN CAST(loading / 100 AS DECIMAL(9,4)) ELSE loading END AS loading,
       CASE WHEN basis = 'monthly' THEN CAST(wage / 25 AS DECIMAL(14,4)) END AS daily_wage
FROM contracts
"""


def fill_contract_period(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Missing start: the creation date; missing end: creation date plus a year."""
    out = columns.fill_period(_contracts(spark, snapshot_dir), "date_start", "date_end", "create_date", 12)
    return out.select("id", "date_start", "date_end")


FILL_CONTRACT_PERIOD_SQL = """
SELECT id, coalesce(date_start, CAST(create_date AS DATE)) AS date_start,
       coalesce(date_end, CAST(CAST(create_date AS DATE) + INTERVAL 12 MONTH AS DATE)) AS date_end
FROM contracts
"""


def close_expired_contracts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Open contracts that ended before the cut-off become closed."""
    c = _contracts(spark, snapshot_dir)
    cond = (F.col("state") == "open") & (F.col("date_end") < F.lit(CUT_OFF).cast("date"))
    return columns.update_where(c, cond, {"state": "close"}).select("id", "state")


CLOSE_EXPIRED_CONTRACTS_SQL = """
SELECT id, CASE WHEN state = 'open' AND date_end < DATE '2025-06-30' THEN 'close' ELSE state END AS state
FROM contracts
"""


def migrate_employee_contract_terms(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Pay terms from each employee's best contract, loading normalised.

    Ranking: state exactly 'open' first, then latest start (NULL last), then
    lowest id.  Rate and basis come from the best contract with a rate, the
    loading from the best contract with a loading.
    """
    c = _contracts(spark, snapshot_dir)
    employees = c.select(F.col("employee_id")).distinct()
    order = [first_if(F.col("state") == "open"), *latest_date(F.col("date_start")), F.col("id")]
    out = collapse.fill_from_best_child(
        employees,
        c,
        "employee_id",
        [
            ({"contract_id": "id", "wage": "wage"}, None),
            ({"rate": "rate", "basis": "basis"}, F.col("rate").isNotNull()),
            ({"loading": "loading"}, F.col("loading").isNotNull()),
        ],
        order,
    )
    out = columns.rescale(out, "loading", "loading", 100, where=F.col("loading") > 1, dtype="decimal(9,4)")
    return out.select("employee_id", "contract_id", "wage", "rate", "basis", "loading")


MIGRATE_EMPLOYEE_CONTRACT_TERMS_SQL = """
WITH ranked AS (
  SELECT *, (state IS DISTINCT FROM 'open') AS not_open FROM contracts
), top_all AS (
  SELECT DISTINCT ON (employee_id) employee_id, id AS contract_id, wage
  FROM ranked ORDER BY employee_id, not_open, date_start DESC NULLS LAST, id
), top_rate AS (
  SELECT DISTINCT ON (employee_id) employee_id, rate, basis
  FROM ranked WHERE rate IS NOT NULL ORDER BY employee_id, not_open, date_start DESC NULLS LAST, id
), top_loading AS (
  SELECT DISTINCT ON (employee_id) employee_id, loading
  FROM ranked WHERE loading IS NOT NULL ORDER BY employee_id, not_open, date_start DESC NULLS LAST, id
)
SELECT a.employee_id, a.contract_id, a.wage, r.rate, r.basis,
       CASE WHEN l.loading > 1 THEN CAST(l.loading / 100 AS DECIMAL(9,4)) ELSE l.loading END AS loading
FROM top_all a LEFT JOIN top_rate r USING (employee_id) LEFT JOIN top_loading l USING (employee_id)
"""


def extract_pay_structures(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One structure row per distinct code, with its contract count and first contract."""
    table, linked = extract_pay_structures_tables(spark, snapshot_dir)
    table = publish({"pay_structures": table, "contracts": linked}, "pay-structures")["pay_structures"]
    return table.select("code", F.col("owners").alias("contracts"), F.col("first_owner_id").alias("first_contract_id"))


def extract_pay_structures_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """The structures table (fresh ids) and contracts linked through ``structure_id``."""
    c = _contracts(spark, snapshot_dir)
    table, linked = rows.extract_entity(c, "structure_code", link="structure_id")
    return table.withColumnRenamed("structure_code", "code"), linked


EXTRACT_PAY_STRUCTURES_SQL = """
SELECT structure_code AS code, count(*) AS contracts, min(id) AS first_contract_id
FROM contracts WHERE structure_code IS NOT NULL GROUP BY structure_code
"""


def moved_to_successor(contracts: DataFrame) -> DataFrame:
    """Contracts with live ones of the retired structure moved to its successor.

    ``moved`` is null for contracts of other structures.
    """
    live = F.coalesce((F.col("state") == "open") & F.col("active"), F.lit(False))
    moved = contracts.withColumn("moved", F.when(F.col("structure_code") == RETIRED_STRUCTURE, live))
    return moved.withColumn("structure_code", F.when(F.col("moved"), F.lit(SUCCESSOR_STRUCTURE)).otherwise(F.col("structure_code")))


def retire_pay_structure(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live contracts of the retired structure move to its successor; history stays.

    Writes the contracts, the structures and rules with the retired ones archived, and the
    registry with the entries of those pinned.
    """
    tables = retired_structure_tables(spark, snapshot_dir) | {"contracts": moved_to_successor(_contracts(spark, snapshot_dir))}
    written = publish({name: t for name, t in tables.items() if name != "retired"}, "retired-structure", out_dir)
    return written["contracts"].where("moved IS NOT NULL").select("id", "structure_code", "moved")


RETIRE_PAY_STRUCTURE_SQL = """
SELECT id, CASE WHEN state = 'open' AND active THEN 'STD' ELSE structure_code END AS structure_code,
       coalesce(state = 'open' AND active, false) AS moved
FROM contracts WHERE structure_code = 'APPR'
"""


def retired_structure_tables(spark: SparkSession, snapshot_dir: str, registry: DataFrame | None = None) -> dict[str, DataFrame]:
    """``pay_structures`` and ``pay_rules`` with the retired ones archived, ``registry`` with their entries pinned, and ``retired``.

    ``retired`` lists the retired structures and rules (entity, id) and whether they were active.
    ``registry`` replaces the snapshot's table when an earlier step has already changed it.
    """
    structures = read_table(spark, snapshot_dir, "pay_structures")
    rules = read_table(spark, snapshot_dir, "pay_rules")
    registry = read_table(spark, snapshot_dir, "registry") if registry is None else registry
    gone = structures.filter(F.col("code") == RETIRED_STRUCTURE)
    gone_rules = rules.join(gone.select(F.col("id").alias("structure_id")), "structure_id", "left_semi")
    was_active = null_as_false("active").alias("archived")
    retired = persist(
        gone.select(F.lit("payroll_structure").alias("entity"), "id", was_active)
        .unionByName(gone_rules.select(F.lit("payroll_rule").alias("entity"), "id", was_active))
    )

    def archived(table: DataFrame, entity: str) -> DataFrame:
        marks = retired.filter(F.col("entity") == entity).select("id", F.lit(True).alias("__retired"))
        out = table.join(marks, "id", "left").withColumn("active", F.col("active") & F.col("__retired").isNull())
        return out.select(*table.columns)

    keys = retired.select(F.col("entity").alias("__entity"), F.col("id").alias("__id"))
    probe = F.when(F.col("entity").isin("payroll_structure", "payroll_rule"), F.col("row_id"))
    pinned = lookups.spread_probe(registry, probe, ["namespace", "name"]).join(
        keys, lookups.probe_matches(F.col("__id")) & (F.col("entity") == F.col("__entity")), "left"
    ).withColumn("pinned", F.when(F.col("__id").isNotNull(), F.lit(True)).otherwise(F.col("pinned")))
    return {
        "pay_structures": archived(structures, "payroll_structure"),
        "pay_rules": archived(rules, "payroll_rule"),
        "registry": pinned.select(*registry.columns),
        "retired": retired,
    }


def retire_pay_structure_rules(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """The retired structures and their rules, with the external ids that name them.

    Writes the structures and rules with the retired ones archived, and the
    registry with their rows pinned, so that history keeps what it refers to.
    """
    tables = retired_structure_tables(spark, snapshot_dir)
    retired = tables.pop("retired")
    publish(tables, "retired-structures", out_dir)
    registry = read_table(spark, snapshot_dir, "registry")
    named = registry.filter(F.col("entity").isin("payroll_structure", "payroll_rule")).groupBy("entity", F.col("row_id").alias("id")).agg(
        F.count("*").alias("external_ids"), F.count_if(~null_as_false("pinned")).alias("pinned")
    )
    none = F.lit(0).cast("bigint")
    return retired.join(named, ["entity", "id"], "left").select(
        "entity", "id", "archived", F.coalesce("external_ids", none).alias("external_ids"), F.coalesce("pinned", none).alias("pinned")
    )


RETIRE_PAY_STRUCTURE_RULES_SQL = """
WITH x AS (
  SELECT 'payroll_structure' AS entity, id, active FROM pay_structures WHERE code = 'APPR'
  UNION ALL
  SELECT 'payroll_rule', id, active FROM pay_rules WHERE structure_id IN (SELECT id FROM pay_structures WHERE code = 'APPR')
)
SELECT entity, id, coalesce(active, false) AS archived,
  (SELECT count(*) FROM registry r WHERE r.entity = x.entity AND r.row_id = x.id) AS external_ids,
  (SELECT count(*) FROM registry r WHERE r.entity = x.entity AND r.row_id = x.id AND NOT coalesce(r.pinned, false)) AS pinned
FROM x
"""
