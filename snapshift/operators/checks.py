"""Reconciliation and data-quality checks, each returned as a DataFrame.

Checks aggregate in one pass per table (partial aggregates, no collect) and
return small result frames; nothing is pulled to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.functions import null_as_false, sorted_entries
from snapshift.operators.issues import union_all


def unresolved_refs(rows: DataFrame, old: str, new: str, key: str = "id", table: str = "") -> DataFrame:
    """Rows that had a link before and have none after: (table_name, id, old_value)."""
    return rows.filter(F.col(old).isNotNull() & F.col(new).isNull()).select(
        F.lit(table).alias("table_name"), F.col(key).alias("id"), F.col(old).alias("old_value")
    )


def inconsistent_rows(
    t: DataFrame, s: DataFrame, on: tuple[str, str], t_col: str, s_col: str, group: str, key: str = "id"
) -> DataFrame:
    """Rows of ``t`` whose ``t_col`` differs (NULL-safe) from the related row's ``s_col``.

    Only rows with a related row count.  Returns per ``group`` the number of
    disagreeing rows and their keys in ascending order.
    """
    t_key, s_key = on
    side = s.select(F.col(s_key).alias("__sk"), F.col(s_col).alias("__sv"))
    joined = t.join(side, t[t_key] == side["__sk"], "inner")
    bad = joined.filter(~F.col(t_col).eqNullSafe(F.col("__sv")))
    return bad.groupBy(group).agg(
        F.count(F.lit(1)).alias("mismatches"), F.sort_array(F.collect_list(key)).alias(f"{key}s")
    )


def count_outsiders(owners: DataFrame, key: str, bridge: DataFrame, owner: str, member: str, allowed: Column) -> DataFrame:
    """``owners`` with how many distinct members ``bridge`` gives them (``members``) and how many of those are not ``allowed`` (``outsiders``).

    All members of an owner are in the set when it has members and no outsiders.  Owners without
    members have 0 of both.  ``allowed`` is a condition on the bridge's columns; NULL counts as not allowed.
    """
    pairs = bridge.where(F.col(member).isNotNull()).groupBy(owner, member).agg(F.max(F.coalesce(allowed, F.lit(False))).alias("__in"))
    counts = pairs.groupBy(F.col(owner).alias("__owner")).agg(
        F.count("*").alias("members"), F.count_if(~F.col("__in")).alias("outsiders")
    )
    none = F.lit(0).cast("bigint")
    joined = owners.join(counts, F.col(key) == F.col("__owner"), "left").drop("__owner")
    return joined.withColumns({c: F.coalesce(c, none) for c in ("members", "outsiders")})


def unexplained_links(fine: DataFrame, coarse: DataFrame, owner: str, member: str) -> DataFrame:
    """Detail links (owner, member) absent from the coarse links, per owner with
    the sorted distinct members."""
    missing = fine.select(owner, member).distinct().join(coarse.select(owner, member), [owner, member], "left_anti")
    return missing.groupBy(owner).agg(F.sort_array(F.collect_set(member)).alias(f"{member}s"))


def compare_expected(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Each expected ``(k, v)`` against the actual value: (k, expected, actual, ok).

    ``ok`` compares NULL-safely.  See ``expectations_passed`` for the verdict,
    which fails on an empty expectation set.
    """
    act = actual.select(F.col("k").alias("__ak"), F.col("v").alias("actual"))
    joined = expected.join(act, expected["k"] == act["__ak"], "left")
    return joined.select("k", F.col("v").alias("expected"), "actual", F.col("v").eqNullSafe(F.col("actual")).alias("ok"))


def expectations_passed(result: DataFrame) -> DataFrame:
    """One row: passed only when there is at least one expectation and all hold."""
    return result.groupBy().agg(
        ((F.count(F.lit(1)) > 0) & F.coalesce(F.min(F.col("ok").cast("int")) == 1, F.lit(False))).alias("passed"),
        F.count(F.lit(1)).alias("expectations"),
    )


def check_references(
    refs: Mapping[str, tuple[DataFrame, Column]], targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Per reference: ``links`` (non-NULL values, repeated rows included) and
    ``orphans`` (values with no target row).

    ``refs`` maps a reference name to (table, value expression); ``targets``
    maps the same name to a one-column frame of existing target ids.
    """
    parts = []
    for name, (df, value) in refs.items():
        ids = targets[name]
        ids = ids.select(F.col(ids.columns[0]).alias("__t")).distinct().withColumn("__hit", F.lit(True))
        vals = df.select(value.alias("__v")).filter(F.col("__v").isNotNull())
        joined = vals.join(ids, F.col("__v") == F.col("__t"), "left")
        parts.append(
            joined.groupBy().agg(
                F.count(F.lit(1)).alias("links"), F.count_if(F.col("__hit").isNull()).alias("orphans")
            ).select(F.lit(name).alias("reference"), F.col("links").cast("bigint"), F.col("orphans").cast("bigint"))
        )
    return union_all(parts)


def check_map_coverage(old_values: DataFrame, new_values: DataFrame, keys: list[str], group: str) -> DataFrame:
    """Per ``group``: old values and how many have no converted counterpart."""
    olds = old_values.select(*keys).distinct()
    news = new_values.select(*keys).distinct().withColumn("__hit", F.lit(True))
    joined = olds.join(news, keys, "left")
    return joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("old_values"), F.count_if(F.col("__hit").isNull()).alias("missing")
    )


def compare_relations(expected: DataFrame, actual: DataFrame, owner: str, members: list[str]) -> DataFrame:
    """Owners whose member sets differ: ``added`` only in actual, ``removed``
    only in expected.  Sets are compared, so repeated rows count once."""
    cols = [owner, *members]
    e = expected.select(*cols).distinct().withColumn("__e", F.lit(True))
    a = actual.select(*cols).distinct().withColumn("__a", F.lit(True))
    both = e.join(a, cols, "full_outer")
    per = both.groupBy(owner).agg(
        F.count_if(F.col("__e").isNull()).cast("int").alias("added"),
        F.count_if(F.col("__a").isNull()).cast("int").alias("removed"),
    )
    return per.filter((F.col("added") > 0) | (F.col("removed") > 0))


@dataclass
class Check:
    """One declared check.

    ``needs`` lists (table, columns) that must exist, else the check is SKIP.
    ``build`` returns a one-row frame with ``passed`` (BOOLEAN) and ``actual``
    (STRING).  False, NULL, no row or an error give FAIL.
    """

    name: str
    build: Callable[[], DataFrame]
    needs: list[tuple[str, tuple[str, ...]]] = field(default_factory=list)
    module: str = ""


@dataclass
class TableCheck:
    """A check on the rows of one table: ``passed`` and ``actual`` are aggregates over its columns.

    All of a table's checks are measured in one scan.
    """

    name: str
    table: str
    passed: Column
    actual: Column
    needs: list[tuple[str, tuple[str, ...]]] = field(default_factory=list)
    module: str = ""


@dataclass
class ReferenceCheck:
    """Every ``value`` in the rows of ``table`` that satisfy ``where`` is the ``id`` of a ``valid`` row of ``target``.

    ``actual`` is the number of rows without such a target; a NULL value has none.
    """

    name: str
    table: str
    value: str
    target: str
    where: Column | None = None
    valid: Column | None = None
    needs: list[tuple[str, tuple[str, ...]]] = field(default_factory=list)
    module: str = ""


AnyCheck = Check | TableCheck | ReferenceCheck


def _built(checks: list[Check]) -> list[tuple[bool, str | None]]:
    found = []
    for chk in checks:
        row = chk.build().groupBy().agg(
            F.min(null_as_false("passed").cast("int")).alias("passed"),
            F.first("actual", ignorenulls=True).cast("string").alias("actual"),
        ).first()
        found.append((row["passed"] == 1, row["actual"]))
    return found


def _measured(rows: DataFrame, checks: list[TableCheck]) -> list[tuple[bool, str | None]]:
    """All checks of one table as one aggregate."""
    values = [F.struct(c.passed.alias("passed"), c.actual.cast("string").alias("actual")).alias(f"c{i}") for i, c in enumerate(checks)]
    return [(bool(v["passed"]), v["actual"]) for v in rows.agg(*values).first()]


def _resolved(table: Callable[[str], DataFrame], checks: list[ReferenceCheck]) -> list[tuple[bool, str | None]]:
    """All references to one target table.

    Each table is scanned once and gives its references and, for the target, its ids.  Both meet in one
    aggregation by id, so the references to a common row are counted before they are shuffled.
    """
    everywhere, target = F.lit(True), checks[0].target
    parts = []
    for name in dict.fromkeys([target, *(c.table for c in checks)]):
        entries = [
            F.when(everywhere if c.where is None else c.where, F.struct(
                F.col(c.value).cast("bigint").alias("id"), F.lit(i).alias("reference"), F.lit(None).cast("array<boolean>").alias("valid")
            ))
            for i, c in enumerate(checks) if c.table == name
        ]
        if name == target:
            valid = F.array(*[everywhere if c.valid is None else c.valid for c in checks])
            entries.append(F.struct(F.col("id").cast("bigint").alias("id"), F.lit(None).cast("int").alias("reference"), valid.alias("valid")))
        parts.append(table(name).select(F.explode(F.array(*entries)).alias("e")).where("e IS NOT NULL").select("e.*"))
    numbers = range(len(checks))
    by_id = union_all(parts).groupBy("id").agg(
        *[F.count_if(F.col("reference") == i).alias(f"rows{i}") for i in numbers],
        *[F.bool_or(F.get("valid", F.lit(i))).alias(f"valid{i}") for i in numbers],
    )
    found = [F.col("id").isNotNull() & null_as_false(f"valid{i}") for i in numbers]
    lost = by_id.agg(*[F.coalesce(F.sum(F.when(~found[i], F.col(f"rows{i}"))), F.lit(0)).alias(f"lost{i}") for i in numbers]).first()
    return [(n == 0, str(n)) for n in lost]


def _verdicts(measure: Callable[[list], list[tuple[bool, str | None]]], checks: dict[int, AnyCheck]) -> dict[int, tuple[str, str | None]]:
    """Verdict and actual value by number.  Where measuring together fails, each half is tried apart, so an error stays with its check."""
    try:
        found = measure(list(checks.values()))
    except Exception as exc:
        if len(checks) == 1:
            return {number: ("FAIL", f"error: {exc}"[:500]) for number in checks}
        items = list(checks.items())
        half = len(items) // 2
        return _verdicts(measure, dict(items[:half])) | _verdicts(measure, dict(items[half:]))
    return {n: ("PASS" if passed else "FAIL", actual) for n, (passed, actual) in zip(checks, found, strict=True)}


def run_checks(
    spark: SparkSession,
    checks: list[AnyCheck],
    has: Callable[[str, tuple[str, ...]], bool],
    table: Callable[[str], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One verdict row per check (PASS, FAIL or SKIP) and a totals row per verdict.

    ``table`` gives the tables that ``TableCheck`` and ``ReferenceCheck`` name.  The checks of a table
    run as one aggregate, and so do the references to a table; a check that breaks still fails alone.
    """
    verdicts: dict[int, tuple[str, str | None]] = {}
    together: dict[tuple[str, str | int], dict[int, AnyCheck]] = {}
    for number, chk in enumerate(checks):
        if not all(has(t, cols) for t, cols in chk.needs):
            verdicts[number] = ("SKIP", "missing input")
        elif not chk.module:
            verdicts[number] = ("FAIL", "no declared module")
        elif isinstance(chk, TableCheck):
            together.setdefault(("rows", chk.table), {})[number] = chk
        elif isinstance(chk, ReferenceCheck):
            together.setdefault(("references", chk.target), {})[number] = chk
        else:
            together.setdefault(("built", number), {})[number] = chk
    for (kind, name), members in together.items():
        measure = {
            "rows": lambda some, name=name: _measured(table(name), some),
            "references": lambda some: _resolved(table, some),
            "built": _built,
        }[kind]
        verdicts |= _verdicts(measure, members)
    rows = [(chk.name, chk.module, *verdicts[number]) for number, chk in enumerate(checks)]
    out = spark.createDataFrame(rows, "check_name STRING, module STRING, verdict STRING, actual STRING")
    return out, out.groupBy("verdict").agg(F.count(F.lit(1)).alias("checks"))


def check_constraints(
    unique: Mapping[str, tuple[DataFrame, list[str]]],
    not_null: Mapping[str, tuple[DataFrame, str]],
    domain: Mapping[str, tuple[DataFrame, str, list[str]]],
) -> DataFrame:
    """One row per declared check with its number of ``violations``.

    Unique: distinct non-NULL values (or tuples) occurring more than once.
    Not-NULL: NULL values.  Domain: non-NULL values outside the allowed set.
    """
    parts = []
    for name, (df, cols) in unique.items():
        cond = None
        for c in cols:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        dup = df.filter(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
        parts.append(dup.groupBy().agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations"))
    for name, (df, c) in not_null.items():
        parts.append(df.groupBy().agg(F.count_if(F.col(c).isNull()).alias("violations")).select(F.lit(name).alias("check_name"), "violations"))
    for name, (df, c, allowed) in domain.items():
        bad = F.col(c).isNotNull() & ~F.col(c).isin(allowed)
        parts.append(df.groupBy().agg(F.count_if(bad).alias("violations")).select(F.lit(name).alias("check_name"), "violations"))
    return union_all(parts).select("check_name", F.col("violations").cast("bigint"))


def check_payloads(attachments: DataFrame, keys: list[str]) -> DataFrame:
    """Per binary field value: non-empty rows, bad checksums and the verdict.

    A checksum is bad when NULL or not the lowercase SHA-1 hex of the stored
    bytes.  Passed means exactly one non-empty row and no bad checksum.
    """
    non_empty = F.col("content").isNotNull() & (F.length("content") > 0)
    bad = non_empty & (F.col("checksum").isNull() | (F.col("checksum") != F.sha1("content")))
    agg = attachments.groupBy(*keys).agg(
        F.count_if(non_empty).cast("int").alias("non_empty"), F.count_if(bad).cast("int").alias("bad_checksums")
    )
    return agg.withColumn("passed", (F.col("non_empty") == 1) & (F.col("bad_checksums") == 0))


def comparable(df: DataFrame, cols: list[str]) -> list[Column]:
    """Columns in a form that compares by value: maps become sorted entries."""
    out = []
    for c in cols:
        dtype = df.schema[c].dataType.typeName()
        out.append(sorted_entries(c).alias(c) if dtype == "map" else F.col(c))
    return out


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Compare two versions of a table by key.

    Returns per key its state (``only_before``, ``only_after``, ``changed``,
    ``same``) and the number of keys per state, all four listed.  Columns
    compare NULL-safely; maps compare by their entries.
    """
    cols = [c for c in before.columns if c != key and c in after.columns]
    b = before.select(F.col(key).alias("__k"), F.struct(*comparable(before, cols)).alias("__b"), F.lit(True).alias("__in_b"))
    a = after.select(F.col(key).alias("__k"), F.struct(*comparable(after, cols)).alias("__a"), F.lit(True).alias("__in_a"))
    joined = b.join(a, "__k", "full_outer")
    same = None
    for c in cols:
        term = F.col(f"__b.{c}").eqNullSafe(F.col(f"__a.{c}"))
        same = term if same is None else same & term
    same = F.lit(True) if same is None else same
    state = (
        F.when(F.col("__in_a").isNull(), "only_before")
        .when(F.col("__in_b").isNull(), "only_after")
        .when(same, "same")
        .otherwise("changed")
    )
    per_key = joined.select(F.col("__k").alias(key), state.alias("state"))
    states = before.sparkSession.createDataFrame(
        [("only_before",), ("only_after",), ("changed",), ("same",)], "state STRING"
    )
    counts = per_key.groupBy("state").agg(F.count(F.lit(1)).alias("__n"))
    totals = states.join(F.broadcast(counts), "state", "left").select(
        "state", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("rows")
    )
    return per_key, totals


def check_removed(retired: DataFrame, table: DataFrame, registry: DataFrame, entity: str, key: str = "id") -> DataFrame:
    """One row: how many of the ``retired`` ids are left in ``table`` or named
    by a registry row of ``entity``; passed only for a non-empty retired set
    with nothing left."""
    gone = retired.select(F.col(retired.columns[0]).alias("__rid")).distinct()
    in_table = table.select(F.col(key).alias("__pid")).distinct().withColumn("__in_t", F.lit(True))
    in_reg = registry.filter(F.col("entity") == entity).select(F.col("row_id").alias("__reg")).distinct().withColumn(
        "__in_r", F.lit(True)
    )
    joined = gone.join(in_table, F.col("__rid") == F.col("__pid"), "left").join(in_reg, F.col("__rid") == F.col("__reg"), "left")
    agg = joined.groupBy().agg(
        F.count(F.lit(1)).alias("retired"),
        F.count_if(F.col("__in_t").isNotNull()).alias("left_in_table"),
        F.count_if(F.col("__in_r").isNotNull()).alias("left_in_registry"),
    )
    return agg.select(
        F.col("retired").cast("bigint"), F.col("left_in_table").cast("bigint"), F.col("left_in_registry").cast("bigint"),
        ((F.col("retired") > 0) & (F.col("left_in_table") == 0) & (F.col("left_in_registry") == 0)).alias("passed"),
    )
