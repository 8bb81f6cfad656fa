"""Rights expansion, checks, key matching and working time against hand or brute-force answers."""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from snapshift.operators import access, checks, credentials, worktime

USERS = "id BIGINT, person_id BIGINT, external BOOLEAN, group_ids ARRAY<BIGINT>"
FOLDERS = "id BIGINT, own_only_read BOOLEAN, own_only_write BOOLEAN"
FILES = "id BIGINT, folder_id BIGINT, owner_id BIGINT"
GRANTS = "folder_id BIGINT, group_id BIGINT, role STRING"


def test_expand_grants_cases(spark):
    # writer (group 10), reader (group 11), both (10 and 11), outsider, external writer, admin writer
    users = spark.createDataFrame(
        [
            (101, 1001, False, [10]), (102, 1002, False, [11]), (103, 1003, False, [10, 11]),
            (104, 1004, False, [99]), (105, 1005, True, [10]), (106, 1006, None, [10]), (107, 1007, False, [10, 2]),
        ],
        USERS,
    )
    folders = spark.createDataFrame([(1, None, None), (2, None, None), (3, True, True), (4, None, True)], FOLDERS)
    files = spark.createDataFrame([(50, 2, 101), (51, 3, None), (52, 1, None), (53, 4, None)], FILES)
    grants = spark.createDataFrame(
        [(2, 10, "write"), (2, 11, "read"), (3, 10, "write"), (3, 11, "read"), (4, 10, "write"), (4, 11, "read"), (4, 11, "read")],
        GRANTS,
    )
    eligible = F.coalesce((F.col("external") == F.lit(False)) & ~F.array_contains("group_ids", F.lit(2)), F.lit(False))
    out = access.expand_grants(folders, files, grants, users, eligible, F.lit(1).cast("bigint"))
    got = {(r.kind, r.doc_id, r.person_id): r.role for r in out.collect()}
    assert got == {
        ("folder", 2, 1001): "edit", ("folder", 2, 1002): "view", ("folder", 2, 1003): "edit",
        ("file", 50, 1002): "view", ("file", 50, 1003): "edit",
        ("folder", 3, 1001): "edit", ("folder", 3, 1002): "view", ("folder", 3, 1003): "edit",
        ("folder", 4, 1001): "edit", ("folder", 4, 1002): "view", ("folder", 4, 1003): "edit",
        ("file", 53, 1002): "view", ("file", 53, 1003): "view",
    }
    again = access.expand_grants(folders, files, grants, users, eligible, F.lit(1).cast("bigint"), existing=out)
    assert again.count() == 0


def test_existing_rights_are_left_out_before_items_multiply(spark):
    users = spark.createDataFrame([(101, 1001, False, [10]), (102, 1002, False, [10])], USERS)
    folders = spark.createDataFrame([(1, None, None), (50, None, None)], FOLDERS)
    files = spark.createDataFrame([(50, 1, None), (51, 1, None)], FILES)
    grants = spark.createDataFrame([(1, 10, "read")], GRANTS)
    existing = [("file", 50, 1001), ("folder", 51, 1001), ("file", 51, None), ("folder", 1, 1002)]
    existing = spark.createDataFrame(existing, "kind STRING, doc_id BIGINT, person_id BIGINT")
    out = access.expand_grants(folders, files, grants, users, F.lit(True), F.lit(1).cast("bigint"), existing=existing)
    assert sorted((r.kind, r.doc_id, r.person_id) for r in out.collect()) == [
        ("file", 50, 1002), ("file", 51, 1001), ("file", 51, 1002), ("folder", 1, 1001),
    ]
    # no join, and so no shuffle, follows once the rights are one row each
    assert out._jdf.queryExecution().optimizedPlan().nodeName() == "Union"


def test_inherit_visibility(spark):
    folders = spark.createDataFrame([(1, None, None), (2, None, None), (3, None, None)], FOLDERS)
    files = spark.createDataFrame([(50, 1, None), (51, 2, None), (52, 9, None)], FILES)
    grants = spark.createDataFrame([(1, 10, "read")], GRANTS)
    got = {(r.kind, r.id): r.access_internal for r in access.inherit_visibility(folders, files, grants).collect()}
    assert got == {("folder", 1): "none", ("folder", 2): "edit", ("folder", 3): "edit", ("file", 50): "none", ("file", 51): "edit"}


def test_compare_expected_empty_fails(spark):
    actual = spark.createDataFrame([("a", "1"), ("b", None)], "k STRING, v STRING")
    expected = spark.createDataFrame([("a", "1"), ("b", None), ("c", "3")], "k STRING, v STRING")
    res = checks.compare_expected(actual, expected)
    assert sorted((r.k, r.ok) for r in res.collect()) == [("a", True), ("b", True), ("c", False)]
    empty = checks.compare_expected(actual, expected.filter("false"))
    assert checks.expectations_passed(empty).first().passed is False
    assert checks.expectations_passed(res.filter("ok")).first().passed is True


def test_diff_snapshots_states(spark):
    schema = "id BIGINT, m MAP<STRING,STRING>, v BIGINT"
    before = spark.createDataFrame([(1, {"a": "x", "b": "y"}, None), (2, {"a": "x"}, 1), (3, None, 2)], schema)
    after = spark.createDataFrame([(1, {"b": "y", "a": "x"}, None), (2, {"a": "z"}, 1), (4, None, 3)], schema)
    per_key, totals = checks.diff_snapshots(before, after, "id")
    assert {r.id: r.state for r in per_key.collect()} == {1: "same", 2: "changed", 3: "only_before", 4: "only_after"}
    assert {r.state: r.rows for r in totals.collect()} == {"same": 1, "changed": 1, "only_before": 1, "only_after": 1}


def test_check_payloads(spark):
    # made-up attachment bytes for the test
    good = b"abc"
    rows = [
        ("e", "f", 1, good, hashlib.sha1(good).hexdigest()),
        ("e", "f", 2, good, "wrong"),
        ("e", "f", 3, good, hashlib.sha1(good).hexdigest()),
        ("e", "f", 3, b"", None),
        ("e", "f", 4, good, None),
        ("e", "f", 4, good, hashlib.sha1(good).hexdigest()),
        ("e", "f", 5, None, None),
    ]
    df = spark.createDataFrame(rows, "entity STRING, field STRING, row_id BIGINT, content BINARY, checksum STRING")
    got = {r.row_id: (r.non_empty, r.bad_checksums, r.passed) for r in checks.check_payloads(df, ["entity", "field", "row_id"]).collect()}
    assert got == {1: (1, 0, True), 2: (1, 1, False), 3: (1, 0, True), 4: (2, 1, False), 5: (0, 0, False)}


def test_run_checks_skip_and_fail(spark):
    ok = spark.createDataFrame([(True, "1")], "passed BOOLEAN, actual STRING")
    bad = spark.createDataFrame([(None, "x")], "passed BOOLEAN, actual STRING")
    empty = ok.filter("false")

    def boom():
        raise ValueError("broken")

    cks = [
        checks.Check("ok", lambda: ok, [("t", ("a",))], "m"),
        checks.Check("null", lambda: bad, [], "m"),
        checks.Check("empty", lambda: empty, [], "m"),
        checks.Check("error", boom, [], "m"),
        checks.Check("skip", lambda: ok, [("missing", ())], "m"),
        checks.Check("nomodule", lambda: ok, [], ""),
    ]
    verdicts, totals = checks.run_checks(spark, cks, lambda t, c: t != "missing")
    assert {r.check_name: r.verdict for r in verdicts.collect()} == {
        "ok": "PASS", "null": "FAIL", "empty": "FAIL", "error": "FAIL", "skip": "SKIP", "nomodule": "FAIL"
    }
    assert {r.verdict: r.checks for r in totals.collect()} == {"PASS": 1, "FAIL": 4, "SKIP": 1}


def test_checks_of_a_table_run_together_and_fail_alone(spark):
    tables = {
        "docs": spark.createDataFrame(
            [(1, None, "folder", "a"), (2, 1, "file", "b"), (3, 2, "file", "x"), (3, 9, "file", "1"), (None, None, "file", "2")],
            "id BIGINT, folder_id BIGINT, type STRING, code STRING",
        ),
        "notes": spark.createDataFrame([(1,), (3,), (3,), (8,), (None,)], "doc_id BIGINT"),
        "none": spark.createDataFrame([], "doc_id BIGINT"),
    }
    rows, is_folder = F.count(F.lit(1)), F.col("type") == "folder"
    suite = [
        checks.TableCheck("has rows", "docs", rows > 0, rows, module="m"),
        checks.TableCheck("unknown column", "docs", F.count("missing") > 0, rows, module="m"),
        checks.TableCheck("breaks", "docs", F.max(F.raise_error(F.col("code"))).isNull(), rows, module="m"),
        checks.TableCheck("codes differ", "docs", F.count_distinct("code") == rows, F.count_distinct("code"), module="m"),
        checks.TableCheck("no opinion", "docs", F.lit(None).cast("boolean"), F.max("type"), module="m"),
        checks.ReferenceCheck("notes have documents", "notes", "doc_id", "docs", module="m"),
        checks.ReferenceCheck("files have folders", "docs", "folder_id", "docs", where=~is_folder, valid=is_folder, module="m"),
        checks.ReferenceCheck("unknown reference", "notes", "missing", "docs", module="m"),
        checks.ReferenceCheck("nothing to find", "none", "doc_id", "docs", module="m"),
    ]
    verdicts, _ = checks.run_checks(spark, suite, lambda table, columns: True, tables.__getitem__)
    got = {r.check_name: (r.verdict, r.actual) for r in verdicts.collect()}
    assert list(got) == [c.name for c in suite]
    for broken in ("unknown column", "breaks", "unknown reference"):
        verdict, actual = got.pop(broken)
        assert verdict == "FAIL" and actual.startswith("error")
    assert got == {
        "has rows": ("PASS", "5"), "codes differ": ("PASS", "5"), "no opinion": ("FAIL", "folder"),
        "notes have documents": ("FAIL", "2"), "files have folders": ("FAIL", "3"), "nothing to find": ("PASS", "0"),
    }

    scans = []
    fine = [c for c in suite if c.name in got]
    checks.run_checks(spark, fine, lambda table, columns: True, lambda name: scans.append(name) or tables[name])
    assert sorted(scans) == ["docs", "docs", "none", "notes"]  # once for its own checks, once for all references


def test_match_keys_brute_force(spark):
    rnd = random.Random(7)
    # made-up key material for the test: random 40-byte strings sharing 32-byte prefixes
    prefixes = [bytes(rnd.randrange(256) for _ in range(32)) for _ in range(6)]
    certs = [(o, rnd.choice(prefixes) + b"cert") for o in range(1, 9)] + [(9, None), (10, b"short")]
    cands = []
    for kid in range(100, 160):
        owner = rnd.randrange(1, 11)
        payload = rnd.choice([rnd.choice(prefixes) + b"key", None, b"tiny", rnd.choice(prefixes)])
        cands.append((kid, owner, payload))
    cert_df = spark.createDataFrame(certs, "row_id BIGINT, payload BINARY")
    cand_df = spark.createDataFrame(cands, "id BIGINT, row_id BIGINT, payload BINARY")
    out, issues = credentials.match_keys(cert_df, cand_df)
    got = {r.row_id: (r.key_attachment_id, r.usable_keys) for r in out.collect()}
    expected = {}
    for owner, cp in certs:
        usable = [kid for kid, o, kp in cands if o == owner and cp and kp and len(cp) >= 32 and len(kp) >= 32 and cp[:32] == kp[:32]]
        expected[owner] = (min(usable) if usable else None, len(usable))
    assert got == expected
    linked = {v[0] for v in expected.values() if v[0] is not None}
    assert sorted(int(r.row_key) for r in issues.collect()) == sorted(k for k, _, _ in cands if k not in linked)


WEEK = [(d, h0, h1) for d in range(5) for h0, h1 in ((8, 12), (13, 17))]


def brute_working_hours(start, hours):
    """Walk the calendar interval by interval."""
    remaining = dt.timedelta(hours=hours)
    day = start.date()
    worked_dates = set()
    cur = start
    while True:
        if day.weekday() < 5:
            for h0, h1 in ((8, 12), (13, 17)):
                b = dt.datetime.combine(day, dt.time(h0))
                e = dt.datetime.combine(day, dt.time(h1))
                s = max(b, cur)
                if s >= e:
                    continue
                worked_dates.add(day)
                if e - s >= remaining:
                    return s + remaining, len(worked_dates)
                remaining -= e - s
        day += dt.timedelta(days=1)
        cur = dt.datetime.combine(day, dt.time(0))


def test_working_hours_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        start = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 30), microseconds=rnd.choice([0, 0, 123456]))
        rows.append((i, start, float(rnd.choice([1, 2, 3.5, 4, 8, 12, 40, 41, 0.25]))))
    rows.append((999, None, 3.0))
    df = spark.createDataFrame(rows, "id BIGINT, start TIMESTAMP_NTZ, hours DOUBLE")
    got = {r.id: (r.end_ts, r.days) for r in worktime.add_working_hours(df, "start", "hours", WEEK).collect()}
    for i, start, hours in rows:
        if start is None:
            assert got[i] == (None, None)
        else:
            assert got[i] == brute_working_hours(start, hours), (start, hours)
