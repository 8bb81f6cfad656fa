"""Laws that hold for any input: row counts kept by lookups, results independent
of partitioning, idempotent reruns.  Inputs are generated, with NULLs and
repeated keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapshift.operators import columns, lookups
from snapshift.operators.ids import positions

KEYS = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))
TARGET_ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 9))), min_size=0, max_size=25)
SOURCE_ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 9))), min_size=0, max_size=10)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, target, source):
    t = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(target)], "id BIGINT, fk BIGINT, v BIGINT")
    s = spark.createDataFrame(source, "k BIGINT, v BIGINT")
    return t, s


@SETTINGS
@given(target=TARGET_ROWS, source=SOURCE_ROWS)
def test_fill_from_keeps_rows_and_ignores_partitioning(spark, target, source):
    t, s = _frames(spark, target, source)
    out = lookups.fill_from(t, s, ("fk", "k"), {"v": "v"}, source_unique=False)
    again = lookups.fill_from(t.repartition(5), s.repartition(3), ("fk", "k"), {"v": "v"}, source_unique=False)
    rows = sorted(tuple(r) for r in out.collect())
    assert len(rows) == len(target)
    assert rows == sorted(tuple(r) for r in again.collect())
    expected = []
    for i, (k, v) in enumerate(target):
        matches = sorted((sv is None, sv) for sk, sv in source if sk is not None and sk == k)
        expected.append((i, k, v if v is not None or not matches else matches[0][1]))
    assert rows == sorted(expected)


@SETTINGS
@given(target=TARGET_ROWS, source=SOURCE_ROWS)
def test_remap_keys_keeps_rows(spark, target, source):
    t, _ = _frames(spark, target, [])
    seen, cw_rows = set(), []
    for k, v in source:
        if k is not None and k not in seen:
            seen.add(k)
            cw_rows.append((k, 100 + (v or 0)))
    cw = spark.createDataFrame(cw_rows, "old BIGINT, new BIGINT")
    out, issues = lookups.remap_keys(t, "fk", cw, "old", "new", "keep", matched="m")
    got = {r.id: (r.fk, r.m) for r in out.collect()}
    mapping = dict(cw_rows)
    assert got == {i: (mapping.get(k, k), k in mapping) for i, (k, _) in enumerate(target)}
    assert issues.count() == sum(1 for k, _ in target if k is not None and k not in mapping)


@SETTINGS
@given(groups=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), min_size=0, max_size=40))
def test_positions_ignore_partitioning(spark, groups):
    df = spark.createDataFrame([(i * 7 + 3, g) for i, g in enumerate(groups)], "id BIGINT, g STRING")
    a = sorted(tuple(r) for r in positions(df, "id", ["g"]).collect())
    b = sorted(tuple(r) for r in positions(df.repartition(4), "id", ["g"]).collect())
    assert a == b
    for g in set(groups):
        ranks = sorted(p for _, gg, p in a if gg == g)
        assert ranks == list(range(1, len(ranks) + 1))


@SETTINGS
@given(values=st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=3)), st.one_of(st.none(), st.integers(0, 5))), max_size=15))
def test_stash_is_idempotent(spark, values):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(values)], "id BIGINT, code STRING, n BIGINT")
    spec = {"code": False, "n": True}
    once = columns.stash_columns(df, spec)
    twice = columns.stash_columns(once, spec)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.select(*once.columns).collect())
    restored = columns.restore_columns(once, ["code", "n"]).select("id", "code", "n")
    assert sorted(tuple(r) for r in restored.collect()) == sorted(tuple(r) for r in df.collect())
    assert once.filter(F.col("code").isNotNull()).count() == 0


PROPERTY_ROWS = st.lists(
    st.tuples(
        st.integers(1, 4),                                   # record id
        st.one_of(st.none(), st.integers(1, 3), st.just(9)),  # tenant (9 is unknown)
        st.one_of(st.none(), st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 2))),
    ),
    max_size=20,
)


@SETTINGS
@given(rows=PROPERTY_ROWS)
def test_spread_to_tenants_matches_brute_force(spark, rows):
    from snapshift.operators.properties import record_rows, spread_to_tenants

    data = [
        (i + 1, "cost", "product", f"product,{rec}", tenant, "float", None, value, None, None, None)
        for i, (rec, tenant, value) in enumerate(rows)
    ]
    schema = (
        "id BIGINT, field STRING, entity STRING, record_ref STRING, tenant_id BIGINT, value_type STRING, "
        "value_integer BIGINT, value_float DOUBLE, value_text STRING, value_datetime TIMESTAMP_NTZ, value_reference STRING"
    )
    props = spark.createDataFrame(data, schema)
    tenants = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    got = {(r.record_id, r.tenant_id): r.value_float for r in spread_to_tenants(record_rows(props), tenants).collect()}
    expected = {}
    for rec in {r for r, _, _ in rows}:
        for tenant in (1, 2, 3):
            own = [(i, v) for i, (r, t, v) in enumerate(rows) if r == rec and t == tenant]
            shared = [(i, v) for i, (r, t, v) in enumerate(rows) if r == rec and t is None]
            if own:
                expected[(rec, tenant)] = max(own)[1]
            elif shared:
                expected[(rec, tenant)] = max(shared)[1]
    assert got == expected


EDGES = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), max_size=25)


@SETTINGS
@given(edges=EDGES, refs=st.sets(st.integers(1, 15), max_size=5), cands=st.sets(st.integers(1, 12), min_size=1, max_size=12))
def test_retain_referenced_matches_brute_force(spark, edges, refs, cands):
    from snapshift.operators.graph import retain_referenced

    cand_edges = sorted({(a, b) for a, b in edges if a in cands and b in cands})
    kept = {c for c in cands if c in refs}
    while True:
        more = {b for a, b in cand_edges if a in kept} - kept
        if not more:
            break
        kept |= more
    got = retain_referenced(
        spark.createDataFrame([(c,) for c in sorted(cands)], "id BIGINT"),
        spark.createDataFrame([(r,) for r in sorted(refs)], "target BIGINT"),
        spark.createDataFrame(cand_edges, "source BIGINT, target BIGINT"),
    )
    assert {r.id: r.kept for r in got.collect()} == {c: c in kept for c in cands}


@SETTINGS
@given(parents=st.lists(st.one_of(st.none(), st.integers(1, 15)), min_size=1, max_size=15))
def test_load_resolvable_matches_brute_force(spark, parents):
    from snapshift.operators.graph import load_resolvable

    table = {i + 1: p for i, p in enumerate(parents)}
    loaded = {}
    for node in sorted(table):
        p = table[node]
        loaded[node] = p is None or (p in loaded and p < node and loaded[p])
    got = load_resolvable(spark.createDataFrame(sorted(table.items()), "id BIGINT, parent_id BIGINT"))
    assert {r.id: r.loaded for r in got.collect()} == loaded
