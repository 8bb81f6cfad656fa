"""Property conversion rules and join operators on small frames built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from snapshift.operators import collapse, lookups, properties, rows

PROPS = (
    "id BIGINT, field STRING, entity STRING, record_ref STRING, tenant_id BIGINT, value_type STRING, "
    "value_integer BIGINT, value_float DOUBLE, value_text STRING, value_datetime TIMESTAMP_NTZ, value_reference STRING"
)


def prop(i, field, ref, tenant, vtype, integer=None, flt=None, text=None, when=None, reference=None, entity="product"):
    return (i, field, entity, ref, tenant, vtype, integer, flt, text, when, reference)


def test_spread_to_tenants_rules(spark):
    tenants = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    products = spark.createDataFrame([(10,), (11,), (12,)], "id BIGINT")
    folders = spark.createDataFrame([(500,)], "id BIGINT")
    data = [
        prop(1, "cost", "product,10", None, "float", flt=3.0),           # shared
        prop(2, "cost", "product,10", 1, "float", flt=5.5),              # own wins
        prop(3, "cost", "product,10", 2, "float"),                       # own NULL still wins
        prop(4, "cost", "product,11", 2, "float", flt=1.0),              # duplicate own rows: highest id wins
        prop(5, "cost", "product,11", 2, "float", flt=2.0),
        prop(6, "cost", "product,11", 9, "float", flt=9.0),              # unknown tenant ignored
        prop(7, "cost", "product,99", None, "float", flt=1.0),           # product missing
        prop(8, "cost", "product,", None, "float", flt=1.0),             # malformed
        prop(9, "cost", "partner,10", None, "float", flt=1.0),           # entity mismatch
        prop(10, "folder", "product, 12", 3, "many2one", reference="folder,777"),  # dangling reference keeps key
        prop(11, "folder", "product,12", 1, "many2one", reference="folder,500"),
    ]
    df = spark.createDataFrame(data, PROPS)
    valid = properties.record_rows(df, {"product": products}, {"folder": folders})
    out = {(r.record_id, r.field, r.tenant_id): (r.value_float, r.value_id) for r in properties.spread_to_tenants(valid, tenants).collect()}
    assert out == {
        (10, "cost", 1): (5.5, None),
        (10, "cost", 2): (None, None),
        (10, "cost", 3): (3.0, None),
        (11, "cost", 2): (2.0, None),
        (12, "folder", 3): (None, None),
        (12, "folder", 1): (None, 500),
    }


def test_property_defaults_invalid_reported(spark):
    data = [
        prop(1, "cost", None, None, "float", text="12,5"),
        prop(2, "cost", None, None, "float", flt=4.0),
        prop(3, "cost", None, 2, "float", flt=1.0),
        prop(4, "cost", None, 2, "float", text="bad"),
        prop(5, "note", None, None, "text", text="hello"),
        prop(6, "when", None, None, "datetime", when=dt.datetime(2025, 3, 3)),
    ]
    out, issues = properties.property_defaults(spark.createDataFrame(data, PROPS))
    got = {(r.field, r.tenant_id): (r.value_float, r.value_text, r.value_datetime) for r in out.collect()}
    assert got == {
        ("cost", None): (4.0, None, None),
        ("cost", 2): (1.0, None, None),
        ("note", None): (None, "hello", None),
        ("when", None): (None, None, dt.datetime(2025, 3, 3)),
    }
    assert sorted(int(r.row_key) for r in issues.collect()) == [1, 4]


def test_column_to_tenant_map(spark):
    tenants = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    df = spark.createDataFrame([(1, 5, 1), (2, 7, None), (3, 0, 1), (4, None, None)], "id BIGINT, v INT, t BIGINT")
    out = {r.id: r.v for r in properties.column_to_tenant_map(df, "v", "t", tenants).collect()}
    assert out == {1: {1: 5}, 2: {1: 7, 2: 7}}


def test_properties_to_column_lowest_tenant_shared_last(spark):
    df = spark.createDataFrame(
        [(1, 10, None, 5), (2, 10, 3, 6), (3, 10, 2, 7), (4, 10, 2, 8), (5, 11, None, 1), (6, 12, 1, None)],
        "id BIGINT, record_id BIGINT, tenant_id BIGINT, v BIGINT",
    )
    out = {r.record_id: r.v for r in properties.properties_to_column(df, "v").collect()}
    assert out == {10: 8, 11: 1}


def test_fill_from_flags_and_keeps_row_count(spark):
    t = spark.createDataFrame([(1, 10, None), (2, 11, 5), (3, 99, None), (4, None, None), (5, 12, None)], "id BIGINT, fk BIGINT, v BIGINT")
    s = spark.createDataFrame([(10, 7), (11, 8), (12, None)], "id BIGINT, v BIGINT")
    out = lookups.fill_from(t, s, ("fk", "id"), {"v": "v"}, mode="if_null", flag="filled")
    got = {r.id: (r.v, r.filled) for r in out.collect()}
    assert got == {1: (7, True), 2: (5, False), 3: (None, False), 4: (None, False), 5: (None, False)}


def test_fill_from_with_duplicate_source_keys(spark):
    t = spark.createDataFrame([(1, 10, None)], "id BIGINT, fk BIGINT, v BIGINT")
    s = spark.createDataFrame([(10, 7), (10, 3)], "id BIGINT, v BIGINT")
    out = lookups.fill_from(t, s, ("fk", "id"), {"v": "v"}, source_unique=False)
    assert [(r.id, r.v) for r in out.collect()] == [(1, 3)]


def test_remap_keys_only_crosswalk_decides(spark):
    t = spark.createDataFrame([(1, 5), (2, 6), (3, 100), (4, None)], "id BIGINT, fk BIGINT")
    cw = spark.createDataFrame([(5, 100), (6, 101)], "old BIGINT, new BIGINT")
    out, issues = lookups.remap_keys(t, "fk", cw, "old", "new", "keep", matched="m")
    assert sorted((r.id, r.fk, r.m) for r in out.collect()) == [(1, 100, True), (2, 101, True), (3, 100, False), (4, None, False)]
    assert [r.detail for r in issues.collect()] == ["100"]
    nulled, _ = lookups.remap_keys(t, "fk", cw, "old", "new", "null")
    assert sorted((r.id, r.fk) for r in nulled.collect()) == [(1, 100), (2, 101), (3, None), (4, None)]


def test_resolve_codes_ignores_blank_and_zero(spark):
    t = spark.createDataFrame([(1, " 1005 "), (2, "0"), (3, ""), (4, "777"), (5, None)], "id BIGINT, code STRING")
    cat = spark.createDataFrame([(50, "1005")], "id BIGINT, code STRING")
    out, issues = lookups.resolve_codes(t, "code", cat, "code", "id", "catalog_id")
    assert sorted((r.id, r.catalog_id, r.unmatched) for r in out.collect()) == [
        (1, 50, False), (2, None, False), (3, None, False), (4, None, True), (5, None, False)
    ]
    assert issues.count() == 1


def test_link_parents_within_scope(spark):
    t = spark.createDataFrame(
        [(1, 1, "a", "start"), (2, 1, "b", "a"), (3, 2, "a", "x"), (4, 2, "c", "a"), (5, 2, "d", None)],
        "id BIGINT, scope BIGINT, k STRING, pk STRING",
    )
    out = {r.id: r.parent for r in lookups.link_parents(t, "scope", "k", "pk", "id", "parent").collect()}
    assert out == {1: None, 2: 1, 3: None, 4: 3, 5: None}


def test_convert_units_examples(spark):
    factors = {"m": "1", "km": "0.001", "mi": "0.000621371192"}
    df = spark.createDataFrame(
        [(1, 1500, "m"), (2, 10, "mi"), (3, 30, "km"), (4, 2500, "m"), (5, 100, "m"), (6, None, "m"), (7, None, None), (8, 40, None)],
        "id BIGINT, r INT, u STRING",
    )
    to_km = {r.id: (r.r, r.u) for r in lookups.convert_units(df, "r", "u", factors, "km", "km").collect()}
    assert to_km == {1: (2, "km"), 2: (16, "km"), 3: (30, "km"), 4: (3, "km"), 5: (1, "km"), 6: (1, "km"), 7: (None, "km"), 8: (40, "km")}
    to_mi = {r.id: r.r for r in lookups.convert_units(df, "r", "u", factors, "mi", "km").collect()}
    assert to_mi[1] == 1 and to_mi[2] == 10 and to_mi[3] == 19


def test_apply_settings_ignores_blank_and_disallowed(spark):
    users = spark.createDataFrame([(1, "en_US", True), (2, "fr_FR", False)], "id BIGINT, lang STRING, ok BOOLEAN")
    settings = spark.createDataFrame([("a", "de_DE"), ("b", "  "), ("c", "xx_XX")], "key STRING, value STRING")
    out = lookups.apply_settings(users, settings, {"a": "lang", "b": "digest", "c": "other", "d": "absent"}, F.col("ok"), ["de_DE", "en_US"])
    assert sorted((r.id, r.lang, r.digest, r.other, r.absent) for r in out.collect()) == [
        (1, "de_DE", None, None, None), (2, "fr_FR", None, None, None)
    ]


def test_flag_any_and_exists(spark):
    t = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    s = spark.createDataFrame([(1, "url"), (1, "binary"), (None, "x")], "folder_id BIGINT, type STRING")
    out = lookups.flag_any(lookups.flag_if_exists(t, s, ("id", "folder_id"), "has"), s, F.col("type") == "url", "any")
    assert sorted(tuple(r) for r in out.collect()) == [(1, True, True), (2, False, True)]
    none = lookups.flag_any(t, s.filter("false"), F.col("type") == "url", "any")
    assert [r.any for r in none.collect()] == [False, False]


def test_repoint_to_representative(spark):
    products = spark.createDataFrame(
        [(1, "SKU-1", False), (2, "sku-1 ", True), (3, "SKU-1", True), (4, None, True), (5, "SKU-2", False)],
        "id BIGINT, code STRING, active BOOLEAN",
    )
    files = spark.createDataFrame([(10, 1), (11, 3), (12, 4), (13, 99), (14, 5)], "id BIGINT, res_id BIGINT")
    out = lookups.repoint_to_representative(files, "res_id", products, F.upper(F.trim("code")), [collapse.first_if(F.col("active")), F.col("id")])
    assert sorted(tuple(r) for r in out.collect()) == [(10, 2), (11, 2), (12, 4), (13, 99), (14, 5)]


def test_best_child_per_attribute_group(spark):
    kids = spark.createDataFrame(
        [
            (1, 7, "open", dt.date(2020, 1, 1), Decimal("10"), None),
            (2, 7, "close", dt.date(2024, 1, 1), Decimal("20"), Decimal("25")),
            (3, 7, "OPEN", None, None, Decimal("0")),
            (4, 8, "draft", None, Decimal("5"), None),
            (5, 8, "draft", None, Decimal("6"), None),
        ],
        "id BIGINT, emp BIGINT, state STRING, d DATE, rate DECIMAL(9,4), loading DECIMAL(9,4)",
    )
    parents = spark.createDataFrame([(7,), (8,), (9,)], "emp BIGINT")
    order = [collapse.first_if(F.col("state") == "open"), *collapse.latest_date(F.col("d")), F.col("id")]
    out = collapse.fill_from_best_child(
        parents, kids, "emp",
        [({"cid": "id"}, None), ({"rate": "rate"}, F.col("rate").isNotNull()), ({"loading": "loading"}, F.col("loading").isNotNull())],
        order,
    )
    got = {r.emp: (r.cid, r.rate, r.loading) for r in out.collect()}
    assert got == {7: (1, Decimal("10.0000"), Decimal("25.0000")), 8: (4, Decimal("5.0000"), None), 9: (None, None, None)}


def test_merge_catalog_and_fresh_ids(spark):
    cat = spark.createDataFrame([(1, "11111111", "A", False), (5, "22222222", "B", False)], "id BIGINT, code STRING, name STRING, active BOOLEAN")
    codes = spark.createDataFrame([("11111111",), ("33333333",), ("33333333",), ("00000001",)], "code STRING")
    out = {r.code: (r.id, r.active, r.inserted, r.name) for r in rows.merge_catalog(cat, codes, order_col=F.col("code").cast("bigint")).collect()}
    assert out == {
        "11111111": (1, True, False, "A"),
        "22222222": (5, False, False, "B"),
        "00000001": (6, True, True, None),
        "33333333": (7, True, True, None),
    }


def test_find_or_create_parent_null_safe_keys(spark):
    parents = spark.createDataFrame(
        [(1, 1, None, True, dt.datetime(2020, 1, 1)), (2, 1, None, True, dt.datetime(2021, 1, 1)), (3, 2, 5, False, dt.datetime(2022, 1, 1))],
        "id BIGINT, t BIGINT, o BIGINT, active BOOLEAN, create_date TIMESTAMP_NTZ",
    )
    orphans = spark.createDataFrame(
        [(10, 1, None, dt.datetime(2023, 1, 1)), (11, 2, 5, dt.datetime(2023, 1, 1)), (12, 3, None, dt.datetime(2023, 5, 1)), (13, 3, None, dt.datetime(2023, 2, 1))],
        "id BIGINT, t BIGINT, o BIGINT, create_date TIMESTAMP_NTZ",
    )
    order = [collapse.first_if(F.col("active")), *collapse.latest_timestamp(F.col("create_date"))]
    linked, placeholders = rows.find_or_create_parent(orphans, parents, ["t", "o"], order, dst="folder_id")
    assert sorted((r.id, r.folder_id, r.placeholder) for r in linked.collect()) == [
        (10, 2, False), (11, 3, False), (12, None, True), (13, None, True)
    ]
    ph = placeholders.collect()
    assert [(r.t, r.o, r.id, r.create_date, r.active) for r in ph] == [(3, None, 4, dt.datetime(2023, 5, 1), False)]


def test_tenant_fallback_join_agrees_with_literal_list(spark, monkeypatch):
    tenants = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    products = spark.createDataFrame([(10,), (11,)], "id BIGINT")
    data = [
        prop(1, "cost", "product,10", None, "float", flt=3.0),
        prop(2, "cost", "product,10", 1, "float", flt=5.5),
        prop(3, "cost", "product,11", 2, "float"),
        prop(4, "cost", "product,11", 9, "float", flt=9.0),
    ]
    df = spark.createDataFrame(data, PROPS)
    plain = spark.createDataFrame([(1, 5, 1), (2, 7, None), (3, 0, 1)], "id BIGINT, v INT, t BIGINT")

    def run():
        spread = properties.spread_to_tenants(properties.record_rows(df, {"product": products}), tenants)
        maps = properties.column_to_tenant_map(plain, "v", "t", tenants)
        return (
            sorted((r.record_id, r.tenant_id, r.value_float) for r in spread.collect()),
            sorted((r.id, sorted(r.v.items())) for r in maps.collect()),
        )

    literal = run()
    monkeypatch.setattr(properties, "TENANT_LIST_LIMIT", 1)
    assert run() == literal
    assert literal[0] == [(10, 1, 5.5), (10, 2, 3.0), (10, 3, 3.0), (11, 2, None)]
    assert literal[1] == [(1, [(1, 5)]), (2, [(1, 7), (2, 7), (3, 7)])]


def test_collapse_if_single_counts_partners(spark):
    owners = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    bridge = spark.createDataFrame([(2, 20), (3, 30), (3, 31), (3, 31)], "owner BIGINT, member BIGINT")
    out = collapse.collapse_if_single(owners, bridge, "owner", "member", "single", "partners")
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, 0), (2, 20, 1), (3, None, 2)]


def test_fk_to_bridge_modes(spark):
    t = spark.createDataFrame([(1, 10), (2, 20), (3, None), (2, 21)], "owner BIGINT, fk BIGINT")
    bridge = spark.createDataFrame([(2, 20), (4, 40)], "owner_id BIGINT, member_id BIGINT")
    by_pair = sorted(tuple(r) for r in rows.fk_to_bridge(t, "owner", "fk", bridge, skip="pair").collect())
    by_owner = sorted(tuple(r) for r in rows.fk_to_bridge(t, "owner", "fk", bridge, skip="owner").collect())
    assert by_pair == [(1, 10), (2, 20), (2, 21), (4, 40)]
    assert by_owner == [(1, 10), (2, 20), (4, 40)]


def test_tenant_map_fallback_keeps_map_columns(spark, monkeypatch):
    tenants = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    df = spark.createDataFrame(
        [(1, {"en_US": "a"}, 5, 1), (2, {"en_US": "b"}, 7, None), (3, None, 0, None)],
        "id BIGINT, name MAP<STRING,STRING>, v INT, t BIGINT",
    )
    monkeypatch.setattr(properties, "TENANT_LIST_LIMIT", 1)
    out = {r.id: (r.name, r.v) for r in properties.column_to_tenant_map(df, "v", "t", tenants).collect()}
    assert out == {1: ({"en_US": "a"}, {1: 5}), 2: ({"en_US": "b"}, {1: 7, 2: 7})}


def test_best_path_keeps_one_value_a_key_and_avoids_dead_ends(spark):
    roads = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "a"), (3, None), (None, "b"), (4, "b"), (4, "b")], "start BIGINT, via STRING")
    ends = spark.createDataFrame([("b", 9, True), ("b", 7, True), ("b", 2, False), ("c", 8, True), ("c", None, True)], "via STRING, goal BIGINT, open BOOLEAN")
    path = lookups.best_at_end([(roads, "start", "via", None), (ends, "via", "goal", F.col("open"))])
    assert sorted(map(tuple, path.collect())) == [(1, 7), (4, 7)]
    targets = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, 4, 5), (4, None, None), (4, 4, None)], "id BIGINT, start BIGINT, goal BIGINT")
    filled = lookups.fill_from(targets, path, ("start", "key"), {"goal": "value"})
    assert sorted((r.id, r.goal or 0) for r in filled.collect()) == [(1, 7), (2, 0), (3, 5), (4, 0), (4, 7)]
