"""Per-row operators on small frames built here, odd rows included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from snapshift.functions import encode_ref, pick_translation, ref_entity, ref_id, strict_base64_payload
from snapshift.operators import columns


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_rename_ignores_absent_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a INT, b INT")
    out = columns.rename_columns(df, {"a": "x", "missing": "y"})
    assert out.columns == ["x", "b"]
    assert out.count() == 1


def test_stash_move_copy_and_rerun(spark):
    df = spark.createDataFrame([(1, "S", Decimal("1.5")), (2, None, None)], "id INT, code STRING, rate DECIMAL(9,4)")
    once = columns.stash_columns(df, {"code": False, "rate": True})
    twice = columns.stash_columns(once, {"code": False, "rate": True})
    assert rows(once, "id", "code", "_legacy_code", "rate", "_legacy_rate") == [
        (1, None, "S", Decimal("1.5000"), Decimal("1.5000")),
        (2, None, None, None, None),
    ]
    assert rows(twice, *once.columns) == rows(once, *once.columns)
    restored = columns.restore_columns(once, ["code", "rate"])
    assert rows(restored, "id", "code", "rate") == rows(df, "id", "code", "rate")


def test_add_columns_keeps_existing(spark):
    df = spark.createDataFrame([(1, 5)], "id INT, sequence INT")
    out = columns.add_columns(df, {"sequence": ("int", 10), "flag": ("boolean", False), "alias": ("string", None)})
    assert rows(out, "id", "sequence", "flag", "alias") == [(1, 5, False, None)]
    assert dict(out.dtypes)["alias"] == "string"


def test_map_values_default_catches_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("A",)], "s STRING")
    kept = columns.map_values(df, "s", {"a": "x", "b": "x"})
    assert sorted(r.s for r in kept.collect() if r.s) == ["A", "x", "x"]
    defaulted = columns.map_values(df, "s", {"a": "x"}, default="other")
    assert sorted(r.s for r in defaulted.collect()) == ["other", "other", "other", "x"]


def test_rewrite_prefix_is_literal(spark):
    names = ["folder_1", "folderx1", "Folder_1", "folder_", None, "afolder_2"]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    out = [r.n for r in columns.rewrite_prefix(df, "n", "folder_", "document_").collect()]
    assert out == ["document_1", "folderx1", "Folder_1", "document_", None, "afolder_2"]


def test_recode_flag_null_is_false(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "ext BOOLEAN")
    out = [r.t for r in columns.recode_flag(df, "ext", "t", "portal", "internal").collect()]
    assert out == ["portal", "internal", "internal"]


def test_merge_flags_reports_disagreement(spark):
    df = spark.createDataFrame([(1, True, None), (2, None, None), (3, True, True), (4, False, True)], "id INT, a BOOLEAN, b BOOLEAN")
    out, issues = columns.merge_flags(df, ["a", "b"], "ab")
    assert rows(out, "id", "ab", "differed") == [(1, True, True), (2, False, False), (3, True, False), (4, True, True)]
    assert sorted(int(r.row_key) for r in issues.collect()) == [1, 4]


def test_split_by_discriminator(spark):
    df = spark.createDataFrame([(1, 5.0, "hourly"), (2, 6.0, "daily"), (3, 7.0, "monthly"), (4, 8.0, None)], "id INT, v DOUBLE, k STRING")
    out = columns.split_by_discriminator(df, "v", "k", {"hourly": "h", "daily": "d"})
    assert rows(out, "id", "h", "d") == [(1, 5.0, None), (2, None, 6.0), (3, None, None), (4, None, None)]


def test_rescale_reads_old_value(spark):
    df = spark.createDataFrame([(1, Decimal("25")), (2, Decimal("0.25")), (3, Decimal("1")), (4, None)], "id INT, l DECIMAL(9,4)")
    out = columns.rescale(df, "l", "l", 100, where=F.col("l") > 1, dtype="decimal(9,4)")
    assert rows(out, "id", "l") == [(1, Decimal("0.2500")), (2, Decimal("0.2500")), (3, Decimal("1.0000")), (4, None)]


def test_fill_period_clamps_month_end(spark):
    df = spark.createDataFrame(
        [(1, None, None, dt.datetime(2020, 2, 29, 10)), (2, dt.date(2021, 1, 1), None, dt.datetime(2020, 1, 31))],
        "id INT, s DATE, e DATE, c TIMESTAMP_NTZ",
    )
    out = columns.fill_period(df, "s", "e", "c", 12)
    assert rows(out, "id", "s", "e") == [
        (1, dt.date(2020, 2, 29), dt.date(2021, 2, 28)),
        (2, dt.date(2021, 1, 1), dt.date(2021, 1, 31)),
    ]


def test_update_where_null_predicate_changes_nothing(spark):
    df = spark.createDataFrame([(1, "open", None), (2, "open", dt.date(2020, 1, 1))], "id INT, s STRING, e DATE")
    out = columns.update_where(df, (F.col("s") == "open") & (F.col("e") < F.lit("2025-06-30").cast("date")), {"s": "close"})
    assert rows(out, "id", "s") == [(1, "open"), (2, "close")]


def test_tokens_laws(spark):
    df = spark.createDataFrame([(i, None if i % 3 else "f" * 32) for i in range(200)], "id INT, tok STRING")
    a = columns.assign_tokens(df, "tok", "id", "s3cret").collect()
    b = columns.assign_tokens(df.repartition(7), "tok", "id", "s3cret").collect()
    assert sorted(a) == sorted(b)
    new = [r.tok for r in a if r.id % 3]
    assert len(set(new)) == len(new) and all(len(t) == 32 and set(t) <= set("0123456789abcdef") for t in new)
    assert all(r.tok == "f" * 32 for r in a if r.id % 3 == 0)
    assert sorted(columns.assign_tokens(df, "tok", "id", "other").collect()) != sorted(a)


def test_pick_translation_order(spark):
    maps = [
        ({"en_US": "", "fr_FR": "x"}, ""),
        ({"fr_FR": "f", "de": "d"}, "d"),
        ({"nl_NL": "n", "de_DE": "g"}, "g"),
        ({}, "Unnamed"),
        (None, "Unnamed"),
    ]
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(maps)], "i INT, m MAP<STRING,STRING>")
    picked = df.select("i", pick_translation("m", "en_US", "Unnamed").alias("n")).collect()
    out = [r.n for r in sorted(picked)]
    assert out == [want for _, want in maps]


def test_refs_round_trip(spark):
    refs = ["product,12", "product,", "partner, 7", None, "x", "a,b", "product,-3", "p,12.5"]
    df = spark.createDataFrame([(r,) for r in refs], "r STRING")
    out = df.select("r", ref_entity("r").alias("e"), ref_id("r").alias("i")).collect()
    got = {r.r: (r.e, r.i) for r in out}
    assert got["product,12"] == ("product", 12)
    assert got["product,"] == ("product", None)
    assert got["partner, 7"] == ("partner", 7)
    assert got[None] == (None, None)
    assert got["a,b"] == ("a", None)
    assert got["p,12.5"] == ("p", None)
    back = df.select("r", encode_ref(ref_entity("r"), ref_id("r")).alias("b")).collect()
    for r in back:
        if r.r in ("product,12", "product,-3"):
            assert r.b == r.r


def test_strict_base64_against_python(spark):
    import base64
    import binascii

    # made-up payloads for the test: raw bytes, wrapped base64, broken text
    samples = [
        b"", None, b"aGVsbG8=", b"aGVs\nbG8=", b"aGVsbG8", b"aGVsbG8==", b"\xff\xfe\x00raw", b"  \n ",
        b"QUJD", b"QU=J", b"Zm9vYmFy\r\n", b"!!!!", base64.b64encode(bytes(range(256))),
    ]

    def expected(raw):
        if raw is None or raw == b"":
            return None
        text = bytes(ch for ch in raw if ch not in b" \t\n\r\x0b\x0c")
        try:
            decoded = base64.b64decode(text, validate=True)
        except (binascii.Error, ValueError):
            return raw
        return decoded or None

    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i INT, c BINARY")
    got = {r.i: (bytes(r.p) if r.p is not None else None) for r in df.select("i", strict_base64_payload("c").alias("p")).collect()}
    for i, s in enumerate(samples):
        assert got[i] == expected(s), (s, got[i])
