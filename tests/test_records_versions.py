"""Records extracted from their owners, merged catalogues, members of groups, and versions that are written again."""

import pytest
from conftest import data_dir

from snapshift.operators import checks, rows
from snapshift.plans import registry, snapshots, units
from snapshift.sources import current_version, read_table, replace_version, write_snapshot
from sqlcompare import spark_rows


def test_a_version_is_replaced_whole(spark, tmp_path):
    out = str(tmp_path / "v2")
    with pytest.raises(FileNotFoundError):
        current_version(spark, out)
    one, two = spark.range(5), spark.range(3)
    replace_version({"a": one, "b": one}, out)
    first = current_version(spark, out)
    replace_version({"a": two}, out)
    second = current_version(spark, out)
    assert [r.id for r in read_table(spark, second, "a").orderBy("id").collect()] == [0, 1, 2]
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_table(spark, second, "b").count()
    assert read_table(spark, first, "b").count() == 5  # whoever still reads the old tables can finish


def test_a_run_that_stops_halfway_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "v2")
    replace_version({"a": spark.range(5)}, out)
    broken = spark.range(3).selectExpr("raise_error('made-up failure') AS id")
    with pytest.raises(Exception, match="made-up failure"):
        replace_version({"a": spark.range(1), "b": broken}, out)
    assert read_table(spark, current_version(spark, out), "a").count() == 5
    replace_version({"a": spark.range(2)}, out)
    assert read_table(spark, current_version(spark, out), "a").count() == 2


def test_snapshot_written_twice_reads_as_one(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path / "v2")
    counts = [{r.table_name: r.rows for r in snapshots.write_snapshot(spark, base, out).collect()} for _ in range(2)]
    assert counts[0] == counts[1]
    for name in ("registry", "folders"):
        back, before = read_table(spark, current_version(spark, out), name), read_table(spark, base, name)
        assert back.schema == before.schema and sorted(map(str, spark_rows(back)[1])) == sorted(map(str, spark_rows(before)[1]))


def test_templates_are_written_once(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path / "out")
    found = units.extract_appraisal_templates(spark, base, out).collect()
    new = {r.template_id for r in found if r.source == "new"}
    templates = {r.id: r for r in read_table(spark, out, "appraisal_templates").collect()}
    assert new and set(templates) == new
    for r in found:
        if r.source in ("new", "tenant") and r.template_id in templates:
            assert (templates[r.template_id].employee_feedback, templates[r.template_id].manager_feedback) == (r.employee_feedback, r.manager_feedback)
    again = units.extract_appraisal_templates(spark, out, str(tmp_path / "again")).collect()
    assert {r.id: r.template_id for r in again} == {r.id: r.template_id for r in found}
    assert not [r for r in again if r.source == "new"]


def test_rules_are_released_once(spark, tmp_path):
    base, out = data_dir("sf0.01"), str(tmp_path / "out")
    found = registry.release_retired_rules(spark, base, out).collect()
    write_snapshot({"group_grants": read_table(spark, base, "group_grants")}, out)
    again = registry.release_retired_rules(spark, out, str(tmp_path / "again")).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in found if not r.released)
    assert any(r.released for r in found)


def test_outsiders(spark):
    owners = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id bigint")
    bridge = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 5), (2, None), (9, 5), (None, 7)], "owner bigint, member bigint")
    found = checks.count_outsiders(owners, "id", bridge, "owner", "member", bridge["member"] == 5).collect()
    assert {r.id: (r.members, r.outsiders) for r in found} == {1: (2, 1), 2: (1, 0), 3: (0, 0), None: (0, 0)}


def test_used_types_are_offered(spark):
    catalog = spark.createDataFrame(
        [(1, "A", "a", False, False, True), (2, "A", "a2", True, False, True), (3, "B", "b", False, False, False), (4, None, "n", False, False, True)],
        "id bigint, code string, name string, offered boolean, endless boolean, active boolean",
    )
    users = spark.createDataFrame(
        [(10, "A", "x", True), (11, "A", "y", False), (12, "C", "first", None), (13, "C", "later", True), (14, None, "z", True)],
        "id bigint, code string, name string, endless boolean",
    )
    merged, linked = rows.merge_used_types(catalog, users, "code", "name", "offered", "endless")
    assert {r.id: (r.code, r.name, r.offered, r.endless, r.users, r.added) for r in merged.collect()} == {
        1: ("A", "a", True, True, 2, False),
        2: ("A", "a2", True, False, 0, False),
        3: ("B", "b", False, False, 0, False),
        4: (None, "n", False, False, 0, False),
        5: ("C", "first", True, False, 2, True),
    }
    assert {r.id: r.type_id for r in linked.collect()} == {10: 1, 11: 1, 12: 5, 13: 5, 14: None}


def test_translated_columns_load_alike_from_maps_json_and_plain_text(spark, tmp_path):
    texts = {
        1: '{"en_US": "Inbox", "fr_FR": "R\\u00e9ception"}', 2: "Plain, {not} JSON", 3: None, 4: "{}", 5: '{"en_US": null}',
        6: "{broken", 7: "", 8: "[1]",
    }
    maps = {
        1: {"en_US": "Inbox", "fr_FR": "R\u00e9ception"}, 2: {"en_US": "Plain, {not} JSON"}, 3: None, 4: {}, 5: {"en_US": None},
        6: {"en_US": "{broken"}, 7: {"en_US": ""}, 8: {"en_US": "[1]"},
    }
    for form, names, kind in (("text", texts, "STRING"), ("map", maps, "MAP<STRING,STRING>")):
        spark.createDataFrame(list(names.items()), f"id BIGINT, name {kind}").write.parquet(str(tmp_path / form / "tags.parquet"))
        tags = read_table(spark, str(tmp_path / form), "tags")
        assert tags.columns == ["id", "name"]
        assert {r.id: r.name for r in tags.collect()} == maps
