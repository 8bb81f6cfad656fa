"""Jobs write the tables that their step changes, next to the rows they return."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from snapshift.plans import contracts, decisions, documents, quality, registry
from snapshift.sources import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_namespace_map_writes_the_registry_without_repeated_names(spark, tmp_path, scale):
    base = data_dir(scale)
    moved = registry.apply_namespace_map(spark, base, str(tmp_path / "out"))
    after = read_table(spark, str(tmp_path / "out"), "registry")
    assert after.count() == moved.where("new_namespace IS NOT NULL").count()
    assert after.groupBy("namespace", "name").count().where("count > 1").count() == 0
    assert read_table(spark, str(tmp_path / "out"), "issues").count() >= moved.where("new_namespace IS NULL").count()


def test_retired_structures_and_rules_are_archived_and_pinned(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path / "out")
    retired = contracts.retire_pay_structure_rules(spark, base, out)
    assert retired.count() > 0
    rules = read_table(spark, out, "pay_rules")
    assert rules.count() == read_table(spark, base, "pay_rules").count()
    gone = retired.where("entity = 'payroll_rule'").select("id")
    assert rules.join(gone, "id", "left_semi").where("active").count() == 0
    named = read_table(spark, out, "registry").join(retired.select("entity", F.col("id").alias("row_id")), ["entity", "row_id"], "left_semi")
    assert named.count() == retired.agg(F.sum("external_ids")).first()[0]
    assert named.where("NOT coalesce(pinned, false)").count() == 0


def test_a_completed_access_table_keeps_every_right_given_by_hand(spark, tmp_path):
    base, out = data_dir("sf0.001"), str(tmp_path / "out")
    both = documents.reconcile_person_access(spark, base, out)
    after = read_table(spark, out, "person_access")
    assert after.count() == both.count()
    assert read_table(spark, base, "person_access").exceptAll(after).count() == 0


def test_folder_keys_are_rewritten_in_every_table(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path / "out")
    keys = documents.remap_all_folder_keys(spark, base, out)
    new = keys.where("table_name = 'files' AND column_name = 'folder_id'").select("id", F.col("new_key").alias("folder_id"))
    assert new.exceptAll(read_table(spark, out, "files").select("id", "folder_id")).count() == 0
    assert read_table(spark, out, "issues").count() == keys.where("NOT matched").count()


def test_open_decisions_name_each_record_once(spark):
    found = decisions.list_upgrade_issues(spark, data_dir("odd"))
    assert found.count() == found.distinct().count() > 0
    assert found.where("id IS NULL").count() == 0


def test_the_upgrade_keeps_links_visibility_and_rights(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = quality.audit_upgraded_documents(spark, data_dir("sf0.001"), out).collect()
    assert len(rows) == 7 and all(r["passed"] for r in rows)
    assert spark.read.parquet(f"{out}/wrong_facts.parquet").count() == 0
