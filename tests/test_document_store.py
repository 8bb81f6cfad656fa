"""The whole document-store upgrade holds together: every row carried over,
ids unique, every access row and message points at a row that exists."""

from pyspark.sql import functions as F

from conftest import data_dir
from snapshift.plans import documents
from snapshift.sources import read_table


def test_document_store_integrity(spark):
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        t = documents.migrate_document_store_tables(spark, base)
        files, access, messages = t["files"], t["file_access"], t["messages"]
        old_files = read_table(spark, base, "files").count()
        old_folders = read_table(spark, base, "folders").select("id").distinct().count()
        assert files.count() == old_files + old_folders
        assert files.select("id").distinct().count() == files.count()
        assert files.filter(F.col("access_token").isNull()).count() == 0
        assert files.filter(F.col("type") == "folder").count() == old_folders
        ids = files.select(F.col("id").alias("doc_id"))
        assert access.join(ids, "doc_id", "left_anti").count() == 0
        folder_msgs = messages.filter(F.col("entity") == "file").select(F.col("row_id").alias("doc_id"))
        assert folder_msgs.join(ids, "doc_id", "left_anti").count() == 0
        assert messages.count() == read_table(spark, base, "messages").count()
        assert t["registry"].filter(F.col("namespace") == "docs_legacy").count() == 0


def test_retirement_pins_what_history_refers_to(spark, tmp_path):
    from snapshift.plans import contracts

    base, out = data_dir("odd"), str(tmp_path / "out")
    retired = {r.id: (r.structure_code, r.moved) for r in contracts.retire_pay_structure(spark, base, out).collect()}
    after = {r.id: r.structure_code for r in read_table(spark, out, "contracts").collect()}
    assert retired and all(after[i] == code == ("STD" if moved else "APPR") for i, (code, moved) in retired.items())
    assert len(after) == read_table(spark, base, "contracts").count()
    structures = read_table(spark, out, "pay_structures")
    gone = structures.where("code = 'APPR'")
    assert gone.count() > 0 and gone.where("active").count() == 0 and structures.where("code = 'STD' AND active").count() > 0
    named = read_table(spark, out, "registry").where("entity = 'payroll_structure'").join(gone.select(F.col("id").alias("row_id")), "row_id")
    assert named.count() > 0 and named.where("NOT coalesce(pinned, false)").count() == 0


def test_whole_upgrade_is_consistent(spark):
    from snapshift.plans import catalog, upgrade

    base = data_dir("sf0.001")
    t = upgrade.upgrade_snapshot_tables(spark, base)
    old = {n: read_table(spark, base, n).count() for n in ("users", "contracts", "files", "folders", "products")}
    assert t["users"].count() == old["users"] and t["contracts"].count() == old["contracts"]
    placeholders = documents.relink_orphan_files(spark, base)[1].count()
    assert t["files"].count() == old["files"] + old["folders"] + placeholders
    folder_ids = t["files"].filter(F.col("type") == "folder").select(F.col("id").alias("folder_id"))
    assert t["files"].filter(F.col("type") != "folder").join(folder_ids, "folder_id", "left_anti").count() == 0
    deleted = catalog.remove_obsolete_records(spark, base).filter(F.col("outcome") == "deleted").count()
    assert t["products"].count() == old["products"] - deleted
    namespaces = {r.namespace for r in t["registry"].select("namespace").distinct().collect()}
    assert "docs_legacy" not in namespaces and "__export__" not in namespaces
    assert t["contracts"].filter(F.col("leave_loading") > 1).count() == 0
    assert t["contracts"].filter(F.col("state").isin("draft", "open", "close", "cancel")).count() == 0
    assert set(t["issues"].columns) == {"operator", "table_name", "row_key", "reason", "detail"}
    assert t["attachments"].count() == read_table(spark, base, "attachments").count()
    assert t["certificates"].filter((F.col("status") == "created") & F.col("payload").isNull()).count() == 0


def test_whole_upgrade_keeps_links_and_open_contracts(spark):
    from snapshift.plans import quality

    base = data_dir("sf0.01")
    verdicts = {r["check_name"]: (r["verdict"], r["actual"]) for r in quality.verify_upgraded_snapshot(spark, base).collect()}
    for name in (
        "attached records point at file rows", "property folders point at folder rows", "open-ended contracts stay open",
        "attachments are kept", "certificates carry content", "folder messages point at file rows",
    ):
        assert verdicts[name][0] == "PASS", (name, verdicts[name])


def test_error_while_a_check_runs_fails_that_check_only(spark):
    from snapshift.operators.checks import Check, run_checks

    broken = Check("broken", lambda: spark.sql("SELECT raise_error('no') IS NULL AS passed, '1' AS actual"), module="m")
    fine = Check("fine", lambda: spark.sql("SELECT true AS passed, '1' AS actual"), module="m")
    verdicts, _ = run_checks(spark, [broken, fine], lambda table, columns: True)
    assert {r["check_name"]: r["verdict"] for r in verdicts.collect()} == {"broken": "FAIL", "fine": "PASS"}


def test_whole_upgrade_runs_on_odd_rows(spark):
    from snapshift.plans import upgrade

    base = data_dir("odd")
    t = upgrade.upgrade_snapshot_tables(spark, base)
    for name, df in t.items():
        df.write.format("noop").mode("overwrite").save()
    assert t["messages"].count() == read_table(spark, base, "messages").count()
    assert t["files"].select("id").distinct().count() == t["files"].count()
    # rights given by hand, pay structures and rules come along, with the retirement applied
    crosswalk = t["folder_crosswalk"].select(F.lit("folder").alias("kind"), F.col("id").alias("doc_id"), "new_id")
    by_hand = read_table(spark, base, "person_access").join(crosswalk, ["kind", "doc_id"], "left")
    by_hand = by_hand.withColumn("doc_id", F.coalesce("new_id", "doc_id")).select("doc_id", "person_id", "role")
    lost = by_hand.exceptAll(t["file_access"].select("doc_id", "person_id", "role"))
    gone = t["issues"].filter(F.col("table_name") == "person_access").count()
    assert lost.count() == gone < by_hand.count()
    assert t["file_access"].groupBy("doc_id", "person_id").count().filter("count > 1").count() == 0
    for name in ("pay_structures", "pay_rules"):
        assert t[name].count() == read_table(spark, base, name).count()
    assert t["pay_structures"].filter("code = 'APPR' AND active").count() == 0
