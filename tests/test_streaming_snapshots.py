"""Streaming reply window against the batch answer; snapshot load and write round trips."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sqlcompare import normalize
from snapshift.plans.messages import last_customer_message
from snapshift.sources import SNAPSHOT_SCHEMAS, Snapshot, read_table, write_snapshot
from snapshift.streaming import read_reply_window, start_reply_window

MESSAGES = SNAPSHOT_SCHEMAS["messages"]


def rows_of(df):
    """The multiset of rows, maps and binaries included."""
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


def _message(i, entity, row_id, author, date=None):
    return (i, entity, row_id, author, "comment", date, "hi", False)


def test_stream_matches_batch_with_late_repeated_rows_and_resume(spark):
    users = spark.createDataFrame(
        [(1, True), (2, False), (3, None), (4, True)], "id BIGINT, external BOOLEAN"
    )
    # made-up chat messages for the test, split over files delivered out of order
    batches = [
        [_message(10, "chat", 1, 1), _message(11, "chat", 1, 2), _message(12, "chat", 2, 4)],
        [_message(9, "chat", 1, 1), _message(10, "chat", 1, 1), _message(13, "folder", 1, 1)],
        [_message(20, "chat", 3, 3), _message(21, "chat", 2, None), _message(8, "chat", 2, 4)],
    ]
    extra = [[_message(30, "chat", 1, 4), _message(31, "chat", 4, 1), _message(30, "chat", 1, 4)]]
    root = tempfile.mkdtemp(prefix="reply-window-test-")
    source = os.path.join(root, "source")
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(os.path.join(source, f"part{n}"))
    src = os.path.join(source, "*")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    start_reply_window(spark, src, users, sink, ckpt).awaitTermination()
    first = {r.row_id: r.last_message_id for r in read_reply_window(spark, sink).collect()}
    assert first == {1: 10, 2: 12}
    for n, rows in enumerate(extra, len(batches)):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(os.path.join(source, f"part{n}"))
    start_reply_window(spark, src, users, sink, ckpt).awaitTermination()
    resumed = {r.row_id: r.last_message_id for r in read_reply_window(spark, sink).collect()}
    all_rows = spark.createDataFrame([r for b in batches + extra for r in b], MESSAGES)
    customers = users.filter(F.col("external") == F.lit(True))
    batch = all_rows.filter(F.col("entity") == "chat").join(customers.withColumnRenamed("id", "author_id"), "author_id")
    expected = {r.row_id: r.m for r in batch.groupBy("row_id").agg(F.max("id").alias("m")).collect()}
    assert resumed == expected == {1: 30, 2: 12, 4: 31}


def test_stream_on_odd_snapshot_equals_batch(spark):
    from snapshift.streaming import stream_last_customer_message

    base = data_dir("odd")
    streamed = sorted(tuple(r) for r in stream_last_customer_message(spark, base).collect())
    batched = sorted(tuple(r) for r in last_customer_message(spark, base).collect())
    assert streamed == batched


def test_backlog_of_small_files_takes_one_batch(spark, tmp_path):
    from snapshift.streaming import stream_last_customer_message

    # made-up chat messages for the test
    log = [_message(i, "chat", i % 3, 1 + i % 2) for i in range(12)]
    spark.createDataFrame(log, MESSAGES).repartition(6).write.parquet(str(tmp_path / "messages.parquet"))
    users = spark.createDataFrame([(1, True), (2, False)], "id BIGINT, external BOOLEAN")
    users.write.parquet(str(tmp_path / "users.parquet"))
    result = stream_last_customer_message(spark, str(tmp_path))
    assert {r.row_id: r.last_message_id for r in result.collect()} == {0: 6, 1: 10, 2: 8}
    assert result.inputFiles() and all("/epoch=0/" in f for f in result.inputFiles())


def test_load_snapshot_report_and_missing_required(spark, tmp_path):
    report = {r.table_name: r for r in Snapshot.load(spark, data_dir("sf0.001")).report().collect()}
    assert report["tags"].present is False and report["tags"].rows is None and report["tags"].missing_columns is None
    assert report["folders"].present and report["folders"].missing_columns == []
    assert report["files"].rows == spark.read.parquet(os.path.join(data_dir("sf0.001"), "files.parquet")).count()
    partial = tmp_path / "snap"
    read_table(spark, data_dir("sf0.001"), "tenants").drop("currency").write.parquet(str(partial / "tenants.parquet"))
    with pytest.raises(FileNotFoundError):
        Snapshot.load(spark, str(partial))
    snap = Snapshot.load(spark, str(partial), required={"tenants": SNAPSHOT_SCHEMAS["tenants"]})
    assert snap.status["tenants"].missing_columns == ["currency"]
    assert not snap.has("tenants", "currency") and snap.has("tenants", "id")


def test_write_snapshot_round_trip(spark, tmp_path):
    base = data_dir("odd")
    snap = Snapshot.load(spark, base)
    before = {n: os.stat(os.path.join(base, f"{n}.parquet")).st_mtime for n in SNAPSHOT_SCHEMAS}
    out = str(tmp_path / "v2")
    tables = {n: snap[n] for n in SNAPSHOT_SCHEMAS}
    write_snapshot(tables, out)
    # a second write into the same version is refused and leaves the first intact
    with pytest.raises(Exception):
        write_snapshot(tables, out)
    for name, df in tables.items():
        back = read_table(spark, out, name)
        assert back.schema == df.schema
        assert rows_of(back) == rows_of(df)
    assert before == {n: os.stat(os.path.join(base, f"{n}.parquet")).st_mtime for n in SNAPSHOT_SCHEMAS}


def test_property_conversion_run_resumes_from_ledger(spark, tmp_path):
    from snapshift.plans import properties

    base = data_dir("sf0.001")
    out = str(tmp_path / "conversion")
    fields = {(r.entity, r.field) for r in read_table(spark, base, "properties").select("entity", "field").distinct().collect()}
    # a stop after the first two fields: seed the ledger with them
    seeded = sorted(fields)[:2]
    spark.createDataFrame(
        [(e, f, "properties", 0, 0, "before-the-stop") for e, f in seeded], properties.LEDGER_SCHEMA
    ).write.parquet(out + "/ledger")
    ledger = {(r.entity, r.field): r.records for r in properties.run_property_conversion(spark, base, out).collect()}
    assert set(ledger) == fields
    values = properties.read_conversion(spark, out)
    converted = {(r.entity, r.field) for r in values.select("entity", "field").distinct().collect()}
    assert converted == fields - set(seeded)
    expected = properties.convert_tenant_properties(spark, base).join(
        spark.createDataFrame(seeded, "entity STRING, field STRING"), ["entity", "field"], "left_anti"
    )
    assert values.count() == expected.count()
    again = properties.run_property_conversion(spark, base, out)
    assert again.count() == len(fields)


def test_converted_values_are_computed_once(spark):
    from snapshift.plans import properties

    base = data_dir("sf0.001")
    tables = properties.convert_tenant_property_tables(spark, base)
    files = tables["values"].inputFiles()
    assert files and not any(f.endswith("/properties.parquet") for f in files)
    assert rows_of(tables["values"]) == rows_of(properties.convert_tenant_properties(spark, base))


def test_relink_orphan_files_to_placeholders(spark):
    from snapshift.plans import documents

    base = data_dir("sf0.001")
    final, new_folders = documents.relink_orphan_files(spark, base)
    linked = documents.find_or_create_folder(spark, base)
    assert final.count() == linked.count()
    assert final.filter("folder_id IS NULL").count() == 0
    ids = {r.id for r in new_folders.collect()}
    assert {r.folder_id for r in final.filter("placeholder").collect()} <= ids
    top = read_table(spark, base, "folders").agg(F.max("id")).first()[0]
    assert all(i > top for i in ids) and not any(r.active for r in new_folders.collect())


def test_certificate_consolidation_reuses_on_rerun(spark, tmp_path):
    from snapshift.plans import attachments

    base = data_dir("sf0.001")
    out = str(tmp_path / "certs")
    first = {r.status: r.records for r in attachments.run_certificate_consolidation(spark, base, out).collect()}
    second = {r.status: r.records for r in attachments.run_certificate_consolidation(spark, base, out).collect()}
    assert first.get("created", 0) > 0 and "reused" not in first
    assert second.get("reused") == first["created"] and "created" not in second
    assert second.get("failed") == first.get("failed")
    records = spark.read.parquet(out + "/certificates")
    assert records.count() == first["created"] and records.select("id").distinct().count() == first["created"]
    assert spark.read.parquet(out + "/crosswalk").count() == first["created"]


def test_file_store_fills_missing_content(spark, tmp_path):
    import hashlib

    from snapshift.sources.filestore import attach_store_content, read_file_store

    # made-up stored files for the test: two good entries and one damaged entry
    blobs = [b"first file", b"second file"]
    for blob in blobs:
        digest = hashlib.sha1(blob).hexdigest()
        (tmp_path / digest[:2]).mkdir(exist_ok=True)
        (tmp_path / digest[:2] / digest).write_bytes(blob)
    bad = hashlib.sha1(b"original").hexdigest()
    (tmp_path / bad[:2]).mkdir(exist_ok=True)
    (tmp_path / bad[:2] / bad).write_bytes(b"tampered")
    store = read_file_store(spark, str(tmp_path))
    assert sorted(r.checksum for r in store.collect()) == sorted(hashlib.sha1(b).hexdigest() for b in blobs)
    rows = spark.createDataFrame(
        [(1, None, hashlib.sha1(blobs[0]).hexdigest()), (2, b"inline", hashlib.sha1(blobs[1]).hexdigest()), (3, None, bad), (4, None, None)],
        "id BIGINT, content BINARY, checksum STRING",
    )
    got = {r.id: (bytes(r.content) if r.content is not None else None) for r in attach_store_content(rows, store).collect()}
    assert got == {1: blobs[0], 2: b"inline", 3: None, 4: None}


def test_checkpoint_root_prefers_the_session_setting(spark):
    from snapshift.session import CHECKPOINT_CONF, PRIVATE_ROOT_CONF, checkpoint_root, scratch_path

    root = checkpoint_root(spark)
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    assert root == (configured.rstrip("/") if configured else spark.conf.get(PRIVATE_ROOT_CONF))
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root + "/job-")
