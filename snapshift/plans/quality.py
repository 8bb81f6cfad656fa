"""Data-quality checks on a snapshot, and the verification suite after an upgrade."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.operators import checks
from snapshift.operators.checks import AnyCheck, Check, ReferenceCheck, TableCheck
from snapshift.operators.issues import union_all
from snapshift.session import persist, scratch_path
from snapshift.sources import Snapshot, publish, read_table

CONTRACT_STATES = ["draft", "open", "close", "cancel"]
FILE_TYPES = ["binary", "url", "empty"]


def _t(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    return read_table(spark, snapshot_dir, name)


def check_constraints(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Duplicate codes, missing required values and values outside their domain."""
    def t(name: str) -> DataFrame:
        return _t(spark, snapshot_dir, name)

    return checks.check_constraints(
        unique={
            "code_catalog.code unique": (t("code_catalog"), ["code"]),
            "products.code unique": (t("products"), ["code"]),
            "registry.name unique": (t("registry"), ["namespace", "name"]),
        },
        not_null={"contracts.name required": (t("contracts"), "name")},
        domain={
            "contracts.state domain": (t("contracts"), "state", CONTRACT_STATES),
            "files.type domain": (t("files"), "type", FILE_TYPES),
        },
    )


CHECK_CONSTRAINTS_SQL = """
SELECT 'code_catalog.code unique' AS check_name,
       (SELECT count(*) FROM (SELECT code FROM code_catalog WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'products.code unique',
       (SELECT count(*) FROM (SELECT code FROM products WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1))
UNION ALL SELECT 'registry.name unique',
       (SELECT count(*) FROM (SELECT namespace, name FROM registry WHERE namespace IS NOT NULL AND name IS NOT NULL
                              GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'contracts.name required', (SELECT count(*) FROM contracts WHERE name IS NULL)
UNION ALL SELECT 'contracts.state domain',
       (SELECT count(*) FROM contracts WHERE state IS NOT NULL AND state NOT IN ('draft', 'open', 'close', 'cancel'))
UNION ALL SELECT 'files.type domain',
       (SELECT count(*) FROM files WHERE type IS NOT NULL AND type NOT IN ('binary', 'url', 'empty'))
"""


def orphan_references(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per foreign key: links and links whose target row does not exist."""
    def t(name: str) -> DataFrame:
        return _t(spark, snapshot_dir, name)

    folders = t("folders").select("id")
    users = t("users").select("id")
    registry = t("registry")
    refs = {
        "files.folder_id": (t("files"), F.col("folder_id")),
        "folders.parent_id": (t("folders"), F.col("parent_id")),
        "group_grants.folder_id": (t("group_grants"), F.col("folder_id")),
        "files.owner_id": (t("files"), F.col("owner_id")),
        "messages.author_id": (t("messages"), F.col("author_id")),
        "registry.folder": (registry.filter(F.col("entity") == "folder"), F.col("row_id")),
    }
    targets = {
        "files.folder_id": folders, "folders.parent_id": folders, "group_grants.folder_id": folders,
        "files.owner_id": users, "messages.author_id": users, "registry.folder": folders,
    }
    return checks.check_references(refs, targets)


ORPHAN_REFERENCES_SQL = """
SELECT 'files.folder_id' AS reference, count(folder_id) AS links,
       count_if(folder_id IS NOT NULL AND folder_id NOT IN (SELECT id FROM folders)) AS orphans FROM files
UNION ALL SELECT 'folders.parent_id', count(parent_id),
       count_if(parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM folders)) FROM folders
UNION ALL SELECT 'group_grants.folder_id', count(folder_id),
       count_if(folder_id IS NOT NULL AND folder_id NOT IN (SELECT id FROM folders)) FROM group_grants
UNION ALL SELECT 'files.owner_id', count(owner_id),
       count_if(owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM users)) FROM files
UNION ALL SELECT 'messages.author_id', count(author_id),
       count_if(author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM users)) FROM messages
UNION ALL SELECT 'registry.folder', count(row_id),
       count_if(row_id IS NOT NULL AND row_id NOT IN (SELECT id FROM folders)) FROM registry WHERE entity = 'folder'
"""


def _one(df: DataFrame, passed: Column, actual: Column) -> DataFrame:
    return df.groupBy().agg(passed.alias("passed"), actual.cast("string").alias("actual"))


def upgrade_checks(spark: SparkSession, snapshot_dir: str, t: Callable[[str], DataFrame]) -> list[AnyCheck]:
    """The verification suite over an upgraded snapshot, whose tables ``t`` gives by name.

    Some checks also read the old snapshot, to compare before and after.
    """
    from snapshift.plans import catalog, contracts, documents, properties

    def old(name: str) -> DataFrame:
        return _t(spark, snapshot_dir, name)

    def fresh_ids() -> DataFrame:
        mx = old("files").agg(F.max("id").alias("m"))
        cw = t("folder_crosswalk").crossJoin(F.broadcast(mx))
        return _one(cw, (F.count_distinct("new_id") == F.count(F.lit(1))) & F.coalesce(F.min(F.col("new_id") > F.col("m")), F.lit(True)), F.count(F.lit(1)))

    def folder_rows() -> DataFrame:
        folded = t("files").filter(F.col("type") == "folder")
        return _one(folded, (F.count_if(F.col("name").isNull()) == 0) & (F.count(F.lit(1)) == t("folder_crosswalk").count()), F.count(F.lit(1)))

    def open_ended_stay_open() -> DataFrame:
        endless = old("contracts").filter((F.col("state") == "open") & F.col("date_end").isNull()).select("id")
        closed = t("contracts").filter(F.col("state") == contracts.STATE_CODES["close"]).join(endless, "id", "left_semi")
        return _one(closed, F.count(F.lit(1)) == 0, F.count(F.lit(1)))

    def attachments_kept() -> DataFrame:
        lost = old("attachments").select("id", "checksum").exceptAll(t("attachments").select("id", "checksum"))
        return _one(lost, F.count(F.lit(1)) == 0, F.count(F.lit(1)))

    def group_copy() -> DataFrame:
        diff = documents.compare_group_members(spark, snapshot_dir)
        return _one(diff, F.coalesce(F.sum("removed") == 0, F.lit(True)), F.coalesce(F.sum("removed"), F.lit(0)))

    def coverage() -> DataFrame:
        olds = properties.valid_record_rows(spark, snapshot_dir).filter(F.col("tenant_id").isNotNull())
        cov = checks.check_map_coverage(olds, t("property_values"), ["entity", "record_id", "field", "tenant_id"], "field")
        return _one(cov, F.coalesce(F.sum("missing") == 0, F.lit(True)), F.coalesce(F.sum("missing"), F.lit(0)))

    def retired_removed() -> DataFrame:
        retired = catalog.remove_obsolete_records(spark, snapshot_dir).filter(F.col("outcome") == "deleted").select("product_id")
        res = checks.check_removed(retired, t("products"), t("registry"), "product")
        return res.select("passed", F.concat_ws("/", "retired", "left_in_table", "left_in_registry").alias("actual"))

    def employee_loadings() -> DataFrame:
        terms = contracts.migrate_employee_contract_terms(spark, snapshot_dir)
        return _one(terms, F.count_if(F.col("loading") > 1) == 0, F.count_if(F.col("loading").isNotNull()))

    def tags_named() -> DataFrame:
        tags = _t(spark, snapshot_dir, "tags")
        return _one(tags, F.count_if(F.col("name").isNull()) == 0, F.count(F.lit(1)))

    everything, folder = F.count(F.lit(1)), F.col("type") == "folder"

    def none(name: str, table: str, wrong: Column, needs: list, module: str, actual: Column | None = None) -> TableCheck:
        """No row of the table is wrong; shows the number of wrong rows unless told otherwise."""
        return TableCheck(name, table, F.count_if(wrong) == 0, F.count_if(wrong) if actual is None else actual, needs, module)

    unique_tokens = (F.count_if(F.col("access_token").isNull()) == 0) & (F.count_distinct("access_token") == everything)
    official = F.trim("catalog_code").rlike(catalog.CATALOG_CODE_PATTERN)
    created = F.col("status") == "created"
    docs = [("folders", ("id", "name", "parent_id")), ("files", ("id", "folder_id", "access_token"))]
    return [
        TableCheck("access tokens unique and set", "files", unique_tokens, everything, docs, "documents"),
        Check("folder ids fresh and distinct", fresh_ids, docs, "documents"),
        Check("every folder became a named file row", folder_rows, docs, "documents"),
        ReferenceCheck(
            "access rows point at file rows", "file_access", "doc_id", "files",
            needs=[*docs, ("group_grants", ("folder_id",))], module="documents",
        ),
        ReferenceCheck(
            "folder messages point at file rows", "messages", "row_id", "files", where=F.col("entity") == "file",
            needs=[*docs, ("messages", ("entity", "row_id"))], module="documents",
        ),
        ReferenceCheck(
            "attached records point at file rows", "files", "res_id", "files", where=F.col("res_entity") == "file",
            needs=docs, module="documents",
        ),
        ReferenceCheck(
            "property folders point at folder rows", "property_values", "value_id", "files",
            where=(F.col("field") == "default_folder") & F.col("value_id").isNotNull(), valid=folder,
            needs=[*docs, ("properties", ("value_reference",))], module="documents",
        ),
        Check("open-ended contracts stay open", open_ended_stay_open, [("contracts", ("state", "date_end"))], "payroll"),
        Check("attachments are kept", attachments_kept, [("attachments", ("id", "checksum"))], "base"),
        ReferenceCheck(
            "files keep their folder after folding", "files", "folder_id", "files", where=F.col("type") != "folder", valid=folder,
            needs=docs, module="documents",
        ),
        Check("write groups also read", group_copy, [("group_grants", ("folder_id", "group_id", "role"))], "documents"),
        none("legacy and exported names gone", "registry", F.col("namespace").isin("docs_legacy", "__export__"), [("registry", ("namespace", "name"))], "base"),
        Check("property values covered", coverage, [("properties", ("record_ref", "tenant_id"))], "base"),
        none("contract states recoded", "contracts", F.col("state").isin(*contracts.STATE_CODES), [("contracts", ("state",))], "payroll"),
        none("loadings are fractions", "contracts", F.col("leave_loading") > 1, [("contracts", ("loading",))], "payroll"),
        Check("employee loadings are fractions", employee_loadings, [("contracts", ("employee_id", "loading"))], "payroll"),
        none("user types set", "users", F.col("user_type").isNull(), [("users", ("external",))], "base", everything),
        Check("retired products removed", retired_removed, [("registry", ("namespace", "name")), ("products", ("id",))], "stock"),
        none(
            "official codes resolve", "products", official & F.col("catalog_id").isNull(),
            [("products", ("catalog_code",)), ("code_catalog", ("code",))], "stock",
        ),
        none(
            "certificates carry content", "certificates", created & F.col("payload").isNull(),
            [("attachments", ("entity", "field", "content"))], "certificate", F.count_if(created),
        ),
        Check("tags named", tags_named, [("tags", ("id", "name"))], "documents"),
    ]


def audit_upgraded_documents(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Folder links, visibility and personal rights of the old documents, looked up in the written upgrade.

    One row per check with the facts checked and those missing or different
    afterwards.  The wrong facts are written next to the upgraded tables as ``wrong_facts``.
    """
    from snapshift.plans import documents, properties, upgrade

    out_dir = out_dir or scratch_path(spark, "audited-upgrade")
    new = publish(upgrade.upgrade_snapshot_tables(spark, snapshot_dir), "upgrade", out_dir)
    old = {name: _t(spark, snapshot_dir, name) for name in ("files", "folders", "messages")}
    moved = new["folder_crosswalk"].join(new["files"].where("type = 'folder'").select(F.col("id").alias("new_id")), "new_id", "left_semi")
    docs = new["files"].select(
        F.col("id").alias("new_doc"), "folder_id", "parent_id", "access_internal", F.when(F.col("res_entity") == "file", F.col("res_id")).alias("res_id")
    )

    def keyed(rows: DataFrame, key: str) -> DataFrame:
        """Rows whose old folder exists, with the file row expected in its place."""
        known = rows.join(old["folders"].select(F.col("id").alias("__known")), F.col(key) == F.col("__known"), "left_semi")
        targets = moved.select(F.col("id").alias("__old"), F.col("new_id").alias("expected"))
        return known.join(targets, F.col(key) == F.col("__old"), "left").drop("__old")

    def facts(name: str, table: str, rows: DataFrame, actual: str, key: str | Column = "id") -> DataFrame:
        right = F.coalesce(F.col("expected") == F.col(actual), F.lit(False))
        key = F.col(key) if isinstance(key, str) else key
        return rows.select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), key.cast("string").alias("id"), right.alias("right"))

    by_file = F.col("id") == F.col("new_doc")
    in_folder = keyed(old["files"].select("id", F.col("folder_id").alias("key")), "key").join(docs, by_file, "left")
    attached = old["files"].where("res_entity = 'folder'").select("id", F.col("res_id").alias("key"))
    new_row = moved.select("id", F.col("new_id").alias("row"))
    parents = keyed(old["folders"].select("id", F.col("parent_id").alias("key")), "key").join(new_row, "id", "left")
    threads = keyed(old["messages"].where("entity = 'folder'").select("id", F.col("row_id").alias("key")).distinct(), "key")
    new_threads = new["messages"].where("entity = 'file'").select("id", "row_id").distinct()
    record = ["entity", "record_id", "field", "tenant_id"]
    values = properties.convert_tenant_properties(spark, snapshot_dir).where("field = 'default_folder' AND value_id IS NOT NULL")
    new_values = new["property_values"].select(*record, F.col("value_id").alias("actual"))

    is_folder = F.col("kind") == "folder"
    seen = documents.folder_visibility(spark, snapshot_dir).select("kind", "id", F.col("access_internal").alias("expected"))
    seen = seen.join(new_row, is_folder & (seen["id"] == new_row["id"]), "left").select("kind", seen["id"], "expected", "row")
    seen = seen.withColumn("row", F.when(is_folder, F.col("row")).otherwise(F.col("id")))
    by_hand = read_table(spark, snapshot_dir, "person_access").select("kind", "doc_id", "person_id")
    rights = documents.expand_folder_grants(spark, snapshot_dir).join(by_hand, ["kind", "doc_id", "person_id"], "left_anti")
    rights = rights.select("kind", "doc_id", "person_id", F.col("role").alias("expected"))
    rights = rights.join(new_row, is_folder & (F.col("doc_id") == new_row["id"]), "left").withColumn(
        "row", F.when(is_folder, F.col("row")).otherwise(F.col("doc_id"))
    ).drop("id")
    granted = new["file_access"].select(F.col("doc_id").alias("row"), "person_id", F.col("role").alias("actual"))

    found = [
        facts("files.folder_id", "files", in_folder, "folder_id"),
        facts("folders.parent_id", "folders", parents.join(docs, F.col("row") == F.col("new_doc"), "left"), "parent_id"),
        facts("files.res_id", "files", keyed(attached, "key").join(docs, by_file, "left"), "res_id"),
        facts("messages.row_id", "messages", threads.join(new_threads, "id", "left"), "row_id"),
        facts("default_folder", "properties", keyed(values, "value_id").join(new_values, record, "left"), "actual", F.concat_ws(",", *record)),
        facts("visibility", "files", seen.join(docs, F.col("row") == F.col("new_doc"), "left"), "access_internal", F.concat_ws(",", "kind", "id")),
        facts("rights", "file_access", rights.join(granted, ["row", "person_id"], "left"), "actual", F.concat_ws(",", "kind", "doc_id", "person_id")),
    ]
    checked = persist(union_all(found))
    publish({"wrong_facts": checked.where(~F.col("right")).drop("right")}, "audit", out_dir)
    names = ["files.folder_id", "folders.parent_id", "files.res_id", "messages.row_id", "default_folder", "visibility", "rights"]
    counts = checked.groupBy("check_name").agg(F.count("*").alias("checked"), F.count_if(~F.col("right")).alias("wrong"))
    all_checks = spark.createDataFrame([(n,) for n in names], "check_name STRING").join(counts, "check_name", "left")
    all_checks = all_checks.fillna(0, ["checked", "wrong"])
    return all_checks.withColumn("passed", (F.col("checked") > 0) & (F.col("wrong") == 0))


def verify_upgraded_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """PASS, FAIL or SKIP per check of the upgrade suite over the upgraded snapshot,
    then one totals row per verdict."""
    from snapshift.plans import upgrade

    snap = Snapshot.load(spark, snapshot_dir)
    new = publish(upgrade.upgrade_snapshot_tables(spark, snapshot_dir), "upgraded")
    suite = upgrade_checks(spark, snapshot_dir, new.__getitem__)
    verdicts, totals = checks.run_checks(spark, suite, lambda t, c: snap.has(t, *c), new.__getitem__)
    totals = totals.select(
        F.lit("total").alias("check_name"), F.lit(None).cast("string").alias("module"), "verdict",
        F.col("checks").cast("string").alias("actual"),
    )
    return verdicts.unionByName(totals)
