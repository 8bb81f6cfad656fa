"""Document-store upgrade: folders become file rows, rights become per person.

The old version keeps folders and files in two tables with group rights on
folders.  The new version keeps one table of files, where a folder is a file
of type 'folder', with per-person access rows and a visibility per row.  The
jobs below are the steps of that upgrade and the checks around it;
``migrate_document_store`` chains them into one run that writes the new
snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.functions import null_as_false, pick_translation
from snapshift.operators import access, checks, collapse, columns, graph, lookups, rows
from snapshift.operators.collapse import first_if, latest_timestamp
from snapshift.operators.ids import allocate_ids, max_id
from snapshift.operators.issues import issue_rows, union_all
from snapshift.operators.registry import merge_namespaces
from snapshift.session import persist, scratch_path
from snapshift.sources import publish, read_table, write_snapshot

SYSTEM_USER = 1
ADMIN_GROUP = 2
UNNAMED_FILE = "Unnamed"
UNNAMED_FOLDER = "Unnamed Folder"
PREFERRED_LANG = "en_US"
TOKEN_SECRET_CONF = "spark.snapshift.tokenSecret"
# columns the new folder schema needs: name -> (type, default)
NEW_FOLDER_COLUMNS = {
    "access_via_link": ("string", "none"),
    "is_pinned": ("boolean", False),
    "alias_name": ("string", None),
    "sequence": ("int", 10),
}
# category of a root folder (its en_US name) -> column holding the root's id
ROOT_CATEGORY_COLUMNS = {"Finance": "finance_root_id", "HR": "hr_root_id", "Legal": "legal_root_id"}
# standard root folders every active tenant must have
STANDARD_ROOT_FOLDERS = ["Inbox", "Payroll", "Signatures"]
ARCHIVE_FOLDER = "Archive"


def _t(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    return read_table(spark, snapshot_dir, name)


def _en_name(col: str = "name") -> Column:
    return F.try_element_at(F.col(col), F.lit(PREFERRED_LANG))


# ---------------------------------------------------------------- schema and defaults


def add_missing_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Folders with the columns the new schema needs; existing ones untouched."""
    out = columns.add_columns(_t(spark, snapshot_dir, "folders"), NEW_FOLDER_COLUMNS)
    return out.select("id", *NEW_FOLDER_COLUMNS)


ADD_MISSING_COLUMNS_SQL = """
SELECT id, 'none' AS access_via_link, false AS is_pinned, CAST(NULL AS VARCHAR) AS alias_name, sequence
FROM folders
"""


def fill_file_defaults(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """File name and owner that the new schema requires."""
    f = _t(spark, snapshot_dir, "files")
    out = columns.fill_defaults(f, {"name": ["url", F.lit(UNNAMED_FILE)], "owner_id": [F.lit(SYSTEM_USER)]})
    return out.select("id", "name", "owner_id")


FILL_FILE_DEFAULTS_SQL = """
SELECT id, coalesce(name, url, 'Unnamed') AS name, coalesce(owner_id, 1) AS owner_id FROM files
"""


def token_secret(spark: SparkSession) -> str:
    """The secret behind generated access tokens.

    Deployments set ``spark.snapshift.tokenSecret``.  Without it, a random
    secret is drawn once and kept in the session, so reruns in one session
    agree while tokens stay unguessable.
    """
    secret = spark.conf.get(TOKEN_SECRET_CONF, None)
    if not secret:
        import secrets

        secret = secrets.token_hex(32)
        spark.conf.set(TOKEN_SECRET_CONF, secret)
    return secret


def assign_access_tokens(spark: SparkSession, snapshot_dir: str, secret: str | None = None) -> DataFrame:
    """Every file without an access token gets a unique 32-hex token."""
    f = _t(spark, snapshot_dir, "files")
    out = columns.assign_tokens(f, "access_token", "id", secret or token_secret(spark))
    return out.select("id", "access_token")


def pick_folder_name(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Translated folder name to one plain text."""
    out = columns.pick_name(_t(spark, snapshot_dir, "folders"), "name", PREFERRED_LANG, UNNAMED_FOLDER)
    return out.select("id", "name")


PICK_FOLDER_NAME_SQL = """
SELECT id,
  CASE WHEN name IS NULL OR cardinality(name) = 0 THEN 'Unnamed Folder'
       WHEN map_contains(name, 'en_US') THEN name['en_US']
       ELSE name[(SELECT k FROM unnest(map_keys(name)) t(k) ORDER BY strlen(k), k LIMIT 1)] END AS name
FROM folders
"""


def inherit_folder_tenant(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Files without a tenant take their folder's tenant; ``filled`` marks them."""
    f = _t(spark, snapshot_dir, "files")
    d = _t(spark, snapshot_dir, "folders")
    out = lookups.fill_from(f, d, ("folder_id", "id"), {"tenant_id": "tenant_id"}, mode="if_null", flag="filled")
    return out.select("id", "tenant_id", "filled")


INHERIT_FOLDER_TENANT_SQL = """
SELECT f.id, coalesce(f.tenant_id, d.tenant_id) AS tenant_id,
       (f.tenant_id IS NULL AND d.tenant_id IS NOT NULL) AS filled
FROM files f LEFT JOIN folders d ON f.folder_id = d.id
"""


def detach_children(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Direct children of 'Archive' folders become roots."""
    d = _t(spark, snapshot_dir, "folders")
    given = d.filter(_en_name() == ARCHIVE_FOLDER).select("id")
    return graph.detach_children(d, given).select("id", "parent_id")


DETACH_CHILDREN_SQL = """
SELECT id, CASE WHEN parent_id IN (SELECT id FROM folders WHERE name['en_US'] = 'Archive') THEN NULL
                ELSE parent_id END AS parent_id
FROM folders
"""


def merge_own_only_flags(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The two own-documents-only flags merged into one; folders whose flags differed are written as issues."""
    out, issues = columns.merge_flags(
        _t(spark, snapshot_dir, "folders"), ["own_only_read", "own_only_write"], "own_only", table="folders"
    )
    out = publish({"folders": out, "issues": issues}, "own-only-flags")["folders"]
    return out.select("id", "own_only", "differed")


MERGE_OWN_ONLY_FLAGS_SQL = """
SELECT id, coalesce(own_only_read, false) OR coalesce(own_only_write, false) AS own_only,
       coalesce(own_only_read, false) <> coalesce(own_only_write, false) AS differed
FROM folders
"""


def dedupe_folder_names(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Identical translated folder names made distinct with ' (n)'."""
    return collapse.dedupe_names(_t(spark, snapshot_dir, "folders"), "name").select("id", "name")


DEDUPE_FOLDER_NAMES_SQL = """
WITH ranked AS (
  SELECT id, name, row_number() OVER (PARTITION BY list_sort(map_entries(name)) ORDER BY id) AS n FROM folders
)
SELECT id, CASE WHEN n = 1 THEN name
  ELSE map_from_entries(list_transform(map_entries(name),
         lambda e: {'key': e.key, 'value': e.value || ' (' || CAST(n AS VARCHAR) || ')'})) END AS name
FROM ranked
"""

# ---------------------------------------------------------------- folding folders into files


def folder_crosswalk(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Folder id -> new file id (``id``, ``new_id``), persisted before use.

    The n-th folder by id gets the largest file id plus n.
    """
    return crosswalk_for(_t(spark, snapshot_dir, "folders"), _t(spark, snapshot_dir, "files"))


def crosswalk_for(folders: DataFrame, files: DataFrame) -> DataFrame:
    """The folder crosswalk for given folder and file tables."""
    return allocate_ids(folders.select("id"), "id", max_id(files), keep=False)


def allocate_new_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """New file ids for the folders being folded into files."""
    return folder_crosswalk(spark, snapshot_dir).select(F.col("id").alias("folder_id"), "new_id")


ALLOCATE_NEW_IDS_SQL = """
SELECT id AS folder_id, (SELECT max(id) FROM files) + row_number() OVER (ORDER BY id) AS new_id FROM folders
"""


def remap_folder_key_tables(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    """Files, folders and messages with folder keys rewritten to the new file ids.

    Unmatched old values are kept; ``issues`` lists them with table, row and value.
    """
    cw = folder_crosswalk(spark, snapshot_dir)
    files, i1 = lookups.remap_keys(_t(spark, snapshot_dir, "files"), "folder_id", cw, "id", "new_id", "keep", table="files", matched="matched")
    folders, i2 = lookups.remap_keys(_t(spark, snapshot_dir, "folders"), "parent_id", cw, "id", "new_id", "keep", table="folders")
    msgs = _t(spark, snapshot_dir, "messages")
    messages, i3 = lookups.remap_keys(msgs, "row_id", cw, "id", "new_id", "keep", table="messages", where=F.col("entity") == "folder")
    return {"files": files, "folders": folders, "messages": messages, "issues": union_all([i1, i2, i3])}


def remap_folder_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each file's folder key rewritten through the crosswalk, unmatched kept.

    Folders and messages are remapped and written with the files, unmatched keys as issues.
    """
    return publish(remap_folder_key_tables(spark, snapshot_dir), "folder-keys")["files"].select("id", "folder_id", "matched")


REMAP_FOLDER_KEYS_SQL = """
WITH cw AS (SELECT id AS old, (SELECT max(id) FROM files) + row_number() OVER (ORDER BY id) AS new FROM folders)
SELECT f.id, coalesce(cw.new, f.folder_id) AS folder_id, cw.new IS NOT NULL AS matched
FROM files f LEFT JOIN cw ON f.folder_id = cw.old
"""


def remap_all_folder_keys(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every key that names a folder, with its new value; a key without a crosswalk entry stays as it is.

    Writes files, folders and messages with the new keys, the entity of attached records and
    messages following them, and the unmatched keys as issues.
    """
    cw = folder_crosswalk(spark, snapshot_dir)
    tables = {name: _t(spark, snapshot_dir, name) for name in ("files", "folders", "messages")}
    places = [
        ("files", "folder_id", None), ("files", "res_id", "res_entity"), ("folders", "parent_id", None), ("messages", "row_id", "entity"),
    ]
    keys = []
    for name, col, entity in places:
        rows_ = tables[name].filter(F.col(col).isNotNull() & (F.lit(True) if entity is None else F.col(entity) == "folder"))
        key = rows_.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "id", F.col(col).alias("old_key"))
        keys.append(key.distinct() if name == "messages" else key)
    keys, _ = lookups.remap_keys(union_all(keys).withColumn("new_key", F.col("old_key")), "new_key", cw, "id", "new_id", matched="matched")
    keys = persist(keys)
    files, _ = lookups.remap_keys(tables["files"], "folder_id", cw, "id", "new_id")
    folders, _ = lookups.remap_keys(tables["folders"], "parent_id", cw, "id", "new_id")
    unmatched = issue_rows(
        keys.filter(~F.col("matched")), "remap_keys", F.col("table_name"), "id",
        F.concat(F.lit("no crosswalk entry for "), F.col("column_name")), "old_key",
    )
    publish(
        {
            "files": lookups.retarget_refs(files, "res_entity", "res_id", "folder", "file", cw, "id", "new_id"),
            "folders": folders,
            "messages": lookups.retarget_refs(tables["messages"], "entity", "row_id", "folder", "file", cw, "id", "new_id"),
            "issues": unmatched,
        },
        "all-folder-keys", out_dir,
    )
    return keys


REMAP_ALL_FOLDER_KEYS_SQL = """
WITH cw AS (SELECT id AS old, (SELECT max(id) FROM files) + row_number() OVER (ORDER BY id) AS new FROM folders),
k AS (
  SELECT 'files' AS table_name, 'folder_id' AS column_name, id, folder_id AS old_key FROM files WHERE folder_id IS NOT NULL
  UNION ALL SELECT 'files', 'res_id', id, res_id FROM files WHERE res_entity = 'folder' AND res_id IS NOT NULL
  UNION ALL SELECT 'folders', 'parent_id', id, parent_id FROM folders WHERE parent_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'messages', 'row_id', id, row_id FROM messages WHERE entity = 'folder' AND row_id IS NOT NULL
)
SELECT k.*, coalesce(cw.new, k.old_key) AS new_key, cw.new IS NOT NULL AS matched FROM k LEFT JOIN cw ON cw.old = k.old_key
"""


def unresolved_refs_after_remap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rows whose folder link is lost when unmatched keys are set to NULL."""
    cw = folder_crosswalk(spark, snapshot_dir)
    parts = []
    for table, col in (("files", "folder_id"), ("folders", "parent_id")):
        t = _t(spark, snapshot_dir, table)
        remapped, _ = lookups.remap_keys(t.withColumn("__before", F.col(col)), col, cw, "id", "new_id", "null", table=table)
        parts.append(checks.unresolved_refs(remapped, "__before", col, table=table))
    return union_all(parts)


UNRESOLVED_REFS_AFTER_REMAP_SQL = """
SELECT 'files' AS table_name, id, folder_id AS old_value FROM files
WHERE folder_id IS NOT NULL AND folder_id NOT IN (SELECT id FROM folders)
UNION ALL
SELECT 'folders', id, parent_id FROM folders
WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM folders)
"""


def retarget_folder_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Folder messages re-pointed to the file rows that replace the folders."""
    cw = folder_crosswalk(spark, snapshot_dir)
    msgs = _t(spark, snapshot_dir, "messages").select("id", "entity", "row_id").distinct()
    return lookups.retarget_refs(msgs, "entity", "row_id", "folder", "file", cw, "id", "new_id")


RETARGET_FOLDER_MESSAGES_SQL = """
WITH cw AS (SELECT id AS old, (SELECT max(id) FROM files) + row_number() OVER (ORDER BY id) AS new FROM folders),
m AS (SELECT DISTINCT id, entity, row_id FROM messages)
SELECT m.id, CASE WHEN cw.new IS NOT NULL THEN 'file' ELSE m.entity END AS entity,
       coalesce(cw.new, m.row_id) AS row_id
FROM m LEFT JOIN cw ON m.entity = 'folder' AND m.row_id = cw.old
"""


def fold_folder_tables(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    """Folders absorbed into files: new rows, the full new files table, the crosswalk."""
    files = _t(spark, snapshot_dir, "files")
    folders = _t(spark, snapshot_dir, "folders")
    cw = folder_crosswalk(spark, snapshot_dir)
    target = columns.add_columns(files, {"access_via_link": ("string", None), "access_internal": ("string", None)})
    projection = {
        "type": F.lit("folder"),
        "name": pick_translation("name", PREFERRED_LANG, UNNAMED_FOLDER),
        "active": F.col("active"),
        "tenant_id": F.col("tenant_id"),
        "owner_id": F.lit(SYSTEM_USER).cast("bigint"),
        "access_via_link": F.lit("none"),
        "access_internal": F.lit("none"),
    }
    new_rows = rows.fold_table(target, folders, projection, cw, parent="parent_id")
    remapped, issues = lookups.remap_keys(target, "folder_id", cw, "id", "new_id", "keep", table="files")
    remapped = remapped.withColumn("parent_id", F.lit(None).cast("bigint"))
    all_files = remapped.unionByName(new_rows.drop("__folded_from"))
    return {"new_rows": new_rows, "files": all_files, "crosswalk": cw, "issues": issues}


def fold_folders_into_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The file rows made from folders, with their old folder id."""
    new_rows = fold_folder_tables(spark, snapshot_dir)["new_rows"]
    return new_rows.select(
        F.col("__folded_from").alias("folder_id"), F.col("id").alias("new_id"), "type", "name", "active",
        "tenant_id", "owner_id", "access_via_link", "access_internal", "parent_id",
    )


FOLD_FOLDERS_INTO_FILES_SQL = """
WITH cw AS (SELECT id AS old, (SELECT max(id) FROM files) + row_number() OVER (ORDER BY id) AS new FROM folders)
SELECT d.id AS folder_id, cw.new AS new_id, 'folder' AS type,
  CASE WHEN d.name IS NULL OR cardinality(d.name) = 0 THEN 'Unnamed Folder'
       WHEN map_contains(d.name, 'en_US') THEN d.name['en_US']
       ELSE d.name[(SELECT k FROM unnest(map_keys(d.name)) t(k) ORDER BY strlen(k), k LIMIT 1)] END AS name,
  d.active, d.tenant_id, CAST(1 AS BIGINT) AS owner_id, 'none' AS access_via_link, 'none' AS access_internal,
  p.new AS parent_id
FROM folders d JOIN cw ON d.id = cw.old LEFT JOIN cw p ON d.parent_id = p.old
"""

# ---------------------------------------------------------------- rights and visibility


def folder_visibility(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Folders with any group right are closed; direct files inherit."""
    return access.inherit_visibility(
        _t(spark, snapshot_dir, "folders"), _t(spark, snapshot_dir, "files"), _t(spark, snapshot_dir, "group_grants")
    )


FOLDER_VISIBILITY_SQL = """
WITH v AS (SELECT id, CASE WHEN id IN (SELECT folder_id FROM group_grants) THEN 'none' ELSE 'edit' END AS a FROM folders)
SELECT 'folder' AS kind, id, a AS access_internal FROM v
UNION ALL
SELECT 'file', f.id, v.a FROM files f JOIN v ON f.folder_id = v.id
"""


def expand_folder_grants(
    spark: SparkSession,
    snapshot_dir: str,
    existing: DataFrame | None = None,
    folders: DataFrame | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Group rights on folders as per-person rights on folders and their files."""
    users = _t(spark, snapshot_dir, "users")
    eligible = (F.col("external") == F.lit(False)) & ~F.array_contains("group_ids", F.lit(ADMIN_GROUP))
    return access.expand_grants(
        folders if folders is not None else _t(spark, snapshot_dir, "folders"),
        files if files is not None else _t(spark, snapshot_dir, "files"),
        _t(spark, snapshot_dir, "group_grants"),
        users,
        F.coalesce(eligible, F.lit(False)),
        F.lit(SYSTEM_USER).cast("bigint"),
        existing,
    )


EXPAND_FOLDER_GRANTS_SQL = """
WITH m AS (
  SELECT u.id AS user_id, u.person_id, g.group_id
  FROM users u, unnest(u.group_ids) AS g(group_id)
  WHERE u.external = false AND NOT list_contains(u.group_ids, 2)
), r AS (
  SELECT gg.folder_id, m.user_id, m.person_id, bool_or(gg.role = 'write') AS w, bool_or(gg.role = 'read') AS rd
  FROM group_grants gg JOIN m ON gg.group_id = m.group_id GROUP BY ALL
), fr AS (
  SELECT 'folder' AS kind, r.folder_id AS doc_id, r.person_id, r.w AS edit
  FROM r JOIN folders d ON d.id = r.folder_id WHERE (r.w OR r.rd) AND r.user_id <> 1
), ir AS (
  SELECT 'file' AS kind, f.id AS doc_id, r.person_id, (r.w AND NOT coalesce(d.own_only_write, false)) AS edit
  FROM r JOIN folders d ON d.id = r.folder_id JOIN files f ON f.folder_id = r.folder_id
  WHERE ((r.w AND NOT coalesce(d.own_only_write, false)) OR (r.rd AND NOT coalesce(d.own_only_read, false)))
    AND r.user_id IS DISTINCT FROM f.owner_id
)
SELECT kind, doc_id, person_id, CASE WHEN bool_or(edit) THEN 'edit' ELSE 'view' END AS role
FROM (SELECT * FROM fr UNION ALL SELECT * FROM ir) GROUP BY kind, doc_id, person_id
"""


def single_write_group(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """A folder's write groups collapsed to one where there is exactly one."""
    grants = _t(spark, snapshot_dir, "group_grants").filter(F.col("role") == "write")
    return collapse.collapse_if_single(
        _t(spark, snapshot_dir, "folders").select("id"), grants, "folder_id", "group_id", "write_group_id", "write_groups"
    )


SINGLE_WRITE_GROUP_SQL = """
WITH w AS (SELECT folder_id, count(DISTINCT group_id) AS n, min(group_id) AS g
           FROM group_grants WHERE role = 'write' GROUP BY folder_id)
SELECT d.id, CASE WHEN w.n = 1 THEN w.g END AS write_group_id, CAST(coalesce(w.n, 0) AS INTEGER) AS write_groups
FROM folders d LEFT JOIN w ON w.folder_id = d.id
"""


def write_implies_read(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write-group pairs copied into read-group pairs, as a set."""
    grants = _t(spark, snapshot_dir, "group_grants")
    writes = grants.filter(F.col("role") == "write").withColumn("role", F.lit("read"))
    return rows.copy_pairs(writes, grants)


WRITE_IMPLIES_READ_SQL = """
SELECT folder_id, group_id, role FROM group_grants
UNION
SELECT folder_id, group_id, 'read' FROM group_grants WHERE role = 'write'
"""


def compare_group_members(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Folders whose group-role pairs differ from before the bridge copy."""
    expected = _t(spark, snapshot_dir, "group_grants")
    actual = write_implies_read(spark, snapshot_dir)
    return checks.compare_relations(expected, actual, "folder_id", ["group_id", "role"])


COMPARE_GROUP_MEMBERS_SQL = """
WITH e AS (SELECT DISTINCT folder_id, group_id, role FROM group_grants),
a AS (SELECT folder_id, group_id, role FROM group_grants UNION
      SELECT folder_id, group_id, 'read' FROM group_grants WHERE role = 'write'),
x AS (SELECT coalesce(e.folder_id, a.folder_id) AS folder_id, e.folder_id IS NULL AS add, a.folder_id IS NULL AS rem
      FROM e FULL JOIN a ON e.folder_id = a.folder_id AND e.group_id = a.group_id AND e.role = a.role)
SELECT folder_id, CAST(count_if(add) AS INTEGER) AS added, CAST(count_if(rem) AS INTEGER) AS removed
FROM x GROUP BY folder_id HAVING count_if(add) > 0 OR count_if(rem) > 0
"""


def flag_folders_with_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Folders flagged when a file is in them; one snapshot-wide link-file flag."""
    files = _t(spark, snapshot_dir, "files")
    out = lookups.flag_if_exists(_t(spark, snapshot_dir, "folders").select("id"), files, ("id", "folder_id"), "has_files")
    return lookups.flag_any(out, files, F.col("type") == "url", "any_link_file")


FLAG_FOLDERS_WITH_FILES_SQL = """
SELECT id, id IN (SELECT folder_id FROM files) AS has_files,
       EXISTS (SELECT 1 FROM files WHERE type = 'url') AS any_link_file
FROM folders
"""

def folder_first_file_date(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per folder, the creation time of its first file made after the folder itself.

    Files dated before their folder (carried over from an older store) do
    not count; a folder with no such file gets NULL.  The filter compares
    child and parent, so files are joined to their folder's date first and
    the minimum is a partial aggregate per folder.
    """
    folders = _t(spark, snapshot_dir, "folders").select("id", "create_date")
    dated = folders.select(F.col("id").alias("__fid"), F.col("create_date").alias("__folder_date"))
    files = _t(spark, snapshot_dir, "files").select("folder_id", "create_date")
    kids = files.join(dated, files["folder_id"] == dated["__fid"], "inner")
    out = collapse.rollup_children(
        folders.select("id"), kids, ("id", "folder_id"), "min", "create_date", "first_file_date",
        where=F.col("create_date") >= F.col("__folder_date"),
    )
    return out.select("id", "first_file_date")


FOLDER_FIRST_FILE_DATE_SQL = """
SELECT d.id, (SELECT min(f.create_date) FROM files f WHERE f.folder_id = d.id AND f.create_date >= d.create_date)
       AS first_file_date
FROM folders d
"""


# ---------------------------------------------------------------- tenants and keys


def fill_tenant_via_folder_owner(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Missing file tenants from the active user who owns the file's folder."""
    files = _t(spark, snapshot_dir, "files")
    folders, users = _t(spark, snapshot_dir, "folders"), _t(spark, snapshot_dir, "users")
    path = lookups.best_at_end([(folders, "id", "owner_id", None), (users, "id", "tenant_id", F.col("active"))])
    out = lookups.fill_from(files, path, ("folder_id", "key"), {"tenant_id": "value"}, mode="if_null")
    return out.select("id", "tenant_id")


FILL_TENANT_VIA_FOLDER_OWNER_SQL = """
SELECT f.id, coalesce(f.tenant_id, u.tenant_id) AS tenant_id
FROM files f LEFT JOIN folders d ON f.folder_id = d.id LEFT JOIN users u ON u.id = d.owner_id AND u.active
"""


def fill_main_tenant_from_registry(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Files without a tenant get the main company named in the registry."""
    out = lookups.fill_from_registry(
        _t(spark, snapshot_dir, "files"), _t(spark, snapshot_dir, "registry"), "base", "main_company", "tenant", "tenant_id"
    )
    return out.select("id", "tenant_id")


FILL_MAIN_TENANT_FROM_REGISTRY_SQL = """
SELECT id, coalesce(tenant_id, (SELECT max(row_id) FROM registry
       WHERE namespace = 'base' AND name = 'main_company' AND entity = 'tenant')) AS tenant_id
FROM files
"""


def tenant_mismatch(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per folder, the files whose tenant differs from the folder's (NULL-safe)."""
    out = checks.inconsistent_rows(
        _t(spark, snapshot_dir, "files"), _t(spark, snapshot_dir, "folders"), ("folder_id", "id"), "tenant_id", "tenant_id", "folder_id"
    )
    return out.select("folder_id", F.col("mismatches").cast("bigint"), F.col("ids").alias("file_ids"))


TENANT_MISMATCH_SQL = """
SELECT f.folder_id, count(*) AS mismatches, list_sort(list(f.id)) AS file_ids
FROM files f JOIN folders d ON f.folder_id = d.id
WHERE f.tenant_id IS DISTINCT FROM d.tenant_id GROUP BY f.folder_id
"""


def route_files_by_root_folder_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """Files routed by the category of their root folder, and the unrouted roots."""
    folders = _t(spark, snapshot_dir, "folders")
    roots = graph.find_roots(folders)
    cats = folders.select(F.col("id").alias("root"), _en_name().alias("__category"))
    folder_root = roots.join(cats, "root", "left").select(F.col("id").alias("__fid"), "root", "__category")
    files = _t(spark, snapshot_dir, "files").select("id", "folder_id")
    routed = files.join(folder_root, files["folder_id"] == folder_root["__fid"], "inner")
    out = routed.select(
        "id", *[F.when(F.col("__category") == cat, F.col("root")).alias(c) for cat, c in ROOT_CATEGORY_COLUMNS.items()]
    )
    unrouted_roots = folder_root.filter(
        ~F.coalesce(F.col("__category").isin(list(ROOT_CATEGORY_COLUMNS)), F.lit(False))
    ).select("root", "__category").distinct()
    issues = issue_rows(unrouted_roots, "route_by_lookup", "folders", "root", "category has no column", F.col("__category"))
    return out, issues


def route_files_by_root_folder(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each file's root folder id in the column of that root's category; roots without a column are written as issues."""
    routed, issues = route_files_by_root_folder_tables(spark, snapshot_dir)
    return publish({"files": routed, "issues": issues}, "root-folders")["files"]


ROUTE_FILES_BY_ROOT_FOLDER_SQL = """
WITH RECURSIVE walk(id, top, up, depth) AS (
  SELECT d.id, d.id, p.id, 0 FROM folders d LEFT JOIN folders p ON d.parent_id = p.id
  UNION ALL
  SELECT w.id, w.up, p2.id, w.depth + 1
  FROM walk w JOIN folders p ON w.up = p.id LEFT JOIN folders p2 ON p.parent_id = p2.id
  WHERE w.up IS NOT NULL AND w.depth < 10000
), roots AS (SELECT id, top AS root FROM walk WHERE up IS NULL),
cat AS (SELECT r.id, r.root, d.name['en_US'] AS c FROM roots r JOIN folders d ON d.id = r.root)
SELECT f.id,
  CASE WHEN cat.c = 'Finance' THEN cat.root END AS finance_root_id,
  CASE WHEN cat.c = 'HR' THEN cat.root END AS hr_root_id,
  CASE WHEN cat.c = 'Legal' THEN cat.root END AS legal_root_id
FROM files f JOIN cat ON f.folder_id = cat.id
"""


def find_or_create_folder_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """Orphan files linked to the best folder with their (tenant, owner), and
    the archived placeholder folders for keys without one."""
    files = _t(spark, snapshot_dir, "files")
    folders = _t(spark, snapshot_dir, "folders")
    orphans = files.join(folders.select(F.col("id").alias("__fid")), files["folder_id"] == F.col("__fid"), "left_anti")
    order = [first_if(F.col("active")), *latest_timestamp(F.col("create_date"))]
    linked, placeholders = rows.find_or_create_parent(
        orphans.select("id", "tenant_id", "owner_id", "create_date"), folders, ["tenant_id", "owner_id"], order, dst="folder_id"
    )
    return linked, placeholders


def relink_orphan_files(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """Orphan files with their final folder - the best existing one or the
    placeholder of their key - and the placeholder folders to append."""
    linked, placeholders = find_or_create_folder_tables(spark, snapshot_dir)
    ph = placeholders.select(F.col("tenant_id").alias("__t"), F.col("owner_id").alias("__o"), F.col("id").alias("__ph"))
    cond = linked["tenant_id"].eqNullSafe(ph["__t"]) & linked["owner_id"].eqNullSafe(ph["__o"])
    final = linked.join(ph, cond, "left").select("id", F.coalesce("folder_id", "__ph").alias("folder_id"), "placeholder")
    new_folders = placeholders.select(
        "id", F.create_map(F.lit(PREFERRED_LANG), F.lit(UNNAMED_FOLDER)).alias("name"), "tenant_id", "owner_id",
        "active", "create_date",
    )
    return final, new_folders


def find_or_create_folder(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Files whose folder is gone: the best folder with their key, else a placeholder."""
    return find_or_create_folder_tables(spark, snapshot_dir)[0].select("id", "folder_id", "placeholder")


FIND_OR_CREATE_FOLDER_SQL = """
WITH o AS (SELECT * FROM files WHERE folder_id NOT IN (SELECT id FROM folders)),
best AS (
  SELECT DISTINCT ON (tenant_id, owner_id) tenant_id, owner_id, id
  FROM folders ORDER BY tenant_id, owner_id, active DESC, create_date DESC NULLS LAST, id
)
SELECT o.id, b.id AS folder_id, b.id IS NULL AS placeholder
FROM o LEFT JOIN best b ON o.tenant_id IS NOT DISTINCT FROM b.tenant_id AND o.owner_id IS NOT DISTINCT FROM b.owner_id
"""


def insert_missing_tenant_folders_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """The missing standard root folders (tenant_id, name, id) and the folders
    table with them appended."""
    tenants = _t(spark, snapshot_dir, "tenants").filter(F.col("active"))
    folders = _t(spark, snapshot_dir, "folders")
    names = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(n).alias("n")) for i, n in enumerate(STANDARD_ROOT_FOLDERS)])
    candidates = tenants.select(F.col("id").alias("tenant_id"), F.explode(names).alias("__c")).select(
        "tenant_id", F.col("__c.n").alias("name"),
        (F.col("tenant_id") * len(STANDARD_ROOT_FOLDERS) + F.col("__c.i")).alias("__order"),
    )
    roots = folders.filter(F.col("parent_id").isNull()).select(F.col("tenant_id").alias("__t"), _en_name().alias("__n"))
    missing = rows.insert_missing(
        roots.withColumn("id", F.lit(0)),
        candidates,
        (F.col("c.tenant_id") == F.col("t.__t")) & (F.col("c.name") == F.col("t.__n")),
        order_col="__order",
    )
    fresh = missing.select("tenant_id", "name", (F.col("id") + F.lit(max_id(folders))).alias("id"))
    appended = folders.unionByName(
        fresh.select(
            "id", F.create_map(F.lit(PREFERRED_LANG), F.col("name")).alias("name"), F.lit(None).cast("bigint").alias("parent_id"),
            "tenant_id", F.lit(True).alias("active"),
        ),
        allowMissingColumns=True,
    )
    return fresh, appended


def insert_missing_tenant_folders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Standard root folders an active tenant lacks, with fresh ids; the folders are written with them appended."""
    fresh, folders = insert_missing_tenant_folders_tables(spark, snapshot_dir)
    fresh = persist(fresh)
    publish({"folders": folders}, "tenant-folders")
    return fresh


INSERT_MISSING_TENANT_FOLDERS_SQL = """
WITH c AS (SELECT t.id AS tenant_id, n.name FROM tenants t,
             (VALUES ('Inbox'), ('Payroll'), ('Signatures')) n(name) WHERE t.active),
m AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM folders d WHERE d.parent_id IS NULL
        AND d.tenant_id = c.tenant_id AND d.name['en_US'] = c.name))
SELECT tenant_id, name, (SELECT max(id) FROM folders) + row_number() OVER (ORDER BY tenant_id, name) AS id FROM m
"""

# ---------------------------------------------------------------- load order, retention, deletion


def load_resolvable_folders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Folders loadable in id order: every ancestor exists and comes earlier."""
    return graph.load_resolvable(_t(spark, snapshot_dir, "folders"))


LOAD_RESOLVABLE_FOLDERS_SQL = """
WITH RECURSIVE ok(id) AS (
  SELECT id FROM folders WHERE parent_id IS NULL
  UNION
  SELECT d.id FROM folders d JOIN ok ON d.parent_id = ok.id WHERE d.parent_id < d.id
)
SELECT id, id IN (SELECT id FROM ok) AS loaded FROM folders
"""


def retention_candidates(folders: DataFrame, registry: DataFrame) -> DataFrame:
    """Legacy folders the new release no longer ships: named in 'docs_legacy',
    not pinned there, and named by no pinned registry row."""
    folder_entries = registry.filter(F.col("entity") == "folder")
    legacy = folder_entries.filter((F.col("namespace") == "docs_legacy") & ~null_as_false("pinned")).select(
        F.col("row_id").alias("id")
    )
    pinned = folder_entries.filter(null_as_false("pinned")).select(F.col("row_id").alias("id"))
    return legacy.join(pinned, "id", "left_anti").join(folders.select("id"), "id", "left_semi").distinct()


def retain_referenced_folder_tables(spark: SparkSession, snapshot_dir: str) -> dict[str, DataFrame]:
    """Which legacy folders are kept, and the folders and registry afterwards."""
    folders = _t(spark, snapshot_dir, "folders")
    files = _t(spark, snapshot_dir, "files")
    registry = _t(spark, snapshot_dir, "registry")
    cands = persist(retention_candidates(folders, registry))
    survivors_folders = folders.join(cands, "id", "left_anti")
    references = files.select(F.col("folder_id").alias("target")).unionByName(
        survivors_folders.select(F.col("parent_id").alias("target"))
    ).filter(F.col("target").isNotNull())
    cand_folders = folders.join(cands, "id", "left_semi")
    edges = cand_folders.select(F.col("id").alias("source"), F.col("parent_id").alias("target")).join(
        cands.withColumnRenamed("id", "target"), "target", "left_semi"
    )
    kept = graph.retain_referenced(cands, references, edges)
    marks = kept.select(F.col("id").alias("__cid"), "kept")
    new_folders = folders.join(marks, folders["id"] == marks["__cid"], "left").filter(
        F.col("kept").isNull() | F.col("kept")
    ).withColumn("active", F.when(null_as_false("kept"), F.lit(False)).otherwise(F.col("active"))).select(*folders.columns)
    probe = F.when(F.col("entity") == "folder", F.col("row_id"))
    reg = lookups.spread_probe(registry, probe, ["namespace", "name"]).join(marks, lookups.probe_matches(F.col("__cid")), "left")
    new_registry = reg.filter(F.col("kept").isNull() | F.col("kept")).withColumn(
        "pinned", F.when(null_as_false("kept"), F.lit(True)).otherwise(F.col("pinned"))
    ).select(*registry.columns)
    return {"kept": kept, "folders": new_folders, "registry": new_registry}


def retain_referenced_folders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Legacy folders kept because surviving rows still point at them.

    Writes the folders without those not kept, the kept ones archived, and the registry with
    the entries of the kept ones pinned.
    """
    kept = publish(retain_referenced_folder_tables(spark, snapshot_dir), "retained-folders")["kept"]
    return kept.select(F.col("id").alias("folder_id"), "kept")


RETAIN_REFERENCED_FOLDERS_SQL = """
WITH RECURSIVE cand AS (
  SELECT DISTINCT r.row_id AS id FROM registry r JOIN folders d ON d.id = r.row_id
  WHERE r.namespace = 'docs_legacy' AND r.entity = 'folder' AND NOT coalesce(r.pinned, false)
    AND r.row_id NOT IN (SELECT row_id FROM registry WHERE entity = 'folder' AND coalesce(pinned, false))
), kept(id) AS (
  SELECT c.id FROM cand c WHERE c.id IN (SELECT folder_id FROM files)
     OR c.id IN (SELECT parent_id FROM folders WHERE parent_id IS NOT NULL AND id NOT IN (SELECT id FROM cand))
  UNION
  SELECT d.parent_id FROM folders d JOIN kept k ON d.id = k.id WHERE d.parent_id IN (SELECT id FROM cand)
)
SELECT id AS folder_id, id IN (SELECT id FROM kept) AS kept FROM cand
"""


def purge_archived_folder_tables(spark: SparkSession, snapshot_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Archived folders deleted with their rights, files, messages and registry rows.

    Returns the five remaining tables and the number of deleted rows per table.
    """
    folders = _t(spark, snapshot_dir, "folders")
    doomed = folders.filter(F.col("active") == F.lit(False)).select("id")
    tables = {
        "folders": (folders, F.col("id")),
        "group_grants": (_t(spark, snapshot_dir, "group_grants"), F.col("folder_id")),
        "files": (_t(spark, snapshot_dir, "files"), F.col("folder_id")),
        "messages": (_t(spark, snapshot_dir, "messages"), F.when(F.col("entity") == "folder", F.col("row_id"))),
        "registry": (_t(spark, snapshot_dir, "registry"), F.when(F.col("entity") == "folder", F.col("row_id"))),
    }
    remaining, deleted = graph.delete_with_dependents(doomed, tables)
    counts = union_all(
        [df.groupBy().agg(F.count(F.lit(1)).alias("deleted")).select(F.lit(n).alias("table_name"), "deleted") for n, df in deleted.items()]
    )
    return remaining, counts


def purge_archived_folders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rows deleted per table when archived folders are purged; the remaining rows are written."""
    remaining, counts = purge_archived_folder_tables(spark, snapshot_dir)
    publish(remaining, "purged-folders")
    return counts


PURGE_ARCHIVED_FOLDERS_SQL = """
WITH x AS (SELECT id FROM folders WHERE active = false)
SELECT 'folders' AS table_name, count(*) AS deleted FROM folders WHERE id IN (SELECT id FROM x)
UNION ALL SELECT 'group_grants', count(*) FROM group_grants WHERE folder_id IN (SELECT id FROM x)
UNION ALL SELECT 'files', count(*) FROM files WHERE folder_id IN (SELECT id FROM x)
UNION ALL SELECT 'messages', count(*) FROM messages WHERE entity = 'folder' AND row_id IN (SELECT id FROM x)
UNION ALL SELECT 'registry', count(*) FROM registry WHERE entity = 'folder' AND row_id IN (SELECT id FROM x)
"""


def update_registered_folders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Shipped folders whose sequence is still the old default get the new one."""
    out = lookups.update_by_registry(
        _t(spark, snapshot_dir, "folders"), _t(spark, snapshot_dir, "registry"), {"sequence": F.lit(0)},
        namespace="docs", entity="folder", where=F.col("sequence") == 10,
    )
    return out.select("id", "sequence")


UPDATE_REGISTERED_FOLDERS_SQL = """
SELECT id, CASE WHEN sequence = 10 AND id IN (SELECT row_id FROM registry WHERE namespace = 'docs' AND entity = 'folder')
                THEN 0 ELSE sequence END AS sequence
FROM folders
"""

# ---------------------------------------------------------------- rights given by hand


def reconcile_person_access(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Personal rights given by hand next to those that follow from group rights; the manual role wins.

    Writes the completed access table, and as issues the rights that differ or that no group right explains.
    """
    keys = ["kind", "doc_id", "person_id"]
    manual = _t(spark, snapshot_dir, "person_access").select(*keys, F.col("role").alias("manual_role"))
    groups = expand_folder_grants(spark, snapshot_dir).select(*keys, F.col("role").alias("group_role"))
    status = (
        F.when(F.col("manual_role").isNull(), "added")
        .when(F.col("group_role").isNull(), "unexplained")
        .when(F.col("manual_role") == F.col("group_role"), "same")
        .otherwise("conflict")
    )
    both = persist(
        manual.join(groups, keys, "full").select(
            *keys, "manual_role", "group_role", F.coalesce("manual_role", "group_role").alias("role"), status.alias("status")
        )
    )
    odd = both.filter(F.col("status").isin("conflict", "unexplained"))
    issues = issue_rows(
        odd, "reconcile_person_access", "person_access", F.concat_ws(",", *keys), F.col("status"), F.concat_ws("|", "manual_role", "group_role")
    )
    publish({"person_access": both.select(*keys, "role"), "issues": issues}, "person-access", out_dir)
    return both


RECONCILE_PERSON_ACCESS_SQL = f"""
WITH g AS ({EXPAND_FOLDER_GRANTS_SQL})
SELECT kind, doc_id, person_id, p.role AS manual_role, g.role AS group_role, coalesce(p.role, g.role) AS role,
       CASE WHEN p.role IS NULL THEN 'added' WHEN g.role IS NULL THEN 'unexplained' WHEN p.role = g.role THEN 'same'
            ELSE 'conflict' END AS status
FROM person_access p FULL JOIN g USING (kind, doc_id, person_id)
"""

# ---------------------------------------------------------------- the whole upgrade


def migrate_document_store_tables(
    spark: SparkSession,
    snapshot_dir: str,
    folders: DataFrame | None = None,
    files: DataFrame | None = None,
    by_hand: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """All steps of the document-store upgrade, as the new tables.

    Folders are folded into files with fresh ids; file, parent and message
    keys and attached records are remapped; visibility and per-person rights are derived; folder
    names are deduplicated before folding; missing tokens are filled; the
    registry's folder entries follow their rows and the legacy namespace is
    merged.  ``folders`` and ``files`` replace the snapshot's tables when an
    earlier step has already changed them.  Personal rights given ``by_hand`` win over those that follow from groups.
    """
    folders = folders if folders is not None else _t(spark, snapshot_dir, "folders")
    files = files if files is not None else _t(spark, snapshot_dir, "files")
    registry = _t(spark, snapshot_dir, "registry")
    cw = crosswalk_for(folders, files)

    deduped = collapse.dedupe_names(folders, "name")
    target = columns.add_columns(files, {"access_via_link": ("string", None), "access_internal": ("string", None)})
    projection = {
        "type": F.lit("folder"),
        "name": pick_translation("name", PREFERRED_LANG, UNNAMED_FOLDER),
        "active": F.col("active"),
        "tenant_id": F.col("tenant_id"),
        "owner_id": F.lit(SYSTEM_USER).cast("bigint"),
        "access_via_link": F.lit("none"),
        "access_internal": F.lit("none"),
    }
    folder_rows = rows.fold_table(target, deduped, projection, cw, parent="parent_id").drop("__folded_from")
    visibility = access.inherit_visibility(folders, files, _t(spark, snapshot_dir, "group_grants"))
    # a file takes its folder's new key and its visibility in one join
    of_folders = visibility.filter(F.col("kind") == "folder").select("id", "access_internal")
    old_files, key_issues = lookups.remap_keys(
        target, "folder_id", cw.join(of_folders, "id", "left"), "id", "new_id", "keep", table="files", carry={"access_internal": "access_internal"}
    )
    old_files = old_files.withColumn("parent_id", F.lit(None).cast("bigint"))
    folder_vis = visibility.filter(F.col("kind") == "folder").join(cw, "id").select(
        F.col("new_id").alias("__vid"), F.col("access_internal").alias("__vis")
    )
    folder_rows = folder_rows.join(folder_vis, folder_rows["id"] == folder_vis["__vid"], "left").withColumn(
        "access_internal", F.coalesce(F.col("__vis"), F.col("access_internal"))
    ).drop("__vid", "__vis")
    new_files = columns.assign_tokens(old_files.unionByName(folder_rows), "access_token", "id", token_secret(spark))
    new_files = lookups.retarget_refs(new_files, "res_entity", "res_id", "folder", "file", cw, "id", "new_id")

    rights = expand_folder_grants(spark, snapshot_dir, existing=by_hand, folders=folders, files=files)
    lost_rights = []
    if by_hand is not None:
        docs = folders.select(F.lit("folder").alias("kind"), F.col("id").alias("doc_id"))
        docs = docs.unionByName(files.select(F.lit("file").alias("kind"), F.col("id").alias("doc_id")))
        given = by_hand.groupBy("kind", "doc_id", "person_id").agg(F.min("role").alias("role"))
        rights = rights.unionByName(given.join(docs, ["kind", "doc_id"], "left_semi").select(*rights.columns))
        gone, key = given.join(docs, ["kind", "doc_id"], "left_anti"), F.concat_ws(",", "kind", "doc_id", "person_id")
        lost_rights = [issue_rows(gone, "expand_grants", "person_access", key, "document no longer exists", "role")]
    # rights on files keep their key, so only those on folders are joined
    on_folder = null_as_false(F.col("kind") == "folder")
    grants, _ = lookups.remap_keys(rights.filter(on_folder), "doc_id", cw, "id", "new_id", "keep", key="doc_id", table="file_access")
    grants = grants.unionByName(rights.filter(~on_folder)).select("doc_id", "person_id", "role")

    messages = lookups.retarget_refs(_t(spark, snapshot_dir, "messages"), "entity", "row_id", "folder", "file", cw, "id", "new_id")
    merged, reg_issues = merge_namespaces(registry, "docs_legacy", "docs")
    new_registry = lookups.retarget_refs(merged, "entity", "row_id", "folder", "file", cw, "id", "new_id")
    return {
        "files": new_files,
        "file_access": grants,
        "messages": messages,
        "registry": new_registry,
        "folder_crosswalk": cw,
        "issues": union_all([key_issues, reg_issues, *lost_rights]),
    }


def migrate_document_store(spark: SparkSession, snapshot_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the document-store upgrade and write the new tables.

    Writes to ``out_dir`` (default: a fresh folder below the shared
    checkpoint folder) and returns (table_name, rows) read back from it.
    """
    out_dir = out_dir or scratch_path(spark, "document-store")
    tables = migrate_document_store_tables(spark, snapshot_dir)
    written = write_snapshot(tables, out_dir)
    return union_all(
        [
            spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name, path in written.items()
        ]
    )
