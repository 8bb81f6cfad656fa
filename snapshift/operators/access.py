"""Access rights: group grants on containers become per-person rights.

Grants are first reduced to one row per (folder, user) with two flags (may
write, may read) and then to one row per (folder, person), so the later join
with the contained items multiplies each item by that folder's distinct
persons only once and each output row is final as it leaves the join.  A
folder holding a large share of all items is a skewed join key; adaptive
execution splits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshift.functions import null_as_false


def memberships(users: DataFrame, groups_col: str = "group_ids") -> DataFrame:
    """The user-group bridge from the users' group lists: (user_id, group_id)."""
    return users.select(F.col("id").alias("user_id"), F.explode_outer(groups_col).alias("group_id")).filter(
        F.col("group_id").isNotNull()
    )


def folder_member_rights(
    grants: DataFrame, members: DataFrame, eligible: DataFrame, write_role: str = "write", read_role: str = "read"
) -> DataFrame:
    """One row per (folder_id, user_id) with ``may_write`` and ``may_read``.

    ``eligible`` lists the users who may be given rights (``user_id``).
    """
    roles = grants.select(
        "folder_id", "group_id",
        (F.col("role") == write_role).alias("__w"), (F.col("role") == read_role).alias("__r"),
    ).groupBy("folder_id", "group_id").agg(F.max("__w").alias("__w"), F.max("__r").alias("__r"))
    rights = roles.join(members, "group_id").join(eligible, "user_id", "left_semi")
    return rights.groupBy("folder_id", "user_id").agg(
        F.max("__w").alias("may_write"), F.max("__r").alias("may_read")
    )


def expand_grants(
    folders: DataFrame,
    items: DataFrame,
    grants: DataFrame,
    users: DataFrame,
    eligible_user: Column,
    folder_owner: Column,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Per-person rights on each folder and on its direct items.

    ``eligible_user`` is a condition on the users table; ``folder_owner`` an
    expression over ``folders`` giving the user who owns the folder (never
    listed on it).  An item's owner (``owner_id``) is never listed on it.
    Write gives ``edit``, read gives ``view``; edit beats view.  Item rows
    are blocked per role by the folder's own-documents-only flags
    (``own_only_write`` for edit, ``own_only_read`` for view; NULL is false).
    Rows in ``existing`` (kind, doc_id, person_id) win: they are not emitted
    again, so a second run adds nothing.

    Rights are first gathered per (folder, person) as the short list of that
    person's users and their two flags, so each (item, person) row is decided
    right after the item join, with no shuffle of the output.
    """
    eligible = users.filter(eligible_user).select(F.col("id").alias("user_id"))
    persons = users.select(F.col("id").alias("user_id"), "person_id")
    rights = folder_member_rights(grants, memberships(users), eligible).filter(F.col("may_write") | F.col("may_read"))
    meta = folders.select(
        F.col("id").alias("folder_id"),
        folder_owner.alias("__owner"),
        null_as_false("own_only_write").alias("__oow"),
        null_as_false("own_only_read").alias("__oor"),
    )
    per_person = (
        rights.join(persons, "user_id")
        .join(meta, "folder_id")
        .groupBy("folder_id", "person_id", "__owner", "__oow", "__oor")
        .agg(F.collect_list(F.struct("user_id", "may_write", "may_read")).alias("__users"))
    )

    def others(owner: Column) -> Column:
        return F.filter("__users", lambda u: ~u["user_id"].eqNullSafe(owner))

    on_folder = per_person.select(
        F.lit("folder").alias("kind"), F.col("folder_id").alias("doc_id"), "person_id",
        others(F.col("__owner")).alias("__mine"),
    ).filter(F.size("__mine") > 0).select(
        "kind", "doc_id", "person_id",
        F.when(F.exists("__mine", lambda u: u["may_write"]), "edit").otherwise("view").alias("role"),
    )
    docs = items.select(F.col("id").alias("doc_id"), "folder_id", F.col("owner_id").alias("__item_owner"))
    keys = ["kind", "doc_id", "person_id"]
    if existing is not None:
        on_folder = on_folder.join(existing.select(*keys), keys, "left_anti")
        # persons with a right are noted on their item, since the item's rights are many times more rows
        given = existing.filter(F.col("kind") == "file").groupBy("doc_id").agg(F.collect_set("person_id").alias("__given"))
        docs = docs.join(given, "doc_id", "left")
    on_items = docs.join(per_person, "folder_id")
    if existing is not None:
        on_items = on_items.filter(~null_as_false(F.array_contains("__given", F.col("person_id"))))
    on_items = on_items.select(
        "doc_id", "person_id", "__oow", "__oor", others(F.col("__item_owner")).alias("__mine")
    )
    edit = F.exists("__mine", lambda u: u["may_write"]) & ~F.col("__oow")
    view = F.exists("__mine", lambda u: u["may_read"]) & ~F.col("__oor")
    on_items = on_items.filter(edit | view).select(
        F.lit("file").alias("kind"), "doc_id", "person_id", F.when(edit, "edit").otherwise("view").alias("role")
    )
    return on_folder.unionByName(on_items)


def inherit_visibility(
    folders: DataFrame,
    items: DataFrame,
    grants: DataFrame,
    restricted_value: str = "none",
    open_value: str = "edit",
) -> DataFrame:
    """Folder visibility from its own grant rows; direct items inherit it.

    A folder with any grant row is restricted.  Sub-folders are decided by
    their own rows only.  Items in a missing folder get no row.  Returns
    (kind, id, access_internal).
    """
    restricted = grants.select(F.col("folder_id").alias("__rf")).distinct().withColumn("__hit", F.lit(True))
    vis = folders.select(F.col("id").alias("folder_id")).join(restricted, F.col("folder_id") == F.col("__rf"), "left").select(
        "folder_id", F.when(null_as_false("__hit"), restricted_value).otherwise(open_value).alias("access_internal")
    )
    on_folders = vis.select(F.lit("folder").alias("kind"), F.col("folder_id").alias("id"), "access_internal")
    on_items = items.select("id", "folder_id").join(vis, "folder_id").select(
        F.lit("file").alias("kind"), "id", "access_internal"
    )
    return on_folders.unionByName(on_items)
