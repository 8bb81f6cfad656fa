"""Inserts, upserts, folds, extractions and deletes of whole rows.

New rows get ids from ``operators.ids``: deterministic, above every existing
id, independent of partitioning.  Crosswalks from old to new ids are
persisted before anything reads them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshift.functions import null_as_false
from snapshift.operators.ids import allocate_ids, max_id
from snapshift.operators.issues import issue_rows
from snapshift.operators.lookups import probe_matches, spread_probe
from snapshift.session import persist


def fk_to_bridge(t: DataFrame, owner: str, fk: str, bridge: DataFrame, skip: str = "pair") -> DataFrame:
    """Add a (owner, member) pair for every non-NULL key.

    ``skip="pair"`` ignores pairs that exist; ``skip="owner"`` ignores owners
    that already have any pair.  Returns the new bridge.
    """
    b_owner, b_member = bridge.columns[:2]
    new = t.filter(F.col(fk).isNotNull()).select(F.col(owner).alias(b_owner), F.col(fk).alias(b_member))
    if skip == "owner":
        new = new.join(bridge.select(b_owner).distinct(), b_owner, "left_anti")
    return bridge.unionByName(new).distinct()


def copy_pairs(source: DataFrame | None, target: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Set union of one bridge into another; a missing source adds nothing."""
    if source is None:
        return target.distinct()
    if mapping:
        source = source.select(*[F.col(s).alias(t) for s, t in mapping.items()])
    return target.unionByName(source.select(*target.columns)).distinct()


def insert_missing(
    t: DataFrame, candidates: DataFrame, exists_on: Column, id_col: str = "id", order_col: str | None = None
) -> DataFrame:
    """Candidate rows absent from ``t``, with fresh ids above every id of ``t``.

    ``exists_on`` is the join condition between ``candidates`` (aliased ``c``)
    and ``t`` (aliased ``t``) that identifies an existing row.  ``order_col``
    (unique, numeric) fixes which candidate gets which id.
    """
    missing = candidates.alias("c").join(t.alias("t"), exists_on, "left_anti")
    above = max_id(t, id_col)
    order = order_col or candidates.columns[0]
    return allocate_ids(missing, order, above, new_col=id_col)


def merge_catalog(
    t: DataFrame,
    source_codes: DataFrame,
    code: str = "code",
    flag: str = "active",
    id_col: str = "id",
    order_col: Column | None = None,
) -> DataFrame:
    """Upsert by code: matched entries get ``flag`` set, missing codes are inserted.

    Inserted rows are enabled, have NULL in other columns, fresh ids above
    every existing id, and ``inserted`` true.  ``order_col`` is a numeric
    expression over ``source_codes`` that orders the new ids (default: the
    code itself, which must then be numeric).
    """
    order = order_col if order_col is not None else F.col(code)
    codes = source_codes.select(F.col(code).alias("__code"), order.alias("__order")).distinct()
    hits = codes.select("__code").distinct().withColumn("__hit", F.lit(True))
    joined = t.join(hits, t[code] == F.col("__code"), "left")
    updated = joined.withColumn(flag, F.when(null_as_false("__hit"), F.lit(True)).otherwise(F.col(flag))).select(
        *t.columns
    ).withColumn("inserted", F.lit(False))
    missing = codes.join(t.select(F.col(code).alias("__code")), "__code", "left_anti")
    fresh = allocate_ids(missing, "__order", max_id(t, id_col), new_col=id_col)
    inserted = fresh.select(
        *[
            F.col(id_col) if c == id_col
            else F.col("__code").alias(code) if c == code
            else F.lit(True).alias(flag) if c == flag
            else F.lit(None).cast(t.schema[c].dataType).alias(c)
            for c in t.columns
        ],
        F.lit(True).alias("inserted"),
    )
    return updated.unionByName(inserted)


def fold_table(
    t: DataFrame,
    s: DataFrame,
    projection: Mapping[str, Column],
    crosswalk: DataFrame,
    parent: str | None = None,
    key: str = "id",
) -> DataFrame:
    """New rows of ``t`` made from ``s`` through ``crosswalk`` (``key`` -> ``new_id``).

    ``projection`` gives the new row's columns as expressions over ``s``; the
    other columns of ``t`` are NULL.  ``parent`` names a self pointer of ``s``
    rebuilt through the crosswalk (NULL for roots and missing parents).
    """
    cw = crosswalk.select(F.col(key).alias("__old"), F.col("new_id").alias("__new"))
    rows = s.join(cw, s[key] == cw["__old"], "inner")
    cols = {name: expr for name, expr in projection.items()}
    cols["__folded_from"] = F.col(key)
    cols[key] = F.col("__new")
    if parent:
        pcw = crosswalk.select(F.col(key).alias("__pold"), F.col("new_id").alias("__pnew"))
        rows = rows.join(pcw, rows[parent] == pcw["__pold"], "left")
        cols["parent_id"] = F.col("__pnew")
    built = rows.select(*[v.alias(k) for k, v in cols.items()])
    out = []
    for c in t.columns:
        out.append(F.col(c).cast(t.schema[c].dataType) if c in built.columns else F.lit(None).cast(t.schema[c].dataType).alias(c))
    extra = [c for c in built.columns if c not in t.columns]
    return built.select(*out, *extra)


def find_or_create_parent(
    orphans: DataFrame,
    parents: DataFrame,
    keys: list[str],
    order: list[Column],
    parent_key: str = "id",
    dst: str = "parent_id",
    date_col: str = "create_date",
) -> tuple[DataFrame, DataFrame]:
    """Link each orphan to the best parent with the same composite key.

    Keys match NULL-safely.  The best parent is the smallest ``order`` tuple,
    then the lowest id.  Orphans with no such parent get ``dst`` NULL and
    ``placeholder`` true; one placeholder per unmatched key is returned, with
    a fresh id above every parent id and the ``date_col`` of that key's
    lowest-id orphan.
    """
    best = parents.groupBy(*keys).agg(
        F.min(F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)], F.col(parent_key).alias("__pid"))).alias("__b")
    ).select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col("__b.__pid").alias("__best"))
    cond = None
    for k in keys:
        term = orphans[k].eqNullSafe(best[f"__k_{k}"])
        cond = term if cond is None else cond & term
    linked = orphans.join(best, cond, "left")
    linked = linked.withColumns({dst: F.col("__best"), "placeholder": F.col("__best").isNull()})
    linked = linked.select(*[c for c in orphans.columns if c != dst], dst, "placeholder")
    unmatched = linked.filter("placeholder")
    firsts = unmatched.groupBy(*keys).agg(F.min(F.struct(F.col("id"), F.col(date_col))).alias("__f"))
    firsts = firsts.select(*keys, F.col("__f.id").alias("__first_orphan"), F.col(f"__f.{date_col}").alias(date_col))
    placeholders = allocate_ids(firsts, "__first_orphan", max_id(parents, parent_key), new_col=parent_key)
    placeholders = placeholders.withColumn("active", F.lit(False))
    return linked, placeholders


def extract_entity(
    owners: DataFrame, code: str, key: str = "id", link: str = "structure_id"
) -> tuple[DataFrame, DataFrame]:
    """Move an embedded code into its own table and link the owners to it.

    One new row per distinct non-NULL code with ``owners`` (how many rows
    carry it), ``first_owner_id`` and a fresh ``id``; owners with a NULL code
    stay unlinked.  Returns (new table, owners with ``link``).
    """
    table = owners.filter(F.col(code).isNotNull()).groupBy(code).agg(
        F.count(F.lit(1)).alias("owners"), F.min(key).alias("first_owner_id")
    )
    table = allocate_ids(table, "first_owner_id", 0, new_col="id")
    links = table.select(F.col(code).alias("__code"), F.col("id").alias("__link"))
    linked = owners.join(links, owners[code] == links["__code"], "left").withColumn(link, F.col("__link"))
    return table, linked.select(*owners.columns, link)


def merge_used_types(
    catalog: DataFrame, users: DataFrame, code: str, name: str, offered: str, flag: str, key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Make a catalogue offer every type that ``users`` name by ``code``, and link them to it.

    Users with one code are of one type, with the ``name`` and ``flag`` of the lowest ``key`` among them.  Entries with
    that code that are not ``offered`` yet become so and get ``flag`` where the type has it; offered ones stay as they
    are.  Codes without an entry get a new one, active and with a fresh key.

    Returns the catalogue with ``users``, the number linked to the entry, and ``added``, and the users with
    ``type_id``, the lowest entry with their code.  Users without a code have none.
    """
    types = users.where(F.col(code).isNotNull()).groupBy(F.col(code).alias("__code")).agg(
        F.min(F.struct(key, name, flag)).alias("__type"), F.count("*").alias("__users")
    )
    lowest = catalog.groupBy(F.col(code).alias("__known")).agg(F.min(key).alias("__lowest"))
    merged = catalog.join(types, F.col(code) == F.col("__code"), "left").join(lowest, F.col(code) == F.col("__known"), "left")
    opened = F.col("__code").isNotNull() & ~null_as_false(offered)
    merged = merged.withColumns({
        flag: F.when(opened, null_as_false(flag) | null_as_false("__type." + flag)).otherwise(F.col(flag)),
        offered: F.col(offered) | opened,
        "users": F.when(F.col(key) == F.col("__lowest"), F.coalesce("__users", F.lit(0))).otherwise(0).cast("bigint"),
        "added": F.lit(False),
    })
    missing = types.join(lowest, F.col("__code") == F.col("__known"), "left_anti")
    new = missing.select(
        F.col("__code").alias(code), f"__type.{name}", F.lit(True).alias(offered), null_as_false("__type." + flag).alias(flag),
        F.lit(True).alias("active"), F.col("__users").alias("users"), F.lit(True).alias("added"), F.col(f"__type.{key}").alias("__first"),
    )
    new = allocate_ids(new, "__first", max_id(catalog, key), new_col=key).drop("__first")
    whole = merged.select(*catalog.columns, "users", "added").unionByName(new, allowMissingColumns=True)
    links = whole.groupBy(F.col(code).alias("__code")).agg(F.min(key).alias("type_id"))
    return whole, users.join(links, F.col(code) == F.col("__code"), "left").drop("__code")


def extract_records(
    owners: DataFrame,
    content: list[str],
    link: str,
    may_own: Column,
    heirs: Column,
    parent: str,
    parents: Column,
    key: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Move map columns into records of their own and link the owners to them.

    An owner that already has a ``link`` keeps it.  Each other one with an entry in
    any ``content`` column, where ``may_own`` holds, gets a new record.  Owners left
    without one, where ``heirs`` holds, are linked to the record of the owner that ``parent`` names,
    if ``parents`` holds for that one.  Running again on the linked owners adds no record.

    Returns the new records (``record_id``, ``key`` and the contents) and the owners with ``link``,
    ``source`` (kept, new, parent or none) and ``record_owner``, the owner whose contents a new record has.
    A map without entries counts as NULL.
    """
    filled = owners.withColumns({c: F.when(F.size(c) > 0, F.col(c)) for c in content})
    has_content = reduce(Column.__or__, (F.col(c).isNotNull() for c in content))
    fresh = filled.where(F.col(link).isNull() & has_content & F.coalesce(may_own, F.lit(False)))
    records = allocate_ids(fresh.select(key, *content), key, max_id(owners, link), new_col="record_id")
    own = filled.join(records.select(F.col(key).alias("__owner"), "record_id"), F.col(key) == F.col("__owner"), "left").drop("__owner")
    own = own.withColumns({
        "source": F.when(F.col(link).isNotNull(), "kept").when(F.col("record_id").isNotNull(), "new"),
        link: F.coalesce(link, "record_id"),
    }).drop("record_id")
    above = own.where(parents & F.col(link).isNotNull()).select(
        F.col(key).alias("__parent"), F.col(link).alias("__link"), F.when(F.col("source") == "new", F.col(key)).alias("__of")
    )
    inherits = F.col("source").isNull() & F.coalesce(heirs, F.lit(False))
    linked = spread_probe(own, F.when(inherits, F.col(parent)), [key]).join(above, probe_matches(F.col("__parent")), "left")
    linked = linked.select(
        *(F.coalesce(link, "__link").alias(link) if c == link else F.col(c) for c in owners.columns),
        F.coalesce("source", F.when(F.col("__link").isNotNull(), "parent"), F.lit("none")).alias("source"),
        F.when(F.col("source") == "new", F.col(key)).otherwise(F.col("__of")).alias("record_owner"),
    )
    return records, linked


def grant_membership(
    users: DataFrame, from_group: int, to_group: int, exclude: Column, groups_col: str = "group_ids"
) -> tuple[DataFrame, DataFrame]:
    """Add the members of one group to another, except rows matching ``exclude``.

    Returns the added user ids and the users with updated group lists.  The
    group list lives on the user row, so no shuffle is needed.
    """
    g = F.col(groups_col)
    qualifies = F.array_contains(g, F.lit(from_group)) & ~F.array_contains(g, F.lit(to_group)) & ~null_as_false(exclude)
    qualifies = F.coalesce(qualifies, F.lit(False))
    added = users.filter(qualifies).select(F.col("id").alias("user_id"))
    updated = users.withColumn(groups_col, F.when(qualifies, F.concat(g, F.array(F.lit(to_group).cast("bigint")))).otherwise(g))
    return added, updated


def delete_by_registry(
    t: DataFrame,
    registry: DataFrame,
    selector: Column,
    referenced: list[DataFrame],
    key: str = "id",
    table: str = "",
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete rows named by the selected registry entries, with their entries.

    ``referenced`` lists one-column frames of ids still used elsewhere; such
    rows are kept and reported.  Returns (outcomes, remaining rows, remaining
    registry, issues).  ``outcome`` is ``missing`` (no row), ``kept`` or
    ``deleted``.  Unknown names are simply not selected.
    """
    sel = registry.filter(selector).select("namespace", "name", F.col("row_id").alias("__rid"))
    exists = t.select(F.col(key).alias("__e")).distinct().withColumn("__exists", F.lit(True))
    used = None
    for r in referenced:
        r = r.select(F.col(r.columns[0]).alias("__u"))
        used = r if used is None else used.unionByName(r)
    used = used.filter(F.col("__u").isNotNull()).distinct().withColumn("__used", F.lit(True))
    outcome = (
        sel.join(exists, sel["__rid"] == exists["__e"], "left")
        .join(used, F.col("__rid") == F.col("__u"), "left")
        .select(
            "namespace",
            "name",
            F.col("__rid").alias("row_id"),
            F.when(F.col("__exists").isNull(), "missing").when(null_as_false("__used"), "kept").otherwise("deleted").alias(
                "outcome"
            ),
        )
    )
    outcome = persist(outcome)
    gone = outcome.filter(F.col("outcome") == "deleted").select(F.col("row_id").alias("__gone")).distinct()
    remaining = t.join(gone, t[key] == gone["__gone"], "left_anti")
    dropped_entries = outcome.filter(F.col("outcome").isin("deleted", "missing")).select(
        F.col("namespace").alias("__ns"), F.col("name").alias("__nm")
    )
    new_registry = registry.join(
        dropped_entries, (registry["namespace"] == F.col("__ns")) & (registry["name"] == F.col("__nm")), "left_anti"
    )
    issues = issue_rows(outcome.filter(F.col("outcome") == "kept"), "delete_by_registry", table, "row_id", "still referenced; kept", F.col("name"))
    return outcome, remaining, new_registry, issues


def apply_patch(
    t: DataFrame,
    registry: DataFrame,
    patch: DataFrame,
    entity: str,
    fields: list[str],
    key: str = "id",
) -> DataFrame:
    """Override named fields of records named by external id, pinned ones included.

    ``patch`` has (namespace, name, field, value) with text values cast to the
    column type (values that do not convert are ignored).  Names with no registry row are ignored.  Only ``fields`` are
    patched; if a record gets several values for one field, the largest wins.
    """
    named = registry.filter(F.col("entity") == entity).select("namespace", "name", "row_id")
    rows = patch.filter(F.col("field").isin(fields)).join(named, ["namespace", "name"], "inner")
    wide = rows.groupBy("row_id").pivot("field", fields).agg(F.max("value"))
    wide = wide.select(F.col("row_id").alias("__rid"), *[F.col(f).alias(f"__p_{f}") for f in fields])
    joined = t.join(wide, t[key] == wide["__rid"], "left")
    # a patch value that does not convert to the column type leaves the old value
    patched = {f: F.col(f"__p_{f}").try_cast(t.schema[f].dataType) for f in fields}
    return joined.withColumns(
        {f: F.when(F.col("__rid").isNotNull() & patched[f].isNotNull(), patched[f]).otherwise(F.col(f)) for f in fields}
    ).select(*t.columns)
