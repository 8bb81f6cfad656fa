"""Operators over parent pointers and reference edges.

Walks up hierarchies use pointer jumping: every round each node learns its
pointer's pointer, so a chain of depth d needs about log2(d) rounds of one
join each, not d.  Retention marks whole chains in the same way.
Each round's state is checkpointed to the shared checkpoint folder, which cuts
the lineage and survives executor loss.  A loop that does not settle within
its round limit raises instead of returning a partial answer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshift.functions import null_as_false
from snapshift.operators.issues import union_all
from snapshift.operators.lookups import probe_matches, spread_probe
from snapshift.session import persist

MAX_ROUNDS = 64


class IterationLimitError(RuntimeError):
    """A fixed-point loop did not settle within its round limit."""


def find_roots(nodes: DataFrame, key: str = "id", parent: str = "parent_id", max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(key, root)`` for every node: the top of its parent chain.

    A chain ends at a node with a NULL parent, or at the last existing node
    when a parent is missing.  Parent pointers must not form cycles; a cycle
    shows up as a loop that stops shrinking and raises.
    """
    ids = nodes.select(F.col(key).alias("__id")).distinct()
    base = spread_probe(nodes.select(F.col(key).alias("node"), F.col(parent).alias("__p")), F.col("__p"), ["node"]).join(
        ids.withColumn("__exists", F.lit(True)), probe_matches(F.col("__id")), "left"
    )
    state = persist(
        base.select("node", F.col("node").alias("top"), F.when(F.col("__exists"), F.col("__p")).alias("up"))
    )
    pending = state.filter(F.col("up").isNotNull()).count()
    rounds = 0
    while pending:
        rounds += 1
        if rounds > max_rounds:
            raise IterationLimitError(f"root search did not settle in {max_rounds} rounds")
        # only unfinished nodes take part in the join: finished ones have no key to look up
        moving = state.filter(F.col("up").isNotNull()).alias("a")
        step = moving.join(state.alias("b"), F.col("a.up") == F.col("b.node"), "inner").select(
            F.col("a.node").alias("node"), F.col("b.top").alias("top"), F.col("b.up").alias("up")
        )
        state = persist(state.filter(F.col("up").isNull()).unionByName(step))
        remaining = state.filter(F.col("up").isNotNull()).count()
        if remaining >= pending:
            raise IterationLimitError("parent pointers form a cycle")
        pending = remaining
    return state.select(F.col("node").alias(key), F.col("top").alias("root"))


def load_resolvable(
    records: DataFrame, key: str = "id", ref: str = "parent_id", max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """``(key, loaded)``: records whose reference chain resolves in input order.

    Records are taken in ascending ``key`` order.  A record loads when its
    reference is NULL, or names a loaded record that comes earlier.  A missing
    or later reference skips the record, and every record depending on a
    skipped one is skipped too.  Earlier-only edges cannot form cycles, so
    pointer jumping settles within log2(depth) rounds.
    """
    ids = records.select(F.col(key).alias("__id")).distinct().withColumn("__exists", F.lit(True))
    base = spread_probe(records.select(F.col(key).alias("node"), F.col(ref).alias("__r")), F.col("__r"), ["node"]).join(
        ids, probe_matches(F.col("__id")), "left"
    )
    good_edge = F.col("__r").isNotNull() & null_as_false("__exists") & (F.col("__r") < F.col("node"))
    state = persist(
        base.select(
            "node",
            F.when(good_edge, F.col("__r")).alias("up"),
            (F.col("__r").isNull() | good_edge).alias("ok"),
        )
    )
    rounds = 0
    while state.filter(F.col("up").isNotNull()).limit(1).count():
        rounds += 1
        if rounds > max_rounds:
            raise IterationLimitError(f"load order did not settle in {max_rounds} rounds")
        # only unresolved records take part in the join; resolved ones carry over unchanged
        moving = state.filter(F.col("up").isNotNull()).alias("a")
        step = moving.join(state.alias("b"), F.col("a.up") == F.col("b.node"), "inner").select(
            F.col("a.node").alias("node"), F.col("b.up").alias("up"), (F.col("a.ok") & F.col("b.ok")).alias("ok")
        )
        state = persist(state.filter(F.col("up").isNull()).unionByName(step))
    return state.select(F.col("node").alias(key), F.col("ok").alias("loaded"))


def _along_chains(marked: DataFrame, pointers: DataFrame, known: str, found: str) -> DataFrame:
    """``marked`` ids and all ids that ``pointers`` (``source``, ``target``; one per source) tie to them.

    A pointer whose ``known`` end is marked marks its ``found`` end.  Every round then doubles the length of
    all pointers, so a chain of n takes about log2(n) rounds.  Chains may end in cycles.
    """
    while True:
        ends = pointers.join(marked.withColumnRenamed("id", known), known, "left_semi")
        new = persist(ends.select(F.col(found).alias("id")).distinct().join(marked, "id", "left_anti"))
        if new.isEmpty():
            return marked
        marked = persist(marked.unionByName(new))
        onward = pointers.select(F.col("source").alias("target"), F.col("target").alias("__next"))
        pointers = persist(pointers.join(onward, "target").select("source", F.col("__next").alias("target")))


def reachable(starts: DataFrame, edges: DataFrame, backwards: bool = False) -> DataFrame:
    """The ``id`` of every start and of all that (``source``, ``target``) edges lead to from there.

    With ``backwards``, of all from where edges lead to a start.  Chains of any length, such as parents
    of parents, settle in a number of rounds that is logarithmic in their length.  Sources with several
    edges are followed one level at a time.  Edges may form cycles; those with a NULL end count for nothing.
    """
    known, found = ("target", "source") if backwards else ("source", "target")
    edges = edges.select("source", "target").dropna().distinct()
    counted = persist(edges.groupBy("source").agg(F.count("*").alias("edges"), F.min("target").alias("target")))
    chains = counted.where("edges = 1").select("source", "target")
    forks = persist(edges.join(counted.where("edges > 1"), "source", "left_semi"))
    marked = persist(starts.select("id").dropna().distinct())
    if forks.isEmpty():
        return _along_chains(marked, chains, known, found)
    while True:
        marked = _along_chains(marked, chains, known, found)
        ends = forks.join(marked.withColumnRenamed("id", known), known, "left_semi")
        new = persist(ends.select(F.col(found).alias("id")).distinct().join(marked, "id", "left_anti"))
        if new.isEmpty():
            return marked
        marked = persist(marked.unionByName(new))


def retain_referenced(candidates: DataFrame, references: DataFrame, candidate_edges: DataFrame) -> DataFrame:
    """``(id, kept)`` for every candidate.

    ``references`` holds ``target`` ids pointed at by surviving rows.
    ``candidate_edges`` holds (``source``, ``target``) edges from candidates to
    candidates.  A candidate pointed at by a survivor is kept; kept candidates
    then count as survivors, until nothing changes.  A candidate reached only
    from candidates that are not kept is not kept, so cycles of candidates
    alone are dropped.
    """
    cands = candidates.select(F.col("id")).distinct()
    edges = candidate_edges.join(cands.withColumnRenamed("id", "target"), "target", "left_semi")
    marked = reachable(references.select(F.col("target").alias("id")).join(cands, "id", "left_semi"), edges)
    return cands.join(marked.withColumn("kept", F.lit(True)), "id", "left").select("id", null_as_false("kept").alias("kept"))


@dataclass
class Keys:
    """How the rows of a table are named and what they name, as texts such as ``folder,12``.

    A row goes with any row that one of its ``owners`` names.  ``others`` are columns that are emptied
    when the row they name is gone.  ``names`` are the texts by which other rows name this one.
    """

    names: list[Column] = field(default_factory=list)
    owners: list[Column] = field(default_factory=list)
    others: dict[str, Column] = field(default_factory=dict)


def _flag_named(t: DataFrame, ref: Column, gone: DataFrame, flag: str) -> DataFrame:
    """``t`` with ``flag``: whether ``ref`` is one of the ``gone`` names.  Rows that name nothing are spread by a hash."""
    hashed = ["id"] if "id" in t.columns else [c for c, kind in t.dtypes if not kind.startswith("map")]
    probe = F.coalesce(ref, F.concat(F.lit("?"), F.xxhash64(*hashed).cast("string")))
    side = gone.select(F.col("id").alias("__gone"))
    joined = t.withColumn("__ref", probe).join(side, F.col("__ref") == F.col("__gone"), "left")
    return joined.withColumn(flag, F.col("__gone").isNotNull()).drop("__ref", "__gone")


def delete_owned(tables: dict[str, DataFrame], keys: dict[str, Keys], doomed: dict[str, Column]) -> dict[str, DataFrame]:
    """Delete the ``doomed`` rows and all that they own, through any number of tables and levels.

    Returns every table with all its rows and two more columns: ``deleted``, and ``cleared`` for rows that
    stay but lost a key to a deleted row.  Keys may form cycles.  Of rows that share an id, each goes by
    its own keys, and one that goes takes along what names the id.
    """
    start = union_all([tables[t].where(cond).select(F.explode(F.array(*keys[t].names)).alias("id")) for t, cond in doomed.items()])
    links = union_all([
        tables[t].select(F.explode(F.array(*k.names)).alias("source"), F.array(*k.owners).alias("__owners"))
        .select("source", F.explode("__owners").alias("target")).dropna()
        for t, k in keys.items() if k.names and k.owners
    ])
    # most rows own nothing, and most owners can't go: neither matters on the way
    inner = persist(links.join(links.select(F.col("target").alias("source")).distinct(), "source", "left_semi"))
    start = persist(start.dropna().distinct())
    mortal = inner.select(F.col("source").alias("target")).union(start).distinct()
    direct = links.join(start.withColumnRenamed("id", "target"), "target", "left_semi").select(F.col("source").alias("id"))
    gone = reachable(start.union(direct), inner.join(mortal, "target", "left_semi"), backwards=True)
    # names of rows that own nothing may be missing so far, and rows that stay can still name them
    last = links.join(gone.withColumnRenamed("id", "target"), "target", "left_semi").select(F.col("source").alias("id"))
    gone = persist(gone.union(last).distinct())

    out = {}
    for name, t in tables.items():
        k, rows = keys[name], t
        for i, ref in enumerate(k.owners):
            rows = _flag_named(rows, ref, gone, f"__own{i}")
        for column, ref in k.others.items():
            rows = _flag_named(rows, ref, gone, f"__lost_{column}")
        lost = {c: F.col(f"__lost_{c}") for c in k.others}
        goes = F.coalesce(doomed.get(name, F.lit(False)), F.lit(False))
        for i in range(len(k.owners)):
            goes = goes | F.col(f"__own{i}")
        clears = F.lit(False)
        for flag in lost.values():
            clears = clears | flag
        kept = [F.when(~lost[c], F.col(c)).alias(c) if c in lost else F.col(c) for c in t.columns]
        out[name] = rows.select(*kept, goes.alias("deleted"), (~goes & clears).alias("cleared"))
    return out


def detach_children(t: DataFrame, given: DataFrame, key: str = "id", parent: str = "parent_id") -> DataFrame:
    """Direct children of the ``given`` ids become roots; deeper levels keep their parents."""
    ids = given.select(F.col(key).alias("__g")).distinct().withColumn("__hit", F.lit(True))
    joined = spread_probe(t, F.col(parent), [key]).join(ids, probe_matches(F.col("__g")), "left")
    return joined.withColumn(
        parent, F.when(null_as_false("__hit"), F.lit(None).cast(t.schema[parent].dataType)).otherwise(F.col(parent))
    ).select(*t.columns)


def delete_with_dependents(
    doomed: DataFrame, tables: dict[str, tuple[DataFrame, Column]], key: str = "id"
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete the ``doomed`` keys and the rows tied to them.

    ``tables`` maps a name to (table, tie column expression): rows whose tie
    equals a doomed key are deleted.  Returns the remaining tables and, per
    table, the deleted rows.
    """
    keys = doomed.select(F.col(key).alias("__d")).distinct()
    remaining, deleted = {}, {}
    for name, (df, tie) in tables.items():
        # rows with no tie never match; spreading them keeps them off a single partition
        probe = spread_probe(df, tie)
        remaining[name] = probe.join(keys, probe_matches(F.col("__d")), "left_anti").drop("__pk", "__pok")
        deleted[name] = probe.join(keys, probe_matches(F.col("__d")), "left_semi").drop("__pk", "__pok")
    return remaining, deleted


def retire_entities(
    users: DataFrame,
    fk: str,
    parents: DataFrame,
    retired: Column,
    successor: Column,
    live: Column,
    children: DataFrame,
    child_fk: str,
    registry: DataFrame,
    parent_entity: str,
    child_entity: str,
    key: str = "id",
) -> dict[str, DataFrame]:
    """Retire parents: move live users to the successor, archive and pin the rest.

    ``retired`` and ``successor`` are conditions on ``parents`` choosing the
    retired rows and the one successor row.  Users (rows whose ``fk`` names a
    retired parent) that satisfy ``live`` move to the successor; the others
    keep pointing at the retired parent, as history.  The retired parents and
    all their children (rows of ``children`` whose ``child_fk`` names one) are
    archived, and their registry rows pinned.  Returns ``users`` (with a
    ``moved`` flag), ``parents``, ``children`` and ``registry``.
    """
    gone = parents.filter(retired).select(F.col(key).alias("__gone")).distinct()
    heir = parents.filter(successor).groupBy().agg(F.min(key).alias("__heir"))
    probe = spread_probe(users, F.col(fk))
    u = probe.join(gone, probe_matches(F.col("__gone")), "left").crossJoin(F.broadcast(heir))
    move = F.col("__gone").isNotNull() & F.coalesce(live, F.lit(False)) & F.col("__heir").isNotNull()
    new_users = u.withColumns(
        {fk: F.when(move, F.col("__heir")).otherwise(F.col(fk)).cast(users.schema[fk].dataType), "moved": move}
    ).select(*users.columns, "moved")

    def archive(df: DataFrame, col: str) -> DataFrame:
        marked = spread_probe(df, F.col(col)).join(gone, probe_matches(F.col("__gone")), "left")
        return marked.withColumn(
            "active", F.when(F.col("__gone").isNotNull(), F.lit(False)).otherwise(F.col("active"))
        ).select(*df.columns)

    new_children = archive(children, child_fk)
    kids = children.join(gone, children[child_fk] == gone["__gone"], "left_semi").select(F.col(key).alias("__kid"))
    named = gone.select(F.lit(parent_entity).alias("__e"), F.col("__gone").alias("__rid")).unionByName(
        kids.select(F.lit(child_entity).alias("__e"), F.col("__kid").alias("__rid"))
    ).withColumn("__pin", F.lit(True))
    reg = spread_probe(registry, F.when(F.col("entity").isin(parent_entity, child_entity), F.col("row_id")), ["namespace", "name"])
    reg = reg.join(named, probe_matches(F.col("__rid")) & (F.col("entity") == F.col("__e")), "left")
    new_registry = reg.withColumn("pinned", F.when(F.col("__pin"), F.lit(True)).otherwise(F.col("pinned"))).select(
        *registry.columns
    )
    return {"users": new_users, "parents": archive(parents, key), "children": new_children, "registry": new_registry}
