"""Documents with similar sets of word shingles, by a grouped prefix join.

Two sets whose Jaccard similarity reaches a threshold share at least one
token of a short prefix of each, if all sets are sorted in one order.  The rarest shingles
come first in that order, so most prefixes hold only shingles that occur once
and join with nothing.  Sets with equal prefixes and sizes form a group; groups
are joined, and only the members of joined groups are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.common import keep_rows, read, row_key, stored
from snapshift.llm.components import connected, named, ordered, starred
from snapshift.llm.shingles import mix, portions

#: Bits of the map of repeated shingles; 16 MB however large the corpus is.
MAP_BITS = 27
#: Text per bucket of the frequency count, in bytes; bounds the memory of a task.
BUCKET_BYTES = 32 << 20
#: A frequent shingle is in at least this many documents; more in a large corpus, so that their list stays below 64 MB.
FREQUENT = 48
_NODE = np.uint64(0x9E3779B97F4A7C15)
_GROUP = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Frequencies:
    """What is known of all shingles: a map of the repeated ones, and counts of the frequent ones.

    The map has one bit per leading bits of a hash.  A set bit may
    stand for a single shingle, which costs a needless lookup but loses no pair.
    """

    bucket_bits: int
    repeated: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """0 for a shingle that occurs once, 1 for a repeated one, the count for a frequent one."""
        at = hashes >> np.uint64(64 - MAP_BITS)
        ranks = (self.repeated[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(np.int64)
        seen = np.flatnonzero(ranks)
        if len(self.frequent) and len(seen):
            keys = hashes[seen] >> np.uint64(32 - self.bucket_bits)
            place = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
            hit = self.frequent[place] == keys
            ranks[seen[hit]] = self.counts[place[hit]]
        return ranks


def _packed(values: np.ndarray) -> bytes:
    """Sorted 32-bit values as differences, split by byte, which compresses well."""
    return np.diff(values, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(content: bytes) -> np.ndarray:
    planes = np.frombuffer(content, dtype=np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def count_shingles(docs: DataFrame, text_col: str, words: int) -> Frequencies:
    """Counts the documents of every shingle of the corpus.

    Tasks send sorted runs of hashes to buckets of equal hash ranges, whose
    number follows the amount of text.
    """
    total = docs.agg(F.sum(F.octet_length(text_col).cast("bigint"))).first()[0] or 0
    bits = min(24, max(1, (total // BUCKET_BYTES).bit_length()))
    least = max(FREQUENT, total >> 24)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(sets: list[np.ndarray]) -> pa.RecordBatch:
            hashes = np.sort(np.concatenate(sets))
            buckets, begin = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
            rest = (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
            content = [_packed(part) for part in np.split(rest, begin[1:])]
            return pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int64)), pa.array(content, pa.binary())], ["bucket", "run"])

        held, size = [], 0
        for _, sets in portions(batches, text_col, words):
            held += [s for s in sets if len(s)]
            size += sum(map(len, sets))
            if size > 1 << 21:
                yield sent(held)
                held, size = [], 0
        if held:
            yield sent(held)

    def counted(table: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate([_unpacked(run) for run in table.column("run").to_pylist()]))
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        counts = np.diff(first, append=len(values))
        present = np.zeros(1 << (MAP_BITS - bits), dtype=bool)
        present[values[first[counts > 1]] >> np.uint32(32 - MAP_BITS + bits)] = True
        often = counts >= least
        return pa.table({
            "bucket": table.column("bucket").slice(0, 1),
            "map": pa.array([np.packbits(present, bitorder="little").tobytes()], pa.binary()),
            "frequent": pa.array([values[first[often]].tobytes()], pa.binary()),
            "counts": pa.array([counts[often].astype(np.int64).tobytes()], pa.binary()),
        })

    per_bucket = (
        docs.select(text_col)
        .mapInArrow(runs, "bucket bigint, run binary")
        .groupBy("bucket")
        .applyInArrow(counted, "bucket bigint, map binary, frequent binary, counts binary")
    )
    size = 1 << (MAP_BITS - bits)
    repeated = np.zeros(max(1, (1 << MAP_BITS) // 8), dtype=np.uint8)
    frequent, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for row in sorted(per_bucket.collect(), key=lambda r: r["bucket"]):
        begin = row["bucket"] * size // 8
        part = np.frombuffer(row["map"], dtype=np.uint8)
        repeated[begin : begin + len(part)] |= part
        frequent.append(np.uint64(row["bucket"] << 32) | np.frombuffer(row["frequent"], dtype=np.uint32).astype(np.uint64))
        counts.append(np.frombuffer(row["counts"], dtype=np.int64))
    return Frequencies(bits, repeated, np.concatenate(frequent), np.concatenate(counts))


def _signatures(docs: DataFrame, known: Frequencies, words: int, percent: int) -> DataFrame:
    """Per row: the size and digest of its set, its group, and the group's joinable prefix tokens with their places.

    ``weight`` is high where even the rarest shingles of a set are in many documents, as in
    the text that a family of copies comes from.

    A row whose prefix holds only single shingles has no group: nothing can be
    similar to it but an equal set.  Each task gives the tokens of a group once.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known.bucket_bits, known.repeated, known.frequent, known.counts))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, told = Frequencies(*shared.value), set()
        for rows, sets in portions(batches, "text", words):
            sizes = np.array([len(s) for s in sets])
            hashes = np.concatenate([*sets, np.empty(0, np.uint64)])
            ranks, ends = frequencies.rank(hashes), np.cumsum(sizes)
            nodes = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ _NODE), dtype=np.uint64)])
            nodes = mix(nodes[ends] - nodes[ends - sizes])
            groups, tokens, places, weights = [], [], [], []
            for size, end, set_ in zip(sizes, ends, sets, strict=True):
                rank = ranks[end - size : end]
                length = size - -(-size * percent // 100) + 1
                if not size or np.count_nonzero(rank == 0) >= length:
                    for column in (groups, tokens, places, weights):
                        column.append(None)
                    continue
                order = np.lexsort((set_, rank))[:length]
                group = int(mix(mix(set_[order] ^ _GROUP).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])
                groups.append(group)
                new = (group, int(size)) not in told
                told.add((group, int(size)))
                joinable = np.flatnonzero(rank[order])
                tokens.append(set_[order[joinable]].view(np.int64) if new else None)
                places.append(joinable if new else None)
                weights.append(np.log1p(rank[order]).mean())
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(sizes, pa.int64()), pa.array(nodes.view(np.int64)), pa.array(groups, pa.int64()),
                 pa.array(tokens, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64())), pa.array(weights, pa.float64())],
                ["key", "size", "hash", "group", "tokens", "places", "weight"],
            )

    key = docs.schema["key"].dataType.simpleString()
    schema = f"key {key}, size bigint, hash bigint, `group` bigint, tokens array<bigint>, places array<bigint>, weight double"
    rows = stored(docs.mapInArrow(signed, schema), "signatures")
    shared.destroy()
    return rows


def _sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The full sets of ``nodes``: node, shingles.

    A bitmap of fixed size tells the tasks which sets may be wanted; the join removes the rest.
    """
    at = F.shiftrightunsigned("node.hash", 40)
    one = F.lit(1).cast("bigint")
    words_of_map = nodes.select(F.shiftright(at, 6).alias("word"), F.expr("shiftleft(1L, cast(shiftrightunsigned(node.hash, 40) & 63 as int))").alias("bit"))
    wanted = np.zeros(1 << 18, dtype=np.int64)
    for word, bits in words_of_map.groupBy("word").agg(F.bit_or(F.col("bit") * one)).collect():
        wanted[word] = bits
    shared = docs.sparkSession.sparkContext.broadcast(wanted.view(np.uint64))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[tuple[int, int]] = set()
        for _, sets in portions(batches, "text", words):
            out = []
            for s in sets:
                if len(s):
                    node = mix(mix(s ^ _NODE).sum(dtype=np.uint64, keepdims=True))
                    bit = int(node[0] >> np.uint64(40))
                    name = (len(s), int(node.view(np.int64)[0]))
                    if int(shared.value[bit >> 6]) >> (bit & 63) & 1 and name not in told:
                        told.add(name)
                        out.append((*name, s.view(np.int64)))
            columns = list(zip(*out, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.int64()))],
                ["size", "hash", "shingles"],
            )

    found = docs.select("text").mapInArrow(chosen, "size bigint, hash bigint, shingles array<bigint>")
    found = found.select(F.struct("size", "hash").alias("node"), "shingles").join(nodes, "node", "left_semi")
    sets = stored(found.dropDuplicates(["node"]), "sets")
    shared.destroy()
    return sets


def _may_match(size: Column, place: Column, other_size: Column, other_place: Column, percent: int) -> Column:
    """Whether two sets whose first common shingle has these places in them can be similar enough.

    All common shingles lie behind that one, so the shorter rest bounds their number.
    """
    both = F.least(size - place, other_size - other_place)
    return 100 * both >= percent * (size + other_size - both)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b")).cast("bigint")
    similar = 100 * both >= percent * (F.col("a.size") + F.col("b.size") - both)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def _pivot_pairs(lists: DataFrame, number: int, percent: int) -> DataFrame:
    """Every group of a list with one of about its size: the most typical group of a component drawn for this round.

    Similar sets lie in one span of sizes or in adjacent ones, so a typical group also
    meets the next span.  A family on both sides of a bound is thus joined as well.
    """
    span = F.floor(F.log("group.size") / F.log(F.lit(100 / percent))).alias("span")
    draw = F.lit(0) if number == 0 else F.xxhash64(F.lit(number), "component")
    first = F.max(F.struct(draw.alias("draw"), "weight", "group", "place", "component")).alias("pivot")
    pivots = lists.groupBy("token", span).agg(first)
    pivots = pivots.select("token", "pivot", F.explode(F.array("span", F.col("span") + 1)).alias("span"))
    near = _may_match(F.col("group.size"), F.col("place"), F.col("pivot.group.size"), F.col("pivot.place"), percent)
    pairs = lists.withColumn("span", span).join(pivots, ["token", "span"]).where(near & (F.col("component") != F.col("pivot.component")))
    return pairs.select("group", F.col("pivot.group").alias("other")).distinct()


def _open_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs of groups of a list that can be similar and are not in one component.

    Groups of one component and size that hold the token at one place form a cell.
    Cells of different components are paired first, and only those that can be similar
    are resolved into their groups.  A large family that is already joined thus costs as
    much as its cells, and no join makes more rows than there are pairs to compare.
    """
    entries = lists.select("token", F.struct(F.col("group.size").alias("size"), "place", "component").alias("cell"), "group")
    cells = entries.select("token", "cell").distinct()
    others = cells.select("token", F.col("cell").alias("other_cell"))
    near = _may_match(F.col("cell.size"), F.col("cell.place"), F.col("other_cell.size"), F.col("other_cell.place"), percent)
    apart = F.col("cell.component") != F.col("other_cell.component")
    # of two similar sets, the smaller one must reach its own size
    small = cells.where(_may_match(F.col("cell.size"), F.col("cell.place"), F.col("cell.size"), F.col("cell.place"), percent))
    near_cells = small.join(others, "token").where(near & apart & (F.col("cell") < F.col("other_cell")))
    others = entries.select("token", F.col("cell").alias("other_cell"), F.col("group").alias("other"))
    pairs = near_cells.join(entries, ["token", "cell"]).join(others, ["token", "other_cell"])
    return pairs.select(F.least("group", "other").alias("group"), F.greatest("group", "other").alias("other")).distinct()


def _linked(groups: DataFrame, lists: DataFrame, sets: DataFrame, percent: int, max_rounds: int = 6) -> DataFrame:
    """``(node, component)`` of all nodes with a similar one.

    ``groups`` holds the members (group, node), ``lists`` the groups of each
    prefix token.  First every group of a list is compared with a typical one, and
    the members of a group with one of them; that joins
    most of a large family in few comparisons.  Rounds go on while the lists hold
    far more unjoined pairs than entries and a round still joins a fifth of them.  Then all pairs of groups that are
    not yet in one component are compared, so that no link is missed.
    """
    links, before = None, None
    state = groups.select("group", "node", F.col("node").alias("component"))
    # of two similar sets, the smaller one must reach its own size
    open_entry = _may_match(F.col("group.size"), F.col("place"), F.col("group.size"), F.col("place"), percent)
    for number in range(max_rounds + 1):
        # a group whose members are not in one component yet counts as one of its own
        own = F.struct(F.col("group.size").alias("size"), F.col("group.hash").alias("hash"))
        of_group = state.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most"))
        component = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise(own).alias("component")
        labelled = stored(lists.join(of_group.select("group", component), "group"), "lists")
        last = number == max_rounds
        if number and not last:
            apart = labelled.groupBy("token", "component").agg(F.count_if(open_entry).alias("count"), F.count("*").alias("entries"))
            apart = apart.groupBy("token").agg(
                (F.pow(F.sum("count"), F.lit(2)) - F.sum(F.pow("count", F.lit(2)))).alias("pairs"), F.sum("entries").alias("entries")
            )
            open_pairs, entries = (x or 0 for x in apart.agg(F.sum("pairs") / 2, F.sum("entries")).first())
            last = open_pairs <= 4 * entries or (before is not None and open_pairs > 0.8 * before)
            before = open_pairs
        pairs = _open_pairs(labelled, percent) if last else _pivot_pairs(labelled, number, percent)
        mixed = of_group.where(F.col("least") != F.col("most"))
        pairs = pairs.unionByName(mixed.select("group", F.col("group").alias("other")))
        members = state.select("group", F.col("node").alias("a"), F.col("component").alias("of_a"))
        others = state.select(F.col("group").alias("other"), F.col("node").alias("b"), F.col("component").alias("of_b"))
        if not last:
            one = others.groupBy("other").agg(F.min(F.struct("b", "of_b")).alias("one"))
            others = one.select("other", "one.b", "one.of_b")
        expanded = pairs.join(members, "group").join(others, "other").where(F.col("of_a") != F.col("of_b"))
        found = _verified(expanded.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets, percent)
        links = found if links is None else found.unionByName(links)
        if last:
            return connected(links)
        links = starred(ordered(links))
        joined = groups.join(named(links), "node", "left")
        state = stored(joined.select("group", "node", F.coalesce("component", "node").alias("component")), "members")
    raise AssertionError("unreachable")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per input row: ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and whether the row is the ``first`` of its component.

    Rows are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; the component is the smallest id
    that links lead to, the row's own included.  All links are found, also those of
    large families.  A text without words, or null, is linked with
    nothing.  Null ids take no part in the minimum: a component of such
    rows alone has a null id.  Repeated rows share a component and are all first or not.
    """
    docs = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    known = count_shingles(docs, "text", words)
    node = F.struct("size", "hash").alias("node")
    signed = _signatures(docs, known, words, percent)
    grouped = signed.where(F.col("group").isNotNull())
    group = F.struct("size", F.col("group").alias("hash")).alias("group")
    members = grouped.select(group, node).distinct()
    prefixes = grouped.select(group, "weight", F.explode(F.arrays_zip("tokens", "places")).alias("entry"))
    prefixes = prefixes.groupBy(F.col("entry.tokens").alias("token"), "group").agg(
        F.min("entry.places").alias("place"), F.max("weight").alias("weight")
    )
    repeated = prefixes.groupBy("token").count().where("count > 1").select("token")
    lists = stored(prefixes.join(repeated, "token"), "prefixes")
    several = members.groupBy("group").count().where("count > 1").select("group")
    members = stored(members.join(lists.select("group").unionByName(several).distinct(), "group", "left_semi"), "members")
    sets = _sets(docs, members.select("node").distinct(), words)
    linked = _linked(members, lists, sets, percent)
    placed = signed.select("key", "size", node).join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    order = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    smallest = placed.where("size > 0").groupBy("component").agg(F.min(order).alias("first"))
    alone = F.col("size") == 0
    return placed.join(smallest, "component", "left").select(
        "key", F.col("key.id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(alone, F.col("key.id")).otherwise(F.col("first.key.id")).alias("component_id"),
        (alone | F.col("key").eqNullSafe(F.col("first.key"))).alias("first"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each component, the one with its id, columns unchanged.

    Rows without words stay.  Of a component without ids, one row stays.
    """
    kept = similar_documents(docs, id_col, text_col, **options).where("first")
    return keep_rows(docs, kept, id_col, text_col, distinct=True)


def group_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The size of every document's shingle set and the component of near copies that it belongs to."""
    return similar_documents(read(spark, table_dir, "documents")).drop("key", "first")
