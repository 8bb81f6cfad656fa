"""New ids, in-group positions and graph fixed points against brute-force answers."""

import random

import pytest
from pyspark.sql import functions as F

from snapshift.operators import collapse, graph, ids


def test_allocate_ids_laws(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(10, 10**9), 500)
    df = spark.createDataFrame([(k,) for k in keys], "id BIGINT")
    a = {r.id: r.new_id for r in ids.allocate_ids(df, "id", 1000).collect()}
    b = {r.id: r.new_id for r in ids.allocate_ids(df.repartition(11), "id", 1000).collect()}
    assert a == b
    assert {a[k] for k in sorted(keys)} == set(range(1001, 1501))
    assert [a[k] for k in sorted(keys)] == list(range(1001, 1501))


def test_positions_within_groups_with_hot_group(spark, monkeypatch):
    monkeypatch.setattr(ids, "ROWS_PER_BUCKET", 16)
    rnd = random.Random(5)
    data = [(i, "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])) for i in rnd.sample(range(100000), 400)]
    df = spark.createDataFrame(data, "id BIGINT, g STRING")
    got = {r.id: r.position for r in ids.positions(df, "id", ["g"]).collect()}
    expected = {}
    for g in {g for _, g in data}:
        for n, i in enumerate(sorted(i for i, gg in data if gg == g), 1):
            expected[i] = n
    assert got == expected


def test_dedupe_names(spark):
    # made-up folder names for the test, with an existing suffixed name
    rows = [
        (1, {"en_US": "Inbox"}), (2, {"en_US": "Inbox"}), (3, {"en_US": "Inbox", "fr_FR": ""}),
        (4, {"en_US": "Inbox"}), (5, {"en_US": "Inbox (2)"}), (6, {"en_US": "inbox"}),
    ]
    df = spark.createDataFrame(rows, "id BIGINT, name MAP<STRING,STRING>")
    out = {r.id: r.name for r in collapse.dedupe_names(df, "name").collect()}
    assert out[1] == {"en_US": "Inbox"}
    assert out[2] == {"en_US": "Inbox (2)"}
    assert out[3] == {"en_US": "Inbox", "fr_FR": ""}
    assert out[4] == {"en_US": "Inbox (3)"}
    assert out[5] == {"en_US": "Inbox (2)"}
    assert out[6] == {"en_US": "inbox"}


def brute_roots(parents):
    out = {}
    for node in parents:
        cur = node
        while parents.get(cur) is not None and parents[cur] in parents:
            cur = parents[cur]
        out[node] = cur
    return out


def test_find_roots_chain_and_missing_parent(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 5, 7: None, 8: 7}
    for i in range(9, 60):
        parents[i] = i - 1
    df = spark.createDataFrame(list(parents.items()), "id BIGINT, parent_id BIGINT")
    got = {r.id: r.root for r in graph.find_roots(df).collect()}
    assert got == brute_roots(parents)


def test_find_roots_cycle_raises(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "id BIGINT, parent_id BIGINT")
    with pytest.raises(graph.IterationLimitError):
        graph.find_roots(df).collect()


def brute_loaded(parents):
    loaded = {}
    for node in sorted(parents):
        p = parents[node]
        loaded[node] = p is None or (p in loaded and p < node and loaded[p])
    return loaded


def test_load_resolvable_forward_and_missing(spark):
    parents = {1: None, 2: 1, 3: 5, 4: 3, 5: None, 6: 42, 7: 6, 8: 7, 9: 2, 10: 10}
    df = spark.createDataFrame(list(parents.items()), "id BIGINT, parent_id BIGINT")
    got = {r.id: r.loaded for r in graph.load_resolvable(df).collect()}
    assert got == brute_loaded(parents)


def test_load_resolvable_limit_raises(spark):
    parents = {i: (i - 1 if i > 1 else None) for i in range(1, 40)}
    df = spark.createDataFrame(list(parents.items()), "id BIGINT, parent_id BIGINT")
    with pytest.raises(graph.IterationLimitError):
        graph.load_resolvable(df, max_rounds=2)


def test_retention_follows_a_chain_of_a_thousand(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "persist", lambda df, cut=graph.persist: rounds.append(1) or cut(df))
    nodes = spark.range(1000)
    edges = nodes.where("id < 999").selectExpr("id AS source", "id + 1 AS target")
    kept = graph.retain_referenced(nodes, spark.createDataFrame([(3,), (None,), (5000,)], "target BIGINT"), edges)
    assert sorted(r.id for r in kept.where("kept").collect()) == list(range(3, 1000))
    assert len(rounds) <= 3 * 11 + 2


def test_retention_through_forks_and_cycles(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(55)] + [(7, None), (None, 7)]
    seeds = {1, 7, 20}
    reached, todo = set(seeds), list(seeds)
    while todo:
        here = todo.pop()
        for source, target in edges:
            if source == here and target is not None and target not in reached:
                reached.add(target)
                todo.append(target)
    edge_rows = spark.createDataFrame(edges, "source BIGINT, target BIGINT")
    kept = graph.retain_referenced(spark.range(60), spark.createDataFrame([(s,) for s in seeds], "target BIGINT"), edge_rows)
    assert {r.id for r in kept.where("kept").collect()} == reached


def test_deletion_follows_owners_through_tables_and_cycles(spark):
    def ref(entity, key):
        return F.concat(F.lit(entity + ","), F.col(key).cast("string"))

    tables = {
        "shops": spark.createDataFrame([(1, True), (2, False), (3, None)], "id BIGINT, open BOOLEAN"),
        # 10 to 49 hang on each other below shop 2; 60 and 61 own each other, and so do 70 and 71 below shop 2
        "shelves": spark.createDataFrame(
            [(10, 2, None), *[(i, 1, i - 1) for i in range(11, 50)], (50, 1, None), (60, 1, 61), (61, None, 60), (70, 2, 71), (71, 1, 70)],
            "id BIGINT, shop BIGINT, above BIGINT",
        ),
        "labels": spark.createDataFrame([("a", 49, 50), ("b", 50, 49), ("b", 50, 49), ("c", None, 71), ("d", 61, 99)], "text STRING, shelf BIGINT, copy_of BIGINT"),
    }
    keys = {
        "shops": graph.Keys([ref("shop", "id")]),
        "shelves": graph.Keys([ref("shelf", "id")], [ref("shop", "shop"), ref("shelf", "above")]),
        "labels": graph.Keys([], [ref("shelf", "shelf")], {"copy_of": ref("shelf", "copy_of")}),
    }
    out = graph.delete_owned(tables, keys, {"shops": F.col("open") == F.lit(False)})
    assert {r.id for r in out["shops"].where("deleted").collect()} == {2}
    assert {r.id for r in out["shelves"].where("deleted").collect()} == {*range(10, 50), 70, 71}
    labels = sorted((r.text, r.shelf, r.copy_of, r.deleted, r.cleared) for r in out["labels"].collect())
    assert labels == [
        ("a", 49, 50, True, False), ("b", 50, None, False, True), ("b", 50, None, False, True),
        ("c", None, None, False, True), ("d", 61, 99, False, False),
    ]


def test_retain_referenced_chain_and_cycles(spark):
    # candidates 1..6: chain 1 <- 2 <- 3 referenced at 3; cycle 4 <-> 5 alone; 6 in a cycle with 7 kept by a survivor
    candidates = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7]], "id BIGINT")
    references = spark.createDataFrame([(3,), (7,), (100,)], "target BIGINT")
    edges = spark.createDataFrame([(3, 2), (2, 1), (4, 5), (5, 4), (7, 6), (6, 7)], "source BIGINT, target BIGINT")
    got = {r.id: r.kept for r in graph.retain_referenced(candidates, references, edges).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False, 6: True, 7: True}


def test_detach_children(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 1), (5, None)], "id BIGINT, parent_id BIGINT")
    given = spark.createDataFrame([(1,), (1,)], "id BIGINT")
    got = {r.id: r.parent_id for r in graph.detach_children(df, given).collect()}
    assert got == {1: None, 2: None, 3: 2, 4: None, 5: None}


def test_delete_with_dependents(spark):
    doomed = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    files = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 2)], "id BIGINT, folder_id BIGINT")
    msgs = spark.createDataFrame([(1, "folder", 1), (2, "file", 1), (3, "folder", 3)], "id BIGINT, entity STRING, row_id BIGINT")
    remaining, deleted = graph.delete_with_dependents(
        doomed, {"files": (files, F.col("folder_id")), "messages": (msgs, F.when(F.col("entity") == "folder", F.col("row_id")))}
    )
    assert sorted(r.id for r in remaining["files"].collect()) == [11, 12]
    assert sorted(r.id for r in deleted["messages"].collect()) == [1]


def test_retire_entities(spark):
    structures = spark.createDataFrame([(1, "APPR", True), (2, "STD", True), (3, "OTHER", True)], "id BIGINT, code STRING, active BOOLEAN")
    rules = spark.createDataFrame([(10, 1, True), (11, 1, True), (12, 2, True)], "id BIGINT, structure_id BIGINT, active BOOLEAN")
    contracts = spark.createDataFrame(
        [(100, 1, "open", True), (101, 1, "close", True), (102, 1, "open", False), (103, 3, "open", True), (104, None, "open", True)],
        "id BIGINT, structure_id BIGINT, state STRING, active BOOLEAN",
    )
    registry = spark.createDataFrame(
        [("p", "s1", "structure", 1, False), ("p", "r10", "rule", 10, None), ("p", "r12", "rule", 12, False), ("p", "x", "product", 1, False)],
        "namespace STRING, name STRING, entity STRING, row_id BIGINT, pinned BOOLEAN",
    )
    out = graph.retire_entities(
        contracts, "structure_id", structures, F.col("code") == "APPR", F.col("code") == "STD",
        (F.col("state") == "open") & F.col("active"), rules, "structure_id", registry, "structure", "rule",
    )
    assert sorted((r.id, r.structure_id, r.moved) for r in out["users"].collect()) == [
        (100, 2, True), (101, 1, False), (102, 1, False), (103, 3, False), (104, None, False)
    ]
    assert {r.id: r.active for r in out["parents"].collect()} == {1: False, 2: True, 3: True}
    assert {r.id: r.active for r in out["children"].collect()} == {10: False, 11: False, 12: True}
    assert {r.name: r.pinned for r in out["registry"].collect()} == {"s1": True, "r10": True, "r12": False, "x": False}
