"""Stratified split quotas and partition independence; connected components against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freguesia.operators import graph
from freguesia.operators.graph import connected_components
from freguesia.operators.sampling import class_quotas, stratified_split
from freguesia.plans.quality import customer_identity_clusters


def test_class_quotas_keep_total():
    assert class_quotas({0: 10, 1: 5}, 0.2) == {0: 2, 1: 1}
    assert sum(class_quotas({0: 7, 1: 8}, 0.2).values()) == 3
    assert sum(class_quotas({0: 1297, 1: 173}, 0.2).values()) == 294


def test_split_is_exact_and_partition_independent(spark):
    rows = [(i, int(i % 3 == 0), float(i % 11)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "customer_id long, y int, f double")
    one = stratified_split(df.repartition(1), "y", "customer_id").select("customer_id", "split")
    many = stratified_split(df.repartition(7), "y", "customer_id").select("customer_id", "split")
    a = sorted(map(tuple, one.collect()))
    assert a == sorted(map(tuple, many.collect()))
    held = [c for c, s in a if s == "test"]
    assert len(held) == 200
    assert sum(1 for c in held if c % 3 == 0) == class_quotas({0: 667, 1: 333}, 0.2)[1]


def test_split_needs_two_classes(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "customer_id long, y int")
    with pytest.raises(ValueError):
        stratified_split(df, "y", "customer_id")


def brute_force_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        if key is not None:
            by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_follow_long_chains(spark):
    # A chain 1-2-...-40 linked through keys k1..k39, plus isolated and NULL-keyed nodes.
    edges = [(i, f"k{i}") for i in range(1, 40)] + [(i + 1, f"k{i}") for i in range(1, 40)] + [(100, None), (101, "solo")]
    nodes = spark.createDataFrame(sorted({(n,) for n, _ in edges}), "node long")
    got = {r["node"]: r["component"] for r in connected_components(nodes, spark.createDataFrame(edges, "node long, key string")).collect()}
    assert got == brute_force_components(edges)


def test_components_settle_fast_on_a_badly_ordered_chain(spark, monkeypatch):
    ids = [1, *range(300, 1, -1)]
    rounds = []
    monkeypatch.setattr(graph, "_stars", lambda links, real=graph._stars: rounds.append(1) or real(links))
    found = graph.link_components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert {r["component"] for r in found.collect()} == {1} and found.count() == 300
    assert len(rounds) < 15


def test_identity_clusters_ignore_case_and_spaces(spark):
    # Made-up registrations sharing addresses in different spellings.
    rows = [
        (5, "A@x.test"), (3, " a@x.test"), (9, "b@x.test"), (9, "a@X.TEST  "), (4, ""), (7, "c@x.test"), (7, "c@x.test"),
    ]
    customers = spark.createDataFrame(rows, "customer_id long, email string")
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in customer_identity_clusters(customers).collect()}
    assert got == {3: (3, 3), 5: (3, 3), 9: (3, 3), 4: (4, 1), 7: (7, 1)}


def test_split_makes_its_rows_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def label(i):
        made.add(1)
        return i % 2

    rows = spark.range(40).withColumn("label", label("id"))
    assert stratified_split(rows, "label", "id").where("split = 'test'").count() == 8
    assert made.value == 40
