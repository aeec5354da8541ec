"""Connected components and ancestor closure against brute force on built rows."""

import random

from carefabric.operators.graph import ancestors, connected_components, siret_clusters
from carefabric.sources.tables import FACILITY_FIELDS, SCHEMAS


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for node, value in pairs:
        find(node)
        by_value.setdefault(value, []).append(node)
    for nodes in by_value.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    return {n: min(ns) for ns in comps.values() for n in ns}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(f"n{rng.randint(0, 80):03d}", f"v{rng.randint(0, 60)}") for _ in range(150)]
    pairs += [(f"n{i:03d}", f"chain{i}") for i in range(100, 130)] + [(f"n{i + 1:03d}", f"chain{i}") for i in range(100, 130)]
    df = spark.createDataFrame(pairs, "node string, value string")
    got = {r["node"]: r["label"] for r in connected_components(df, spark).collect()}
    assert got == union_find(pairs)


def test_siret_clusters_ignore_missing_tokens(spark):
    def fac(line, key, siret):
        values = {f: None for f in FACILITY_FIELDS}
        values.update(structureet="structureet", nofinesset=key, nofinessej="1", siret=siret)
        return (line, "s.csv", *[values[f] for f in FACILITY_FIELDS])
    rows = [fac(1, "A", "S1"), fac(2, "B", "S1"), fac(3, "B", "S2"), fac(4, "C", "S2"), fac(5, "D", "NA"),
            fac(6, "E", "NA"), fac(7, "F", ""), fac(8, "A", "S1")]
    got = {r["nofinesset"]: (r["cluster_id"], r["cluster_size"]) for r in
           siret_clusters(spark.createDataFrame(rows, SCHEMAS["registry_facilities"]), spark).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3)}


def test_ancestors_with_depth_and_repeats(spark):
    edges = [("G", "e1", "g"), ("G", "f1", "e1"), ("G", "l1", "f1"), ("G", "e1", "g"), ("H", "e1", "h")]
    got = {(r["ght_code"], r["id"], r["ancestor_id"]): r["distance"] for r in
           ancestors(spark.createDataFrame(edges, "ght_code string, id string, parent_id string"), spark).collect()}
    assert got == {("G", "e1", "g"): 1, ("G", "f1", "e1"): 1, ("G", "f1", "g"): 2, ("G", "l1", "f1"): 1,
                   ("G", "l1", "e1"): 2, ("G", "l1", "g"): 3, ("H", "e1", "h"): 1}


def test_long_chain_converges(spark):
    # A chain of 300 nodes linked pairwise: far longer than any fixed round count would allow.
    pairs = [(f"n{i:04d}", f"v{i}") for i in range(300)] + [(f"n{i + 1:04d}", f"v{i}") for i in range(300)]
    got = {r["node"]: r["label"] for r in
           connected_components(spark.createDataFrame(pairs, "node string, value string"), spark).collect()}
    assert set(got.values()) == {"n0000"} and len(got) == 301
