"""Connected components against a union-find."""

import random

from specimatch.operators.components import connected_components, star_edges


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(300, 340)]  # a long chain
    df = spark.createDataFrame([e for e in edges if e[0] != e[1]], "src long, dst long")
    got = {r.node: r.label for r in connected_components(df).collect()}
    expected = union_find([e for e in edges if e[0] != e[1]])
    assert got == expected


def test_star_edges_avoid_all_pairs(spark):
    members = spark.createDataFrame([("k", i) for i in range(50)], "key string, node long")
    edges = star_edges(members, ["key"], "node")
    assert edges.count() == 49
