import random

import pytest

from ridelens.operators.identity import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    # A long chain needs many rounds; random extra edges merge some chains.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 60)]
    edges += [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(40)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(node_df, edge_df).collect()}
    assert got == union_find(nodes, edges)
