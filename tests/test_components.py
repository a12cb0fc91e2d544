"""Groups of vertices, compared with a search from every vertex of small random graphs."""

import random
from itertools import combinations

import pytest

from edgetables.operators.components import connected_components, strong_components, triangle_counts
from edgetables.operators.graph import PropertyGraph


def reached(edges, start):
    found, open_ids = {start}, [start]
    while open_ids:
        v = open_ids.pop()
        new = {b for a, b in edges if a == v} - found
        found |= new
        open_ids += new
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_a_search(spark, seed):
    pick = random.Random(seed)
    edges = [(pick.randint(1, 40), pick.randint(1, 40)) for _ in range(45)] + [(50, 50), (60, 61), (60, 61), (61, 60)]
    table = spark.createDataFrame(edges, "src bigint, dst bigint")
    ids = {v for edge in edges for v in edge} | {99}
    both_ways = {*edges, *((b, a) for a, b in edges)}

    found = {r["node"]: r["component"] for r in connected_components(table.toDF("a", "b")).collect()}
    assert {v: found.get(v, v) for v in ids} == {v: min(reached(both_ways, v)) for v in ids}

    ahead = {v: reached(edges, v) for v in ids}
    g = PropertyGraph(spark.createDataFrame([(v,) for v in ids], "id bigint"), table)
    assert {r["id"]: r["component"] for r in strong_components(g).collect()} == {
        v: min(w for w in ahead[v] if v in ahead[w]) for v in ids}

    near = {v: {b for a, b in both_ways if a == v and b != v} for v in ids}
    assert {r["id"]: (r["neighbours"], r["triangles"]) for r in triangle_counts(table).collect()} == {
        v: (len(n), sum(b in near[a] for a, b in combinations(n, 2))) for v, n in near.items() if n}


def test_no_edges(spark):
    nothing = spark.createDataFrame([], "src string, dst string")
    assert connected_components(nothing.toDF("a", "b")).count() == triangle_counts(nothing).count() == 0
    g = PropertyGraph(spark.createDataFrame([("x",)], "id string"), nothing)
    assert [tuple(r) for r in strong_components(g).collect()] == [("x", "x")]
