import heapq
import pathlib
import random

import pytest
from pyspark.sql import functions as F

from edgetables.operators.graph import PropertyGraph
from edgetables.operators.iterate import RoundLimitReached
from edgetables.operators.routes import (cost_lines, label_paths, path_lines, paths_from_parents,
                                         shortest_costs, shortest_routes)
from edgetables.sources.versioned_table import VersionedTable


def graph(spark, vertices, edges, vschema="id bigint, value int"):
    v = spark.createDataFrame(vertices, vschema)
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight int")
    return PropertyGraph(v, e)


ROUTE_VERTICES = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")]
ROUTE_EDGES = [(1, 2, 4), (1, 3, 2), (2, 3, 5), (2, 4, 10), (3, 5, 3), (5, 4, 4), (4, 6, 11)]


def route_graph(spark):
    return graph(spark, ROUTE_VERTICES, ROUTE_EDGES, "id bigint, label string")


def test_routes_of_the_weighted_graph(spark):
    g = route_graph(spark)
    got = {r["id"]: (r["cost"], r["hops"], r["parent"], r["path"]) for r in shortest_routes(g, 1).collect()}
    assert got == {1: (0, 0, None, [1]), 2: (4, 1, 1, [1, 2]), 3: (2, 1, 1, [1, 3]),
                   4: (9, 3, 5, [1, 3, 5, 4]), 5: (5, 2, 3, [1, 3, 5]), 6: (20, 4, 4, [1, 3, 5, 4, 6])}
    costs = {r["id"]: r["cost"] for r in shortest_costs(g, 1).collect()}
    assert costs == {1: 0, 2: 4, 3: 2, 4: 9, 5: 5, 6: 20}


def test_report_lines(spark):
    g = route_graph(spark)
    labels = g.vertices.select("id", "label")
    lines = {r["id"]: r["line"] for r in cost_lines(shortest_costs(g, 1), labels, "A").collect()}
    assert lines[4] == "Minimum cost to get from A to D is 9"
    routes = label_paths(shortest_routes(g, 1).select("id", "cost", "path"), labels)
    lines = {r["id"]: r["line"] for r in path_lines(routes, labels, "A").collect()}
    assert lines[4] == "Minimum path to get from A to D is [A, C, E, D] with cost 9"
    assert lines[1] == "Minimum path to get from A to A is [A] with cost 0"


@pytest.mark.parametrize("edges,expect", [
    ([(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1)], {4: (2, [1, 2, 4])}),           # tied diamond
    ([(1, 2, 1), (2, 1, 1)], {1: (0, [1]), 2: (1, [1, 2])}),                       # cycle
    ([(1, 2, 0), (2, 1, 0)], {1: (0, [1]), 2: (0, [1, 2])}),                       # zero-weight cycle
    ([(1, 2, 2000000000), (2, 3, 2000000000)], {3: (4000000000, [1, 2, 3])}),       # beyond 32 bits
    ([(1, 2, 2), (1, 3, 5), (3, 2, -4)], {2: (1, [1, 3, 2])}),                     # negative edge
])
def test_route_edge_cases(spark, edges, expect):
    ids = sorted({x for e in edges for x in e[:2]})
    g = graph(spark, [(i, str(i)) for i in ids], edges, "id bigint, label string")
    got = {r["id"]: (r["cost"], r["path"]) for r in shortest_routes(g, 1).collect()}
    for k, v in expect.items():
        assert got[k] == v


def test_unreachable_and_undeclared(spark):
    g = graph(spark, [(1, "a"), (2, "b"), (3, "c")], [(1, 2, 5), (9, 2, 1)], "id bigint, label string")
    got = {r["id"]: (r["cost"], r["path"]) for r in shortest_routes(g, 1).collect()}
    assert got == {1: (0, [1]), 2: (5, [1, 2]), 3: (None, None)}


def test_negative_cycle_hits_the_round_limit(spark):
    g = graph(spark, [(1, "a"), (2, "b")], [(1, 2, 1), (2, 1, -2)], "id bigint, label string")
    with pytest.raises(RoundLimitReached):
        shortest_costs(g, 1, max_rounds=20).collect()


def test_unknown_source_is_an_error(spark):
    with pytest.raises(ValueError):
        shortest_costs(route_graph(spark), 42)


def dijkstra(n_edges, source=1):
    adj = {}
    for s, d, w in n_edges:
        adj.setdefault(s, []).append((d, w))
    best = {source: (0, 0, (source,))}
    heap = [(0, 0, (source,))]
    while heap:
        c, h, p = heapq.heappop(heap)
        if best.get(p[-1]) != (c, h, p):
            continue
        for d, w in adj.get(p[-1], []):
            cand = (c + w, h + 1, p + (d,))
            if d not in best or cand < best[d]:
                best[d] = cand
                heapq.heappush(heap, cand)
    return best


@pytest.mark.parametrize("seed", [3, 11])
def test_routes_match_dijkstra_on_random_graphs(spark, seed):
    rnd = random.Random(seed)
    n = 40
    edges = [(rnd.randint(1, n), rnd.randint(1, n), rnd.choice([0, 1, 1, 2, 3, 5])) for _ in range(120)]
    g = graph(spark, [(i, str(i)) for i in range(1, n + 1)], edges, "id bigint, label string")
    best = dijkstra(edges)
    got = {r["id"]: (r["cost"], r["hops"], r["path"]) for r in shortest_routes(g, 1).collect()}
    for v in range(1, n + 1):
        b = best.get(v)
        assert got[v] == ((b[0], b[1], list(b[2])) if b else (None, None, None))


def test_paths_from_parents(spark):
    parents = spark.createDataFrame([(1, None), (3, 1), (5, 3), (7, 5), (8, 7), (2, None), (4, 2)],
                                    "id bigint, parent bigint")
    got = {r["id"]: (r["depth"], r["path"]) for r in paths_from_parents(parents).collect()}
    assert got[8] == (4, [1, 3, 5, 7, 8])
    assert got[4] == (1, [2, 4])
    assert got[1] == (0, [1])


def test_paths_from_parents_rejects_cycles(spark):
    parents = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "id bigint, parent bigint")
    with pytest.raises(RoundLimitReached):
        paths_from_parents(parents).collect()


def test_resume_gives_the_same_routes(spark, scratch):
    g, folder = route_graph(spark), f"{scratch}/routes"
    assert shortest_routes(g, 1, folder=folder, round_budget=2) is None
    assert VersionedTable(spark, folder).notes["round"] == 2
    resumed = {r["id"]: r["path"] for r in shortest_routes(g, 1, folder=folder).collect()}
    assert resumed[6] == [1, 3, 5, 4, 6]


def test_with_labels_on_ids_and_arrays(spark):
    from edgetables.operators.routes import with_labels
    labels = spark.createDataFrame([(1, "A"), (2, None)], "id bigint, label string")
    df = spark.createDataFrame([(10, 1, [1, 2, 3]), (11, 3, None)], "k int, v bigint, p array<bigint>")
    got = {r["k"]: (r["v_label"], r["p_label"])
           for r in with_labels(with_labels(df, labels, "v"), labels, "p", key="k").collect()}
    assert got == {10: ("A", ["A", "2", "3"]), 11: ("3", None)}
