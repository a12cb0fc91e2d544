"""Counts over all chosen routes, and ranks side by side, on small tables."""

import random
from collections import Counter

import pytest

from edgetables.plans.link_queries import link_pagerank, link_rank_by_damping
from edgetables.plans.road_queries import route_traffic, route_tree_depths
from test_propagate_routes import dijkstra


def test_depths_and_traffic_match_dijkstra(spark, scratch):
    pick = random.Random(5)
    # Vertices above 25 are road ends that no junction declares.
    roads = [(pick.randint(1, 30), pick.randint(1, 30), pick.choice([0, 1, 2, 5])) for _ in range(60)]
    spark.createDataFrame([(i, str(i), i) for i in range(1, 26)], "id bigint, label string, value int").write.parquet(f"{scratch}/junctions.parquet")
    spark.createDataFrame(roads + roads[:9], "src bigint, dst bigint, weight int").write.parquet(f"{scratch}/roads.parquet")
    routes = {v: (hops, path) for v, (_, hops, path) in dijkstra(roads).items() if v <= 25}
    assert {r["hops"]: r["junctions"] for r in route_tree_depths(spark, scratch).collect()} == Counter(h for h, _ in routes.values())
    passed = Counter(v for _, path in routes.values() for v in path)
    assert {r["id"]: r["routes"] for r in route_traffic(spark, scratch).collect()} == {v: passed[v] for v in range(1, 26)}


def test_ranks_by_damping_agree_with_a_single_run(spark, scratch):
    spark.createDataFrame([(f"{i}\tA{i}",) for i in range(1, 6)], "line string").write.parquet(f"{scratch}/article_lines.parquet")
    spark.createDataFrame([(f"{a}\t{b}",) for a, b in [(1, 2), (1, 2), (2, 3), (3, 1), (4, 1), (5, 9), (9, 2)]], "line string").write.parquet(f"{scratch}/link_lines.parquet")
    found = {r["id"]: r["rank_085"] for r in link_rank_by_damping(spark, scratch).collect()}
    assert found == pytest.approx({r["id"]: r["pagerank"] for r in link_pagerank(spark, scratch).collect()})
    assert set(found) == {1, 2, 3, 4, 5}
