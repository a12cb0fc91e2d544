import pytest
from pyspark.sql import functions as F
from edgetables.operators.pagerank import (SWEEP_DAMPINGS, pagerank, pagerank_converged, pagerank_rounds,
                                           top_rank_mass, top_ranked)
from edgetables.plans.rounds import RoundStore

CONVENTION_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (3, 4), (5, 1)]
# Ranks of the graph above for several (damping, iterations); parallel edges,
# self-loops, a sink (4) and a vertex without in-edges (5) all take part.
CONVENTION_RANKS = {
    (0.85, 1): [1.546185, 0.863454, 1.887550, 0.522088, 0.180723],
    (0.85, 10): [1.073982, 0.897746, 1.911829, 0.833367, 0.283077],
    (0.70, 5): [1.101080, 0.935556, 1.741363, 0.818930, 0.403071],
    (0.90, 19): [1.063469, 0.888781, 1.959307, 0.838700, 0.249743],
}


def convention_graph(spark):
    v = spark.createDataFrame([(i,) for i in range(1, 6)], "id bigint")
    e = spark.createDataFrame(CONVENTION_EDGES, "src bigint, dst bigint")
    return v, e


@pytest.mark.parametrize("cell", sorted(CONVENTION_RANKS))
def test_pagerank_conventions(spark, cell):
    v, e = convention_graph(spark)
    got = {r["id"]: r["pagerank"] for r in pagerank(v, e, cell[0], cell[1]).collect()}
    for i, want in enumerate(CONVENTION_RANKS[cell], start=1):
        assert abs(got[i] - want) < 1e-6


def test_sweep_cells_equal_standalone_runs(spark):
    v, e = convention_graph(spark)
    run = pagerank_rounds(v, e, SWEEP_DAMPINGS, 19)
    cells = {(r["damping"], r["iteration"]): r["mass"] for r in run.grid(k=2).collect()}
    for (d, k), ranks in CONVENTION_RANKS.items():
        assert abs(cells[(d, k)] - sum(sorted(ranks, reverse=True)[:2])) < 1e-5


def social_graph(spark):
    v = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b"), ("f", "c"), ("e", "f"), ("e", "d"),
                               ("d", "a"), ("a", "e")], "src string, dst string")
    return v, e


def test_string_ids_and_isolated_vertex(spark):
    v, e = social_graph(spark)
    got = {r["id"]: r["pagerank"] for r in pagerank(v, e).collect()}
    want = {"a": 0.448512, "b": 2.702522, "c": 2.666788, "d": 0.325049, "e": 0.361349, "f": 0.325049,
            "g": 0.170732}
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
    assert abs(sum(got.values()) - 7) < 1e-9


def test_no_edges_gives_one_everywhere(spark):
    v = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    e = spark.createDataFrame([], "src bigint, dst bigint")
    assert {r["pagerank"] for r in pagerank(v, e).collect()} == {1.0}


def test_top_ranked_ties_and_mass(spark):
    ranks = spark.createDataFrame([(3, 1.0), (1, 2.0), (2, 1.0), (4, 0.5)], "id bigint, pagerank double")
    assert [r["id"] for r in top_ranked(ranks, 3).orderBy("rank_no").collect()] == [1, 2, 3]
    assert top_rank_mass(ranks, 2).first()["mass"] == 3.0


def test_converged_ranks_match_a_long_run(spark):
    v, e = convention_graph(spark)
    long_run = {r["id"]: r["pagerank"] for r in pagerank(v, e, 0.85, 200).collect()}
    fixed = {r["id"]: r["pagerank"] for r in pagerank_converged(v, e, 0.85, 1e-4).collect()}
    assert all(abs(fixed[i] - long_run[i]) / long_run[i] < 1e-4 for i in long_run)


def test_sweep_resumes_without_duplicates(spark, scratch):
    v, e = convention_graph(spark)
    store = RoundStore(spark, f"{scratch}/sweep")
    assert pagerank_rounds(v, e, SWEEP_DAMPINGS, 8, store=store, round_budget=3) is None
    run = pagerank_rounds(v, e, SWEEP_DAMPINGS, 8, store=RoundStore(spark, f"{scratch}/sweep"))
    grid = run.grid(k=2)
    assert grid.count() == 4 * 8
    assert grid.groupBy("damping", "iteration").count().where(F.col("count") > 1).count() == 0


def test_a_round_saves_one_number_per_vertex_for_all_dampings(spark):
    v, e = convention_graph(spark)
    run = pagerank_rounds(v, e, SWEEP_DAMPINGS, 19)
    states = run.store.all_states()
    assert sorted(states.columns) == ["id", "round", "walkers"]
    # Vertex 5 has no in-edges, so nothing is saved or sent for it.
    assert states.where("id = 5").count() == 0
    for (d, k), ranks in CONVENTION_RANKS.items():
        got = {r["id"]: r["c0"] for r in run.ranks([(d, k)]).collect()}
        assert all(abs(got[i] - want) < 1e-5 for i, want in enumerate(ranks, start=1))


def test_top_ranks_are_found_among_few_vertices(spark):
    """Popular vertices rank above nearly all others, which the search for the top need not rank."""
    v = spark.range(1, 401)
    links = [(i, i % t + 1) for i in range(1, 401) for t in (3, 7, 20)] + [(i, 500) for i in range(1, 401)]
    run = pagerank_rounds(v, spark.createDataFrame(links, "src bigint, dst bigint"), SWEEP_DAMPINGS, 12)
    cells = [(d, k) for d in SWEEP_DAMPINGS for k in (5, 12)]
    assert run._candidates(5, cells).count() < 30
    want = top_ranked(run.ranks_at(cells), 5, by=["damping", "iteration"])
    key = lambda r: (r["damping"], r["iteration"], r["rank_no"])
    got = {key(r): r for r in run.top(5, cells).collect()}
    assert len(got) == 40 and all(abs(got[key(r)]["pagerank"] - r["pagerank"]) < 1e-9 for r in want.collect())
    assert 500 not in {r["id"] for r in got.values()}  # not declared
