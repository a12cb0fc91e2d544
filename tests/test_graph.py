from pyspark.sql import functions as F

from edgetables.operators.graph import (PropertyGraph, aggregate_messages, complete_vertices, degrees,
                                        transition_weights, triplets)
from edgetables.operators.iterate import EdgeIndex


def valued_graph(spark):
    v = spark.createDataFrame([(1, 9), (2, 1), (3, 6), (4, 8)], "id bigint, value int")
    e = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (2, 4, 1), (3, 4, 1), (3, 1, 1)],
                              "src bigint, dst bigint, weight int")
    return PropertyGraph(v, e)


def social(spark):
    v = spark.createDataFrame([("mira.k", "Mira", 51), ("tobo", "Tobo", None), ("jun.7", "Jun", 19), ("lone", "Ansa", 44)],
                              "id string, name string, age int")
    e = spark.createDataFrame([("mira.k", "tobo", "follow"), ("tobo", "jun.7", "blocks"), ("jun.7", "jun.7", "friend")],
                              "src string, dst string, relationship string")
    return PropertyGraph(v, e)


def test_triplets_string_ids(spark):
    t = triplets(social(spark))
    assert t.count() == 3
    row = t.where(F.col("src") == "mira.k").first()
    assert (row["src_name"], row["dst_name"], row["relationship"]) == ("Mira", "Tobo", "follow")
    nested = triplets(social(spark), prefix=False).first()
    assert set(nested.asDict()) == {"src", "edge", "dst"}


def test_complete_vertices_adds_missing_endpoints(spark):
    g = valued_graph(spark)
    g2 = PropertyGraph(g.vertices.where("id != 4"), g.edges)
    done = {r["id"]: (r["value"], r["declared"]) for r in complete_vertices(g2).vertices.collect()}
    assert done[4] == (None, False)
    assert done[1] == (9, True)
    assert len(done) == 4


def test_degrees_and_weights(spark):
    g = valued_graph(spark)
    deg = {r["id"]: (r["out_degree"], r["in_degree"]) for r in degrees(g).collect()}
    assert deg == {1: (1, 1), 2: (2, 1), 3: (2, 1), 4: (0, 2)}
    w = transition_weights(g.edges).groupBy("src").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-12 for r in w)


def test_aggregate_messages_one_round(spark):
    g = valued_graph(spark)
    msgs = aggregate_messages(g, F.col("src_value"), F.max, where=F.col("src_value") > F.col("dst_value"),
                              count_as="n")
    assert {r["id"]: (r["msg"], r["n"]) for r in msgs.collect()} == {2: (9, 1)}


def test_edge_index_splits_hot_sources(spark):
    edges = spark.createDataFrame([(1, d) for d in range(100)] + [(2, 5)], "src bigint, dst bigint")
    idx = EdgeIndex(edges, split_rows=10)
    try:
        assert idx.hot.collect()[0]["_nsplit"] == 10
        frontier = spark.createDataFrame([(1,), (2,)], "id bigint")
        out = idx.out_edges(frontier)
        assert out.count() == 101
        assert out.select("src", "dst").distinct().count() == 101
        assert idx.edges.where("src = 1").select("_part").distinct().count() > 1
    finally:
        idx.release()


def test_distinct_sources_count_hubs_exactly(spark):
    from edgetables.plans.link_queries import distinct_sources
    rows = [(s, 1) for s in range(300)] * 2 + [(s, 2) for s in range(7)] + [(2, 2)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    got = {r["dst"]: r["n_linkers"] for r in distinct_sources(edges).collect()}
    assert got[2] == 7.0
    assert abs(got[1] - 300) <= 0.05 * 300
