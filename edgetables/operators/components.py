"""Groups of vertices joined by edges: connected, strongly connected, and triangles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from edgetables.operators.graph import PropertyGraph, endpoint_ids
from edgetables.operators.propagate import spread_ids
from edgetables.plans.rounds import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b; never null, direction ignored) with its component's least node.

    Returns ``node``, ``component``; a node that is only linked to itself has
    no row.  Alternates two regrouping steps until nothing changes: every node
    links its larger neighbours to its least neighbour, then its smaller ones.
    A component ends as a star around its least node after about log(size)
    rounds, and no step makes more links than it read.  Each round is written
    to the shared work area.  The least neighbours are stored before they are
    joined, so that a node with very many links can be split in the join.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    edges, before = _written(pairs.distinct())
    while before["n"]:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "components")
        # Larger neighbours of each node point to the node's least neighbour.
        large = stored(both.where("b > a").join(least, "a")
                       .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct(), "components")
        # Smaller neighbours, and the node itself, point to the least of them.
        smallest = stored(large.groupBy("a").agg(F.min("b").alias("least")), "components")
        small = (large.join(smallest, "a")
                 .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("least").alias("b")).where("a != b").distinct())
        edges, now = _written(small)
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())


def _written(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Store the links of a round; the count and hash sum tell whether they changed."""
    seen = Observation()
    observed = edges.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))
    return stored(observed, "components"), seen.get


def strong_components(g: PropertyGraph) -> DataFrame:
    """``id, component``: the least id among the vertices that each vertex can reach and be reached from.

    Covers every vertex and edge endpoint; a vertex on no cycle is a component
    of its own.  In each pass every vertex learns the least id that reaches it
    and the least id that it reaches.  If they are equal, that vertex names the
    component.  Two vertices of one component always learn the same two ids, so
    edges between vertices that learnt different ones are dropped before the
    next pass, as are edges that cannot be on a cycle.
    """
    ids = stored(g.vertices.select("id").unionByName(endpoint_ids(g.edges)).distinct(), "areas")
    edges = stored(_on_cycles(g.edges.where("src != dst").select("src", "dst").distinct()), "areas")
    settled = []
    while edges.head(1):
        back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        from_least = spread_ids(PropertyGraph(endpoint_ids(edges), edges)).withColumnRenamed("spread", "before")
        to_least = spread_ids(PropertyGraph(endpoint_ids(edges), back)).withColumnRenamed("spread", "after")
        learnt = stored(from_least.join(to_least, "id"), "areas")
        settled.append(learnt.where("before = after").select("id", F.col("before").alias("component")))
        still = learnt.where("before != after")
        start, end = (still.select(F.col("id").alias(side), F.struct("before", "after").alias(f"_{side}")) for side in ("src", "dst"))
        inner = edges.join(start, "src").join(end, "dst").where("_src = _dst").select("src", "dst")
        edges = stored(_on_cycles(inner), "areas")
    if not settled:
        return ids.withColumn("component", F.col("id"))
    return ids.join(reduce(DataFrame.union, settled), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def _on_cycles(edges: DataFrame) -> DataFrame:
    """Drop edges that no edge leads to or that lead to no other."""
    return (edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id, neighbours, triangles`` of every vertex with a neighbour.

    Direction, repeats, self-loops and edges without an endpoint don't matter.
    Each pair points from the vertex with fewer neighbours to the one with
    more, so no vertex points to more than the square root of twice the number
    of pairs, however many neighbours a hub has; every triangle is found once,
    at the vertex that points to both others.
    """
    pairs = stored(edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                   .distinct(), "neighbours")
    degree = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("neighbours")),
                    "neighbours")
    place = lambda end: degree.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"_{end}"))
    arrows = stored(pairs.join(place("a"), "a").join(place("b"), "b").select(
        F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high")).select(
        F.col("low.id").alias("src"), F.col("high.id").alias("dst"), F.col("high").alias("place")), "neighbours")
    first = arrows.select("src", F.col("dst").alias("x"), F.col("place").alias("_x"))
    second = arrows.select("src", F.col("dst").alias("y"), F.col("place").alias("_y"))
    closing = arrows.select(F.col("src").alias("x"), F.col("dst").alias("y"))
    found = first.join(second, "src").where("_x < _y").select("src", "x", "y").join(closing, ["x", "y"])
    counts = found.select(F.explode(F.array("src", "x", "y")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))
    return degree.join(counts, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))
