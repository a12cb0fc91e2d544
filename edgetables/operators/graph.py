"""A directed property graph held as two DataFrames, and the basic operators on it.

Vertices carry a key column ``id`` and any properties; edges carry ``src``
and ``dst`` and any properties.  Ids may be integers or strings.  Nothing is
checked or de-duplicated on construction: parallel edges, self-loops and
edges to undeclared vertices are all allowed, and each operator states how it
treats them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetables.plans.rounds import stored


@dataclass(frozen=True)
class PropertyGraph:
    """A graph as a vertex table (``id`` + properties) and an edge table (``src``, ``dst`` + properties)."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        if "id" not in self.vertices.columns:
            raise ValueError("vertex table needs an 'id' column")
        missing = {"src", "dst"} - set(self.edges.columns)
        if missing:
            raise ValueError(f"edge table lacks {sorted(missing)}")

    def repeated_ids(self) -> DataFrame:
        """Ids held by two or more distinct vertex rows, with how many rows."""
        return (self.vertices.distinct().groupBy("id").count()
                .where(F.col("count") > 1).withColumnRenamed("count", "n_rows"))


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct non-null ids used as ``src`` or ``dst`` of an edge."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.where(F.col("id").isNotNull()).distinct()


def complete_vertices(g: PropertyGraph, flag: str | None = "declared") -> PropertyGraph:
    """Add a vertex for every edge endpoint the vertex table lacks.

    Added rows have NULL properties.  With ``flag`` set, a boolean column of
    that name tells declared vertices (True) from added ones (False).
    Declared rows are kept exactly as stored.
    """
    declared_ids = g.vertices.select("id").where(F.col("id").isNotNull())
    missing = endpoint_ids(g.edges).join(declared_ids, "id", "left_anti")
    props = [c for c in g.vertices.columns if c != "id"]
    typed = {f.name: f.dataType for f in g.vertices.schema.fields}
    added = missing.select("id", *[F.lit(None).cast(typed[c]).alias(c) for c in props])
    if flag:
        return PropertyGraph(
            g.vertices.withColumn(flag, F.lit(True))
            .unionByName(added.withColumn(flag, F.lit(False))),
            g.edges)
    return PropertyGraph(g.vertices.unionByName(added), g.edges)


def triplets(g: PropertyGraph, prefix: bool = True) -> DataFrame:
    """Every edge with both endpoints' properties.

    With ``prefix`` the vertex properties come out flat as ``src_<name>`` and
    ``dst_<name>``; otherwise as three struct columns ``src``, ``edge`` and
    ``dst``.  Edges with an undeclared endpoint give no row; a vertex id held
    by several rows pairs with each of them.  A hub endpoint is a skewed join
    key; adaptive execution splits its partition instead of running it in one
    task.
    """
    props = [c for c in g.vertices.columns if c != "id"]
    v = g.vertices
    src_side = v.select(F.col("id").alias("_sid"), *[F.col(c).alias(f"src_{c}") for c in props])
    dst_side = v.select(F.col("id").alias("_did"), *[F.col(c).alias(f"dst_{c}") for c in props])
    joined = (g.edges
              .join(src_side, g.edges["src"] == src_side["_sid"])
              .join(dst_side, F.col("dst") == dst_side["_did"])
              .drop("_sid", "_did"))
    if prefix:
        return joined
    edge_cols = [c for c in g.edges.columns if c not in ("src", "dst")]
    return joined.select(
        F.struct(F.col("src").alias("id"), *[F.col(f"src_{c}").alias(c) for c in props]).alias("src"),
        F.struct(*[F.col(c) for c in edge_cols]).alias("edge") if edge_cols else F.struct().alias("edge"),
        F.struct(F.col("dst").alias("id"), *[F.col(f"dst_{c}").alias(c) for c in props]).alias("dst"))


def degrees(g: PropertyGraph) -> DataFrame:
    """``id, out_degree, in_degree`` for every vertex and edge endpoint.

    Parallel edges count each time and a self-loop counts once each way.
    Both counts come from one pass over the edges: each edge emits two keyed
    rows which are pre-aggregated before the shuffle, so a hub id costs one
    partial row per map task, not one row per edge.
    """
    by_end = (g.edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e"))
        .select("e.*")
        .groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                           F.sum("i").cast("bigint").alias("in_degree")))
    ids = g.vertices.select("id").distinct()
    return (ids.join(by_end, "id", "full")
            .select("id", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def transition_weights(edges: DataFrame) -> DataFrame:
    """Each edge row weighted by one over its source's out-degree.

    One row per input edge (parallel edges stay separate rows).  The weights
    of one source's rows sum to 1.
    """
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    # Stored, so that a source with very many edges can be split in the join.
    return (edges.join(stored(outdeg, "out-degrees"), "src")
            .select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("weight")))


def aggregate_messages(g: PropertyGraph, message: Column, agg, where: Column | None = None,
                       count_as: str | None = None) -> DataFrame:
    """One round of neighbour messages over the triplet view.

    Every edge passing ``where`` (an expression over ``src_*``, ``dst_*`` and
    edge columns of :func:`triplets`) sends ``message`` to its ``dst``;
    messages are reduced per receiving vertex with the aggregate function
    ``agg`` (for example ``F.max``).  Returns ``id, msg`` and, with
    ``count_as``, the number of edges that sent.
    """
    t = triplets(g)
    if where is not None:
        t = t.where(where)
    aggs = [agg(message).alias("msg")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return t.groupBy(F.col("dst").alias("id")).agg(*aggs)
