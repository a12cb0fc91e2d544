"""Least-cost routes from one source vertex over weighted directed edges.

Costs are summed as 64-bit integers, so long routes never wrap.  When
several routes share the least cost, the one with fewest edges wins, then the
lexicographically least sequence of vertex ids.  That is a total order, so
the chosen routes are unique, zero-weight cycles end, and every prefix of a
chosen route is itself the chosen route of its last vertex.

Routes may pass through edge endpoints missing from the vertex table; the
reported rows are those of the vertex table.  Unreachable vertices keep
their row with NULL cost and path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from edgetables.operators.graph import PropertyGraph
from edgetables.operators.iterate import EdgeIndex, RoundLimitReached, relax
from edgetables.plans.rounds import RoundStore, new_work_folder


def _check_source(g: PropertyGraph, source) -> None:
    if g.vertices.where(F.col("id") == F.lit(source)).limit(1).count() == 0:
        raise ValueError(f"source vertex {source!r} is not in the vertex table")


def lightest_edges(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """``src, dst, w``: the lightest of each set of parallel edges, as BIGINT.

    A NULL weight fails the job rather than being read as zero or infinity.
    """
    w = F.col(weight)
    checked = F.when(w.isNull(), F.raise_error(F.lit("edge with NULL weight")).cast("bigint")).otherwise(
        w.cast("bigint"))
    return edges.select("src", "dst", checked.alias("w")).groupBy("src", "dst").agg(F.min("w").alias("w"))


def shortest_costs(g: PropertyGraph, source, weight: str = "weight", all_vertices: bool = False,
                   max_rounds: int | None = None) -> DataFrame:
    """``id, cost``: least total weight from ``source`` to every vertex (NULL if unreachable).

    Only costs travel, never paths.  With ``all_vertices`` the rows are every
    vertex the search reached plus all declared ones (undeclared endpoints
    included); otherwise exactly the vertex table's distinct ids.
    """
    _check_source(g, source)
    id_type = g.vertices.schema["id"].dataType
    index = EdgeIndex(lightest_edges(g.edges, weight))
    try:
        seeds = g.vertices.sparkSession.range(1).select(F.lit(source).cast(id_type).alias("id"),
                                                        F.lit(0).cast("bigint").alias("best"))
        reached = relax(seeds, index, lambda: F.col("best") + F.col("w"), "min", LongType(),
                        max_rounds=max_rounds)
    finally:
        index.release()
    ids = g.vertices.select("id").distinct()
    if all_vertices:
        ids = ids.unionByName(reached.select("id")).distinct()
    return ids.join(reached, "id", "left").select("id", F.col("best").alias("cost"))


def shortest_routes(g: PropertyGraph, source, weight: str = "weight", all_vertices: bool = False,
                    folder: str | None = None, max_rounds: int | None = None,
                    round_budget: int | None = None, with_paths: bool = True) -> DataFrame | None:
    """``id, cost, hops, parent`` of the chosen route from ``source`` to every vertex, and its ``path``.

    No path travels.  All vertices that change in one round have routes of the
    same number of edges, and are ranked by their parent's rank, then by id:
    that is the order of their id sequences.  So of several routes with equal
    cost and hops the one over the parent of least rank is chosen, and a
    vertex holds four numbers however long its route.  ``with_paths`` expands
    the parents into whole paths at the end.

    Each round's changes are saved; with a ``folder`` a rerun resumes after the
    last round saved there, and ``round_budget`` caps the rounds of one call
    (None is returned when it runs out first).
    """
    _check_source(g, source)
    id_type = g.vertices.schema["id"].dataType
    route_type = StructType([StructField("cost", LongType()), StructField("hops", IntegerType()),
                             StructField("parent_rank", LongType()), StructField("parent", id_type)])
    index = EdgeIndex(lightest_edges(g.edges, weight))
    try:
        start = F.struct(F.lit(0).alias("cost"), F.lit(0).alias("hops"), F.lit(None).alias("parent_rank"), F.lit(None).alias("parent"))
        seeds = g.vertices.sparkSession.range(1).select(F.lit(source).cast(id_type).alias("id"), start.alias("best"))

        def offer() -> Column:
            return F.struct((F.col("best.cost") + F.col("w")).alias("cost"), (F.col("best.hops") + 1).alias("hops"),
                            F.col("rank").alias("parent_rank"), F.col("src").alias("parent"))

        reached = relax(seeds, index, offer, "min", route_type, folder=folder, max_rounds=max_rounds,
                        round_budget=round_budget, rank_by=["best.parent_rank", "id"])
    finally:
        index.release()
    if reached is None:
        return None
    routes = reached.select("id", "best.cost", "best.hops", "best.parent")
    if with_paths:
        routes = routes.join(paths_from_parents(routes).select("id", "path"), "id")
    ids = g.vertices.select("id").distinct()
    if all_vertices:
        ids = ids.unionByName(reached.select("id")).distinct()
    return ids.join(routes, "id", "left")


def paths_from_parents(parents: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``id, depth, path``: expand an ``id, parent`` forest into root-to-vertex paths.

    Pointer doubling: every row keeps a pointer to an ancestor and the path
    segment below it; each round a row takes over its ancestor's pointer and
    segment, so the covered length doubles and about log2(depth) rounds
    suffice.  A parent id with no row of its own is taken as a root.  A cycle
    in the input fails the job once the round count exceeds what any forest
    of that size needs.
    """
    spark = parents.sparkSession
    store = RoundStore(spark, new_work_folder(spark, "parent-paths"))
    id_type = parents.schema["id"].dataType
    # Rows still pointing at an ancestor are counted while each round is written.
    pending = {"n": F.count_if(F.col("anc").isNotNull()), "rows": F.count(F.lit(1))}
    state, seen = store.save_state(
        0, parents.select("id", F.col("parent").alias("anc"), F.array("id").alias("seg")), observe=pending)
    limit = max_rounds or (math.ceil(math.log2(max(seen["rows"], 2))) + 2)
    k = 0
    while seen["n"] > 0:
        k += 1
        if k > limit:
            raise RoundLimitReached("parent pointers do not form a forest (a cycle was found)")
        up = state.select(F.col("id").alias("_aid"), F.col("anc").alias("_aanc"), F.col("seg").alias("_aseg"))
        moving = state.where(F.col("anc").isNotNull())
        done = state.where(F.col("anc").isNull())
        moved = moving.join(up, moving["anc"] == up["_aid"], "left").select(
            "id",
            F.when(F.col("_aid").isNull(), F.lit(None).cast(id_type)).otherwise(F.col("_aanc")).alias("anc"),
            F.concat(F.coalesce(F.col("_aseg"), F.array(F.col("anc"))), F.col("seg")).alias("seg"))
        state, seen = store.save_state(k, done.unionByName(moved), observe=pending)
    return state.select("id", (F.size("seg") - 1).alias("depth"), F.col("seg").alias("path"))


def subtree_totals(parents: DataFrame, value: str = "value", max_rounds: int | None = None) -> DataFrame:
    """``id, total``: the sum of ``value`` over each vertex of an ``id, parent`` forest and all below it.

    After k rounds every total covers the 2^k - 1 levels below its vertex, so
    the number of rounds grows with the logarithm of the depth, and no path is
    ever formed.  A parent without a row of its own is taken as missing.
    """
    spark = parents.sparkSession
    store = RoundStore(spark, new_work_folder(spark, "subtree-totals"))
    pending = {"n": F.count_if(F.col("above").isNotNull()), "rows": F.count(F.lit(1))}
    state, seen = store.save_state(0, parents.select("id", F.col("parent").alias("above"), F.col(value).cast("long").alias("total")),
                                   observe=pending)
    limit = max_rounds or (math.ceil(math.log2(max(seen["rows"], 2))) + 2)
    k = 0
    while seen["n"] > 0:
        k += 1
        if k > limit:
            raise RoundLimitReached("parent pointers do not form a forest (a cycle was found)")
        below = (state.where("above is not null").groupBy(F.col("above").alias("id")).agg(F.sum("total").alias("below")))
        higher = state.select(F.col("id").alias("above"), F.col("above").alias("higher"))
        state, seen = store.save_state(k, state.join(below, "id", "left").join(higher, "above", "left").select(
            "id", F.col("higher").alias("above"), (F.col("total") + F.coalesce("below", F.lit(0))).alias("total")), observe=pending)
    return state.select("id", "total")


def label_paths(routes: DataFrame, labels: DataFrame, path: str = "path", out: str = "labels",
                label: str = "label") -> DataFrame:
    """Replace each id of an ordered id array by its label (the id as text when there is none).

    ``labels`` has ``id`` and ``label``.  The arrays are exploded with their
    positions, labelled by an equi-join, and put back in order; a hub id that
    sits on many paths is a skewed join key, which adaptive execution splits.
    A NULL array stays NULL.
    """
    lab = labels.select(F.col("id").alias("_lid"), F.col(label).alias("_lab"))
    items = routes.select(F.col("id").alias("_rid"), F.posexplode(path).alias("_pos", "_pid"))
    named = (items.join(lab, items["_pid"] == lab["_lid"], "left")
             .select("_rid", F.struct("_pos", F.coalesce(F.col("_lab"), F.col("_pid").cast("string"))
                                      .alias("_name")).alias("_item"))
             .groupBy("_rid")
             .agg(F.transform(F.array_sort(F.collect_list("_item")), lambda x: x["_name"]).alias(out)))
    return (routes.join(named, routes["id"] == named["_rid"], "left").drop("_rid"))


def with_labels(df: DataFrame, labels: DataFrame, col: str, out: str | None = None,
                label: str = "label", key: str = "id") -> DataFrame:
    """Add the label of the id in ``col`` (or of every id, when ``col`` is an array of ids).

    A missing or NULL label becomes the id written as text.  For arrays the
    order is kept and a NULL array stays NULL; ``key`` names a column that
    is unique per row of ``df``, used to put each labelled array back.
    """
    out = out or f"{col}_label"
    if isinstance(df.schema[col].dataType, ArrayType):
        named = label_paths(df.select(F.col(key).alias("id"), F.col(col).alias("_ids")), labels,
                            path="_ids", out=out, label=label)
        return df.join(named.select(F.col("id").alias("_key"), out), df[key] == F.col("_key"), "left").drop("_key")
    lab = labels.select(F.col("id").alias("_lid"), F.col(label).alias("_lab"))
    return (df.join(lab, df[col] == lab["_lid"], "left")
            .withColumn(out, F.when(F.col(col).isNotNull(), F.coalesce(F.col("_lab"), F.col(col).cast("string"))))
            .drop("_lid", "_lab"))


def cost_lines(costs: DataFrame, labels: DataFrame, source_label: str) -> DataFrame:
    """``id, line``: 'Minimum cost to get from S to T is C' per row of ``id, cost``."""
    t = _target_names(costs, labels)
    c = F.coalesce(F.col("cost").cast("string"), F.lit("unreachable"))
    return t.select("id", F.concat(F.lit(f"Minimum cost to get from {source_label} to "), F.col("_t"),
                                   F.lit(" is "), c).alias("line"))


def path_lines(routes: DataFrame, labels: DataFrame, source_label: str) -> DataFrame:
    """``id, line``: 'Minimum path to get from S to T is [..] with cost C' per route row.

    ``routes`` needs ``id, cost`` and ``labels`` (the labelled path).
    """
    t = _target_names(routes, labels)
    head = F.concat(F.lit(f"Minimum path to get from {source_label} to "), F.col("_t"), F.lit(" is "))
    body = F.when(F.col("labels").isNull(), F.lit("unreachable")).otherwise(
        F.concat(F.lit("["), F.array_join("labels", ", "), F.lit("] with cost "), F.col("cost").cast("string")))
    return t.select("id", F.concat(head, body).alias("line"))


def _target_names(rows: DataFrame, labels: DataFrame) -> DataFrame:
    lab = labels.select(F.col("id").alias("_lid"), F.col("label").alias("_lab"))
    return (rows.join(lab, rows["id"] == lab["_lid"], "left")
            .withColumn("_t", F.coalesce(F.col("_lab"), F.col("id").cast("string"))))


def vertex_label(labels: DataFrame, vertex) -> str:
    """The label of one vertex (its id as text when it has none)."""
    row = labels.where(F.col("id") == F.lit(vertex)).select("label").first()
    return str(vertex) if row is None or row[0] is None else row[0]
