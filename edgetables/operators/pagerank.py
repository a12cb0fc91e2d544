"""PageRank over a vertex table and an edge table.

The formula, with damping ``d``, ``N`` computation vertices and ``K`` rounds::

    r[0](v)     = 1
    r[k+1](v)   = (1 - d) + d * SUM over edges u->v of r[k](u) / outdeg(u)
    pagerank(v) = r[K](v) * N / SUM over all u of r[K](u)

Parallel edges and self-loops each count.  Rank that reaches a vertex with
no out-edges is not passed on; the one rescale at the end restores the total
to ``N``.  The computation vertices are the declared vertices plus every
edge endpoint; only declared vertices are reported.

The loop itself knows no damping.  Let one walker start at every vertex and
follow a random out-edge in each step, and let ``t[k](v)`` be the number
expected at ``v`` after ``k`` steps.  Then, for every damping::

    r[K](v) = (1 - d) * SUM over k < K of d^k * t[k](v)  +  d^K * t[K](v)

So one loop over a single number per vertex serves every damping and every
iteration count of a sweep, and each rank is a weighted mean of saved values.
That also bounds it by the largest of them, which lets a search for the top
ranks pass over nearly all vertices.

Per round the plan is: walkers are shuffled by vertex id onto the cached,
source-partitioned edges (hot sources split, see
:class:`~edgetables.operators.iterate.EdgeIndex`) and summed per target with
map-side partial sums, so a hub target costs one partial row per task.
Vertices that no walker reaches have no row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetables.operators.iterate import EdgeIndex, RoundLimitReached
from edgetables.plans.rounds import RoundStore, new_work_folder, shuffle_width, stored

# The damping factors and iteration counts of the standard sweep.
SWEEP_DAMPINGS = (0.70, 0.75, 0.85, 0.90)
SWEEP_ITERATIONS = tuple(range(5, 20))


def computation_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, declared``: distinct declared ids plus every edge endpoint."""
    declared = vertices.select("id", F.lit(True).alias("declared"))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"), F.lit(False).alias("declared"))
    return (declared.unionByName(ends).where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max("declared").alias("declared")))


def edge_pairs(edges: DataFrame) -> DataFrame:
    """``src, dst, _mult``: distinct pairs with their multiplicity (NULL endpoints dropped)."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("_mult"))


def weighted_edges(edges: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Distinct ``src, dst`` pairs weighted by multiplicity / out-degree of ``src``.

    Collapsing parallel edges first shrinks the table the loop joins every
    round without changing any sum.  ``pairs`` may pass in the result of
    :func:`edge_pairs` already computed.
    """
    if pairs is None:
        pairs = edge_pairs(edges)
    outdeg = pairs.groupBy("src").agg(F.sum("_mult").alias("_out"))
    # Stored, so that a source with very many targets can be split in the join.
    return pairs.join(stored(outdeg, "out-degrees"), "src").select("src", "dst", (F.col("_mult") / F.col("_out")).alias("w"))


@dataclass
class RankRun:
    """The saved rounds of a finished loop, and the ranks they give for every damping."""

    dampings: tuple[float, ...]
    rounds: int
    n_vertices: int
    vertices: DataFrame       # id, declared
    undeclared: DataFrame     # id
    store: RoundStore         # per round: id, walkers

    @cached_property
    def _walkers(self) -> list[float]:
        """All walkers still under way after each round, from round 0 on."""
        sums = self.store.all_states().groupBy("round").agg(F.sum("walkers").alias("n")).collect()
        left = {r["round"]: r["n"] for r in sums}
        return [float(self.n_vertices)] + [left.get(k) or 0.0 for k in range(1, self.rounds + 1)]

    def ranks(self, cells: Sequence[tuple[float, int]], ids: DataFrame | None = None) -> DataFrame:
        """``id`` and one column ``c0``, ``c1``, ... of scaled ranks per ``(damping, iteration)`` cell.

        Declared vertices only, or those of them in ``ids``.
        """
        last = max(k for _, k in cells)
        rows = (self.vertices.select("id", F.lit(0).alias("round"), F.lit(1.0).alias("walkers"))
                .unionByName(self.store.all_states().where(F.col("round") <= last)
                             .select("id", F.col("round").cast("int").alias("round"), "walkers")))
        if ids is not None:
            rows = rows.join(ids, "id", "left_semi")
        shares = []
        for i, (damping, k) in enumerate(cells):
            weights = _weights(damping, k) + [0.0] * (last - k)
            total = sum(w * n for w, n in zip(weights, self._walkers))
            scale = self.n_vertices / total if total else 0.0
            weight = F.element_at(F.lit([w * scale for w in weights]), F.col("round") + 1)
            shares.append(F.sum(F.col("walkers") * weight).alias(f"c{i}"))
        # Dealt out by id first: a row of one round is smaller than partial sums for all cells.
        return rows.join(self.undeclared, "id", "left_anti").repartition("id").groupBy("id").agg(*shares)

    def ranks_at(self, cells: Sequence[tuple[float, int]], ids: DataFrame | None = None) -> DataFrame:
        """``damping, iteration, id, pagerank``: the ranks of each cell below one another."""
        each = F.array(*[F.struct(F.lit(float(d)).alias("damping"), F.lit(int(k)).alias("iteration"), "id",
                                  F.col(f"c{i}").alias("pagerank")) for i, (d, k) in enumerate(cells)])
        return self.ranks(cells, ids).select(F.inline(each))

    def scaled(self, j: int = 0) -> DataFrame:
        """``id, pagerank`` of declared vertices after the last round for damping number ``j``."""
        return self.ranks([(self.dampings[j], self.rounds)]).withColumnRenamed("c0", "pagerank")

    def scaled_side_by_side(self, names: Sequence[str]) -> DataFrame:
        """``id`` and one column of scaled ranks for every damping, under the given names."""
        return self.ranks([(d, self.rounds) for d in self.dampings]).toDF("id", *names)

    def top(self, k: int = 10, cells: Sequence[tuple[float, int]] | None = None) -> DataFrame:
        """``damping, iteration, id, pagerank, rank_no``: the ``k`` highest ranks of declared vertices per cell.

        By default the cells are every damping after the last round.
        """
        cells = cells or [(d, self.rounds) for d in self.dampings]
        return top_ranked(self.ranks_at(cells, self._candidates(k, cells)), k, by=["damping", "iteration"])

    def _candidates(self, k: int, cells: Sequence[tuple[float, int]]) -> DataFrame | None:
        """Ids that include the top ``k`` of every cell, or None when all vertices may be among them.

        The ranks of any ``k`` vertices bound the k-th best rank from below, and no
        vertex ranks higher than its largest number of walkers.
        """
        states = self.store.all_states()
        declared = states.join(self.undeclared, "id", "left_anti")
        busiest = [declared.where(F.col("round") == r).orderBy(F.desc("walkers")).limit(k).select("id")
                   for r in sorted({1, self.rounds})]
        some = stored(reduce(DataFrame.union, busiest).distinct(), "busiest")
        known = self.ranks(cells, some).agg(F.count("*").alias("n"), *[
            F.sort_array(F.collect_list(f"c{i}"), False).alias(f"c{i}") for i in range(len(cells))]).first()
        if known["n"] < k:
            return None
        least = min(known[f"c{i}"][k - 1] * self._total(*cell) / self.n_vertices for i, cell in enumerate(cells)) * (1 - 1e-9)
        # Every vertex starts with one walker.
        return stored(states.where(F.col("walkers") >= least).select("id").distinct(), "top") if least > 1 else None

    def _total(self, damping: float, k: int) -> float:
        """The sum of all unscaled ranks of a cell."""
        return sum(w * n for w, n in zip(_weights(damping, k), self._walkers))

    def grid(self, k: int = 10, first_round: int = 1) -> DataFrame:
        """``damping, iteration, mass``: top-``k`` scaled rank mass after each round."""
        cells = [(d, i) for d in self.dampings for i in range(first_round, self.rounds + 1)]
        return stored(self.top(k, cells).groupBy("damping", "iteration").agg(F.sum("pagerank").alias("mass")), "grid")


def _weights(damping: float, k: int) -> list[float]:
    """What the walkers of rounds 0 to ``k`` count in the rank after ``k`` iterations; they add up to 1."""
    return [(1.0 - damping) * damping ** i for i in range(k)] + [damping ** k]


def pagerank_rounds(vertices: DataFrame, edges: DataFrame, dampings: Sequence[float], rounds: int,
                    store: RoundStore | None = None, round_budget: int | None = None,
                    split_rows: int | None = None, enough: Callable[[RankRun], bool] | None = None) -> RankRun | None:
    """Run ``rounds`` PageRank rounds for every damping at once.

    ``vertices`` needs ``id`` (declared vertices; repeats allowed), ``edges``
    needs ``src, dst``.  Every round's state is saved.  With a ``store`` the
    run is resumable: each completed round is recorded, and a rerun with the
    same store continues after the last one; ``round_budget`` caps the
    rounds of one call (None is returned when it runs out first).  ``enough``
    is asked after every round, and may end the loop before its last one.
    """
    spark = vertices.sparkSession
    resumable = store is not None
    if store is None:
        store = RoundStore(spark, new_work_folder(spark, "pagerank"))
    # The edges are read (and, for raw dumps, parsed) once: everything below
    # starts from their distinct pairs.
    pairs = stored(edge_pairs(edges), "pairs")
    everyone = stored(computation_vertices(vertices.select("id"), pairs.select("src", "dst")), "vertices")
    undeclared = stored(everyone.where("not declared").select("id"), "undeclared")
    run = RankRun(tuple(float(d) for d in dampings), rounds, everyone.count(), everyone, undeclared, store)
    last = (store.last_round() if resumable else None) or 0
    if last < rounds:
        index = EdgeIndex(weighted_edges(edges, pairs), split_rows=split_rows)
        try:
            with shuffle_width(spark, index.partitions):
                return _walk(spark, run, index, last, resumable, round_budget, enough)
        finally:
            index.release()
    return run


def _walk(spark, run, index, last, resumable, round_budget, enough) -> RankRun | None:
    """The rounds of ``run`` after the ``last`` one done; None when the budget runs out first."""
    store = run.store
    state = run.vertices.select("id", F.lit(1.0).alias("walkers"))
    if last:
        state = store.load_state(last, state.schema)
    for k in range(last + 1, run.rounds + 1):
        if round_budget is not None and k - last > round_budget:
            return None
        state = store.save_state(k, index.out_edges(state).groupBy(F.col("dst").alias("id"))
                                 .agg(F.sum(F.col("walkers") * F.col("w")).alias("walkers")))
        if resumable:
            store.mark_done(k, spark.createDataFrame([(k,)], "done int"))
        if enough is not None and enough(so_far := replace(run, rounds=k)):
            return so_far
    return run


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, iterations: int = 10,
             store: RoundStore | None = None) -> DataFrame:
    """``id, pagerank`` of every declared vertex after a fixed number of iterations."""
    run = pagerank_rounds(vertices, edges, [damping], iterations, store=store)
    return run.scaled()


def pagerank_converged(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                       tolerance: float = 1e-4, max_rounds: int | None = None) -> DataFrame:
    """``id, pagerank`` at the fixed point of the iteration, within ``tolerance`` (relative).

    The loop stops once the largest relative change of any vertex in one
    round is below ``tolerance * (1 - damping) / 2``.  Errors shrink by about
    a factor ``damping`` per round, so the remaining distance to the limit is
    then well inside the tolerance for the raw ranks and for their total.
    For the same reason the rounds needed follow from the vertex count, which
    gives the default limit.
    """
    spark = vertices.sparkSession
    store = RoundStore(spark, new_work_folder(spark, "pagerank-fixed-point"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = edge_pairs(edges).persist()
    index = EdgeIndex(weighted_edges(edges, pairs), partitions=parts)
    comp = (computation_vertices(vertices.select("id"), pairs.select("src", "dst"))
            .repartition(index.partitions, "id").persist())
    n = comp.count()
    pairs.unpersist()
    state = comp.select("id", "declared", F.lit(1.0).alias("r"))
    limit = tolerance * (1.0 - damping) / 2.0
    if max_rounds is None:
        # The largest change starts below n and ends below limit times the least rank, 1 - damping.
        max_rounds = 2 + math.ceil(math.log(limit * (1.0 - damping) / max(n, 1)) / math.log(damping)) if damping > 0 else 2
    try:
        with shuffle_width(spark, index.partitions):
            state = _fixed_point_rounds(store, state, index, damping, limit, max_rounds, tolerance)
    finally:
        index.release()
        comp.unpersist()
    total = state.agg(F.sum("r")).first()[0]
    return state.where("declared").select("id", (F.col("r") * F.lit(float(n)) / F.lit(total)).alias("pagerank"))


def _fixed_point_rounds(store, state, index, damping, limit, max_rounds, tolerance):
    """Iterate until the largest relative change of one round is below ``limit``."""
    largest_change = {"change": F.max(F.abs(F.col("r") - F.col("_prev")) / F.col("r"))}
    for k in range(1, max_rounds + 1):
        sums = (index.out_edges(state.select("id", "r"))
                .groupBy("dst").agg(F.sum(F.col("r") * F.col("w")).alias("_s")))
        nxt = (state.join(sums, state["id"] == sums["dst"], "left")
               .select("id", "declared",
                       (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_s", F.lit(0.0))).alias("r"),
                       F.col("r").alias("_prev")))
        saved, seen = store.save_state(k, nxt, observe=largest_change)
        state = saved.select("id", "declared", "r")
        if (seen["change"] or 0.0) < limit:
            return state
    raise RoundLimitReached(f"PageRank not within {tolerance} after {max_rounds} rounds")


def top_ranked(ranks: DataFrame, k: int = 10, by: Sequence[str] = (), score: str = "pagerank",
               key: str = "id") -> DataFrame:
    """The ``k`` highest-scored rows (per ``by`` group), ties by smaller key, numbered ``rank_no``.

    Without groups this is a top-k without a full sort (each task keeps its
    own k best, one task merges them).  With groups, a partial per-task limit
    runs before the shuffle, so no group's rows ever sit in one task.
    """
    order = [F.desc(score), F.asc(key)]
    if not by:
        top = ranks.orderBy(*order).limit(k)
        return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return ranks.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)


def top_rank_mass(ranks: DataFrame, k: int = 10, by: Sequence[str] = (), score: str = "pagerank") -> DataFrame:
    """Sum of the ``k`` largest scores, overall or per ``by`` group, as ``mass``."""
    top = top_ranked(ranks, k, by, score)
    return top.groupBy(*by).agg(F.sum(score).alias("mass"))
