"""Iterating over a graph's edges: the shared machinery of the graph algorithms.

Two pieces:

* :class:`EdgeIndex` lays the edges out once for the joins every round
  makes on the source id.  The edges are hash-partitioned on the source and
  cached, so each round shuffles only the (smaller, changing) vertex side.
  A source with very many out-edges would put all of them in one task; such
  hot sources are split over several partitions by a salt derived from the
  target, and only their few vertex rows are replicated to match.
* :func:`relax` is a frontier ("semi-naive") loop: in each round only the
  vertices whose value improved in the previous round send messages along
  their out-edges; messages are reduced per target, and a target changes
  when the reduced message beats its value.  Values are kept as a log: a round
  appends the values it changed and rewrites no others.  The loop ends when a
  round changes nothing, and fails loudly if the round limit is reached first.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetables.plans.rounds import new_work_folder, shuffle_width
from edgetables.sources.versioned_table import VersionedTable

# Edges per partition of the cached edge layout.
ROWS_PER_PARTITION = 100_000

# While at most this many vertices change, a job takes several steps along the edges.
FEW_ROWS = 100_000
STEPS_AT_ONCE = 4


class RoundLimitReached(RuntimeError):
    """Raised when an iterative algorithm has not settled within its round limit."""


def _shuffle_partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class EdgeIndex:
    """Edges laid out for repeated joins on ``src``.

    ``edges`` must have ``src`` and ``dst`` columns plus any payload columns.
    Sources with more than ``split_rows`` edges are spread over
    ``ceil(degree / split_rows)`` partitions.  By default ``split_rows`` is a
    quarter of the average partition size, so at most four hot sources per
    partition exist and the table of hot sources is small enough to
    broadcast whatever the size of the graph.
    """

    def __init__(self, edges: DataFrame, split_rows: int | None = None, partitions: int | None = None,
                 rows_per_partition: int = ROWS_PER_PARTITION):
        spark = edges.sparkSession
        # The input is computed once into this cache; degrees and the
        # partitioned copy below both read from it.
        base = edges.persist()
        degree = base.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")).persist()
        total, highest = degree.agg(F.coalesce(F.sum("_deg"), F.lit(0)), F.coalesce(F.max("_deg"), F.lit(0))).first()
        self.n_edges = total
        # As many partitions as the edges fill, up to the configured shuffle
        # width: a small graph is not spread over hundreds of near-empty tasks
        # every round, a large one uses the whole cluster.
        limit = partitions or _shuffle_partitions(spark)
        self.partitions = max(1, min(limit, -(-total // rows_per_partition)))
        if split_rows is None:
            split_rows = max(total // (4 * self.partitions), 10_000)
        self.split_rows = int(split_rows)
        # At most total / split_rows sources qualify, which bounds this table.
        self.hot = (degree.where(F.col("_deg") > self.split_rows)
                    .select(F.col("src").alias("_hid"),
                            F.ceil(F.col("_deg") / F.lit(self.split_rows)).cast("int").alias("_nsplit"))
                    .persist())
        self.n_hot = self.hot.count() if highest > self.split_rows else 0
        degree.unpersist()
        if self.n_hot:
            salted = (base.join(F.broadcast(self.hot), base["src"] == F.col("_hid"), "left")
                      .withColumn("_part", F.when(F.col("_nsplit").isNull(), F.lit(0))
                                  .otherwise(F.pmod(F.xxhash64("dst"), F.col("_nsplit")).cast("int")))
                      .drop("_hid", "_nsplit"))
            self.edges = salted.repartition(self.partitions, "src", "_part").persist()
        elif self.partitions == 1:
            # Few edges: joins with other single partitions need no shuffle.
            self.edges = base.coalesce(1).persist().hint("shuffle_hash")
        else:
            # No hot source: plain hash partitioning on the source id, sorted for merging.
            self.edges = base.repartition(self.partitions, "src").sortWithinPartitions("src").persist()
        self.edges.count()
        base.unpersist()

    def expand(self, vertex_side: DataFrame, id_col: str = "id") -> DataFrame:
        """Add ``_part``: one row per split of a hot source, one row otherwise."""
        joined = vertex_side.join(F.broadcast(self.hot), vertex_side[id_col] == F.col("_hid"), "left")
        parts = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_nsplit"), F.lit(1)) - 1))
        return joined.select(*[vertex_side[c] for c in vertex_side.columns], parts.alias("_part"))

    def out_edges(self, vertex_side: DataFrame, id_col: str = "id", only: Column | None = None) -> DataFrame:
        """Join vertex rows to all their out-edges: vertex columns plus edge columns.

        With ``only``, vertices for which it does not hold, or without edges,
        give a row with NULL edge columns.
        """
        how, only = ("inner", F.lit(True)) if only is None else ("left", only)
        if not self.n_hot:
            return vertex_side.join(self.edges, (vertex_side[id_col] == self.edges["src"]) & only, how)
        v = self.expand(vertex_side, id_col).withColumnRenamed("_part", "_vpart")
        joined = v.join(self.edges, (v[id_col] == self.edges["src"]) & (F.col("_vpart") == self.edges["_part"]) & only, how)
        return joined.drop("_vpart", "_part")

    def release(self) -> None:
        self.edges.unpersist()
        self.hot.unpersist()


def relax(seeds: DataFrame,
          index: EdgeIndex,
          candidate: Callable[[], Column],
          better: str,
          value_type,
          folder: str | None = None,
          max_rounds: int | None = None,
          round_budget: int | None = None,
          rank_by: list[str] | None = None) -> DataFrame | None:
    """Improve vertex values along edges until no value improves.

    ``seeds`` is ``id, best``: the starting value of each vertex that has one
    (vertices without a row start with no value).  Every seeded vertex sends
    in the first round.  ``candidate()`` builds, over the joined columns
    ``id, best`` of the sender and ``src, dst`` plus payload of the edge, the
    value offered to ``dst`` (NULL sends nothing).  ``better`` is ``"min"`` or
    ``"max"``: offers to one vertex are reduced with it, and a vertex changes
    when the reduced offer is strictly better than its value.

    With ``rank_by``, the vertices that change in a round are put in that order,
    and ``candidate`` may use their place in it, the column ``rank``: a number
    that only compares vertices which changed in the same round.

    Returns the final ``id, best`` for every vertex that ever held a value.
    With a ``folder``, a rerun resumes after the last round saved there.  A
    value that settles crosses each edge at most once, so by default the loop
    fails only after more rounds than there are edges, which takes a cycle
    that improves values for ever; ``max_rounds`` sets a lower limit.
    ``round_budget`` caps the rounds run in this call; when it runs out first,
    None is returned and a later call continues.
    """
    spark = seeds.sparkSession
    max_rounds = index.n_edges + 1 if max_rounds is None else max_rounds
    reduce, sign = (F.min, 1) if better == "min" else (F.max, -1)
    empty_rank = F.lit(None).cast("long").alias("rank")

    def best_of(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(reduce("best").alias("best"), empty_rank, F.lit(False).alias("sends"))

    def ranked(rows: DataFrame) -> DataFrame:
        # Such a number grows with the sorted order, within and across partitions.
        return rows.orderBy(*rank_by).withColumn("rank", F.monotonically_increasing_id()) if rank_by else rows.withColumn("rank", empty_rank)

    def after(senders: DataFrame, steps: int) -> DataFrame:
        """The best value of every vertex met on the way, and in which step it came first."""
        met = senders.select("id", "best", "rank", F.lit(0).alias("step"))
        for step in range(1, steps + 1):
            itself = F.struct("id", F.struct("best", "step").alias("value"))
            offer = F.struct(F.col("dst").alias("id"), F.struct(candidate().alias("best"), F.lit(sign * step).alias("step")).alias("value"))
            rows = (index.out_edges(met, only=F.col("step") == sign * (step - 1)).select(F.explode(F.array(itself, offer)).alias("row"))
                    .where("row.id is not null and row.value.best is not null"))
            met = ranked(rows.groupBy("row.id").agg(reduce("row.value").alias("value")).select("id", "value.best", "value.step"))
        return met.where("step != 0")

    state = VersionedTable(spark, folder or new_work_folder(spark, "relax"), ["id"], best_of, most_parts=16)
    with shuffle_width(spark, index.partitions):
        if not state.exists:
            first = seeds.select("id", F.col("best").cast(value_type).alias("best"))
            state.append(ranked(first).withColumn("sends", F.lit(True)), round=0)
        done = k = state.notes["round"]
        changed = state.newest_part[1]
        while changed:
            senders = state.newest().where("sends")
            if k >= max_rounds:
                if not senders.head(1):
                    break
                raise RoundLimitReached(f"values still changing after {max_rounds} rounds")
            if round_budget is not None and k - done >= round_budget:
                return None
            steps = min(STEPS_AT_ONCE if changed <= FEW_ROWS else 1, max_rounds - k,
                        max_rounds if round_budget is None else round_budget - k + done)
            k += steps
            # A small graph's steps run in one task, without a shuffle between them.
            small = index.partitions == 1 and state.n_rows <= ROWS_PER_PARTITION
            met = after(senders.coalesce(1) if small else senders, steps)
            log = state.log().coalesce(1).hint("shuffle_hash") if small else state.rows_of(met.where("best is not null"))
            held = log.groupBy("id").agg(reduce("best").alias("held"))
            improved = F.col("held").isNull() | (F.col("best") < F.col("held") if better == "min" else F.col("best") > F.col("held"))
            changed = state.append(met.join(held, "id", "left").where(improved).select(
                "id", "best", "rank", (F.col("step") == sign * steps).alias("sends")), round=k)
    return state.read().select("id", "best")
