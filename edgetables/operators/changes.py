"""The link change log: resolving changes, merging them into the link set, spotting late ones.

A change row is ``change_id, changed_at, src, dst, action`` with action
``add`` or ``remove``.  Redelivered rows repeat a change_id with identical
columns.  For any pair, the change with the latest ``changed_at`` decides,
ties going to the larger ``change_id``, whatever order the rows arrive in.
Taking that maximum is associative, commutative and idempotent, so the
result does not depend on batching, ordering or redelivery.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetables.plans.rounds import new_work_folder, stored
from edgetables.sources.versioned_table import VersionedTable


def _decider() -> F.Column:
    return F.struct("changed_at", "change_id", "action")


def latest_changes(changes: DataFrame) -> DataFrame:
    """``src, dst, decided``: the deciding change of every pair named in ``changes``.

    Partial aggregation runs before the shuffle, so a pair changed very
    often costs one partial row per task.
    """
    return changes.groupBy("src", "dst").agg(F.max(_decider()).alias("decided"))


class LinkTable:
    """The current link set, kept as a :class:`VersionedTable` keyed by ``(src, dst)``.

    Each row holds a pair and the change that ``decided`` it, NULL for pairs
    untouched since the snapshot.  Applying changes appends one row per pair that
    they name and writes no other.  Removed pairs keep their row so that a
    late, older change cannot revive them.
    """

    def __init__(self, spark, path: str):
        self.table = VersionedTable(spark, path, ["src", "dst"], self._last_change)

    @staticmethod
    def _last_change(rows: DataFrame) -> DataFrame:
        return rows.groupBy("src", "dst").agg(F.max("decided").alias("decided"))

    def create(self, snapshot: DataFrame) -> None:
        """Start from the distinct pairs of a link snapshot, all present; does nothing if the table exists."""
        if not self.table.exists:
            decided = F.lit(None).cast("struct<changed_at:timestamp,change_id:bigint,action:string>")
            self.table.append(snapshot.select("src", "dst").distinct().withColumn("decided", decided))

    def apply(self, changes: DataFrame, batch: tuple[str, int] | None = None) -> int:
        """Append the deciding change of every pair in ``changes``; returns how many pairs that are.

        ``batch`` names a stream and its batch, which is then applied once only.
        """
        return self.table.append(latest_changes(changes), batch)

    def current(self) -> DataFrame:
        """``src, dst, last_change_id`` of every present pair."""
        return (self.table.read().where("decided is null or decided.action = 'add'")
                .select("src", "dst", F.col("decided.change_id").alias("last_change_id")))


def current_links(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """``src, dst, last_change_id``: the link set after the changes, computed without storage."""
    pairs = snapshot.select("src", "dst").distinct().withColumn("_snap", F.lit(True))
    last = latest_changes(changes)
    joined = pairs.join(last, ["src", "dst"], "full")
    present = F.when(F.col("decided").isNull(), F.col("_snap").isNotNull()).otherwise(
        F.col("decided.action") == "add")
    return joined.where(present).select("src", "dst", F.col("decided.change_id").alias("last_change_id"))


def with_previous(rows: DataFrame, keys: list[str], place: F.Column, value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row before, by ``place``, among those with the same ``keys``.

    ``place`` is a bigint.  The rows are dealt out by range of keys and place,
    and each range learns the last row before it, so one key may hold any share
    of the rows.  ``keys`` must not be null.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.withColumn("_order", F.struct(*keys, place.alias("place")))
    ranged = stored(ordered.repartitionByRange(parts, "_order").withColumn("_range", F.spark_partition_id()), "previous")
    row = F.struct(*keys, value)
    ends = ranged.groupBy("_range").agg(F.max_by(row, "_order").alias("_end"))  # one row for each range
    ends = ends.select("_range", F.lag("_end").over(Window.orderBy("_range")).alias("_end"))
    before = F.coalesce(F.lag(row).over(Window.partitionBy("_range").orderBy("_order")), F.col("_end"))
    same = F.struct(*[F.col(f"_before.{key}") for key in keys]) == F.struct(*keys)
    return (ranged.join(F.broadcast(ends), "_range").withColumn("_before", before)
            .select(*rows.columns, F.when(same, F.col(f"_before.{value}")).alias(out)))


def link_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """``src, dst, valid_from, valid_to``: every unbroken period in which a link existed.

    ``valid_from`` is null for links that exist since the snapshot, ``valid_to``
    for those that still exist after all changes.
    """
    since_snapshot = snapshot.select("src", "dst", F.lit(None).cast("timestamp").alias("at"), F.lit(True).alias("present")).distinct()
    # Of several changes at one moment only the last one counts.
    changed = changes.groupBy("src", "dst", F.col("changed_at").alias("at")).agg(
        (F.max_by("action", "change_id") == "add").alias("present"))
    time = F.coalesce(F.unix_micros("at"), F.lit(-(1 << 62)))
    states = with_previous(since_snapshot.union(changed), ["src", "dst"], time, "present", "was_present")
    turns = states.where(F.col("present") != F.coalesce("was_present", F.lit(False))).drop("was_present")
    return with_previous(turns, ["src", "dst"], -time, "at", "until").where("present").select(
        "src", "dst", F.col("at").alias("valid_from"), F.col("until").alias("valid_to"))


def links_at(history: DataFrame, moment: datetime) -> DataFrame:
    """``src, dst`` of the links that existed at a moment, changes of that moment included."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).select("src", "dst")


def late_changes(changes: DataFrame, slack_us: int = 3_600_000_000) -> DataFrame:
    """``change_id, changed_at, lag_us`` of changes older than what was already delivered.

    Arrival order is ``change_id`` order.  A change is late when the latest
    ``changed_at`` among all earlier-arriving changes is more than
    ``slack_us`` microseconds after its own.  The running maximum is a
    distributed prefix scan: the changes are range-partitioned by
    ``change_id``; each range computes its own running maximum and its
    overall maximum; the maxima of earlier ranges (one row per range, a
    table bounded by the partition count) are combined and broadcast back.
    """
    spark = changes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    unique = changes.select("change_id", "changed_at").dropDuplicates(["change_id"])
    # The range number is fixed once by writing it out, so both uses below agree on it.
    folder = new_work_folder(spark, "late-changes")
    (unique.repartitionByRange(parts, "change_id").withColumn("_b", F.spark_partition_id())
     .write.mode("errorifexists").parquet(folder))
    ranged = spark.read.parquet(folder)
    before = Window.partitionBy("_b").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("changed_at").over(before))
    range_max = ranged.groupBy("_b").agg(F.max("changed_at").alias("_rmax"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = range_max.select("_b", F.max("_rmax").over(earlier).alias("_prefix"))
    prior = F.greatest(F.col("_local"), F.col("_prefix"))
    lag = F.unix_micros(prior) - F.unix_micros(F.col("changed_at"))
    return (local.join(F.broadcast(prefix), "_b")
            .select("change_id", "changed_at", lag.cast("bigint").alias("lag_us"))
            .where(F.col("lag_us") > F.lit(slack_us)))


def most_changed(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with most distinct changes, ties by smaller src then dst."""
    unique = changes.dropDuplicates(["change_id"])
    counts = unique.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col("action") == "add").alias("n_adds"),
        F.count_if(F.col("action") == "remove").alias("n_removes"))
    order = [F.desc("n_changes"), F.asc("src"), F.asc("dst")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "src", "dst", "n_changes", "n_adds", "n_removes")
