"""Durable state for iterative jobs.

Graph algorithms here run as a driver-side loop that builds one small
DataFrame plan per round.  Left alone, each round's plan would contain every
earlier round, and its size estimates would multiply until planning itself
stalls.  So every round's state is written as Parquet into the shared folder
named by ``spark.checkpoint.dir`` and read back: that cuts the lineage, gives
the optimizer true file sizes, survives the loss of any executor, and lets a
stopped job resume from its last completed round.

Only small numbers (row counts, stop flags) ever reach the Python driver.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from the session settings.

    ``spark.checkpoint.dir`` is read first, then the context's checkpoint
    folder, then a folder inside the session's table warehouse
    (``spark.sql.warehouse.dir``), which a cluster keeps on shared storage for
    its tables; on a cluster a warehouse in a machine's own file system is
    refused.  None of them is set by this library: on a cluster the folder
    must be one every executor can reach (HDFS, S3, ...), which only the
    deployment knows.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        shared = spark.sparkContext.master.startswith("local") or re.match(r"(?!file:)\w+:", warehouse or "")
        root = f"{warehouse.rstrip('/')}/_edgetables_work" if warehouse and shared else None
    if not root:
        raise RuntimeError(
            "no shared folder for intermediate tables: set spark.checkpoint.dir "
            "to a location that every executor can read and write")
    return root.rstrip("/")


@contextmanager
def shuffle_width(spark: SparkSession, partitions: int):
    """Run the enclosed plans with at most ``partitions`` shuffle partitions.

    Iterative jobs size their shuffles to their edge layout: a small graph
    then runs each round in a few tasks instead of the session's full width,
    and a large one (whose layout already has the full width) is unchanged.
    The session's value is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(1, min(int(before), int(partitions)))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/edgetables/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a Parquet folder, or return None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if schema is None:
            df.schema  # forces schema inference, which fails on a missing folder
        return df
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class RoundStore:
    """Per-round state and progress records of one iterative run.

    Layout under ``folder``::

        state/round=K/attempt=A/      the full state after round K (Parquet)
        progress/round=K/attempt=A/   a few rows recorded once round K is complete

    Every store object writes under its own attempt id, so nothing is ever
    overwritten or removed: a run stopped mid-round leaves an attempt with no
    progress rows, which is simply never read.  A round counts as done once
    its progress rows exist (they are written after the state), and a
    resumed run reads the state of the attempt its progress rows name, so
    no round is ever read twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.attempt = "a" + uuid.uuid4().hex[:12]
        self._chosen: dict[int, str] = {}

    def state_path(self, k: int, attempt: str | None = None) -> str:
        return f"{self.folder}/state/round={k:05d}/attempt={attempt or self._attempt_of(k)}"

    def progress_path(self, k: int) -> str:
        return f"{self.folder}/progress/round={k:05d}/attempt={self.attempt}"

    def _attempt_of(self, k: int) -> str:
        if k in self._chosen:
            return self._chosen[k]
        done = self.progress()
        row = None if done is None else (done.where(F.col("round") == k)
                                         .agg(F.min("attempt").alias("a")).first())
        if row is None or row["a"] is None:
            return self.attempt
        self._chosen[k] = row["a"]
        return row["a"]

    def save_state(self, k: int, df: DataFrame, partition_by: str | None = None,
                   observe: dict[str, Column] | None = None) -> DataFrame | tuple[DataFrame, dict]:
        """Write round ``k``'s state and return it read back from storage.

        With ``observe`` (name -> aggregate expression), the aggregates are
        computed while the state is written, in the same job, and returned
        as a dict alongside the state.
        """
        observation = None
        if observe:
            observation = Observation(f"round-{k}")
            df = df.observe(observation, *[expr.alias(name) for name, expr in observe.items()])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.state_path(k, self.attempt))
        self._chosen[k] = self.attempt
        state = self.load_state(k, df.schema)
        if observation is None:
            return state
        return state, dict(observation.get)

    def load_state(self, k: int, schema: StructType) -> DataFrame:
        """Round ``k``'s state with a known schema (also when it holds no rows)."""
        return self.spark.read.schema(schema).parquet(self.state_path(k))

    def all_states(self) -> DataFrame:
        """The state rows of every completed (or, without progress rows, every) round, with ``round``."""
        states = self.spark.read.parquet(f"{self.folder}/state")
        done = self.progress()
        if done is None:
            return states.where(F.col("attempt") == self.attempt).drop("attempt")
        # One attempt per round, at most one row per round: a small broadcast.
        chosen = done.groupBy("round").agg(F.min("attempt").alias("attempt"))
        return states.join(F.broadcast(chosen), ["round", "attempt"]).drop("attempt")

    def mark_done(self, k: int, progress: DataFrame) -> None:
        """Record round ``k`` as complete together with its progress rows."""
        progress.write.mode("errorifexists").parquet(self.progress_path(k))

    def progress(self) -> DataFrame | None:
        """All progress rows so far, with their ``round`` and ``attempt`` columns, or None."""
        return read_or_none(self.spark, f"{self.folder}/progress")

    def last_round(self) -> int | None:
        """The highest completed round, or None when no round is complete."""
        done = self.progress()
        if done is None:
            return None
        row = done.agg(F.max("round").alias("k")).first()
        return None if row is None or row["k"] is None else int(row["k"])
