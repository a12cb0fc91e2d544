"""Structured Streaming jobs over the dumps and the change log.

Every job reads files as they land in a folder (``pattern`` picks which
files), processes them in micro-batches and writes into tables whose final
state does not depend on how the input was cut into batches.  Progress is
kept in a checkpoint folder: a restarted job continues with the first batch
it had not committed.  Results go to versioned tables, whose commit records
also name the stream's last batch: a batch that was written but not yet
noted in the checkpoint folder is not written again.  ``trigger(availableNow=True)`` drains what is
there and stops, which suits scheduled runs; drop it for a continuous job.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from edgetables.operators.changes import LinkTable
from edgetables.sources import dumps
from edgetables.sources.versioned_table import VersionedTable

CHANGE_SCHEMA = StructType([
    StructField("change_id", LongType(), False),
    StructField("changed_at", TimestampType(), False),
    StructField("src", LongType(), False),
    StructField("dst", LongType(), False),
    StructField("action", StringType(), False),
])
LINE_SCHEMA = StructType([StructField("line", StringType(), False)])


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """A stream of the table ``<folder>/<name>.parquet``, a single file or a folder of parts.

    The path is a pattern that matches this name only: a stream takes a single
    file by pattern, not by its plain path.
    """
    return file_stream(spark, f"{folder}/{name}.parque[t]", schema)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", query_name: str | None = None) -> None:
    """Run ``handler(batch, batch_id)`` on every micro-batch until the input is drained."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_link_changes(spark: SparkSession, changes: DataFrame, table: LinkTable, work: str) -> None:
    """Merge every micro-batch of the change stream into the link table.

    Each batch is resolved to one deciding change per pair.  Because the rule
    is a maximum, redelivered and late rows leave the same table.
    """
    checkpoint = f"{work}/checkpoint"
    run_to_end(changes, lambda batch, number: table.apply(batch, (checkpoint, number)), checkpoint)


def hourly_change_counts(changes: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming ``window_start, adds, removes`` per UTC hour of ``changed_at``.

    Without a watermark every change_id is remembered (exact, unbounded
    state) and no row is ever dropped.  With one, state is bounded: an hour
    closes once the latest event time seen is ``watermark`` past its end,
    and rows for closed hours are dropped.  Redelivered rows are identical,
    so de-duplicating on ``(change_id, changed_at)`` lets the watermark
    expire the remembered ids too.
    """
    if watermark:
        unique = changes.withWatermark("changed_at", watermark).dropDuplicates(["change_id", "changed_at"])
    else:
        unique = changes.dropDuplicates(["change_id"])
    return (unique.groupBy(F.window("changed_at", "1 hour").alias("w"))
            .agg(F.count_if(F.col("action") == "add").alias("adds"),
                 F.count_if(F.col("action") == "remove").alias("removes"))
            .select(F.col("w.start").alias("window_start"), "adds", "removes"))


def run_keyed_aggregate(stream: DataFrame, keys: list[str], out: str, work: str) -> DataFrame:
    """Run a streaming aggregation in update mode into a versioned table; return its rows.

    Every batch emits the keys whose totals changed, with their new totals;
    of several rows with one key, that of the latest batch counts.
    """
    totals = [c for c in stream.columns if c not in keys]

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*totals), "batch").alias("last"), F.max("batch").alias("batch")).select(
            *keys, "last.*", "batch")

    table, checkpoint = VersionedTable(stream.sparkSession, out, keys, latest), f"{work}/checkpoint"

    def handle(batch: DataFrame, number: int) -> None:
        table.append(batch.withColumn("batch", F.lit(number).cast("long")), (checkpoint, number))
    run_to_end(stream, handle, checkpoint, output_mode="update")
    return table.read().drop("batch")


def running_in_degree(lines: DataFrame) -> DataFrame:
    """Streaming ``dst, in_degree`` over the good lines of a link dump stream."""
    return (dumps.parse_links(lines).groupBy("dst")
            .agg(F.count(F.lit(1)).alias("in_degree")))


def load_dump_stream(articles: DataFrame, links: DataFrame, out: str, work: str) -> None:
    """Load both dump streams into typed tables plus a quarantine of bad lines.

    Writes the versioned tables ``articles``, ``links`` and ``quarantine``
    under ``out``; :func:`loaded_table` reads them.  Each table takes every
    micro-batch once, wherever a run is stopped.
    """
    def load(lines: DataFrame, name: str, classify, columns: list[str]) -> None:
        spark, checkpoint = lines.sparkSession, f"{work}/checkpoint-{name}"
        typed, quarantine = VersionedTable(spark, f"{out}/{name}"), VersionedTable(spark, f"{out}/quarantine")

        def handle(batch: DataFrame, number: int) -> None:
            classified = classify(batch).persist()
            try:
                typed.append(classified.where("reason is null").select(*columns), (checkpoint, number))
                quarantine.append(classified.where("reason is not null").select(
                    F.lit(f"{name}_lines").alias("table"), "line", "reason"), (checkpoint, number))
            finally:
                classified.unpersist()
        run_to_end(lines, handle, checkpoint)

    load(articles, "articles", dumps.classify_article_lines, ["id", "title"])
    load(links, "links", dumps.classify_link_lines, ["src", "dst"])


def loaded_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The rows that complete batches have added to one table of :func:`load_dump_stream`."""
    return VersionedTable(spark, f"{out}/{name}").read()
