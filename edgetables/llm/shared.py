"""Helpers that several corpus operators use."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetables.plans.rounds import new_work_folder

#: Rows that a Python function turns into Python objects at once.
ROWS_AT_ONCE = 250


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back.

    The result is computed once, survives lost executors, and later joins see
    its true size.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return to the system what this Python process has freed.

    Spark keeps its Python workers from task to task, and Arrow and the C
    library keep freed memory for later.  Without this call, every worker would
    stay as large as its largest batch made it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def row_function(prepare: Callable[[], Callable[[Any], Any]], returns: str, arrow_type: pa.DataType) -> Callable[..., Column]:
    """A column function that applies Python code to each value, in bounded memory.

    ``prepare`` runs once per task and returns the function of one value; a
    struct arrives as a dictionary.  Spark sends thousands of rows at a time,
    but only ``ROWS_AT_ONCE`` of them and their results are held as objects.
    """
    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_value = prepare()
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                yield pa.array([of_value(value) for value in batch.slice(at, ROWS_AT_ONCE).to_pylist()], arrow_type)
            give_back_memory()

    return apply


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                   value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` that come before.

    ``bucket`` is a number that never falls along ``order`` and whose buckets
    hold a few hundred rows of one key.  Only a bucket is ever sorted in one
    task: buckets are summed first, then pages of 1,000 buckets, and each row
    adds what the levels above say came before.  So one key may hold any share
    of the rows.  ``keys`` must not be null.
    """
    rows = df.withColumn("_bucket", bucket.cast("long"))
    buckets = (rows.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum"))
               .withColumn("_page", F.floor(F.col("_bucket") / 1000)))
    before = lambda by, order_by: Window.partitionBy(*by).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    pages = (buckets.groupBy(*keys, "_page").agg(F.sum("_sum").alias("_page_sum"))
             .withColumn("_page_start", F.coalesce(F.sum("_page_sum").over(before(keys, "_page")), F.lit(0))))
    starts = (buckets.withColumn("_in_page", F.coalesce(F.sum("_sum").over(before([*keys, "_page"], "_bucket")), F.lit(0)))
              .join(pages, [*keys, "_page"])
              .select(*keys, "_bucket", (F.col("_page_start") + F.col("_in_page")).alias("_start")))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [*keys, "_bucket"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(in_bucket), F.lit(0)))
            .drop("_bucket", "_start"))


def numbered_rows(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: each row's place in ``order``, from 1.

    The rows are dealt out by range, so a task sorts and counts only its own;
    how many come before it is known from one row per task.  The result is
    stored, since ranges are drawn anew in every run.
    """
    placed = stored(df.repartitionByRange(shuffle_partitions(df), *order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    # The upper bits of such an id are the task, the lower 33 the row within it.
    placed = placed.withColumn("_task", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_task").agg(F.count("*").alias("_rows")).select(
        "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (placed.join(F.broadcast(starts), "_task").withColumn(out, F.col("_start") + F.col("_at") + 1)
            .drop("_task", "_at", "_start"))
