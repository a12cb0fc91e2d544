"""Queries and jobs over the link change log, in batch and as streams.

The link set of the dump is the snapshot; the change log adds and removes
links after it.  Streaming jobs read the data folder's files as a stream
as one table, be it a single file or a folder of parts, so the same code
serves a landing folder that receives new files over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetables.operators.changes import LinkTable, current_links, late_changes, link_history, most_changed
from edgetables.operators.pagerank import pagerank
from edgetables.plans import tables
from edgetables.plans.rounds import new_work_folder
from edgetables.sources.versioned_table import write_once
from edgetables.streaming import streams


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.table(spark, folder, "link_changes")


def _change_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.table_stream(spark, folder, "link_changes", streams.CHANGE_SCHEMA)


def _line_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return streams.table_stream(spark, folder, name, streams.LINE_SCHEMA)


def merge_link_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current link set: the dump's distinct links with the change log merged in.

    Writes the link table under ``out`` from the snapshot, then the pairs that
    the change log names; pairs without changes are not written again.
    """
    out = out or new_work_folder(spark, "links")
    table = LinkTable(spark, f"{out}/links")
    table.create(tables.links(spark, folder))
    table.apply(_changes(spark, folder))
    return table.current()


def stream_link_changes_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The link table kept current by merging the change stream batch by batch."""
    out = out or new_work_folder(spark, "links-stream")
    table = LinkTable(spark, f"{out}/links")
    table.create(tables.links(spark, folder))
    streams.upsert_link_changes(spark, _change_stream(spark, folder), table, out)
    return table.current()


def link_refresh_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Restart the link table from the newest link dump, and list what this corrects.

    Changes up to the time of that dump are in it already and are skipped.
    Writes the refreshed table (``out/links``) and the corrections
    (``out/corrections``): pairs to ``add`` to, or ``remove`` from, a table
    that merged all changes into the old dump.  Without a dump the old table
    stays as it is.
    """
    out = out or new_work_folder(spark, "link-refresh")
    changes, snapshots = _changes(spark, folder), tables.table(spark, folder, "link_snapshots")
    old = current_links(tables.links(spark, folder), changes)
    newest = snapshots.agg(F.max("taken_at").alias("at")).first()["at"]
    refreshed = old if newest is None else current_links(
        snapshots.where(F.col("taken_at") == F.lit(newest)), changes.where(F.col("changed_at") > F.lit(newest)))
    new = write_once(spark, out, "links", lambda: refreshed).select("src", "dst", F.lit(True).alias("_new"))
    both = old.select("src", "dst", F.lit(True).alias("_old")).join(new, ["src", "dst"], "full")
    return write_once(spark, out, "corrections", lambda: both.where("_old is null or _new is null").select(
        "src", "dst", F.when(F.col("_old").isNull(), "add").otherwise("remove").alias("correction")))


def link_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every period in which each link existed to ``out/history``.

    ``operators.changes.links_at`` restores the links of any moment from it.
    """
    out = out or new_work_folder(spark, "link-history")
    return write_once(spark, out, "history", lambda: link_history(tables.links(spark, folder), _changes(spark, folder)))


def late_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose event time is over an hour before the latest one already delivered."""
    return late_changes(_changes(spark, folder))


def most_changed_links(spark: SparkSession, folder: str) -> DataFrame:
    """The ten links changed most often."""
    return most_changed(_changes(spark, folder), 10)


def stream_link_change_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hourly add and remove counts by event time, from the change stream (no row dropped)."""
    out = out or new_work_folder(spark, "hourly-changes")
    counts = streams.hourly_change_counts(_change_stream(spark, folder))
    return streams.run_keyed_aggregate(counts, ["window_start"], f"{out}/counts", out)


def stream_link_change_counts_watermarked(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hourly change counts with bounded state: hours close a day after the latest event time."""
    out = out or new_work_folder(spark, "hourly-changes-wm")
    counts = streams.hourly_change_counts(_change_stream(spark, folder), watermark="1 day")
    return streams.run_keyed_aggregate(counts, ["window_start"], f"{out}/counts", out)


def stream_in_degree(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running in-link counts per target, from the link dump read as a stream."""
    out = out or new_work_folder(spark, "in-degree")
    degrees = streams.running_in_degree(_line_stream(spark, folder, "link_lines"))
    return streams.run_keyed_aggregate(degrees, ["dst"], f"{out}/in_degree", out)


def stream_dump_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both dumps loaded as streams into typed tables and a quarantine; returns the typed links."""
    out = out or new_work_folder(spark, "dump-stream")
    streams.load_dump_stream(_line_stream(spark, folder, "article_lines"),
                             _line_stream(spark, folder, "link_lines"), f"{out}/tables", out)
    return streams.loaded_table(spark, f"{out}/tables", "links")


def pagerank_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (0.85, 10 iterations) of the link graph after the change log is merged."""
    current = merge_link_changes(spark, folder).select("src", "dst")
    articles = tables.articles(spark, folder).select("id")
    return pagerank(articles, current)



# --- the same results stated in SQL (DuckDB), over the tables registered as views by name ---

def _links_sql() -> str:
    from edgetables.plans.link_queries import PARSED_LINKS_SQL
    return PARSED_LINKS_SQL


# Distinct snapshot pairs, with each changed pair decided by its latest change.
CURRENT_LINKS_SQL = f"""
WITH snap AS (SELECT DISTINCT src, dst FROM ({_links_sql()})),
last AS (SELECT src, dst, arg_max(action, (changed_at, change_id)) AS action,
                max((changed_at, change_id)) AS k
         FROM link_changes GROUP BY src, dst)
SELECT coalesce(s.src, l.src) AS src, coalesce(s.dst, l.dst) AS dst, l.k[2] AS last_change_id
FROM snap s FULL JOIN last l ON s.src = l.src AND s.dst = l.dst
WHERE (l.action IS NULL AND s.src IS NOT NULL) OR l.action = 'add'
"""

LINK_HISTORY_SQL = f"""
WITH states AS (
  SELECT DISTINCT src, dst, NULL::TIMESTAMP AS moment, true AS present FROM ({_links_sql()})
  UNION ALL
  SELECT src, dst, changed_at::TIMESTAMP, arg_max(action, change_id) = 'add' FROM link_changes GROUP BY src, dst, changed_at),
turns AS (
  SELECT * FROM states
  QUALIFY present <> coalesce(lag(present) OVER (PARTITION BY src, dst ORDER BY moment NULLS FIRST), false)),
periods AS (
  SELECT *, lead(moment) OVER (PARTITION BY src, dst ORDER BY moment NULLS FIRST) AS next_moment FROM turns)
SELECT src, dst, moment AS valid_from, next_moment AS valid_to FROM periods WHERE present
"""

LATE_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT change_id, changed_at FROM link_changes),
p AS (SELECT change_id, changed_at,
             max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM u)
SELECT change_id, changed_at, epoch_us(prior) - epoch_us(changed_at) AS lag_us
FROM p WHERE epoch_us(prior) - epoch_us(changed_at) > 3600000000
"""

MOST_CHANGED_LINKS_SQL = """
WITH u AS (SELECT DISTINCT change_id, src, dst, action FROM link_changes),
c AS (SELECT src, dst, count(*) AS n_changes, count(*) FILTER (WHERE action = 'add') AS n_adds,
             count(*) FILTER (WHERE action = 'remove') AS n_removes FROM u GROUP BY src, dst)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, src, dst) AS INTEGER) AS rank_no,
       src, dst, n_changes, n_adds, n_removes
FROM c ORDER BY n_changes DESC, src, dst LIMIT 10
"""

HOURLY_CHANGE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start,
       count(*) FILTER (WHERE action = 'add') AS adds,
       count(*) FILTER (WHERE action = 'remove') AS removes
FROM (SELECT DISTINCT change_id, changed_at, action FROM link_changes) GROUP BY 1
"""


IN_DEGREE_SQL = f"SELECT dst, count(*) AS in_degree FROM ({_links_sql()}) GROUP BY dst"

# Pairs in only one of two link sets: all changes over the old dump, and later changes over the newest dump.
LINK_CORRECTIONS_SQL = f"""
WITH old AS (SELECT src, dst FROM ({CURRENT_LINKS_SQL})),
newest AS (SELECT max(taken_at) AS newest_at FROM link_snapshots),
later AS (SELECT src, dst, arg_max(action, (changed_at, change_id)) AS action FROM link_changes
          WHERE changed_at > (SELECT newest_at FROM newest) GROUP BY src, dst),
fresh AS (SELECT src, dst FROM link_snapshots WHERE taken_at = (SELECT newest_at FROM newest)
          EXCEPT SELECT src, dst FROM later WHERE action = 'remove'
          UNION SELECT src, dst FROM later WHERE action = 'add')
SELECT src, dst, 'add' AS correction FROM (SELECT * FROM fresh EXCEPT SELECT * FROM old)
UNION ALL
SELECT src, dst, 'remove' FROM (SELECT * FROM old EXCEPT SELECT * FROM fresh)
"""
