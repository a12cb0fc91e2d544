import datetime as dt
import pathlib
import shutil

from edgetables.operators.changes import LinkTable, current_links
from edgetables.plans import change_queries
from edgetables.streaming import streams

SCHEMA = "change_id bigint, changed_at timestamp, src bigint, dst bigint, action string"


def t(day, hour):
    return dt.datetime(2026, 1, day, hour, 17)


# Made-up change log: repeated pairs, a redelivered row and a late arrival.
LOG = [(1, t(1, 1), 1, 2, "remove"), (2, t(1, 2), 1, 2, "add"), (3, t(1, 3), 3, 4, "add"),
       (4, t(1, 1), 1, 2, "remove"), (3, t(1, 3), 3, 4, "add"), (5, t(2, 5), 5, 6, "add"),
       (6, t(1, 0), 5, 6, "remove"), (7, t(2, 6), 3, 4, "remove"), (8, t(1, 2), 7, 8, "add")]


def land(spark, folder, rows, per_file):
    for i in range(0, len(rows), per_file):
        spark.createDataFrame(rows[i:i + per_file], SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{i:04d}")


def stream_of(spark, folder):
    return (spark.readStream.schema(streams.CHANGE_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(folder))


def test_stream_upsert_equals_the_batch_merge(spark, scratch):
    landing = f"{scratch}/landing"
    for k, rows in enumerate([LOG[:4], LOG[4:7], LOG[7:]]):
        land(spark, f"{landing}/f{k}", rows, per_file=len(rows))
    snapshot = spark.createDataFrame([(1, 2), (9, 9)], "src bigint, dst bigint")
    table = LinkTable(spark, f"{scratch}/links")
    table.create(snapshot)
    # Change files land in sub-folders; read them with a recursive glob.
    stream = (spark.readStream.schema(streams.CHANGE_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(landing))
    streams.upsert_link_changes(spark, stream, table, f"{scratch}/work")
    want = {tuple(r) for r in current_links(snapshot, spark.createDataFrame(LOG, SCHEMA)).collect()}
    assert {tuple(r) for r in table.current().collect()} == want


def test_table_stream_reads_single_files_and_folders_of_parts(spark, scratch):
    rows = spark.createDataFrame(LOG, SCHEMA)
    rows.repartition(3).write.parquet(f"{scratch}/parts/link_changes.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    part = next(pathlib.Path(f"{scratch}/one").glob("part-*.parquet"))
    pathlib.Path(f"{scratch}/file").mkdir()
    shutil.copy(part, f"{scratch}/file/link_changes.parquet")
    shutil.copy(part, f"{scratch}/file/other_changes.parquet")
    for folder in ("parts", "file"):
        counts = change_queries.stream_link_change_counts(spark, f"{scratch}/{folder}").collect()
        assert sum(r["adds"] + r["removes"] for r in counts) == 8


def test_hourly_counts_survive_a_restart(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, f"{landing}/a", LOG[:5], per_file=2)
    out, work = f"{scratch}/counts", f"{scratch}/work"
    streams.run_keyed_aggregate(streams.hourly_change_counts(stream_of(spark, landing)), ["window_start"], out, work)
    land(spark, f"{landing}/b", LOG[5:], per_file=3)
    result = streams.run_keyed_aggregate(streams.hourly_change_counts(stream_of(spark, landing)), ["window_start"],
                                         out, work)
    got = {(r["window_start"], r["adds"], r["removes"]) for r in result.collect()}
    unique = {r[0]: r for r in LOG}.values()
    want = {}
    for _, at, _, _, action in unique:
        h = at.replace(minute=0)
        a, r = want.get(h, (0, 0))
        want[h] = (a + (action == "add"), r + (action == "remove"))
    assert got == {(h, a, r) for h, (a, r) in want.items()}


def test_stream_in_degree_counts_good_lines(spark, scratch):
    landing = f"{scratch}/lines"
    for i, chunk in enumerate([["1\t2", "3\t2", "bad"], ["2\t1", "", "4\t2\tx"]]):
        spark.createDataFrame([(x,) for x in chunk], "line string").coalesce(1).write.mode("overwrite") \
            .parquet(f"{landing}/p{i}")
    stream = (spark.readStream.schema(streams.LINE_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(landing))
    got = streams.run_keyed_aggregate(streams.running_in_degree(stream), ["dst"], f"{scratch}/deg",
                                      f"{scratch}/work")
    assert {(r["dst"], r["in_degree"]) for r in got.collect()} == {(2, 3), (1, 1)}


def test_dump_stream_restart_counts_every_line_once(spark, scratch):
    landing_a, landing_l = f"{scratch}/articles", f"{scratch}/links"
    # Made-up dump lines, one unreadable line per dump.
    spark.createDataFrame([("1\tOne",), ("bad",)], "line string").coalesce(1).write.parquet(f"{landing_a}/p0")
    spark.createDataFrame([("1\t2",), ("",)], "line string").coalesce(1).write.parquet(f"{landing_l}/p0")
    out, work = f"{scratch}/tables", f"{scratch}/work"

    def run():
        a = (spark.readStream.schema(streams.LINE_SCHEMA).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", 1).parquet(landing_a))
        lk = (spark.readStream.schema(streams.LINE_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(landing_l))
        streams.load_dump_stream(a, lk, out, work)

    run()
    spark.createDataFrame([("2\tTwo",)], "line string").coalesce(1).write.parquet(f"{landing_a}/p1")
    spark.createDataFrame([("2\t1",), ("2\t1",)], "line string").coalesce(1).write.parquet(f"{landing_l}/p1")
    run()
    links = sorted(tuple(r) for r in streams.loaded_table(spark, out, "links").collect())
    assert links == [(1, 2), (2, 1), (2, 1)]
    articles = sorted(tuple(r) for r in streams.loaded_table(spark, out, "articles").collect())
    assert articles == [(1, "One"), (2, "Two")]
    bad = streams.loaded_table(spark, out, "quarantine").select("reason").collect()
    assert sorted(r["reason"] for r in bad) == ["bad_id", "blank"]
