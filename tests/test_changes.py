import datetime as dt
import random

from pyspark.sql import functions as F

from edgetables.operators.changes import LinkTable, current_links, late_changes, link_history, links_at, most_changed

SCHEMA = "change_id bigint, changed_at timestamp, src bigint, dst bigint, action string"


def t(hour, minute=0):
    return dt.datetime(2026, 1, 1, hour, minute)


def changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_change_decides_whatever_the_arrival_order(spark, scratch):
    snapshot = spark.createDataFrame([(1, 2), (1, 2), (3, 4), (5, 6)], "src bigint, dst bigint")
    log = changes(spark, [
        (10, t(5), 1, 2, "remove"),
        (11, t(3), 1, 2, "add"),      # older, arrives later: must not revive (1, 2)
        (12, t(1), 7, 8, "add"),
        (12, t(1), 7, 8, "add"),      # redelivered copy
        (13, t(2), 3, 4, "remove"),
        (14, t(2), 3, 4, "add"),      # same time, larger id wins
        (15, t(4), 9, 9, "remove"),   # removing an absent link is harmless
    ])
    want = {(3, 4, 14), (5, 6, None), (7, 8, 12)}
    assert {tuple(r) for r in current_links(snapshot, log).collect()} == want
    table = LinkTable(spark, f"{scratch}/links")
    table.create(snapshot)
    table.apply(log)
    assert {tuple(r) for r in table.current().collect()} == want


def test_batches_and_replays_give_the_same_table(spark, scratch):
    snapshot = spark.createDataFrame([(1, 2)], "src bigint, dst bigint")
    first = changes(spark, [(2, t(6), 1, 2, "remove"), (3, t(1), 4, 5, "add")])
    second = changes(spark, [(4, t(2), 1, 2, "add"), (5, t(7), 4, 5, "remove"), (6, t(8), 6, 7, "add")])
    table = LinkTable(spark, f"{scratch}/links")
    table.create(snapshot)
    table.apply(first)
    table.apply(second)
    table.apply(second)  # a replayed batch changes nothing
    assert {tuple(r) for r in table.current().collect()} == {(6, 7, 6)}


def brute_late(rows, slack_us=3_600_000_000):
    unique = sorted({r[0]: r for r in rows}.values())
    out, prior = [], None
    for cid, at, *_ in unique:
        if prior is not None:
            lag = int((prior - at).total_seconds() * 1_000_000)
            if lag > slack_us:
                out.append((cid, at, lag))
        prior = at if prior is None else max(prior, at)
    return out


def test_late_changes_match_a_sequential_scan(spark):
    rows = [(i, t(i % 20, (i * 7) % 60), 1, 2, "add") for i in range(1, 120)]
    rows += [(200, t(0, 5), 1, 2, "add"), (201, t(23), 1, 2, "add"), (202, t(21, 59), 1, 2, "add"),
             (203, t(22, 0), 1, 2, "add"), (203, t(22, 0), 1, 2, "add")]
    got = sorted((r["change_id"], r["changed_at"], r["lag_us"]) for r in late_changes(changes(spark, rows)).collect())
    assert got == brute_late(rows)


def test_most_changed_counts_each_change_once(spark):
    rows = [(1, t(1), 1, 2, "add"), (1, t(1), 1, 2, "add"), (2, t(2), 1, 2, "remove"),
            (3, t(3), 3, 4, "add"), (4, t(4), 0, 9, "add")]
    got = [tuple(r) for r in most_changed(changes(spark, rows), 2).orderBy("rank_no").collect()]
    assert got == [(1, 1, 2, 2, 1, 1), (2, 0, 9, 1, 1, 0)]


def test_changes_keep_exact_timestamps(spark):
    rows = [(1, t(2), 1, 2, "add"), (2, t(0, 30), 1, 2, "add")]
    got = late_changes(changes(spark, rows)).select(F.col("lag_us")).first()
    assert got["lag_us"] == 90 * 60 * 1_000_000


def test_history_restores_the_links_of_every_moment(spark):
    pick = random.Random(5)
    snapshot = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1)], "src bigint, dst bigint")
    # One pair has most of the changes; some share a moment, and some are delivered twice.
    pair = lambda: (1, 1) if pick.random() < 0.6 else (pick.randint(1, 3), pick.randint(1, 2))
    log = [(i, t(pick.randint(0, 23), pick.choice([0, 30])), *pair(), pick.choice(["add", "remove"])) for i in range(150)]
    log = changes(spark, log + log[:20])
    history = link_history(snapshot, log).cache()
    for moment in (t(0), t(7, 30), t(12, 10), t(23, 59)):
        want = current_links(snapshot, log.where(F.col("changed_at") <= F.lit(moment))).select("src", "dst")
        assert sorted(links_at(history, moment).collect()) == sorted(want.collect())
    periods = sorted(history.collect(), key=lambda r: (r["src"], r["dst"], r["valid_from"] or t(0).replace(year=1)))
    assert all(a["valid_to"] < b["valid_from"] for a, b in zip(periods, periods[1:]) if a[:2] == b[:2])
    assert link_history(snapshot.limit(0), log.limit(0)).count() == 0
