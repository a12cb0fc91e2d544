import pytest
from pyspark.sql import functions as F

from edgetables.sources.versioned_table import CommitLog, VersionedTable, write_once


def largest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def rows(spark, pairs):
    return spark.createDataFrame(pairs, "id int, value int")


class Stopped(Exception):
    """Stands for a machine that stops at this point."""


def test_a_key_changed_in_many_parts_has_one_row(spark, scratch):
    table = VersionedTable(spark, scratch, ["id"], largest, most_parts=3)
    want = {i: 0 for i in range(40)}
    table.append(rows(spark, list(want.items())))
    for k in range(1, 12):
        batch = {(k * 7) % 50: k, (k * 3) % 50: -k}
        table.append(rows(spark, list(batch.items())))
        for i, value in batch.items():
            want[i] = max(value, want.get(i, -99))
        assert {r["id"]: r["value"] for r in VersionedTable(spark, scratch, ["id"], largest).read().collect()} == want
    assert len(table.parts) <= 5 and table.parts[0][1] == 40  # the large part was never rewritten


def test_a_batch_counts_once_and_unfinished_writes_never(spark, scratch, monkeypatch):
    table = VersionedTable(spark, scratch)
    table.append(rows(spark, [(1, 1)]), batch=("s", 0))
    with monkeypatch.context() as patch:
        def stop(*_):
            raise Stopped
        patch.setattr(CommitLog, "add", stop)
        with pytest.raises(Stopped):
            table.append(rows(spark, [(2, 2)]), batch=("s", 1))
    table = VersionedTable(spark, scratch)
    assert [r["id"] for r in table.read().collect()] == [1]
    for number in (1, 1, 0):
        table.append(rows(spark, [(2, 2)]), batch=("s", number))
    table.append(rows(spark, [(2, 2)]), batch=("another stream", 0))
    assert sorted(r["id"] for r in VersionedTable(spark, scratch).read().collect()) == [1, 2, 2]


def test_a_half_written_record_is_ignored_and_two_writers_do_not_mix(spark, scratch):
    table = VersionedTable(spark, scratch)
    table.append(rows(spark, [(1, 1)]))
    with open(f"{scratch}/_commits/000000001", "w") as file:
        file.write('{"parts": [["part-')
    first, second = VersionedTable(spark, scratch), VersionedTable(spark, scratch)
    first.append(rows(spark, [(2, 2)]))
    with pytest.raises(RuntimeError, match="another writer"):
        second.append(rows(spark, [(3, 3)]))
    assert sorted(r["id"] for r in VersionedTable(spark, scratch).read().collect()) == [1, 2]


def test_an_output_is_made_once_also_after_a_stop_half_way(spark, scratch, monkeypatch):
    with monkeypatch.context() as patch:
        def stop(*_):
            raise Stopped
        patch.setattr(CommitLog, "add", stop)
        with pytest.raises(Stopped):
            write_once(spark, scratch, "values", lambda: rows(spark, [(1, 1)]))
    assert write_once(spark, scratch, "values", lambda: rows(spark, [(2, 2)])).first()["id"] == 2
    assert write_once(spark, scratch, "values", lambda: pytest.fail("made again")).first()["id"] == 2


def test_an_empty_table_keeps_its_columns(spark, scratch):
    table = VersionedTable(spark, scratch, ["id"], largest)
    assert table.append(rows(spark, [])) == 0
    assert VersionedTable(spark, scratch, ["id"], largest).read().columns == ["id", "value"]
