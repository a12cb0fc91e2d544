"""Tables that grow by appended parts, with commit records that say which parts count.

A part is a Parquet folder that is written once and never changed.  A commit
record is a small file, created after the part it names is complete.  Readers
follow the latest record only, so a writer that stops at any point leaves the
table as it was, and the same write can simply be repeated.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class CommitLog:
    """Numbered records in one folder; the latest complete one holds.

    Records are files of a few hundred bytes in the folder's own file system
    (HDFS, S3, ...).  Of two writers that add the same number, one fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._next = 0

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def latest(self) -> dict | None:
        """The newest complete record, or None."""
        if not self._files.exists(self._path("")):
            return None
        names = sorted((status.getPath().getName() for status in self._files.listStatus(self._path(""))), reverse=True)
        self._next = int(names[0]) + 1 if names else 0
        for name in names:
            stream = self._files.open(self._path(name))
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            try:
                return json.loads(text)
            except ValueError:  # its writer stopped half-way
                continue
        return None

    def add(self, record: dict) -> None:
        try:
            stream = self._files.create(self._path(f"{self._next:09d}"), False)
        except Py4JJavaError as error:
            raise RuntimeError(f"another writer has changed {self.folder}") from error
        stream.write(json.dumps(record).encode())
        stream.close()
        self._next += 1


class VersionedTable:
    """A table with one row per key, changed by appending rows.

    ``merge`` makes one row per key of several, older and newer, with the same
    columns; it must give the same result in whatever order and grouping it is
    applied.  Without keys, rows are only added.  Rows appended together must
    have distinct keys.

    Appending writes the given rows only.  When there are more than
    ``most_parts`` parts, the newest are merged into one, up to the first
    older part that holds more rows than all of them.  So a row is rewritten
    about log(rows) times at most, and a large old part only after as many
    rows have changed.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = (),
                 merge: Callable[[DataFrame], DataFrame] | None = None, most_parts: int = 8):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys, self.merge, self.most_parts = list(keys), merge or (lambda rows: rows), most_parts
        self.commits = CommitLog(spark, f"{self.folder}/_commits")
        self.record = self.commits.latest()

    @property
    def exists(self) -> bool:
        return self.record is not None

    @property
    def parts(self) -> list[tuple[str, int]]:
        """Name and row count of every part that counts, oldest first."""
        return [tuple(part) for part in self.record["parts"]] if self.exists else []

    @property
    def n_rows(self) -> int:
        """Rows in all parts, older ones of changed keys included."""
        return sum(rows for _, rows in self.parts)

    def append(self, rows: DataFrame, batch: tuple[str, int] | None = None, **notes) -> int:
        """Add rows and commit them; returns their number.

        ``batch`` names a stream and its batch: a batch that the table already
        holds, or an earlier one, adds nothing.  ``notes`` are kept in the record.
        """
        batches = dict(self.record["batches"]) if self.exists else {}
        if batch is not None:
            stream, number = batch
            if number <= batches.get(stream, -1):
                return 0
            batches[stream] = number
        schema = self.schema if self.exists else rows.schema
        added = self._write(rows.select(*schema.names))
        self._commit([*self.parts, added], schema, batches, added, notes)
        self._merge_small_parts()
        return added[1]

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        name, seen = f"part-{uuid.uuid4().hex[:12]}", Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{self.folder}/{name}")
        return name, seen.get.get("rows", 0)

    def _commit(self, parts, schema: StructType, batches: dict, newest: tuple[str, int], notes: dict) -> None:
        record = {"parts": parts, "schema": schema.jsonValue(), "batches": batches, "newest": newest, "notes": notes}
        self.commits.add(record)
        self.record = record

    def _merge_small_parts(self) -> None:
        parts = self.parts
        if len(parts) <= self.most_parts:
            return
        first = len(parts) - 1
        total = parts[first][1]
        while first > 0 and parts[first - 1][1] <= total:
            first -= 1
            total += parts[first][1]
        if first == len(parts) - 1:
            return
        merged = self._write(self.merge(self._read(parts[first:])).select(*self.schema.names))
        self._commit([*parts[:first], merged], self.schema, self.record["batches"], self.record["newest"], self.notes)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.record["schema"])

    @property
    def notes(self) -> dict:
        return self.record["notes"]

    def _read(self, parts: Sequence[tuple[str, int]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{name}" for name, _ in parts])

    @property
    def newest_part(self) -> tuple[str, int]:
        """Name and row count of what was appended last."""
        return tuple(self.record["newest"])

    def newest(self) -> DataFrame:
        """The rows appended last."""
        return self._read([self.newest_part])

    def log(self) -> DataFrame:
        """The rows of all parts: a key that has changed may have several."""
        return self._read(self.parts)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The log's rows of the keys in ``keys``."""
        return self.log().join(keys.select(*self.keys), self.keys, "left_semi").select(*self.schema.names)

    def read(self) -> DataFrame:
        """One row per key.

        Rows of the oldest part whose keys have not changed since are passed on
        without being grouped again.
        """
        if not self.keys or len(self.parts) == 1:
            return self.log()
        oldest, newer = self._read(self.parts[:1]), self._read(self.parts[1:])
        changed = newer.select(*self.keys).distinct()
        columns = self.schema.names
        untouched = oldest.join(changed, self.keys, "left_anti").select(*columns)
        touched = oldest.join(changed, self.keys, "left_semi").select(*columns).union(newer)
        return untouched.union(self.merge(touched).select(*columns))


def run_once(spark: SparkSession, folder: str, name: str, write: Callable[[str], dict | None]) -> tuple[str, dict]:
    """The path of a job's finished step ``folder/name``, which ``write(path)`` fills at the first call only.

    A write that stopped half-way doesn't count: the next call writes to a
    folder of its own, ``name-<id>``, and the commit record names the right one.
    Also returns what ``write`` returned.
    """
    commits = CommitLog(spark, f"{folder}/_commits/{name}")
    done = commits.latest()
    if done is None:
        target = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        free = not target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
        done = {"folder": name if free else f"{name}-{uuid.uuid4().hex[:12]}"}
        done["result"] = write(f"{folder}/{done['folder']}") or {}
        commits.add(done)
    return f"{folder}/{done['folder']}", done["result"]


def write_once(spark: SparkSession, folder: str, name: str, make: Callable[[], DataFrame], text: bool = False) -> DataFrame:
    """A job's output table ``folder/name``: made and written at the first call, only read at later ones."""
    def write(path: str) -> dict:
        rows = make()
        writer = rows.write.mode("errorifexists")
        (writer.text if text else writer.parquet)(path)
        return rows.schema.jsonValue()
    path, schema = run_once(spark, folder, name, write)
    reader = spark.read.schema(StructType.fromJson(schema))
    return (reader.text if text else reader.parquet)(path)
