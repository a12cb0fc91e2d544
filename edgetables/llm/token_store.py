"""A compact, ordered store of token ids.

A store is a folder with two Parquet tables, so it lives on any file system
that Spark reaches and its writes are atomic:

* ``chunks``: one row holds the ids of a run of whole documents.  The ids are
  cut into blocks of fixed size; each block is transposed into four byte planes
  (all lowest bytes, then all second bytes, ...) and each plane is compressed
  with zstandard.  Ids are small numbers, so the upper planes nearly vanish.
* ``index``: one row per chunk with its place in the whole id sequence and the
  range of its documents.

Documents lie in ascending order of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgetables.llm.shared import shuffle_partitions
from edgetables.llm.tokens import batch_encoder

CHUNKS = ("part int, chunk int, start_in_part long, n_ids long, documents array<struct<doc_id: long, n_tokens: long>>, "
          "blocks array<array<binary>>")
DOCUMENTS = "part int, doc_id long, start_in_part long, n_tokens long, ids binary"


def to_planes(ids: bytes, block_ids: int) -> list[list[bytes]]:
    """Cut little-endian 32-bit ids into blocks and return each block's four compressed byte planes."""
    compress = zstandard.ZstdCompressor(level=3).compress
    matrix = np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4)
    return [[compress(matrix[at:at + block_ids, plane].tobytes()) for plane in range(4)]
            for at in range(0, len(matrix), block_ids)]


def from_planes(blocks: list[list[bytes]]) -> bytes:
    """The inverse of ``to_planes``."""
    expand = zstandard.ZstdDecompressor().decompress
    return b"".join(np.stack([np.frombuffer(expand(plane), dtype=np.uint8) for plane in planes], axis=1).tobytes()
                    for planes in blocks)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                 block_ids: int = 65_536, chunk_ids: int = 262_144) -> None:
    """Encode ``doc_id`` and ``text`` of all documents into a new store at ``path``.

    Other columns are ignored.  A null text counts as empty: its document holds
    ``end_id`` alone.  Rows that share a doc_id are all kept, in order of text.
    A chunk closes with the document that brings it to ``chunk_ids``.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = batch_encoder(tokenizer_json), TaskContext.get().partitionId()
        chunk, start, held, texts, members = 0, 0, 0, [], []

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "chunk": chunk, "start_in_part": start, "n_ids": held, "documents": members,
                "blocks": to_planes(b"".join(texts), block_ids)}], schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                texts.append(ids + end)
                members.append({"doc_id": doc_id, "n_tokens": len(texts[-1]) // 4})
                held += members[-1]["n_tokens"]
                if held >= chunk_ids:
                    yield closed()
                    chunk, start, held, texts, members = chunk + 1, start + held, 0, [], []
        if members:
            yield closed()

    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
                        ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))),
                        ("blocks", pa.list_(pa.list_(pa.binary())))])
    (docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs), "doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(chunks, CHUNKS).write.parquet(f"{path}/chunks"))

    written = docs.sparkSession.read.parquet(f"{path}/chunks")
    # One row per part, of which there are as many as shuffle partitions.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    (written.join(F.broadcast(parts), "part")
     .select("part", "chunk", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_ids",
             F.col("documents")[0]["doc_id"].alias("first_doc"), F.element_at("documents", -1)["doc_id"].alias("last_doc"))
     .write.parquet(f"{path}/index"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: doc_id, start (ids of all documents before it), n_tokens, ids (binary)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, at, out = from_planes(row["blocks"]), 0, []
                for doc in row["documents"]:
                    out.append({"part": row["part"], **doc, "start_in_part": row["start_in_part"] + at,
                                "ids": ids[4 * at:4 * (at + doc["n_tokens"])]})
                    at += doc["n_tokens"]
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start_in_part", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])
    # One row per part: where its first chunk starts.
    parts = spark.read.parquet(f"{path}/index").where("chunk = 0").select("part", F.col("start").alias("part_start"))
    docs = (spark.read.parquet(f"{path}/chunks").select("part", "start_in_part", "documents", "blocks")
            .mapInArrow(documents, DOCUMENTS))
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
