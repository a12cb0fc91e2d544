"""Bottom-k sketches of documents.

A sketch keeps the k least hashes of a document's five-word shingles.  Sketches
of parts merge into the sketch of the whole, and two sketches estimate how
alike two documents are, how much of one is in the other, and how many
different shingles they have.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetables.llm.shared import shuffle_partitions
from edgetables.llm.shingles import shingle_hashes

SHINGLE, K, SEED, HASH_BITS = 5, 128, 0, 48


def sketch(text: str) -> np.ndarray:
    """The ``K`` least distinct shingle hashes in ascending order; all of them if there are fewer."""
    return np.unique(shingle_hashes(text.encode("utf-8"), SHINGLE, SEED) >> np.uint64(64 - HASH_BITS))[:K]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of everything that either sketch covers."""
    return np.union1d(a, b)[:K]


def distinct_shingles(a: np.ndarray) -> float:
    """An estimate of the number of different shingles; exact below ``K``."""
    return float(len(a)) if len(a) < K else (K - 1) * 2.0 ** HASH_BITS / float(a[-1])


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of common shingles among all shingles of both; 1 for two empty sketches."""
    both = merge(a, b)
    return float(np.isin(both, np.intersect1d(a, b)).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / distinct_shingles(a))


def to_string(a: np.ndarray) -> str:
    """Six bytes a hash, in base64."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_string(text: str) -> np.ndarray:
    """The inverse of ``to_string``."""
    packed = np.frombuffer(base64.b64decode(text), dtype=np.uint8).reshape(-1, 6)
    return np.pad(packed, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Deal ``doc_id`` and ``text`` into sorted ranges that also hold the first document of the next range.

    Within a partition rows ascend by doc_id and text; the borrowed row comes
    last, with ``borrowed`` true.  The last range borrows the first document of
    all.  The texts are shuffled once; only the limits of the ranges, one per
    partition, pass through the driver.  A null doc_id sorts first.
    """
    n = shuffle_partitions(docs)
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    cuts = np.unique(np.array(keyed.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 10_000 + 20 * n)).first()[0]
                              or [], dtype=np.int64))[:n - 1]

    parts = lambda key: np.searchsorted(cuts, key.to_numpy(), side="right").astype(np.int32)

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(parts(key))

    firsts = sorted((r["part"], r["first"]) for r in
                    keyed.select("key").groupBy(part_of("key").alias("part")).agg(F.min("key").alias("first")).collect())
    borrower = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<struct<part: int, borrowed: boolean>>")
    def places(key: pd.Series) -> pd.Series:
        return pd.Series([[(part, False)] + ([(borrower[k], True)] if k in borrower else [])
                          for part, k in zip(parts(key).tolist(), key.tolist())])

    return (keyed.withColumn("place", F.explode(places("key")))
            .select("doc_id", "text", "key", "place.part", "place.borrowed")
            .repartitionById(n, "part").sortWithinPartitions("borrowed", "key", "text")
            .select("doc_id", "text", "borrowed"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and its text with the second half replaced from the next document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  The edited text
    keeps all but the last floor(n / 2) of its n characters and goes on with the
    first as many of the next document, or all it has.  A null text counts as
    empty.  A single document is its own successor; an empty table gives an
    empty result.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, out = None, []
        for batch in batches:
            for doc_id, text, borrowed in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "borrowed"))):
                text = text or ""
                own = None if borrowed and held is None else sketch(text)
                if held is not None:
                    before_id, before, known = held
                    half = len(before) // 2
                    edited = before[:len(before) - half] + text[:half]
                    changed = sketch(edited)
                    out.append((before_id, len(before), hashlib.sha256(edited.encode("utf-8")).hexdigest(), to_string(known),
                                to_string(changed), resemblance(known, changed), resemblance(known, own)))
                held = None if borrowed else (doc_id, text, own)
                if len(out) == 1000:
                    yield batch_of(out)
                    out = []
        if out:
            yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_next_text(docs).mapInArrow(
        rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
