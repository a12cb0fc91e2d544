"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint summarises its word shingles; documents whose
fingerprints differ in few bits are near copies.  Candidates come from an
embedding: the fingerprint is cut into 32 segments of two bits, and each
segment is replaced by its number of set bits.  The Manhattan distance between
two such points never exceeds the number of differing bits, so a range join in
that space loses no link.  Every candidate is then checked exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetables.llm.shared import row_function, stored
from edgetables.llm.shingles import shingle_hashes
from edgetables.operators.components import connected_components

SEED = 42
SEGMENT_BITS = 2


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Words are lower-cased (A-Z only) and split at ASCII white space.  Each
    shingle of ``shingle`` words, repeats included, is hashed with XXH64; a bit
    is set if it is set in over half of the hashes.  A text with fewer words is
    one shingle.
    """
    hashes = shingle_hashes((text or "").encode("utf-8").lower(), shingle, SEED)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (bigint) of every document."""
    of = row_function(lambda: lambda text: fingerprint(text, shingle), "long", pa.int64())
    return docs.select("doc_id", of("text").alias("fingerprint"))


def segment_counts(x: Column) -> Column:
    """Per two-bit segment the number of set bits, written in unary (00, 01, 11).

    In unary, the Manhattan distance of two points is the number of bits in
    which their codes differ.
    """
    low = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(x, 1)
    both, either = x.bitwiseAND(high).bitwiseAND(low), x.bitwiseOR(high).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(either)


def distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def grid_masks(max_distance: int) -> list[int]:
    """Projections of the embedding such that close points agree on at least one.

    The 32 segments form ``max_distance + 3`` groups.  Points within
    ``max_distance`` differ in at most that many groups, so they agree on some
    three groups: one mask for each choice of three.
    """
    n = max_distance + 3
    segments = 64 // SEGMENT_BITS
    groups = [sum(3 << (SEGMENT_BITS * s) for s in range(segments * g // n, segments * (g + 1) // n)) for g in range(n)]
    masks = [sum(chosen) for chosen in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``max_distance`` bits."""
    points = fingerprints.select("fingerprint").distinct().withColumn("point", segment_counts(F.col("fingerprint")))
    masks = F.array(*[F.lit(m) for m in grid_masks(max_distance)])
    cells = points.select("fingerprint", "point", F.posexplode(masks).alias("grid", "mask")).select(
        "fingerprint", "point", "grid", F.col("point").bitwiseAND(F.col("mask")).alias("cell"))
    other = cells.select(F.col("fingerprint").alias("b"), F.col("point").alias("point_b"), "grid", "cell")
    return (cells.withColumnRenamed("fingerprint", "a").join(other, ["grid", "cell"])
            .where((F.col("a") < F.col("b")) & (distance("point", "point_b") <= max_distance)
                   & (distance("a", "b") <= max_distance))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """Group the documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document: doc_id, fingerprint (bigint), component_id (the least doc_id
    of its group).  A null text counts as empty; texts without words share the
    fingerprint zero and are linked like any other.  An empty table gives an
    empty result.
    """
    marked = stored(with_fingerprints(docs, shingle), "simhash")
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_doc"))
    labels = connected_components(close_fingerprints(groups, max_distance))
    joined = groups.join(labels, groups["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "least_doc", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("least_doc").alias("component_id"))
    classes = stored(joined.join(least, "component").select("fingerprint", "component_id"), "simhash")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
