"""Packing token sequences into rows of fixed length.

Minimum bin slack: each bin gets the fullest feasible combination of the pieces
that are left.  Only lengths matter for that choice, and there are at most
``size`` of them, so the plan is made from a count per length: a bitset
subset-sum finds the fullest combination, which is repeated for as long as
its lengths last.  The plan's size thus depends on ``size`` alone, while Spark
places the pieces, whatever their number.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetables.llm.shared import running_totals, stored
from edgetables.llm.tokens import token_ids

PLACES = "length long, first_rank long, last_rank long, first_sequence long, repeats long, first_offset long"


def fullest_combination(counts: dict[int, int], size: int) -> Counter:
    """The pieces that fill a bin of ``size`` best, among them one of the longest.

    Walks lengths from long to short and keeps the set of reachable sums as the
    bits of one integer.  Of equally full combinations it takes the one found
    first, so long pieces go first.
    """
    longest = max(length for length, n in counts.items() if n)
    room = size - longest
    reach, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        left, part = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reach >> room & 1:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= reach << (length * part) & within
            left, part = left - part, part * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter({longest: 1})
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += part
            total -= length * part
    return chosen


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, Counter]]:
    """Pack ``counts`` pieces of each length: a list of (number of bins, what each of them holds)."""
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        chosen = fullest_combination(left, size)
        repeats = min(left[length] // n for length, n in chosen.items())
        plan.append((repeats, chosen))
        left = {length: rest for length, n in left.items() if (rest := n - repeats * chosen[length])}
    return plan


def pack(pieces: DataFrame, size: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces of 1 to ``size`` tokens.

    ``length`` holds the tokens of a piece; ``order`` names columns that tell
    pieces apart.  Equal rows are placed one by one, like any other.  Places in
    a sequence leave no gap; an empty table gives an empty result.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, used, sequence = [], Counter(), 0
    for repeats, chosen in pack_lengths(counts, size):
        offset = 0
        for length, n in chosen.items():
            places.append((length, used[length], used[length] + n * repeats - 1, sequence, repeats, offset))
            used[length] += n * repeats
            offset += n * length
        sequence += repeats
    plan = pieces.sparkSession.createDataFrame(places, PLACES).withColumnRenamed("length", "place_length")
    buckets = max(1, sum(counts.values()) // 256)
    ranked = running_totals(pieces.withColumn("_one", F.lit(1)), ["length"], F.pmod(F.xxhash64(*order), F.lit(buckets)),
                            order, "_one", "_rank")
    nth = F.col("_rank") - F.col("first_rank")
    # The plan's rows are bounded by ``size``, not by the number of pieces.
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("place_length"))
                        & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + nth % F.col("repeats"))
            .withColumn("offset", F.col("first_offset") + F.floor(nth / F.col("repeats")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int = 0) -> DataFrame:
    """Encode every document and cut those over ``size`` tokens into pieces of that size.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit).  The remainder comes first, so
    that the other pieces are full.  A null text counts as empty.
    """
    ids = docs.select("doc_id", token_ids("text", tokenizer_file, end_id).alias("all_ids"))
    n = F.expr("octet_length(all_ids) div 4")
    pieces = ids.withColumn("n", n).withColumn("n_pieces", F.ceil(F.col("n") / size).cast("int")).withColumn(
        "piece", F.explode(F.expr("sequence(0, n_pieces - 1)")))
    start = lambda behind: F.greatest(F.lit(0), F.col("n") - (F.col("n_pieces") - F.col("piece") - behind) * size)
    return pieces.withColumn("start", start(0)).withColumn("length", start(1) - F.col("start")).select(
        "doc_id", "piece", F.col("start").cast("long"), F.col("length").cast("long"),
        F.expr("substring(all_ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"))


def packed_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns per piece doc_id, piece, start, length, ids, sequence_id and
    offset: a sequence is the ids of its pieces in order of their offsets.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, size), "packing", compression="zstd")
    return pack(pieces, size, ["doc_id", "piece", "ids"])
