"""Drawing the documents that resemble a target collection, by importance resampling.

Every text becomes a bag of short word runs, counted in hashed buckets.  What a
bucket gains is how much more often the target uses it than the documents do.
A document's weight is the mean gain of its runs; Gumbel noise on top makes the
highest scores a random draw by weight, without replacement.

Words come from the pre-tokenizer of the `tokenizers` library, which cuts at a
pattern and needs no training.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetables.llm.shared import numbered_rows, stored

#: What stands between words: everything in ASCII but digits and small letters.
BETWEEN = r"[\x{00}-\x{2F}\x{3A}-\x{60}\x{7B}-\x{7F}]+"
BETWEEN_BYTES = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Longer texts go to the pre-tokenizer in parts of about this many bytes.
PART = 1 << 20


@functools.cache
def splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(BETWEEN), "removed")


def word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a lower-cased text, in parts that keep the lists of a very long text short."""
    from tokenizers import PreTokenizedString

    at = 0
    while at < len(text):
        cut = BETWEEN_BYTES.search(text, at + PART)
        stop = cut.start() if cut else len(text)
        part = text[at:stop]
        split = PreTokenizedString(part.decode("utf-8"))
        splitter().pre_tokenize(split)
        yield [part[start:end] for _, (start, end), _ in split.get_splits("original", "byte")]
        at = stop


def run_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` of them, repeats included."""
    found, n_words, before = [np.empty(0, np.int64)], 0, []
    for part in word_parts((text or "").encode("utf-8").lower()):
        words, new = before + part, len(before)
        n_words += len(part)
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        ends = ends.tolist()
        for length in range(1, longest + 1):
            # Runs that end in this part; those before it are counted.
            first = max(new, length - 1)
            windows = zip(starts[first - length + 1:], ends[first:])
            found.append(np.fromiter((crc32(joined[a:b]) for a, b in windows), np.int64) % buckets)
        before = words[len(words) - longest + 1:] if longest > 1 else []
    return n_words, np.concatenate(found)


def with_buckets(docs: DataFrame, columns: list[str], longest: int, buckets: int) -> DataFrame:
    """``columns``, n_words, and ``runs``: the buckets of each text's runs as binary."""
    kind = bucket_type(buckets)

    @F.pandas_udf("n_words long, runs binary")
    def of(text: pd.Series) -> pd.DataFrame:
        rows = [run_buckets(t, longest, buckets) for t in text]
        return pd.DataFrame({"n_words": [n for n, _ in rows], "runs": [found.astype(kind).tobytes() for _, found in rows]})

    return docs.select(*columns, of("text").alias("_found")).select(*columns, "_found.*")


def bucket_type(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def histogram(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall in each bucket.  Every task sends one row per bucket, and ``buckets`` numbers come back."""
    kind = bucket_type(buckets)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch["runs"]:
                total += np.bincount(np.frombuffer(found, kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = runs.select("runs").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down; counts start at one."""
    own_total, target_total, n = float(own.sum()), float(target.sum()), len(own)
    return np.floor(1000 * np.log((target + 1.0) * (own_total + n) / ((own + 1.0) * (target_total + n)))).astype(np.int64)


def gumbel(seed: int, key: Column) -> Column:
    """A thousand times Gumbel noise that follows from ``seed`` and a row's key, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def importance(docs: DataFrame, target: DataFrame, seed: int, longest: int = 1, buckets: int = 10_000,
               percent: int = 10, least_words: int = 20) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` in a hundred.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``; other
    columns are ignored.  Returns doc_id, n_features (runs of 1 to ``longest``
    words), weight, score and rank: 1 for the highest score and so on among the
    drawn, null for the rest.  Documents under ``least_words`` are never drawn.

    A null text has no words and the weight 0.  Rows that share a doc_id, or
    have none, get the same noise and are ranked one by one; ties go to the
    smaller doc_id.  With an empty target the gains only tell rare runs from
    common ones.  An empty table gives an empty result.
    """
    runs = stored(with_buckets(docs, ["doc_id"], longest, buckets), "importance")
    gains = bucket_gains(histogram(runs, buckets), histogram(with_buckets(target, [], longest, buckets), buckets))
    kind = bucket_type(buckets)

    @F.pandas_udf("n_features long, weight long")
    def weighed(runs: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(r, kind) for r in runs]
        return pd.DataFrame({"n_features": [len(f) for f in found],
                             "weight": [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]})

    scored = (runs.withColumn("_found", weighed("runs")).select("doc_id", "n_words", "_found.*")
              .withColumn("score", F.col("weight") + gumbel(seed, F.col("doc_id"))))
    eligible = F.col("n_words") >= least_words
    # Those that cannot be drawn come last.
    ranked = numbered_rows(scored.withColumn("_open", eligible),
                           [F.desc("_open"), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    drawn = ranked.where("_open").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, seed: int, **settings: int) -> DataFrame:
    """The documents that ``importance`` draws, with all their columns; rows that share a drawn doc_id all stay."""
    drawn = importance(docs, target, seed, **settings).where("rank is not null")
    return docs.join(drawn.select(F.col("doc_id").alias("_drawn")), F.col("doc_id").eqNullSafe(F.col("_drawn")), "left_semi")
