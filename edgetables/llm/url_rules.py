"""Allow and block rules for URLs.

A rule names a host with all its subdomains and the start of a path, such as
``example.com/de/``.  Every URL yields the few keys under which a rule could
list it.  A blocked Bloom filter over the rules' keys drops nearly all of them
before anything is shuffled, and an exact join removes its false positives.
All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Blocks of 64 bits in the filter, and bits that a key sets in its block.
MOST_BLOCKS, KEY_BITS = 1 << 15, 4


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def key_hash(host: str, path: str) -> Column:
    return F.xxhash64(host, path)


def key_mask(hashed: Column) -> Column:
    """The bits that a key sets in its block, taken from the upper part of its hash."""
    places = [F.shiftrightunsigned(hashed, 40 + 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(KEY_BITS)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row (block, bits) per block in use, from the ``key`` hashes of a table."""
    return keys.groupBy(F.pmod("key", F.lit(blocks)).alias("block")).agg(F.bit_or(key_mask(F.col("key"))).alias("bits"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest rule that fits each page's URL.

    ``pages`` has page_id and url, other columns are ignored; ``rules`` has host
    (lower case), path and verdict, none of them null.  Returns page_id, host,
    path, rule and verdict; a URL that no rule fits has no rule and is
    allowed.  A null URL, or one without ``://``, has an empty host and path,
    which only a rule with an empty host would fit.  Of two equally long rules
    the first in order of text wins; repeated pages are judged one by one.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
                          F.concat("host", "path").alias("rule"), key_hash("host", "path").alias("key"))
    sizes = rules.agg(F.count("*").alias("n"), F.collect_set(F.length("path")).alias("lengths")).first()
    blocks = min(MOST_BLOCKS, max(1, sizes["n"] // 4))

    # All suffixes of the host that start at a label, with all starts of the path that are as long as some rule's.
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in sorted(sizes["lengths"])]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = (urls.where(F.size(lengths) > 0).distinct().withColumn("rule_host", F.explode(suffixes))
            .withColumn("n", F.explode(lengths))
            .withColumn("rule_path", F.expr("substring(path, 1, n)"))
            .withColumn("key", key_hash("rule_host", "rule_path")))

    # At most MOST_BLOCKS rows of 16 bytes.
    in_filter = F.broadcast(bloom_filter(listed, blocks))
    possible = (keys.withColumn("block", F.pmod("key", F.lit(blocks))).join(in_filter, "block")
                .where(F.col("bits").bitwiseAND(key_mask(F.col("key"))) == key_mask(F.col("key"))))
    hits = possible.select("page_id", "host", "path", "key", "rule_host", "rule_path").join(listed, ["key", "rule_host", "rule_path"])
    best = hits.groupBy(*[F.col(c).alias(f"_{c}") for c in urls.columns]).agg(F.min(F.struct(
        (-F.length("rule")).alias("length"), "rule", "verdict")).alias("best"))
    same = F.col("page_id").eqNullSafe(F.col("_page_id")) & (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path"))
    return urls.join(best, same, "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
