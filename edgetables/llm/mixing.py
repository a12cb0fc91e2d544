"""Mixing sources to target weights by a low-discrepancy schedule.

Golden-ratio points fall through the cumulative weights of the sources, so that
at any moment of training each source has had very nearly its share.  The n-th
slot of a source takes the n-th block of its shuffled words; blocks of one
source are equally long, and a source that must give more than it has starts
over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetables.llm.shared import running_totals, shuffle_partitions, stored

#: The golden ratio's fraction times 2^31, rounded to an odd number: its multiples modulo 2^31 are evenly spread.
GOLDEN_STEP, POINTS = 1_327_217_885, 1 << 31


def words(text: str) -> Column:
    """The number of words of a text column, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: str) -> Column:
    """A never-null key of a source, in order of code points with null last."""
    return F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source)))


def source_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``target``: the words each source gives to a mix as large as all sources together.

    Reads source_key, source_size and weight, one row per source.  Sources
    share the total by weight, but none gives over ``most_repeats`` times its
    size; the others share the excess by weight.  The sources that reach their
    limit are those with the least limit per weight, so one pass in that order
    finds them.
    """
    order = Window.orderBy("ratio", "source_key")
    so_far, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(most_repeats))
    # What a unit of weight would get if all earlier sources, and no others, were at their limit.
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(so_far), F.lit(0.0))) / (
        F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(so_far), F.lit(0)))
    return (sources.withColumn("limit", limit).withColumn("ratio", limit / F.col("weight"))
            .withColumn("level", level)
            .withColumn("free_level", F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))).over(all_rows)["level"])
            .withColumn("target", F.when(F.col("free_level").isNull(), F.col("limit"))
                        .otherwise(F.least(F.col("limit"), F.col("free_level") * F.col("weight"))))
            .drop("limit", "ratio", "level", "free_level"))


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix in order: source_key, position, slot (from 0 within the source).

    Reads source_key and slots (how many the source needs).  The points fall
    into a grid of equal cells, each of which joins the few sources whose share
    overlaps it, so a source of any weight is spread over many cells.  Rounding
    leaves a source a few slots short or over; those over are dropped, and
    those missing end the schedule.
    """
    totals = sources.agg(F.sum("slots").alias("slots"), F.count("*").alias("sources")).first()
    total = totals["slots"] or 0
    cells = max(1024, 4 * totals["sources"])
    end = F.sum("slots").over(Window.orderBy("source_key"))
    shares = sources.where("slots > 0").select(
        "source_key", "slots", ((end - F.col("slots")) / F.lit(float(total or 1))).alias("low"), (end / F.lit(float(total or 1))).alias("high"))
    spans = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))))
    points = sources.sparkSession.range(total).select(
        F.col("id").alias("position"),
        ((F.col("id") % POINTS) * GOLDEN_STEP % POINTS / F.lit(float(POINTS))).alias("point")
    ).withColumn("cell", F.floor(F.col("point") * cells))
    placed = stored(points.join(spans, "cell").where("point >= low and point < high").select("source_key", "position"), "mixing")
    ranked = running_totals(placed.withColumn("_one", F.lit(1)), ["source_key"], F.floor(F.col("position") / 256),
                            ["position"], "_one", "slot").select("source_key", "position", "slot")
    got = placed.groupBy("source_key").agg(F.count("*").alias("got"))
    short = (sources.join(got, "source_key", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
             .select("source_key", F.explode(F.expr("sequence(got, slots - 1)")).alias("slot")))
    return (ranked.join(sources.select("source_key", "slots"), "source_key").where("slot < slots")
            .select("source_key", "position", "slot")
            .union(short.select("source_key", F.lit(total).alias("position"), "slot")))


def mix(sizes: DataFrame, weights: DataFrame, most_repeats: int = 3, block_words: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents that is as large as the documents themselves.

    ``sizes`` has row (a unique number), source_key, doc_id and size (words);
    ``weights`` has source_key and weight (over 0), one row per source.
    Returns two tables:

    * sources: source_key, source_size, weight, target, and its blocks;
    * spans: position (place in the schedule), row, pass and taken: how many
      words of the document come there.  A source that gives more than it has
      starts its next pass; within a pass every document's words come in order,
      and only the last pass may end inside a document.
    """
    by_source = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = stored(
        source_targets(by_source.join(weights, "source_key"), most_repeats)
        .withColumn("wanted", F.least(F.round("target").cast("long"), F.col("source_size") * most_repeats))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("block", F.ceil(F.col("source_size") / F.greatest("blocks", F.lit(1))))
        .withColumn("slots", F.when(F.col("source_size") == 0, 0).otherwise(
            F.expr("wanted div greatest(source_size, 1) * ceil(source_size / greatest(block, 1))"
                   " + ceil(wanted % greatest(source_size, 1) / greatest(block, 1))")).cast("long")), "mixing")
    slots = (schedule(sources.select("source_key", "slots"))
             .join(sources.where("slots > 0").select("source_key", "source_size", "block", "wanted"), "source_key")
             .withColumn("in_pass", F.expr("ceil(source_size / block)"))
             .withColumn("nth", F.col("slot") % F.col("in_pass"))
             .withColumn("pass", F.expr("slot div in_pass"))
             .withColumn("slot_start", F.col("nth") * F.col("block"))
             .withColumn("slot_end", F.least(F.col("slot_start") + F.col("block"), F.col("source_size"),
                                             F.expr("wanted - pass * source_size")))
             .select("source_key", "nth", "pass", "position", "slot_start", "slot_end"))

    n_docs = sizes.count()
    order = F.pmod(F.xxhash64("doc_id", "size"), F.lit(max(1, n_docs // 256)))
    shuffled = running_totals(sizes, ["source_key"], order, ["doc_id", "size", "row"], "size", "doc_start")
    pieces = (shuffled.where("size > 0").join(sources.select("source_key", "block"), "source_key")
              .withColumn("nth", F.explode(F.expr("sequence(doc_start div block, (doc_start + size - 1) div block)")))
              .select("source_key", "nth", "row", "size", "doc_start"))
    spans = (pieces.join(slots, ["source_key", "nth"])
             .withColumn("taken", F.least(F.col("slot_end"), F.col("doc_start") + F.col("size")) - F.greatest("slot_start", "doc_start"))
             .where("taken > 0").select("position", "row", "pass", "taken"))
    return sources, spans


def repeating_weights(keys: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources in order of their key the listed weights, over and over."""
    nth = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    return keys.select("source_key").distinct().select(
        "source_key", F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")).alias("weight"))


def numbered(docs: DataFrame, *columns: str) -> DataFrame:
    """Each document's row (a number of its own), ``columns``, source_key and size in words, stored."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), *columns, source_key("source").alias("source_key"),
                              words("text").alias("size")), "mixing")


def taken_words(docs: DataFrame, weights: tuple[int, ...], most_repeats: int = 3) -> DataFrame:
    """What a mix of all documents takes from each: doc_id, size, source_size, target, taken, position.

    Sources in order of code points, null last, weigh as ``weights`` says, over
    and over.  ``position`` is the first place in the schedule where the
    document's words come.  Reads doc_id, source and text; a null text has no
    words, and of a document without words nothing is taken.  Every row is a
    document of its own, those that share a doc_id or have none too.  An empty
    table gives an empty result.
    """
    sizes = numbered(docs, "doc_id")
    sources, spans = mix(sizes, repeating_weights(sizes, weights), most_repeats)
    taken = spans.groupBy("row").agg(F.sum("taken").alias("taken"), F.min("position").alias("position"))
    return (sizes.join(sources.select("source_key", "source_size", "target"), "source_key").join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "position"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...], most_repeats: int = 3) -> DataFrame:
    """The documents of a mix in the order of its schedule, with the columns of ``docs``.

    A document comes once for every pass that takes it, at the place of its
    first words, and is cut after the last word taken if the mix ends inside it.
    Read in this order, any stretch of the mix holds each source's share.
    Every row is a document of its own, as in ``taken_words``.
    """
    clash = {name: f"_given_{name}" for name in docs.columns}
    rows = numbered(docs.select("*", *[F.col(name).alias(new) for name, new in clash.items()]), *clash.values())
    sizes = rows.select("row", F.col("_given_doc_id").alias("doc_id"), "source_key", "size")
    _, spans = mix(sizes, repeating_weights(sizes, weights), most_repeats)
    taken = stored(spans.groupBy("row", "pass").agg(F.sum("taken").alias("taken"), F.min("position").alias("position")), "mixing")
    # Each part is a word and the white space before it.
    parts = F.split("_given_text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(parts, F.lit(1), F.col("taken").cast("int")), "")).otherwise(F.col("_given_text"))
    order = ["position", "row", "pass"]
    return (rows.join(taken, "row").repartitionByRange(shuffle_partitions(docs), *order).sortWithinPartitions(*order)
            .withColumn("_given_text", text).select(*[F.col(new).alias(name) for name, new in clash.items()]))
