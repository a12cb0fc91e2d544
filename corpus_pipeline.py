"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns what it keeps;
its result is written before the next one reads it.  All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetables.llm import mixing, packing, pii, quality, simhash
from edgetables.llm.queries import table, tokenizer_file
from edgetables.llm.shared import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifier rejects."""
    # Inside a struct, a column named like a score keeps its own value.
    kept = quality.score(docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("row")), table(spark, folder, "labels"))
    return kept.where("kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the least id.

    Texts that share an id are documents of their own, and so are those without
    an id, which come last in that order.  Of equal ids the text's hash decides.
    """
    # The null id is a value like any other inside a struct.
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text")))
    first = (simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle=3, max_distance=3)
             .where("doc_id = component_id").select(F.col("doc_id").alias("_key")))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_length(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until their sources weigh 5, 2 and 1."""
    return with_length(mixing.mixed_documents(docs, weights=(5, 2, 1), most_repeats=3))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 2,048."""
    return packing.packed_documents(docs, tokenizer_file(), size=2048)


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("personal data", hide_personal_data),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
