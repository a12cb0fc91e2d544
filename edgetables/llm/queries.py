"""Corpus queries over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetables.llm import (fill_in_middle, importance, licenses, main_text, mixing, packing, pii, quality, rules, simhash, sketches,
                            token_store, url_rules)
from edgetables.plans.rounds import new_work_folder


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a token store, and summarise what it reads back."""
    store = new_work_folder(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), store, tokenizer_file())
    return token_store.read_tokens(spark, store).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in as few sequences of 2,048 tokens as minimum bin slack needs."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer_file(), size=2048).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash of three-word shingles differs in at most three bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix weighted 5, 2, 1 over the sources takes from every document."""
    return mixing.taken_words(table(spark, folder, "documents"), weights=(5, 2, 1), most_repeats=3)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch every document and an edited version of it, and compare it with that and with its successor."""
    return sketches.edited_fingerprints(table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count words, symbols and repeats of every document and judge it by the rule cascade."""
    return rules.judge(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by a classifier co-trained on the labelled ones."""
    scored = quality.score(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", "content_score", "metadata_score", "quality", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate personal data in every document."""
    docs = table(spark, folder, "documents")
    found = pii.find_personal_data(docs).drop("text_key")
    kinds = F.array(*map(F.lit, pii.KINDS))
    listed = lambda spans: F.concat_ws(",", F.transform(F.coalesce(spans, F.array()), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.coalesce(F.size(F.filter("base", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL under rules for whole top-level domains and their exceptions."""
    listed = spark.sql("""
        SELECT * FROM VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                             ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)""")
    return url_rules.judge_urls(table(spark, folder, "pages"), listed)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document at two line ends, rearrange it to train filling in the middle, and restore it."""
    found = fill_in_middle.fill_in_middle(table(spark, folder, "documents"), seed=7, rate=100, suffix_first=50)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark's texts and draw a tenth of them."""
    return importance.importance(table(spark, folder, "documents"), table(spark, folder, "benchmark"), seed=2024,
                                 longest=1, buckets=10_000, percent=10, least_words=20)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find short license phrases and whole notices in every document."""
    phrases = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
    found = licenses.find_notices(table(spark, folder, "documents"), phrases)
    base = F.filter("found", lambda x: x["phrase"])
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda x: x["label"]))), ",")
    starts = F.transform(base, lambda x: x["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))
