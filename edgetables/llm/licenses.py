"""License notices in documents, by an exact set-similarity join.

Words of the notices are ordered by how many documents use them, rarest
first.  A block of text that holds a given share of a notice's words must hold
one of its first few words in that order, so only the places of those words are
looked at (prefix filter), if the block has enough words (length filter) and
enough of the notice's words from that one on (positional filter).  What passes
is compared exactly, so no block that meets the share is missed.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetables.llm.shared import stored

#: Words consist of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())

#: License labels and the sentences by which texts are placed under them.
NOTICES = (
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license"
                 " at www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met"),
    ("creative-commons", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
            " public license as published by the free software foundation"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files to deal in the software without restriction"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def words(text: str) -> Column:
    """The words of a column, A-Z in lower case; other capitals stay."""
    spaced = F.translate(text, string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def notice_table(docs: DataFrame, phrases: Iterable[tuple[str, str]], notices: Iterable[tuple[str, str]], share: float) -> DataFrame:
    """One row per notice: notice (number), label, phrase, words, tokens (its different words) and least (how many must be there)."""
    rows = [(label, text, True) for label, text in phrases] + [(label, text, False) for label, text in notices]
    given = docs.sparkSession.createDataFrame([(i, *row) for i, row in enumerate(rows)], "notice int, label string, text string, phrase boolean")
    return (given.withColumn("words", words("text")).withColumn("tokens", F.array_distinct("words"))
            .where("size(tokens) > 0")
            .withColumn("least", F.when(F.col("phrase"), F.size("tokens")).otherwise(F.ceil(F.size("tokens") * F.lit(share)).cast("int")))
            .drop("text"))


def prefix_index(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """The first words of every notice by how many documents use them: token, and what to compare behind it."""
    # The notices come from the caller's memory, so their words fit every task.
    vocabulary = word_list(notices.select(F.explode("tokens").alias("token")))
    counts = stored(docs.select(F.explode(F.array_intersect(words("text"), F.array(*map(F.lit, vocabulary)))).alias("token"))
                    .groupBy("token").agg(F.count("*").alias("n")), "licenses")
    ordered = (notices.select("notice", F.explode("tokens").alias("token")).join(counts, "token", "left")
               .groupBy("notice").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))).alias("_order")))
    return stored(notices.join(ordered, "notice").withColumn("tokens", F.col("_order.token"))
                  .select("notice", "label", "phrase", "words", "tokens", "least",
                          F.posexplode(F.slice("tokens", F.lit(1), F.size("tokens") - F.col("least") + 1)).alias("place", "token"))
                  .select("token", "label", "phrase", "words", "least", F.size("tokens").alias("n_tokens"),
                          F.expr("slice(tokens, place + 1, size(tokens))").alias("rest"),
                          (F.array_position("words", F.col("token")) - 1).cast("int").alias("word_at")), "licenses")


def word_list(tokens: DataFrame) -> list[str]:
    return [row["token"] for row in tokens.distinct().orderBy("token").collect()]


def find_notices(docs: DataFrame, phrases: Iterable[tuple[str, str]], notices: Iterable[tuple[str, str]] = NOTICES,
                 share: float = 0.8) -> DataFrame:
    """Find (label, text) notices in all documents: doc_id, n_words and ``found``.

    ``found`` lists label, phrase, start (words before it) and share of every
    find.  A phrase is found wherever its words stand consecutively.  A notice
    of n words is found in each block of 2n words, one beginning every n words,
    that holds at least ``share`` of its different words in any order.  Words
    compare without regard to the case of A-Z.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null text has
    no words.  Every row gives one row, repeated rows and those without a doc_id
    too; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    index = prefix_index(docs, notice_table(docs, phrases, notices, share))
    first_words = word_list(index.select("token"))
    read = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.spark_partition_id().alias("_part"),
                       F.coalesce(words("text"), F.array().cast("array<string>")).alias("_words"))
    places = F.filter(F.transform("_words", lambda word, at: F.struct(at.alias("at"), word.alias("word"))),
                      lambda place: place["word"].isin(first_words))
    # The last, null element stands for the document itself, which stays if nothing is found.
    each = read.select("*", F.explode(F.array_append(places, F.lit(None))).alias("_place")).select(
        "*", F.col("_place.at").alias("_at"), F.col("_place.word").alias("_word"))
    hits = each.join(F.broadcast(index), F.col("_word") == F.col("token"), "left")
    n = F.size("words")
    block = F.floor(F.col("_at") / n).cast("int")
    starts = (F.when(F.col("token").isNull(), F.array().cast("array<int>"))
              .when(F.col("phrase"), F.array(F.col("_at") - F.col("word_at")))
              .otherwise(F.array(block * n, (block - 1) * n)))
    length = F.when(F.col("phrase"), n).otherwise(2 * n)
    there = lambda start: F.slice("_words", start + 1, length)
    common = lambda start: F.when(F.col("phrase"), F.when(there(start) == F.col("words"), F.col("n_tokens")).otherwise(0)).otherwise(
        F.size(F.array_intersect(there(start), "rest")))
    long_enough = F.filter(starts, lambda start: (start >= 0) & (F.size("_words") - start >= F.col("least")))
    compared = F.transform(long_enough, lambda start: F.struct(start.alias("start"), common(start).alias("common")))
    finds = F.transform(F.filter(compared, lambda x: x["common"] >= F.col("least")), lambda x: F.struct(
        F.col("label"), F.col("phrase"), x["start"].alias("start"), (x["common"] / F.col("n_tokens")).alias("share")))
    by_document = (hits.select("doc_id", "_text", "_part", F.size("_words").cast("long").alias("n_words"), F.col("_word").isNull().alias("_itself"),
                               F.explode_outer(finds).alias("_find")).where("_itself or _find is not null")
                   .groupBy("doc_id", "_text", "_part", "n_words")
                   .agg(F.count_if("_itself").alias("_copies"), F.collect_set("_find").alias("found")))
    # A block can be found by several of its words; the one that comes first in order sees all it has in common.
    ordered = by_document.withColumn("_found", F.array_sort("found"))
    place = lambda find: F.struct(find["label"], find["phrase"], find["start"])
    best = F.filter("_found", lambda find, at: F.coalesce(place(find) != place(F.get("_found", at + 1)), F.lit(True)))
    return (ordered.withColumn("found", best).withColumn("_copy", F.explode(F.expr("sequence(1, _copies)")))
            .select("doc_id", "n_words", "found"))
