"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that it breaks.  Which rule runs first
does not change the verdict but the cost, so each rule's time and share of
rejections are measured on a sample, and the rules that reject most per second
go first.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 8
ASCII = bytes(range(128))
#: Characters of scripts that put no spaces between words, with their punctuation: Thai, Lao, Tibetan, Burmese, Khmer,
#: Tai, Balinese, Javanese, Chinese, Japanese and Yi.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u2e80-\u312f\u3190-\u9fff"
                      "\ua000-\ua4cf\ua980-\ua9df\uaa60-\uaadf\uf900-\ufaff\ufe30-\ufe4f\uff00-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]+")


def count_of(text: str, characters: str) -> int:
    return sum(map(text.count, characters))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more."""
    joined, at, starts = b" ".join(words), 0, []
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [*starts[window:], at]
    windows = [joined[a:b - 1] for a, b in zip(starts, ends)] if len(words) >= window else []
    if len(set(windows)) == len(windows):
        return 0
    times, total, covered = Counter(windows), 0, 0
    for i, found in enumerate(windows):
        if times[found] > 1:
            total += i + window - max(covered, i)
            covered = i + window
    return total


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a text."""
    data = text.encode("utf-8")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - count_of(text, WHITE_SPACE), count_of(text, SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words))


def many_symbols(text: str) -> bool:
    """Over one symbol per eight words: mark-up, tables, decoration."""
    return 8 * count_of(text, SYMBOLS) > len(text.split())


def mostly_capitals(text: str) -> bool:
    """Over half of the letters, of any script, are capitals."""
    data = text.encode("utf-8")
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    small = len(data) - len(data.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    others = data.translate(None, ASCII).decode("utf-8")
    if others:
        more = sum(map(str.isupper, others))
        capitals, small = capitals + more, small + sum(map(str.isalpha, others)) - more
    return capitals > small


def repeated_lines(text: str) -> bool:
    """Lines that repeat an earlier one hold over 30% of the text."""
    lines = text.split("\n")
    return 10 * (sum(map(len, lines)) - sum(map(len, set(lines)))) > 3 * len(text)


def stuttering(text: str) -> bool:
    """Over 20% of the words equal the word before."""
    words = text.split()
    return 5 * sum(a == b for a, b in zip(words, words[1:])) > len(words)


def odd_word_length(text: str) -> bool:
    """Words are shorter than 2 or longer than 15 characters on average.

    Scripts that put no spaces between words have no upper limit: only what
    stands between their characters is held against it.
    """
    words = text.split()
    length = len(text) - count_of(text, WHITE_SPACE)
    if length > 15 * len(words) and not text.isascii():
        spaced = UNSPACED.sub(" ", text).split()
        return sum(map(len, spaced)) > 15 * len(spaced)
    return not 2 * len(words) <= length <= 15 * len(words)


RULES: tuple[Callable[[str], bool], ...] = (many_symbols, mostly_capitals, repeated_lines, stuttering, odd_word_length)


def cheapest_order(docs: DataFrame, rules: tuple[Callable[[str], bool], ...], sample_rows: int = 1000) -> list[int]:
    """The places of the rules by rejections per second on a sample, most first."""
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for place, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(map(rule, texts))
                yield pd.DataFrame({"rule": [place], "seconds": [time.perf_counter() - began], "rejected": [rejected]})

    rows = (docs.select("text").limit(sample_rows).mapInPandas(measured, "rule int, seconds double, rejected long")
            .groupBy("rule").agg((F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("worth")).collect())
    worth = {row["rule"]: row["worth"] for row in rows}
    return sorted(range(len(rules)), key=lambda place: -worth.get(place, 0.0))


def judge(docs: DataFrame, rules: tuple[Callable[[str], bool], ...] = RULES) -> DataFrame:
    """Count words, symbols and repeats of every document and judge it.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty and is rejected for having under 20 words.  Repeated rows
    are judged one by one.  Returns doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under 20 words, or over 30% of
    them in repeated windows) and kept.
    """
    order = cheapest_order(docs, rules)

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, kept boolean")
    def verdict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.fillna(""):
            counts = base_counts(text)
            failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
            rows.append((*counts, failed, not failed and not any(rules[place](text) for place in order)))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept"])

    return docs.select("doc_id", verdict("text").alias("found")).select("doc_id", "found.*")
