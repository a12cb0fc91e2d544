"""Personal data: fixed formats, and identifiers that their context gives away.

E-mail addresses, IP addresses, card and phone numbers are found by format.
They then serve as seeds: the two words before them form patterns, a pattern is
trusted if most of its occurrences in the whole corpus introduce the same kind
of data, and trusted patterns reveal identifiers in formats that no rule knows:
numbers with brackets or letters in them, and addresses that are spelled out.
Those are seeds of the next pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from edgetables.llm.shared import give_back_memory, row_function, stored
from edgetables.llm.shingles import shingle_hashes

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A number in any format: a word with a digit in it, or an area code in brackets, and the groups of digits behind it.
NUMBER = re.compile(r"""(?<![^\s()\[\]{}<>"'`:;=,|])
    (?:\([0-9]++\)(?=[\x20./-]?[0-9]) | [A-Za-z]*+[0-9][0-9A-Za-z]*+(?:[./-][0-9A-Za-z]++)*+)
    (?:(?:\x20[/-]\x20|[\x20./-])?(?:\([0-9]++\)|[0-9]++(?![A-Za-z]))(?:[./-][0-9A-Za-z]++)*+)*+""", re.VERBOSE)
#: A number counts from so many letters and digits on, so many of them digits.
LEAST_LENGTH, LEAST_DIGITS = 6, 3
#: The parts of an address that is spelled out, such as "jane dot doe (at) example dot org".
AT = re.compile(r"@|(?<![A-Za-z0-9])[Aa][Tt](?![A-Za-z0-9])")
AROUND, DOT = r"[\x20()\[\]{}<>_]", r"(?:\x20?\.|[\x20()\[\]{}<>_]{1,3}(?:dot|\.)[\x20()\[\]{}<>_]{1,3})"
HOST_BEHIND = re.compile(rf"{AROUND}{{0,3}}[a-z0-9-]+(?:{DOT}[a-z0-9-]+)*{DOT}[a-z]{{2,}}(?![a-z0-9])", re.IGNORECASE)
NAME_BEFORE = re.compile(rf"(?<![a-z0-9.%+-])[a-z0-9][a-z0-9._%+-]*(?:{DOT}[a-z0-9_%+-]+)*{AROUND}{{0,3}}\Z", re.IGNORECASE)
#: Contexts ignore the case of A-Z, and brackets, quotes, colons and the like part words as white space does.
WORD_BYTES = bytes(32 if chr(byte) in "()[]{}<>\"'`:;=,|" else byte for byte in range(256)).lower()
CONTEXT_WORDS, CONTEXT_REACH, CONTEXT_BITS = 2, 200, 1 << 23

MENTIONS = "doc_id long, text_key long, start int, end int, kind int, value string, context long"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def spans_by_format(text: str) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of all data in a known format, sorted.

    Matches of one kind do not overlap.  An address is found from its @: the
    domain behind it, and the longest free local part before it.
    """
    found, free = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            found.append((start, 0, match.end()))
            free = match.end()
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = digits_of(match[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(digits_of(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def context_text(text: str) -> bytes:
    """A text as contexts see it: their words are what white space parts in it."""
    return text.encode("utf-8").translate(WORD_BYTES)


def context_before(text: str, start: int) -> int | None:
    """A hash of the two words before the one at a position, as a signed integer; None if there are fewer."""
    before = context_text(text[max(0, start - CONTEXT_REACH):start])
    words = before.split()
    if words and not before[-1:].isspace():
        words.pop()  # the position is inside this word
    if start > CONTEXT_REACH:
        words = words[1:]  # may be cut
    return to_signed(xxh64_intdigest(b" ".join(words[-CONTEXT_WORDS:]), 0)) if len(words) >= CONTEXT_WORDS else None


def to_signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def text_key(text: str) -> int:
    return to_signed(xxh64_intdigest(text.encode("utf-8"), 1))


def spelled_addresses(text: str) -> list[tuple[int, int]]:
    """(start, end) of what reads like an e-mail address with its signs written as words or in brackets."""
    found, free = [], 0
    for sign in AT.finditer(text):
        host = HOST_BEHIND.match(text, sign.end())
        least = max(free, sign.start() - CONTEXT_REACH)
        name = NAME_BEFORE.search(text[least:sign.start()]) if host else None
        if name:
            found.append((least + name.start(), host.end()))
            free = host.end()
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of all that may be an identifier if its context says so."""
    numbers = [m.span() for m in NUMBER.finditer(text)
               if len(digits_of(m[0])) >= LEAST_DIGITS and sum(map(str.isalnum, m[0])) >= LEAST_LENGTH]
    addresses = spelled_addresses(text)
    return addresses + apart_from(numbers, addresses)


def apart_from(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that overlap none of the others."""
    taken = np.array(others).reshape(-1, 2)
    return [(start, end) for start, end in spans if not ((taken[:, 0] < end) & (taken[:, 1] > start)).any()]


def mentions_of(text: str) -> list[tuple]:
    """start, end, kind (-1: unknown), value and context of all identifiers in a text."""
    known = spans_by_format(text)
    unknown = [(start, -1, end) for start, end in apart_from(candidates(text), [(start, end) for start, _, end in known])]
    return [(start, end, kind, text[start:end], context_before(text, start)) for start, kind, end in known + unknown]


def find_mentions(docs: DataFrame) -> DataFrame:
    """All identifiers of all documents, one row each."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(doc_id, text_key(text), *mention) for doc_id, text in zip(batch["doc_id"], batch["text"].fillna(""))
                   for mention in mentions_of(text)]
            frame = pd.DataFrame(out, columns=["doc_id", "text_key", "start", "end", "kind", "value", "context"])
            # Beside a null, the frame holds whole numbers as floating ones, which cuts them.
            yield frame.assign(context=pd.array([row[-1] for row in out], dtype="Int64"))
            del out, frame
            give_back_memory()

    return docs.select("doc_id", "text").mapInPandas(rows, MENTIONS)


def count_contexts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of the given word pairs occurs in all texts: context, total.

    Tasks keep the pairs whose hash hits a bitmap of fixed size; the join with
    the exact hashes removes the others.
    """
    slot = F.pmod("context", F.lit(CONTEXT_BITS))
    # At most CONTEXT_BITS / 32768 rows of 4 kB.
    maps = (contexts.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 32768).alias("page"))
            .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")).collect())
    pages = np.zeros((CONTEXT_BITS // 32768, 4096), dtype=np.uint8)
    for row in maps:
        pages[row["page"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    wanted = np.unpackbits(pages.reshape(-1), bitorder="little").astype(bool)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = []
            for text in batch["text"].dropna():
                hashes = shingle_hashes(context_text(text), CONTEXT_WORDS, 0)
                hits.append(hashes[wanted[hashes % CONTEXT_BITS]])
            values, times = np.unique(np.concatenate(hits or [np.empty(0, "<u8")]), return_counts=True)
            yield pd.DataFrame({"context": values.view(np.int64), "total": times})
            del hits, values, times
            give_back_memory()

    return (docs.select("text").mapInPandas(count, "context long, total long").groupBy("context").agg(F.sum("total").alias("total"))
            .join(contexts, "context"))


def bootstrap(docs: DataFrame, mentions: DataFrame, least_values: int = 3, trust: float = 0.5) -> DataFrame:
    """Values of unknown kind whose contexts reveal their kind: value, kind.

    The graph links contexts and values.  In each round a context's confidence
    in a kind is the share of its occurrences that introduce a known value of
    that kind, given ``least_values`` different ones; a value takes the kind of
    its most confident context, if that reaches ``trust``, and keeps it.  Rounds
    go on until one finds no new value.
    """
    graph = stored(mentions.where("context is not null").groupBy("context", "value", "kind").agg(F.count("*").alias("n")), "pii")
    known = graph.where("kind >= 0").select("value", "kind").distinct()
    nothing = known.limit(0)
    if not graph.where("kind = -1").head(1):
        return nothing
    support = graph.where("kind >= 0").groupBy("context").agg(F.countDistinct("value").alias("n")).where(F.col("n") >= least_values)
    # New values can support contexts of unknown values only, so other contexts need no count.
    wanted = graph.where("kind = -1").select("context").distinct()
    if not support.join(wanted, "context").head(1):
        return nothing
    totals = stored(count_contexts(docs, wanted), "pii")
    found = nothing
    while True:
        patterns = (graph.drop("kind").join(known.union(found).distinct(), "value").groupBy("context", "kind")
                    .agg(F.countDistinct("value").alias("values"), F.sum("n").alias("n")).where(F.col("values") >= least_values)
                    .join(totals, "context").withColumn("confidence", F.col("n") / F.col("total")).where(F.col("confidence") >= trust))
        new = stored(graph.where("kind = -1").drop("kind").join(found, "value", "left_anti")
                     .join(patterns.select("context", "kind", "confidence"), "context")
                     .groupBy("value").agg(F.max_by("kind", F.struct("confidence", -F.col("kind"))).alias("kind")), "pii")
        if not new.head(1):
            return found
        found = stored(found.union(new), "pii")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Reads ``doc_id`` and ``text``; other columns are ignored, and a null text
    counts as empty.  Returns one row per document that has any: doc_id,
    text_key (a hash of the text, which tells documents with the same doc_id
    apart), base and spans: arrays of (start, kind, end) in code points with
    ``kind`` a place in ``KINDS``.  ``base`` has what was found by format,
    ``spans`` also what context revealed.
    """
    mentions = stored(find_mentions(docs), "pii")
    revealed = bootstrap(docs, mentions).withColumnRenamed("kind", "revealed")
    span = lambda kind: F.struct("start", kind.alias("kind"), "end")
    base = mentions.where("kind >= 0").select("doc_id", "text_key", span(F.col("kind")).alias("span"), F.lit(True).alias("by_format"))
    more = (mentions.where("kind = -1").join(revealed, "value")
            .select("doc_id", "text_key", span(F.col("revealed")).alias("span"), F.lit(False).alias("by_format")))
    return base.union(more).distinct().groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.when(F.col("by_format"), F.col("span")))).alias("base"),
        F.array_sort(F.collect_list("span")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; all other columns stay.

    Spans that overlap are replaced together, under the kind of the first.
    """
    def without(text: str | None, spans) -> str | None:
        if text is None or spans is None:
            return text
        out, at = [], 0
        for start, kind, end in ((s["start"], s["kind"], s["end"]) for s in spans):
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    key = row_function(lambda: lambda text: text_key(text or ""), "long", pa.int64())
    clean = row_function(lambda: lambda row: without(row["text"], row["spans"]), "string", pa.string())
    found = stored(find_personal_data(docs), "pii").select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "spans")
    # Inside a struct, the table's own columns can't clash with these.
    rows = docs.select(F.struct(*docs.columns).alias("row"), key("text").alias("key"))
    return (rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key")), "left")
            .select(F.col("row").withField("text", clean(F.struct("row.text", "spans"))).alias("row")).select("row.*"))
