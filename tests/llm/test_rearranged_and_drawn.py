"""Queries on whole tables, compared with plain Python: filling in the middle, importance resampling, license scan."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from edgetables.llm import fill_in_middle, importance, licenses, queries

#: Odd texts made up for these tests: licenses in and out of order, markers, non-ASCII capitals.
ODD = [None, "", " \n\n", "one line", "a\nb\nc", "ends with a break\n", "\n\nstarts empty", "holds <M> a marker\nand a line",
       "É漢\nstraße\r\n\U0001d4b3 x\n" * 30, "Under the MIT License: mit", "under the\nmit-license under the mit license",
       "licensed K cc BY nc", "CC BY-NC 4.0 and CC-by.nc", "Apache License, Version 2.0, version 2",
       "the mit license under", "word " * 3000 + "under the mit license", "b\x00c under\x00the mit license",
       " ".join(dict(licenses.NOTICES)["bsd"].split()[:20]), "filler " * 41 + dict(licenses.NOTICES)["mit"].upper() + " more" * 50,
       " ".join(reversed(dict(licenses.NOTICES)["gpl-3"].split())) + " this work"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    texts = ODD + [" ".join(f"w{(i * k) % 97}" for k in range(15 + i)) for i in range(40)]
    rows = [(i * 7, text, "s", "found", i) for i, text in enumerate(texts)] + [(None, "no id at all " * 9, None, None, 1)]
    rows += [(7_000, "twice the same row under the mit license " * 5, "s", "found", 3)] * 2
    spark.createDataFrame(rows, "doc_id long, text string, source string, found string, words int").repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, "w3 w5 w7 W9"), (2, None), (3, "the words w3")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows_of(query, spark, folder):
    """Expected and found rows can then be compared as sorted lists, repeated rows included."""
    return sorted(map(tuple, query(spark, folder).collect()), key=repr)


def documents(spark, folder):
    return [(row["doc_id"], row["text"] or "") for row in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def hexadecimal(text):
    return sha256(text.encode()).hexdigest()


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))


def test_rearranged_documents(spark, folder):
    expected = []
    for doc_id, text in documents(spark, folder):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hexadecimal(f"7:{'' if doc_id is None else doc_id}")
        dice = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")):
            expected.append((doc_id, len(lines), "plain", None, None, hexadecimal(text), hexadecimal(text)))
            continue
        a, b = sorted((dice[0] % (len(lines) + 1), dice[1] % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        first = dice[3] % 100 < 50
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if first else f"<P>{prefix}<S>{suffix}<M>{middle}"
        expected.append((doc_id, len(lines), "spm" if first else "psm", len(prefix), len(middle), hexadecimal(output), hexadecimal(text)))
    found = rows_of(queries.rearranged_documents, spark, folder)
    assert found == sorted(expected, key=repr)
    assert {row[2] for row in found} == {"plain", "spm", "psm"}


def test_rotation_swaps_segments_of_any_size(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "STEP", 3)
    for middle in range(12):
        buffer = bytearray(b"..abcdefghijk..")
        fill_in_middle.rotate(buffer, 2, 2 + middle, 13)
        assert buffer == b".." + b"abcdefghijk"[middle:] + b"abcdefghijk"[:middle] + b".."


def test_markers_that_could_be_mistaken_are_refused():
    for markers in (("<a", "a>", "<m>"), ("<P>", "<P>x", "<M>"), ("", "b", "c"), ("aba", "c", "d")):
        with pytest.raises(ValueError):
            fill_in_middle.Markers(*markers)


def test_resampled_documents(spark, folder):
    docs = [(doc_id, words_of(text)) for doc_id, text in documents(spark, folder)]
    target = Counter(crc32(w.encode()) % 10_000 for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect() for w in words_of(row["text"] or ""))
    own = Counter(crc32(w.encode()) % 10_000 for _, words in docs for w in words)
    n_own, n_target = sum(own.values()), sum(target.values())
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (n_own + 10_000) / ((n) * (n_target + 10_000)))) for b, n in ((b, own[b] + 1) for b in own)}
    scored = []
    for doc_id, words in docs:
        weight = sum(gain[crc32(w.encode()) % 10_000] for w in words) // len(words) if words else 0
        h = int(hexadecimal(f"2024:{'' if doc_id is None else doc_id}")[:8], 16)
        scored.append((doc_id, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((row for row in scored if row[1] >= 20), key=lambda row: (-row[3], row[0] is None, row[0]))
    drawn = able[:len(able) * 10 // 100]
    rest = sorted((row for row in scored if row not in drawn), key=repr)
    found = queries.resampled_documents(spark, folder).collect()
    assert [tuple(r) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == [(*row, i + 1) for i, row in enumerate(drawn)]
    assert sorted((tuple(r)[:4] for r in found if not r["rank"]), key=repr) == rest and len(drawn) > 2


def test_runs_of_several_words_across_parts(monkeypatch):
    text = " ".join(f"Ab{i}-é{i}" for i in range(50))
    words = words_of(text)
    runs = Counter(crc32(" ".join(words[i:i + n]).encode()) % 999 for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for part in (1, 10, 1 << 20):
        monkeypatch.setattr(importance, "PART", part)
        n_words, found = importance.run_buckets(text, 3, 999)
        assert n_words == len(words) and Counter(found.tolist()) == runs


def test_drawn_documents_keep_their_columns(spark, folder):
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    drawn = importance.drawn_documents(docs, target, seed=1, percent=100, least_words=20)
    assert drawn.columns == docs.columns
    assert drawn.count() == sum(len(words_of(text)) >= 20 for _, text in documents(spark, folder))


def test_license_scan(spark, folder):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    expected = []
    for doc_id, text in documents(spark, folder):
        words, places, shares = words_of(text), [], {}
        for label, phrase in phrases.items():
            phrase = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        for label, notice in licenses.NOTICES:
            notice = notice.split()
            for start in range(0, len(words), len(notice)):
                common = len(set(notice) & set(words[start:start + 2 * len(notice)]))
                if common >= 0.8 * len(set(notice)):
                    shares[label] = max(shares.get(label, 0), common / len(set(notice)))
        labels = {label for _, label in places}
        expected.append((doc_id, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                         ",".join(sorted(labels)), ",".join(sorted(labels | set(shares))), 1.0 if places else max(shares.values(), default=0.0)))
    found = rows_of(queries.license_scan, spark, folder)
    assert found == sorted(expected, key=repr)
    assert {"bsd", "gpl-3", "mit"} <= {row[6] for row in found if not row[2]}


def test_empty_tables(spark, folder):
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet").limit(0) for name in ("documents", "benchmark"))
    assert fill_in_middle.fill_in_middle(docs, seed=7).count() == 0
    assert importance.importance(docs, target, seed=1).count() == 0
    assert licenses.find_notices(docs, [("x", "some phrase")]).count() == 0
