"""Near duplicates, sketches, mixing, quality and personal data on small documents."""
import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from edgetables.llm import mixing, pii, quality, rules, simhash, sketches
from edgetables.operators.components import connected_components


def least_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_match_plain_labelling(spark):
    pick = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(pick.randint(100, 400), pick.randint(100, 400)) for _ in range(200)] + [(7, 7), (-5, 3)]
    want = least_reachable({n for link in links for n in link}, links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if n != c or c in {x for m, x in want.items() if m != x}}


def test_fingerprint_follows_its_definition(texts):
    for text in texts.values():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) % (1 << 64) == want


def test_close_fingerprints_link_the_same_groups_as_all_pairs(spark):
    pick = random.Random(6)
    points = {0, -1}
    for _ in range(40):
        point = pick.getrandbits(64)
        for _ in range(12):
            points.add(point - (1 << 64) if point >> 63 else point)
            for bit in pick.sample(range(64), pick.randint(1, 4)):
                point ^= 1 << bit
    for distance in (1, 3, 5):
        want = {(a, b) for a in points for b in points if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
        table = spark.createDataFrame([(p,) for p in points], "fingerprint long")
        assert {tuple(r) for r in simhash.close_fingerprints(table, distance).collect()} == want


def test_near_duplicates_keep_every_document(documents, texts):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents, 3, 3).collect()}
    assert set(rows) == set(texts)
    assert {rows[i]["component_id"] for i, t in texts.items() if not (t or "").strip()} == {0}
    assert rows[15]["component_id"] == rows[12]["component_id"] == 12
    assert simhash.near_duplicates(documents.limit(0), 3, 3).count() == 0


def test_edited_documents_and_their_likeness(documents, texts):
    rows = {r["doc_id"]: r for r in sketches.edited_fingerprints(documents).collect()}
    ids = sorted(texts)
    shingles = lambda t: {tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} if t.split() else set()
    likeness = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for place, doc_id in enumerate(ids):
        text, after = texts[doc_id] or "", texts[ids[(place + 1) % len(ids)]] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        row = rows[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(row["near_edited"] - likeness(shingles(text), shingles(edited))) < 0.2
        assert abs(row["near_next"] - likeness(shingles(text), shingles(after))) < 0.2
    assert rows[12]["fingerprint"] == rows[15]["fingerprint"]
    assert sketches.edited_fingerprints(documents.limit(0)).count() == 0


def test_sketches_merge_and_estimate():
    words = [f"w{i}" for i in range(6000)]
    part, other = sketches.sketch(" ".join(words[:4000])), sketches.sketch(" ".join(words[2000:]))
    whole = sketches.merge(part, other)
    assert abs(sketches.distinct_shingles(whole) / 6000 - 1) < 0.3
    assert abs(sketches.resemblance(part, other) - 1 / 3) < 0.15 and abs(sketches.containment(part, other) - 0.5) < 0.2
    assert np.array_equal(sketches.from_string(sketches.to_string(whole)), whole)


def test_targets_share_the_excess_of_capped_sources(spark):
    pick = random.Random(8)
    for _ in range(6):
        sizes = [pick.choice([0, pick.randint(1, 50), pick.randint(500, 9000)]) for _ in range(pick.randint(1, 9))]
        weights = [pick.choice([5, 2, 1]) for _ in sizes]
        capped, total = set(), sum(sizes)
        while True:
            free, weight = total - sum(3 * sizes[i] for i in capped), sum(w for i, w in enumerate(weights) if i not in capped)
            want = [3 * s if i in capped else free * weights[i] / weight for i, s in enumerate(sizes)]
            over = {i for i, s in enumerate(sizes) if want[i] > 3 * s + 1e-9}
            if not over - capped:
                break
            capped |= over
        table = spark.createDataFrame([(str(i), s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "source_key string, source_size long, weight int")
        got = [r["target"] for r in mixing.source_targets(table, 3).orderBy("source_key").collect()]
        assert np.allclose(got, want)


def test_mix_takes_what_the_targets_say(documents, texts):
    rows = mixing.taken_words(documents, (5, 2, 1)).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = mixing.mixed_documents(documents, (5, 2, 1))
    assert mixed.columns == documents.columns
    words = defaultdict(int)
    for r in mixed.collect():
        assert texts[r["doc_id"]].startswith(r["text"])
        words[r["doc_id"]] += len(r["text"].split())
    assert words == {r["doc_id"]: r["taken"] for r in rows if r["taken"]}
    assert mixing.taken_words(documents.limit(0), (5, 2, 1)).count() == 0


def test_every_stretch_of_the_mix_holds_each_share(spark):
    sizes = spark.range(3000).select(F.col("id").alias("row"), F.concat(F.lit("0"), F.col("id") % 3).alias("source_key"),
                                     F.col("id").alias("doc_id"), F.lit(40).cast("long").alias("size"))
    weights = spark.createDataFrame([("00", 5), ("01", 2), ("02", 1)], "source_key string, weight int")
    sources, spans = mixing.mix(sizes, weights, block_words=80)
    share = {r["source_key"]: r["target"] / 120_000 for r in sources.collect()}
    order = [r["source_key"] for r in spans.join(sizes, "row").groupBy("position", "source_key").count().orderBy("position").collect()]
    for start in range(0, len(order) - 200, 50):
        stretch = order[start:start + 200]
        assert all(abs(stretch.count(key) - 200 * part) <= 4 for key, part in share.items())


def test_rows_that_share_an_id_or_have_none_are_mixed_one_by_one(spark):
    texts = ["one two three", "four five", "one two three", "six", "seven eight", None]
    docs = spark.createDataFrame([(i, text, "a", 7) for i, text in zip((1, 1, 1, None, None, None), texts)], "doc_id long, text string, source string, row int")
    mixed = mixing.mixed_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert sorted(r["text"] for r in mixed.collect()) == sorted(filter(None, texts))
    assert sorted((r["size"], r["taken"]) for r in mixing.taken_words(docs, (5, 2, 1)).collect()) == [(n, n) for n in (0, 1, 2, 2, 3, 3)]


def test_classifier_separates_held_out_documents(spark, documents):
    pick = random.Random(9)
    # Made-up documents: sentences, and lines of shouting or symbols.
    good = lambda: " ".join(pick.choice(["the", "river", "runs", "under", "old", "bridges", "slowly."]) + pick.choice(["", "s", "ed"]) for _ in range(pick.randint(20, 200)))
    bad = lambda: pick.choice([good().upper().replace(" ", "!! "), good().replace(" ", "### "), "word " * pick.randint(20, 200)])
    rows = [(i, (good if i % 3 else bad)(), f"s{i % 5}", "en", int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, truth int")
    labels = docs.where("doc_id < 450").select("doc_id", F.col("truth").alias("quality"))
    scored = quality.score(docs, labels)
    assert scored.where("doc_id >= 450 and kept = (truth = 1)").count() >= 440
    few = quality.score(docs.where("doc_id < 300"), labels.where("doc_id < 120"))
    assert few.where("kept = (truth = 1)").count() >= 290
    kept = quality.score(documents, labels.limit(0))
    assert kept.where("kept").count() == documents.count() and kept.where("quality is not null").count() == 0


def test_every_sure_unlabelled_document_trains_the_other_view(spark):
    pick = np.random.default_rng(3)
    rows = pick.normal(size=(500, quality.CONTENT_FEATURES + 5)).astype("<f4")
    labels = (rows[:, 0] + rows[:, -1] > 0).astype(float)
    sides = quality.sides_of([row.tobytes() for row in rows])
    views = [quality.Logistic.fit(x[:100], labels[:100]) for x in sides]
    table = spark.createDataFrame([(bytearray(row.tobytes()),) for row in rows], "features binary").repartition(7)
    for side, (n, slope, curvature) in enumerate(quality.pseudo_labelled_sums(table, views, views, sure=0.7)):
        p = 1 / (1 + np.exp(-views[1 - side].logit(sides[1 - side])))
        certain = (p >= 0.7) | (p <= 0.3)
        want = views[side].sums(sides[side][certain], (p[certain] > 0.5).astype(float))
        assert n == certain.sum() > 50 and np.allclose(slope, want[0]) and np.allclose(curvature, want[1])


def test_formats_match_plain_patterns():
    def by_pattern(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(part) <= 255 for part in m[0].split("."))]
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
        found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
        return sorted(found)

    pick = random.Random(10)
    for _ in range(20000):
        text = "".join(pick.choice(pick.choice(["0123456789", "a@.", "@.-b", "+ 1().-", ". 25", "é\n"])) for _ in range(pick.randint(0, 60)))
        assert pii.spans_by_format(text) == by_pattern(text), repr(text)


def test_context_reveals_numbers_in_unknown_formats(spark):
    # Made-up numbers.
    rows = [(i, f"{'abc'[i % 3]} then please phone me +1 202 555 01{i:02d} today") for i in range(8)]
    rows += [(20, "please phone me 030 5551234 today"), (21, "order number 12345678 is here"), (22, None), (23, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[20] == "please phone me [PHONE] today" and clean[0] == "a then please phone me [PHONE] today"
    assert [clean[i] for i in (21, 22, 23)] == ["order number 12345678 is here", None, ""]
    assert pii.redact(docs.limit(0)).count() == 0


def test_redaction_keeps_columns_of_any_name(spark):
    rows = [(1, "write to a@example.com", "x", 2, None), (None, None, "y", 3, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, key int, row string")
    clean = pii.redact(docs)
    assert clean.columns == docs.columns
    assert {tuple(r) for r in clean.collect()} == {(1, "write to [EMAIL]", "x", 2, None), (None, None, "y", 3, "z")}


def test_context_reveals_brackets_and_spelled_out_addresses(spark):
    # Made-up numbers and addresses.
    rows = [(i, f"{'abc'[i % 3]} then please phone me +1 202 555 01{i:02d} or write to user{i}@example.com today") for i in range(8)]
    hidden = {20: "phone me (202) 555-0101", 21: "phone me (2025550101)", 22: "phone me 1-800-FLOWERS",
              23: "write to jane.doe (at) example.org", 24: "write to jane dot doe at example dot org"}
    rows += [(i, f"please {text} today") for i, text in hidden.items()] + [(30, "we met (at) example.org and had 12345678 (2025550199) there")]
    clean = {r["doc_id"]: r["text"] for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [clean[i] for i in hidden] == ["please phone me [PHONE] today", "please phone me ([PHONE]) today", "please phone me [PHONE] today",
                                          "please write to [EMAIL] today", "please write to [EMAIL] today"]
    assert clean[30] == rows[-1][1]


def test_contexts_are_followed_to_the_last_new_value(spark):
    # Made-up numbers: each way of asking for a call shares three of them with the next.
    number = lambda step, i: f"0{step}0 55512{step}{i}"
    texts = [f"please phone me +1 202 555 01{i:02d} today" for i in range(4)]
    for step, (before, after) in enumerate([("phone me", "dial up"), ("dial up", "ring at"), ("ring at", "try on"), ("try on", "no more")]):
        texts += [f"please {way} {number(step, i)} today" for way in (before, after) for i in range(3)]
    clean = [r["text"] for r in pii.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()]
    assert len(clean) == 28 and all(text.endswith("[PHONE] today") for text in clean)


def test_rules_count_repeats_and_ignore_their_order(documents, texts):
    assert rules.repeated_words([b"a"] * 9) == 9 and rules.repeated_words([b"a"] * 8) == 0
    words = [str(i).encode() for i in range(8)]
    assert rules.repeated_words(words + [b"x"] + words) == 16
    rows = {r["doc_id"]: r for r in rules.judge(documents).collect()}
    again = {r["doc_id"]: r for r in rules.judge(documents, rules.RULES[::-1]).collect()}
    assert rows == again and set(rows) == set(texts)
    assert rows[0]["base_failed"] and not rows[27]["kept"] and rows[27]["n_repeat_words"] == 5000
    assert rules.judge(documents.limit(0)).count() == 0


def test_rules_keep_clean_text_of_any_script():
    russian = "Совет ЕС и комиссия EU приняли новые правила для всех стран союза"
    chinese = "欧盟委员会今天在布鲁塞尔公布了关于数据保护的新规定，所有成员国都必须遵守。 EU 的代表说，这些规定将在明年春天开始生效，并适用于所有公司。"
    thai = "คณะกรรมการได้ประกาศกฎใหม่เกี่ยวกับการคุ้มครองข้อมูล EU ประเทศสมาชิกทั้งหมดต้องปฏิบัติตาม"
    for text in (russian, chinese, thai, "Η επιτροπή της EU"):
        assert not rules.mostly_capitals(text) and not rules.odd_word_length(text)
    assert rules.mostly_capitals(russian.upper()) and rules.mostly_capitals("ÉTÉ À LA mer")
    assert rules.odd_word_length("x" * 40 + " " + "é" * 40) and rules.odd_word_length(chinese + "x" * 400)
