import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from edgetables.llm import packing, token_store
from edgetables.llm.tokens import batch_encoder, encoder


@pytest.fixture(scope="module")
def plain(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_encoding_word_by_word_equals_encoding_whole_texts(tokenizer_file, plain):
    encode = encoder(open(tokenizer_file, encoding="utf-8").read())
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices(["a", "the", "'s", "'", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c", "é", "漢", "12", ".", "!?", "<|endoftext|>"],
                                    k=pick.randint(0, 12)))
        assert encode(text) == plain(text), repr(text)


def test_special_tokens_can_count_as_ordinary_text(tokenizer_file, plain):
    text, json = "one <|endoftext|> two", open(tokenizer_file, encoding="utf-8").read()
    special = np.frombuffer(encoder(json)(text), "<u4")
    ordinary = np.frombuffer(encoder(json, special_tokens=False)(text), "<u4")
    assert 50256 in special and 50256 not in ordinary and len(ordinary) > len(special)


def test_long_texts_of_new_and_known_words(tokenizer_file, plain):
    encode, pick = encoder(open(tokenizer_file, encoding="utf-8").read()), random.Random(3)
    parts = ["Stone", "bridge.", "é", "Über,", "(x)", "12", "\n", "\n\n", "don't", "a.b", "漢字", "\u00a0", "", "x" * 80, "\t", "!?.", "I'll's"]
    for _ in range(300):
        words = ["".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(pick.randint(0, 200))]
        text = " ".join(words)
        assert encode(text) == plain(text), repr(text)


def test_texts_encoded_together_equal_texts_encoded_alone(tokenizer_file, plain):
    encode, pick = batch_encoder(open(tokenizer_file, encoding="utf-8").read()), random.Random(4)
    parts = ["stone", "Bridge", "Über", ".", ",", "&&&", "....", "'", "'s", "\n", "12", "_", "-", "x" * 70, "漢", "", "  ", "<|endoftext|>"]
    texts = [None, "", " ", "stone"]
    for _ in range(2000):
        texts.append(" ".join("".join(pick.choices(parts, weights=[9] * 6 + [1] * 12, k=pick.randint(1, 4))) for _ in range(pick.randint(0, 20))))
    for together in (texts[:4], texts[:1], [], texts):
        assert list(encode(together)) == [plain(text) for text in together]


def test_store_returns_the_ids_of_all_documents_in_order(spark, documents, texts, tokenizer_file, plain, scratch):
    token_store.write_tokens(documents, f"{scratch}/store", tokenizer_file, block_ids=64, chunk_ids=500)
    read = {row["doc_id"]: row for row in token_store.read_tokens(spark, f"{scratch}/store").collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = plain(texts[doc_id]) + bytes(4)
        assert (bytes(read[doc_id]["ids"]), read[doc_id]["start"], read[doc_id]["n_tokens"]) == (ids, start, len(ids) // 4)
        start += len(ids) // 4
    assert len(read) == len(texts)


def test_empty_table_gives_empty_store_and_no_sequences(spark, documents, tokenizer_file, scratch):
    nothing = documents.limit(0)
    token_store.write_tokens(nothing, f"{scratch}/store", tokenizer_file)
    assert token_store.read_tokens(spark, f"{scratch}/store").count() == 0
    assert packing.packed_documents(nothing, tokenizer_file).count() == 0


def test_byte_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32).astype("<u4").tobytes()
    for block in (1, 7, 1000, 5000):
        assert token_store.from_planes(token_store.to_planes(ids, block)) == ids


def test_fullest_combination_is_as_full_as_any():
    pick = random.Random(2)
    for _ in range(300):
        size = pick.randint(5, 40)
        counts = Counter(pick.randint(1, size) for _ in range(pick.randint(1, 9)))
        sums, items = {0}, list(counts.elements())
        items.remove(max(items))
        for length in items:
            sums |= {s + length for s in sums}
        chosen = packing.fullest_combination(dict(counts), size)
        assert all(n <= counts[length] for length, n in chosen.items())
        room = size - max(counts)
        assert sum(length * n for length, n in chosen.items()) == max(counts) + max(s for s in sums if s <= room)


def test_packing_places_every_token_once_without_gaps(documents, texts, tokenizer_file, plain):
    twice = documents.union(documents.where("doc_id % 2 = 0"))
    placed, whole = defaultdict(list), defaultdict(int)
    for row in packing.packed_documents(twice, tokenizer_file, size=512).collect():
        ids = plain(texts[row["doc_id"]]) + bytes(4)
        piece = ids[4 * row["start"]:4 * (row["start"] + row["length"])]
        assert bytes(row["ids"]) == piece and len(piece) == 4 * row["length"]
        assert row["piece"] == 0 or row["length"] == 512
        placed[row["sequence_id"]].append((row["offset"], row["length"]))
        whole[row["doc_id"]] += row["length"]
    for pieces in placed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    assert whole == {i: (2 - i % 2) * (len(plain(t)) // 4 + 1) for i, t in texts.items()}
    assert len(placed) <= sum(whole.values()) // 512 + 2


def test_sequences_hold_the_tokens_of_documents_that_share_an_id(spark, tokenizer_file, plain):
    texts = ["one two three four", "one two three four", "one two", "another text"]
    docs = spark.createDataFrame([(1, text) for text in texts], "doc_id long, text string")
    rows = packing.packed_documents(docs, tokenizer_file, size=64).collect()
    assert {row["sequence_id"] for row in rows} == {0}
    assert sorted(bytes(row["ids"]) for row in rows) == sorted(plain(text) + bytes(4) for text in texts)
