"""Encoding whole texts to token ids inside Spark tasks."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from edgetables.llm.shared import ROWS_AT_ONCE, give_back_memory

#: Half of the encoded words that one worker process keeps (about 35 MB), and the longest it keeps.
KEPT_WORDS, KEPT_LENGTH = 150_000, 60
#: Texts are encoded together until they have this many characters, their new words so many at a time: the
#: vocabulary's model takes longer for each word of a very long string.
CHARACTERS_AT_ONCE, WORDS_AT_ONCE = 500_000, 200
#: Latin letters, marks other than apostrophes, and further lines of both.  The pre-tokenizer cuts where they
#: meet, and no token of such a vocabulary reaches across.
LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ɏ]+", r"[!-&(-/:-@\[-`{-~]*"
PLAIN_WORD = re.compile(rf"({LETTERS})({MARKS})((?:\n{LETTERS}{MARKS})*)")


@functools.lru_cache(maxsize=2)
def batch_encoder(tokenizer_json: str, special_tokens: bool = True) -> Callable[[Iterable[str | None]], Iterator[bytes]]:
    """Return a function from texts to the ids of each as little-endian unsigned 32-bit integers.

    ``tokenizer_json`` is the content of a `tokenizers` file whose byte-level
    pre-tokenizer never joins a space to the word before it.  A text may thus
    be cut before each space that follows a visible character, without
    changing its ids, and the ids of words already seen are reused.  The new
    words of some texts are encoded in one call and told apart by the space that
    begins each; those of plain letters go straight to the vocabulary's model,
    which spares them the pre-tokenizer.  A word with a few marks after it is put
    together from both, so only the word itself is kept.

    The strings of special tokens in a text become those tokens, as the library
    does by default.  Without ``special_tokens`` they count as ordinary text,
    which is safer where texts come from strangers.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = not special_tokens
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()] if special_tokens else []
    model = Tokenizer(tokenizer.model)
    begins_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    begins_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
    space_run, cut = re.compile(r"\s "), re.compile(r"(?<=\S) ")
    recent: dict[str, bytes] = {}  # the ids of words with a space before them
    older: dict[str, bytes] = {}

    class Spelling(dict):
        """How the vocabulary spells the bytes of a character, by code point."""

        def __missing__(self, code: int) -> str:
            self[code] = tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
            return self[code]

    class Marks(dict):
        """The ids of up to three marks that follow a letter."""

        def __missing__(self, marks: str) -> bytes:
            self[marks] = ids_of(tokenizer, marks).tobytes()
            return self[marks]

    spelling, ids_of_marks = Spelling(), Marks()

    def ids_of(by: Tokenizer, text: str) -> np.ndarray:
        return np.array(by.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def learn(words: list[str], ids: np.ndarray) -> bool:
        """Keep the part of ``ids`` that belongs to each word, unless the parts cannot be told apart."""
        cuts = np.flatnonzero(begins_word[ids])
        if len(cuts) != len(words):
            return False
        data, cuts = ids.tobytes(), [*(cuts * 4).tolist(), len(ids) * 4]
        recent.update(zip(words, map(data.__getitem__, map(slice, cuts, cuts[1:]))))
        return True

    def in_groups(words: Iterable[str]) -> Iterator[list[str]]:
        words = list(words)
        return (words[at:at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE))

    def look_up(words: list[str]) -> list[bytes]:
        """The ids of different words that follow a space."""
        nonlocal recent, older
        if len(recent) > KEPT_WORDS:
            recent, older = {}, recent
        plain, others, marked = set(), [], {}
        for word in set(words).difference(recent):
            parts = PLAIN_WORD.fullmatch(word)
            letters, marks, more = parts.groups() if parts else (word, "", "")
            if 0 < len(marks) <= 3 and not more:
                marked[word] = letters, marks
                if letters in recent:
                    continue
                word = letters
            ids = older.get(word)
            if ids is not None:
                recent[word] = ids
            elif parts:
                plain.add(word)
            else:
                others.append(word)
        for some in in_groups(plain):
            learn(some, ids_of(model, (" " + " ".join(some)).translate(spelling)))
        for some in in_groups(others):
            if not learn(some, ids_of(tokenizer, " " + " ".join(some))):
                for word in some:
                    recent[word] = ids_of(tokenizer, " " + word).tobytes()
        marked = {word: recent[letters] + ids_of_marks[marks] for word, (letters, marks) in marked.items()}
        found = [recent.get(word) or marked[word] for word in words]
        for word in [*plain, *others]:
            if len(word) > KEPT_LENGTH or "\n" in word:
                del recent[word]
        return found

    def encode(texts: list[str]) -> list[bytes]:
        starts, rests = [], []
        for text in texts:
            if any(token in text for token in special):
                start, rest = text, None
            elif space_run.search(text):
                start, *words = cut.split(text)
                rest = words or None
            else:
                start, space, rest = text.partition(" ")
                rest = rest if space else None
            starts.append(start)
            rests.append(rest)
        heads = [np.array(found.ids, dtype="<u4").tobytes()
                 for found in tokenizer.encode_batch_fast(starts, add_special_tokens=False)]
        # Texts without runs of white space are split by Arrow, the few others above.
        simple = pc.split_pattern(pa.array([rest if isinstance(rest, str) else None for rest in rests], pa.large_string()), " ")
        if any(isinstance(rest, list) for rest in rests):
            split = pa.array([rest if isinstance(rest, list) else None for rest in rests], simple.type)
            simple = pc.coalesce(simple, split)
        coded = simple.flatten().dictionary_encode()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(simple), 0).to_numpy(zero_copy_only=False)).tolist()
        if not len(coded):
            return heads
        # Each word is looked up once, however often these texts hold it.
        ids = pa.array(look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        cuts = np.frombuffer(offsets, dtype=np.int64)[[0, *ends]].tolist()
        data = memoryview(data)
        return [head + data[start:end] for head, start, end in zip(heads, cuts, cuts[1:])]

    def encode_all(texts: Iterable[str | None]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= CHARACTERS_AT_ONCE:
                yield from encode(group)
                group, size = [], 0
        if group:
            yield from encode(group)

    return encode_all


def encoder(tokenizer_json: str, special_tokens: bool = True) -> Callable[[str | None], bytes]:
    """The same as ``batch_encoder`` for one text at a time."""
    encode = batch_encoder(tokenizer_json, special_tokens)
    return lambda text: next(encode([text]))


def token_ids(text: str, tokenizer_file: str, end_id: int) -> Column:
    """The ids of column ``text`` (null counts as empty) with ``end_id`` after them, as binary."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = batch_encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                yield pa.array([ids + end for ids in encode(batch.slice(at, ROWS_AT_ONCE).to_pylist())], pa.binary())
            give_back_memory()

    return encoded(text)
