"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, each of which
gets a marker.  The segments change places inside one buffer: a rotation swaps
two neighbours by reversing each of them and then both together.  The same
rotation run backwards restores the text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most bytes that a reversal holds beside the buffer.
STEP = 1 << 16
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
REARRANGED = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Markers:
    """What stands before each segment; none may end in what another, or itself, begins with."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        parts = self.all()
        tails = any(b.startswith(a[k:]) for a in parts for b in parts for k in range(1, len(a)))
        if tails or "" in parts or any(a in b for i, a in enumerate(parts) for j, b in enumerate(parts) if i != j):
            raise ValueError(f"markers may not overlap: {parts}")

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def reverse(buffer: bytearray, start: int, stop: int) -> None:
    """Reverse the bytes from ``start`` to ``stop`` in place, swapping blocks from both ends."""
    while stop - start > 1:
        n = min(STEP, (stop - start) // 2)
        front = buffer[start:start + n]
        buffer[start:start + n] = buffer[stop - n:stop][::-1]
        buffer[stop - n:stop] = front[::-1]
        start, stop = start + n, stop - n


def rotate(buffer: bytearray, start: int, middle: int, stop: int) -> None:
    """Swap the segments ``start:middle`` and ``middle:stop`` in place."""
    reverse(buffer, start, middle)
    reverse(buffer, middle, stop)
    reverse(buffer, start, stop)


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included; the last line may lack one."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def rearrange(text: str | None, dice: tuple[int, int, int, int], markers: Markers = Markers(),
              rate: int = 100, suffix_first: int = 50) -> tuple[int, str, int | None, int | None, str]:
    """The number of lines, the form, the code points of prefix and middle, and the rearranged text.

    The first two ``dice`` choose the cuts, the third whether the text changes
    at all (``rate`` in a hundred do), the last one the form.  An empty text and
    one that holds a marker stay plain.
    """
    text = text or ""
    data = bytearray(text, "utf-8")
    ends = line_ends(bytes(data))
    n = len(ends)
    if not text or dice[2] % 100 >= rate or any(marker in text for marker in markers.all()):
        return n, PLAIN, None, None, text
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((dice[0] % (n + 1), dice[1] % (n + 1))))
    prefix_chars, middle_chars = len(data[:first].decode("utf-8")), len(data[first:second].decode("utf-8"))
    # From the back, so that earlier cuts stay where they are.
    for cut, marker in ((second, markers.suffix), (first, markers.middle), (0, markers.prefix)):
        data[cut:cut] = marker.encode("utf-8")
    middle_at = first + len(markers.prefix.encode("utf-8"))
    suffix_at = second + len((markers.prefix + markers.middle).encode("utf-8"))
    if dice[3] % 100 < suffix_first:
        rotate(data, 0, suffix_at, len(data))
        return n, SUFFIX_FIRST, prefix_chars, middle_chars, data.decode("utf-8")
    rotate(data, middle_at, suffix_at, len(data))
    return n, PREFIX_FIRST, prefix_chars, middle_chars, data.decode("utf-8")


def restore(output: str, form: str, markers: Markers = Markers()) -> str:
    """The text that ``rearrange`` was given."""
    if form == PLAIN:
        return output
    data = bytearray(output, "utf-8")
    prefix, suffix, middle = (marker.encode("utf-8") for marker in markers.all())
    if form == SUFFIX_FIRST:
        rotate(data, 0, data.index(prefix), len(data))
    else:
        rotate(data, data.index(suffix), data.index(middle), len(data))
    for marker in (suffix, middle, prefix):
        at = data.index(marker)
        del data[at:at + len(marker)]
    return data.decode("utf-8")


def fill_in_middle(docs: DataFrame, seed: int, markers: Markers = Markers(), rate: int = 100,
                   suffix_first: int = 50) -> DataFrame:
    """Rearrange every document: doc_id, n (lines), form, prefix_chars, middle_chars, output.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Cuts and form
    follow from ``seed`` and doc_id, so reruns agree and rows that share an id,
    or have none, are cut by the same dice.  A null text counts as empty.  Every
    row gives one row, so an empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    @F.pandas_udf(REARRANGED)
    def rearranged(text: pd.Series, digest: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t, tuple(int(d[8 * k:8 * k + 8], 16) for k in range(4)), markers, rate, suffix_first)
                for t, d in zip(text, digest)]
        table = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.select("doc_id", rearranged("text", digest).alias("found")).select("doc_id", "found.*")


def restored(output: str, form: str, markers: Markers = Markers()) -> Column:
    """The original texts of rearranged ones."""
    @F.pandas_udf("string")
    def texts(output: pd.Series, form: pd.Series) -> pd.Series:
        return pd.Series([restore(o, f, markers) for o, f in zip(output, form)], dtype=object)

    return texts(output, form)
