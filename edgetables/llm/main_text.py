"""Main text of web pages by a conditional random field over their blocks.

A page is a chain of text blocks, each of which is main text or not.  The field
weighs what a block looks like (the elements around it, its length, its links)
and what its neighbours are, and Viterbi decoding finds the best labelling of
the whole page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetables.llm.example_pages import example_pages
from edgetables.llm.html_blocks import Block, blocks_of

SECTIONS = frozenset("article aside footer form header main menu nav section dialog".split())
ASIDES = frozenset("aside footer form menu nav dialog button select label textarea".split())


def block_features(block: Block) -> list[str]:
    """What the field sees of a block: ancestors, their names, and the shape of its text."""
    tags = [element.tag for element in block.ancestors]
    sections = [tag for tag in tags if tag in SECTIONS]
    words = len(block.text.split())
    return ["any", f"section {sections[-1] if sections else None}", f"tag {next((t for t in reversed(tags) if t not in ('a', 'b', 'i', 'em', 'strong', 'span')), None)}",
            *{f"in {tag}" for tag in tags if tag in SECTIONS or tag in ASIDES},
            *{f"named {name}" for element in block.ancestors for name in element.names},
            f"words {min(5, int(np.log2(words + 1)))}", f"links {3 * block.link_chars // (len(block.text) + 1)}",
            *(["sentence"] if block.text[-1] in ".!?…" else []), *(["copyright"] if "©" in block.text else [])]


@dataclass
class ChainField:
    """Weights of a linear-chain field with the labels 0 (other) and 1 (main text)."""

    features: dict[str, float]
    change: np.ndarray

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """Decode the best labelling and return the blocks of main text."""
        best, back = (0.0, 0.0), []
        (stay0, to1), (to0, stay1) = self.change.tolist()
        for i, block in enumerate(blocks):
            score = sum(self.features.get(name, 0.0) for name in block_features(block))
            if i == 0:
                best = (0.0, score)
                continue
            zero, one = (best[0] + stay0, best[1] + to0), (best[0] + to1, best[1] + stay1)
            back.append((int(zero[1] > zero[0]), int(one[1] > one[0])))
            best = (max(zero), max(one) + score)
        label, chosen = int(best[1] > best[0]), []
        for i in range(len(blocks) - 1, -1, -1):
            if label:
                chosen.append(blocks[i])
            label = back[i - 1][label] if i else 0
        return chosen[::-1]


def train(pages: list[str], steps: int = 200, penalty: float = 0.02) -> ChainField:
    """Fit the field to pages whose main text lies in elements marked ``data-main``.

    Inside a marked element, whatever belongs to a part of its own (a form, a
    menu, an advert) is not main text; such parts are elements with a class, id
    or tag that sets them apart.  Maximises the penalised likelihood by
    gradient steps over all pages at once.
    """
    chains = [blocks for blocks in map(blocks_of, pages) if blocks]
    longest = max(map(len, chains))
    names = {name: i for i, name in enumerate(sorted({n for chain in chains for b in chain for n in block_features(b)}))}
    x = np.zeros((len(chains), longest, len(names)), dtype=np.float32)
    y, real = np.zeros((len(chains), longest), dtype=int), np.zeros((len(chains), longest), dtype=bool)
    for c, chain in enumerate(chains):
        for i, block in enumerate(chain):
            x[c, i, [names[n] for n in block_features(block)]] = 1
            y[c, i], real[c, i] = is_main(block), True
    flat = x.reshape(-1, len(names))
    weights, change = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros(len(names) + 4), np.zeros(len(names) + 4)]
    pairs = real[:, 1:]
    seen_change = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, steps + 1):
        scores = np.stack([np.zeros(real.shape), (flat @ weights.astype(np.float32)).reshape(real.shape)], axis=2)
        single, double = expectations(scores, change, real)
        slope = np.concatenate([np.where(real, y - single, 0.0).astype(np.float32).reshape(-1) @ flat - penalty * len(chains) * weights / 10,
                                (seen_change - double).reshape(-1) - penalty * len(chains) * change.reshape(-1) / 10])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope ** 2]
        move = 0.1 * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, change = weights + move[:-4], change + move[-4:].reshape(2, 2)
    return ChainField({name: float(weights[i]) for name, i in names.items()}, change)


def is_main(block: Block) -> bool:
    """The label of a block: the innermost element that is marked, or set apart, decides."""
    for element in reversed(block.ancestors):
        if element.marked:
            return True
        if element.names or element.tag in ASIDES:
            return False
    return False


def expectations(scores: np.ndarray, change: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each block's probability of being main text, and the expected label changes."""
    n, longest, _ = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for i in range(1, longest):
        step = np.logaddexp.reduce(ahead[:, i - 1, :, None] + change, axis=1) + scores[:, i]
        ahead[:, i] = np.where(real[:, i, None], step, ahead[:, i - 1])
    for i in range(longest - 2, -1, -1):
        step = np.logaddexp.reduce(change + (scores[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
        behind[:, i] = np.where(real[:, i + 1, None], step, 0.0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    single = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
    joint = ahead[:, :-1, :, None] + change + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
    return single, np.exp(np.where(real[:, 1:, None, None], joint, -np.inf)).sum(axis=(0, 1))


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of column ``html``, to ``pages``.

    Blocks are joined by line breaks, white space inside a block becomes one
    space.  A null or empty page, or one without main text, has an empty text.
    ``labelled`` are training pages for ``train``; example pages of common
    layouts are the default.
    """
    field = train(labelled or example_pages())

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(block.text for block in field.main_blocks(blocks_of(page))) for page in html], dtype=object)

    return pages.withColumn("text", text("html"))
