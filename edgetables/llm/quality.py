"""A quality classifier trained by co-training.

Two classifiers see different sides of a document: its text, and what is known
about its page (source, language, length).  In each round either one labels
all unlabelled documents of which it is sure, and these train the other.  Spark
keeps the features of these documents and sums what a training step needs, so
none is left out and the sums stay small.  At the end both classifiers are
calibrated on labelled documents that neither has seen, and a third, small
model weighs them against each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetables.llm.shared import row_function, stored

#: Features of the content view, and slots for sources in the metadata view.
CONTENT_FEATURES, SOURCE_SLOTS = 12, 32
SCORES = "struct<content_score: double, metadata_score: double, quality: double>"


def content_features(text: str | None) -> list[float]:
    """Shares of character classes, and how words repeat, in a text."""
    data = (text or "").encode("utf-8")
    words = data.split()
    n, chars = max(1, len(words)), max(1, len(data))
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    share = lambda characters: float(counts[np.frombuffer(characters, dtype=np.uint8)].sum()) / chars
    return [share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share(b"0123456789"), 10 * share(b"#*$%&<>@^~=+"), 10 * share(b"|"),
            10 * share(b"!?"), 10 * share(b".,;:"), 10 * share(b"\n"), float(len(data)) / n / 10, np.log10(n),
            len(set(words)) / n, len(set(words)) / n * np.log10(n), sum(a == b for a, b in zip(words, words[1:])) / n]


def metadata_features(source: str | None, lang: str | None, length: float | None) -> list[float]:
    """Length on two scales, and indicators of language and source."""
    size = np.log10(1 + max(0.0, length if length == length and length is not None else 0.0))
    out = [size, size * size] + [0.0] * (8 + SOURCE_SLOTS)
    out[2 + sum((lang or "").encode()) % 8] = 1.0
    out[10 + sum(c * (i + 1) for i, c in enumerate((source or "").encode())) % SOURCE_SLOTS] = 1.0
    return out


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        model = cls(x.mean(axis=0), x.std(axis=0) + 1e-9, np.zeros(x.shape[1] + 1))
        for _ in range(25):
            model, moved = model.improved(*model.sums(x, y))
            if moved < 1e-6:
                break
        return model

    def sums(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope and curvature of the likelihood; those of several sets of rows add up."""
        a = np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])
        p = 1 / (1 + np.exp(-np.clip(a @ self.weights, -30, 30)))
        return a.T @ (y - p), (a * (p * (1 - p))[:, None]).T @ a

    def improved(self, slope: np.ndarray, curvature: np.ndarray, penalty: float = 1.0) -> tuple[Logistic, float]:
        """The model after one step of Newton's method, and how far its weights moved at most."""
        ridge = penalty * np.eye(len(self.weights))
        ridge[0, 0] = 1e-3
        step = np.linalg.solve(curvature + ridge, slope - ridge @ self.weights)
        return Logistic(self.mean, self.scale, self.weights + step), float(np.abs(step).max())

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[0] + ((x - self.mean) / self.scale) @ self.weights[1:], -30, 30)


@dataclass
class CoTrained:
    """The two views, their calibration, and the model that combines them."""

    views: list[Logistic]
    calibration: list[Logistic]
    combined: Logistic

    def scores(self, sides: list[np.ndarray]) -> np.ndarray:
        """Calibrated probability by content, by metadata, and by both, as three columns."""
        logits = self.calibrated(sides)
        return 1 / (1 + np.exp(-np.column_stack([logits, self.combined.logit(logits)])))

    def calibrated(self, sides: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([c.logit(v.logit(x)[:, None]) for c, v, x in zip(self.calibration, self.views, sides)])


def sides_of(features: list[bytes]) -> list[np.ndarray]:
    """The feature matrices of both views from packed rows."""
    rows = np.frombuffer(b"".join(features), "<f4").astype(float).reshape(len(features), -1)
    return [rows[:, :CONTENT_FEATURES], rows[:, CONTENT_FEATURES:]]


def packed_features(row: dict) -> bytes:
    """The features of both views of a document with text, source and lang."""
    length = None if row["text"] is None else len(row["text"])
    return np.array(content_features(row["text"]) + metadata_features(row["source"], row["lang"], length), "<f4").tobytes()


def pseudo_labelled_sums(unlabelled: DataFrame, teachers: list[Logistic], views: list[Logistic], sure: float) -> list[tuple]:
    """Per view: how many documents the other view is sure of, and their slope and curvature."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [[0, np.zeros(n), np.zeros((n, n))] for n in (len(view.weights) for view in views)]
        for batch in batches:
            if not batch.num_rows:
                continue
            sides = sides_of(batch.column("features").to_pylist())
            for side, total in enumerate(totals):
                p = 1 / (1 + np.exp(-teachers[1 - side].logit(sides[1 - side])))
                certain = np.maximum(p, 1 - p) >= sure
                slope, curvature = views[side].sums(sides[side][certain], np.round(p[certain]))
                total[0], total[1], total[2] = total[0] + int(certain.sum()), total[1] + slope, total[2] + curvature
        for side, (n, slope, curvature) in enumerate(totals):
            values = [float(n), *slope, *curvature.reshape(-1)]
            yield pa.RecordBatch.from_pydict({"side": [side] * len(values), "at": list(range(len(values))), "value": values})

    cells = unlabelled.mapInArrow(summed, "side long, at long, value double").groupBy("side", "at").agg(F.sum("value").alias("value"))
    sizes = [len(view.weights) for view in views]
    found = [np.zeros(1 + n + n * n) for n in sizes]
    for row in cells.collect():  # some 2,100 numbers, whatever the number of documents
        found[row["side"]][row["at"]] = row["value"]
    return [(x[0], x[1:n + 1], x[n + 1:].reshape(n, n)) for x, n in zip(found, sizes)]


def co_train(sides: list[np.ndarray], labels: np.ndarray, unlabelled: DataFrame, rounds: int = 3, steps: int = 5,
             sure: float = 0.98) -> CoTrained:
    """Train on labelled rows of two feature matrices and on a table of unlabelled ``features``.

    Every third labelled row is kept for calibration.  In each round a view
    labels all documents of which it is ``sure`` for the other, which takes
    ``steps`` training steps with them.  Together they weigh at most as much as
    the labelled rows, so labels keep their say in a corpus of any size.
    """
    rows = np.arange(len(labels))
    held, first = rows[::3], np.setdiff1d(rows, rows[::3])
    if len(np.unique(labels[first])) < 2:
        first = held = rows
    views = [Logistic.fit(x[first], labels[first]) for x in sides]
    for _ in range(rounds if unlabelled.head(1) else 0):
        teachers = views
        # A step from weights that fit other labels well can overshoot; one from zero can't.
        views = [Logistic(view.mean, view.scale, np.zeros(len(view.weights))) for view in views]
        for _ in range(steps):
            improved = []
            for view, x, (n, slope, curvature) in zip(views, sides, pseudo_labelled_sums(unlabelled, teachers, views, sure)):
                weight = min(1.0, len(first) / max(1.0, n))
                own_slope, own_curvature = view.sums(x[first], labels[first])
                improved.append(view.improved(own_slope + weight * slope, own_curvature + weight * curvature)[0])
            views = improved
    calibration = [Logistic.fit(v.logit(x[held])[:, None], labels[held]) for v, x in zip(views, sides)]
    model = CoTrained(views, calibration, views[0])
    model.combined = Logistic.fit(model.calibrated([x[held] for x in sides]), labels[held])
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> CoTrained | None:
    """Fit the classifier on at most ``sample_rows`` labelled documents and all unlabelled ones.

    The labelled sample are the documents with the least hash of doc_id, so
    reruns agree; of documents that share an id, the one with the least features
    counts, with the least of its labels.  Returns None if the labels do not
    hold both good and bad documents.
    """
    usable = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    features = row_function(lambda: packed_features, "binary", pa.binary())
    known = stored(docs.select("doc_id", features(F.struct("text", "source", "lang")).alias("features"))
                   .join(usable, "doc_id", "left"), "quality", compression="zstd")
    sample = (known.where("label is not null").groupBy("doc_id").agg(F.min("features").alias("features"), F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).toPandas())
    if sample["label"].nunique() < 2:
        return None
    return co_train(sides_of(sample["features"].map(bytes).to_list()), sample["label"].to_numpy(float),
                    known.where("label is null").select("features"))


def score(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Score all documents: adds content_score, metadata_score, quality (0 to 1) and kept to ``docs``.

    Reads doc_id, text, source and lang; a null text counts as empty, a null
    source or language as a value of its own.  Columns of ``docs`` with the
    names of the new ones are replaced.  Repeated rows are all scored, alike; an
    empty table gives an empty result.  Without labels of both kinds there is
    nothing to learn: scores are null and every document is kept.
    """
    names = ["content_score", "metadata_score", "quality"]
    docs = docs.drop(*names, "kept")
    model = train(docs, labels)
    if model is None:
        return docs.withColumns({n: F.lit(None).cast("double") for n in names}).withColumn("kept", F.lit(True))

    def scores(row: dict) -> dict:
        return dict(zip(names, model.scores(sides_of([packed_features(row)]))[0].tolist()))

    scored = row_function(lambda: scores, SCORES, pa.struct([(name, pa.float64()) for name in names]))
    return (docs.withColumn("_scores", scored(F.struct("text", "source", "lang"))).select(*docs.columns, "_scores.*")
            .withColumn("kept", F.col("quality") >= least))
