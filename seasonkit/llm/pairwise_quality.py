"""A quality score learned from pairs of documents (Bradley-Terry ranking).

The chance that one document is preferred to another is the logistic function
of the difference of their scores.  A score is a weighted sum of text features,
so the weights come from logistic loss on feature differences of all pairs of a
good and a poor document.  The score that separates the two is taken at the
quantile given by the share of poor documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkit.llm.arrays import text_bytes, word_bounds, word_codes
from seasonkit.operators.order import with_ordinal
from seasonkit.session import materialize

# Weight of the penalty on large weights, and when the search for them ends.
PENALTY = 1e-3
TOLERANCE = 1e-4
MAX_STEPS = 12
# While learning, scores between -SCORE_RANGE and SCORE_RANGE are told apart in steps of SCORE_STEP.
SCORE_RANGE = 16
SCORE_STEP = 1 / 16
# Score at the separating quantile.
THRESHOLD = 0.7

_ASCII_SIGNS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
_UPPER, _LOWER, _DIGITS = (np.arange(*map(ord, ends)) for ends in (("A", "["), ("a", "{"), ("0", ":")))


def features(data: np.ndarray) -> np.ndarray:
    """Numbers that describe how a text is written, whatever its language."""
    starts, ends = word_bounds(data)
    n_words, n_bytes = max(1, len(starts)), max(1, len(data))
    counts = np.bincount(data, minlength=256)
    words = word_codes(data, starts, ends)
    kinds, uses = np.unique(words, return_counts=True) if len(words) else (words, np.zeros(1))
    lines = data.tobytes().split(b"\n")
    signs = np.sqrt(counts[_ASCII_SIGNS] / n_words)
    letters = max(1, counts[_UPPER].sum() + counts[_LOWER].sum())
    return np.array(
        [
            *signs,
            counts[_UPPER].sum() / letters,
            counts[_DIGITS].sum() / n_bytes,
            counts[128:].sum() / n_bytes,
            min((ends - starts).mean() if len(starts) else 0, 50) / 10,
            len(kinds) / n_words**0.8,
            uses.max() / n_words,
            (words[1:] == words[:-1]).mean() if len(words) > 1 else 0,
            1 - len(set(lines)) / len(lines),
            min(np.log1p(len(starts)), 5) / 5,
            float(len(starts) == 0),
        ]
    )


N_FEATURES = len(features(np.zeros(0, np.uint8)))


@dataclass(frozen=True)
class PairwiseModel:
    """Feature scaling, weights and the raw score that separates the classes."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, ``THRESHOLD`` at the separating quantile."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.cut, -30, 30)) * (1 - THRESHOLD) / THRESHOLD)


def _totals(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum a small matrix over all rows of ``good int, x array<double>``.

    ``part`` gives row numbers of the matrix and what each document adds to them;
    tasks add up their own documents, Spark adds up the tasks.
    """
    names = [f"v{i}" for i in range(N_FEATURES + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, N_FEATURES + 1))
        for batch in batches:
            x = np.asarray(batch.column("x").flatten()).reshape(-1, N_FEATURES)
            at, values = part(np.asarray(batch.column("good")) == 1, x)
            if len(at):
                total = np.vstack([total, np.zeros((max(0, at.max() + 1 - len(total)), N_FEATURES + 1))])
                np.add.at(total, at, values)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T.copy())], names=["at", *names])

    parts = rows.mapInArrow(run, "at long, " + ", ".join(f"{n} double" for n in names))
    found = parts.groupBy("at").agg(*[F.sum(n).alias(n) for n in names]).toPandas().to_numpy(float).reshape(-1, N_FEATURES + 2)
    total = np.zeros((int(found[:, 0].max(initial=-1)) + 1, N_FEATURES + 1))
    total[found[:, 0].astype(int)] = found[:, 1:]
    return total


def _counted(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def _pair_loss(sums: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean loss and gradient over all pairs of a good and a poor document.

    ``sums`` holds, for each narrow range of scores, the number of documents and the sum of
    their features: poor ones in even rows, good ones in odd rows.
    """
    poor, good = (rows[rows[:, 0] > 0] for rows in (sums[::2], sums[1::2]))
    margin = (good[:, 1:] @ weights / good[:, 0])[:, None] - (poor[:, 1:] @ weights / poor[:, 0])[None, :]
    pairs = good[:, :1] * poor[:, 0] / (good[:, 0].sum() * poor[:, 0].sum())
    wrong = pairs / (1 + np.exp(np.clip(margin, -500, 500)))
    gradient = (wrong.sum(0) / poor[:, 0]) @ poor[:, 1:] - (wrong.sum(1) / good[:, 0]) @ good[:, 1:]
    return float((pairs * np.logaddexp(0, -margin)).sum() + PENALTY / 2 * weights @ weights), gradient + PENALTY * weights


def fit(rows: DataFrame) -> PairwiseModel:
    """Learn from all rows of ``good int, x array<double>``; with one class only, all score alike.

    Every pair of a good and a poor document counts.  Documents whose scores differ by less than
    ``SCORE_STEP`` are added up first, so a step of the search is one pass over the documents.
    """
    moments = _totals(rows, lambda good, x: (np.repeat([0, 1], len(x)), _counted(np.vstack([x, x * x]))))
    if not len(moments):
        return PairwiseModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), -1e-9)
    mean, square = moments[:, 1:] / moments[:, :1]
    centre, scale = mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3

    def scaled(x: np.ndarray) -> np.ndarray:
        return np.clip((x - centre) / scale, -8, 8)

    def sums(weights: np.ndarray) -> np.ndarray:
        def part(good: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            z = scaled(x)
            step = np.clip((z @ weights + SCORE_RANGE) / SCORE_STEP, 0, 2 * SCORE_RANGE / SCORE_STEP).astype(int)
            return 2 * step + good, _counted(z)

        return _totals(rows, part)

    start = sums(np.zeros(N_FEATURES))
    n_poor, n_good = start[::2, 0].sum(), start[1::2, 0].sum()
    if not n_poor or not n_good:
        return PairwiseModel(centre, scale, np.zeros(N_FEATURES), -1e-9)

    # A quarter of the features' spread bounds the curvature of the loss: steps scaled by it are safe.
    def products(good: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = scaled(x)
        return np.arange(N_FEATURES), np.column_stack([np.zeros(N_FEATURES), z.T @ z])

    spread = np.zeros((N_FEATURES, N_FEATURES))
    found = _totals(rows, products)[:, 1:]
    spread[: len(found)] = found / min(n_poor, n_good)
    inverse = np.linalg.inv(spread / 4 + PENALTY * np.eye(N_FEATURES))
    weights = np.zeros(N_FEATURES)
    loss, gradient = _pair_loss(start, weights)
    for _ in range(MAX_STEPS):
        move = -inverse @ gradient
        if -gradient @ move < TOLERANCE:
            break
        new_loss, new_gradient = _pair_loss(sums(weights + move), weights + move)
        while new_loss > loss and np.abs(move).max() > 1e-6:
            move = move / 4
            new_loss, new_gradient = _pair_loss(sums(weights + move), weights + move)
        change = new_gradient - gradient
        if move @ change > 0:  # learn the curvature along this step (BFGS)
            rho = 1 / (move @ change)
            side = np.eye(N_FEATURES) - rho * np.outer(move, change)
            inverse = side @ inverse @ side.T + rho * np.outer(move, move)
        weights, loss, gradient = weights + move, new_loss, new_gradient
    model = PairwiseModel(centre, scale, np.round(weights, 6), 0.0)
    return replace(model, cut=_cut(rows, model, int(n_poor)))


def _cut(rows: DataFrame, model: PairwiseModel, n_poor: int) -> float:
    """The raw score with as many documents below it as there are poor ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column("x").flatten()).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(x))], names=["raw"])

    numbered = with_ordinal(rows.mapInArrow(run, "raw double"), [F.col("raw")])
    low = numbered.filter(F.col("ordinal") == n_poor).first()["raw"]
    above = numbered.filter(F.col("raw") > low).agg(F.min("raw")).first()[0]
    return low if above is None else (low + above) / 2


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> PairwiseModel:
    """Fit on all labelled documents.  ``labels`` has the id column and
    ``quality`` (0 or 1); rows with a null are ignored."""
    known = labels.select(F.col(id_column).alias("_id"), F.col("quality").cast("int").alias("good")).dropna().dropDuplicates(["_id"])
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(data) for data in text_bytes(batch.column("_text"))]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(x, pa.list_(pa.float64()))], names=["_id", "x"])

    # Features are far smaller than texts, so they are what meets the labels.
    source = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).filter("_id IS NOT NULL")
    return fit(materialize(source.mapInArrow(run, f"_id {kind}, x array<double>").join(known, "_id").select("good", "x")))


def score_documents(documents: DataFrame, model: PairwiseModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All columns of ``documents`` named by ``id_column`` plus ``score``.

    Every text is read whole; a null text is scored as an empty one, and
    repeated rows get equal scores.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(data) for data in text_bytes(batch.column("_text"))]).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(model.score(x))], names=["_id", "score"])

    source = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    return source.mapInArrow(run, f"_id {kind}, score double").withColumnRenamed("_id", id_column)


def keep_good(documents: DataFrame, model: PairwiseModel, text_column: str = "text") -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns.

    Every row is judged by its whole text alone: a null text counts as an
    empty one, and rows that repeat all stay or all go."""
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(names.index(text_column))
            x = np.array([features(data) for data in text_bytes(column)]).reshape(-1, N_FEATURES)
            yield batch.filter(pa.array(model.score(x) >= THRESHOLD))

    return documents.mapInArrow(run, documents.schema)
