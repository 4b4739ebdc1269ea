"""A quality score learned from preferences between documents.

A Bradley-Terry model says that document a is preferred to b with the probability
sigmoid(s(a) - s(b)). With s linear in features of the text, that is logistic regression on
feature differences, over all pairs of a good and a poor document. How much a document weighs
in it depends only on its score and on how the scores of the other kind are spread, so a step
of the fit takes two passes over the labelled documents, not one over the pairs. The scores are
then placed so that the chosen quantile of these documents falls on the decision threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.tokens import WORDS, word_hashes, word_spans
from feedhouse.session import shared_scratch

THRESHOLD = 0.7
# While fitting, scores are counted in bins: 80 to a unit near the mean, wider ones further out.
BINS, BINS_A_UNIT = 2_048, 80
# Labelled documents that one task passes over.
TASK_ROWS = 50_000

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".", b",;:", b"!?", b"|",
            b"#*$%&", b"<>{}[]()\\/=_+~^@", b"'\"-", b"\n", bytes(range(0x80, 0x100))]
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.int64)
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars)] = _i
N_FEATURES = len(_CLASSES) + 8


def features(text: str | None) -> np.ndarray:
    """Shares and rates that describe how a text is written, not what it is about.

    All are finite for any text; a null or empty text gives the features of no words.
    """
    data = (text or "").encode()
    out = np.zeros(N_FEATURES)
    starts, ends = word_spans(data)
    n = len(starts)
    if not n:
        return out
    counts = np.bincount(_CLASS_OF[np.frombuffer(data, dtype=np.uint8)], minlength=len(_CLASSES) + 1)
    k = len(_CLASSES)
    out[:k] = np.sqrt(counts[:k] / len(data))
    hashes = word_hashes(data, starts, ends)
    out[k] = 1.0
    out[k + 1] = np.log1p(n) / 10
    out[k + 2] = (ends - starts).mean() / 10
    out[k + 3] = len(np.unique(hashes)) / n ** 0.8
    out[k + 4] = (hashes[1:] == hashes[:-1]).mean() if n > 1 else 0.0
    fives = WORDS.windows(hashes, 5)
    out[k + 5] = 1 - len(np.unique(fives)) / len(fives) if len(fives) else 0.0
    marks = counts[5] + counts[6] + counts[7]
    out[k + 6] = min(1.0, marks / n)
    out[k + 7] = counts[0] > counts[1]
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the line that turns a raw score into 0 to 1."""

    weights: np.ndarray
    cut: float
    slope: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores of feature rows; ``THRESHOLD`` is reached exactly at the fitted quantile."""
        z = self.slope * (rows @ self.weights - self.cut) + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _value_at(reduce: Callable, w: np.ndarray, rank: int) -> float:
    """The score at place ``rank``, from 0, when the scores of all documents are put in rising order."""
    low, high = reduce(lambda x, y: np.array([(x @ w).min(), -(x @ w).max()]), np.minimum) * [1, -1]
    while high - low > 1e-9 * max(1.0, abs(low), abs(high)):
        edges = np.linspace(low, high, 4_097)
        upto = reduce(lambda x, y: np.searchsorted(np.sort(x @ w), edges, side="right"), np.add)
        i = int(np.searchsorted(upto, rank, side="right"))  # the first edge that more than ``rank`` scores reach
        if i == 0:
            return float(low)
        low, high = edges[i - 1], edges[min(i, len(edges) - 1)]
    return float(high)


def _fit(reduce: Callable, penalty: float) -> QualityModel:
    """Fit the model; ``reduce(part, how)`` joins ``part(rows, labels)`` of all blocks of documents."""
    sums = reduce(lambda x, y: np.concatenate(([len(y), (y == 1).sum()], x.sum(axis=0))), np.add)
    n, n_good, mean = int(sums[0]), int(sums[1]), sums[2:] / max(sums[0], 1)
    n_poor, w = n - n_good, np.zeros(len(mean))
    if not n_good or not n_poor:
        return QualityModel(w, -1.0 if n_good else 1.0, 1.0)

    def placed(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores around their mean and the bin of each; the bins of good documents come last."""
        z = (x - mean) @ w
        return z, np.clip(np.arcsinh(z) * BINS_A_UNIT + BINS // 2, 0, BINS - 1).astype(np.int64) + BINS * (y == 1)

    for _ in range(25):  # Newton steps on the convex logistic loss
        def spread(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            z, at = placed(x, y, w)
            return np.stack([np.bincount(at, c, 2 * BINS) for c in (np.ones(len(z)), z, *(x - mean).T)])

        counts, scores, *columns = reduce(spread, np.add)
        (poor, good), (at_poor, at_good) = counts.reshape(2, -1), (scores / np.maximum(counts, 1)).reshape(2, -1)
        x_poor, x_good = np.stack(columns, axis=1).reshape(2, BINS, -1)
        p = 1 / (1 + np.exp(np.clip(at_good[:, None] - at_poor, -30, 30)))  # good bins by poor bins
        q = p * (1 - p)
        weights = np.concatenate((good @ q, q @ poor))

        def curved(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return ((x - mean) * weights[placed(x, y, w)[1]][:, None]).T @ (x - mean)

        pairs, mixed = n_good * n_poor, x_good.T @ q @ x_poor
        gradient = ((p @ poor) @ x_good - (good @ p) @ x_poor) / pairs - penalty * w
        curve = (reduce(curved, np.add) - mixed - mixed.T) / pairs + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    # The share of poor documents is the quantile; the cut lies between its two neighbours.
    at = min(max(n_poor, 1), n - 1)
    return QualityModel(w, (_value_at(reduce, w, at - 1) + _value_at(reduce, w, at)) / 2, 1.0)


def fit_preferences(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> QualityModel:
    """Fit the pairwise model on feature rows and 0/1 labels.

    With only one kind of label there is no pair to learn from: every score is then the
    same, on the side of that label.
    """
    return _fit(lambda part, how: part(rows, labels), penalty)


def labelled_features(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """``quality`` and ``features`` of all labelled documents that satisfy ``usable``.

    Documents without a label, or with a null one, are left out. Only features are joined, not texts.
    """
    known = (labels.filter(usable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    return (docs.filter(usable).select("doc_id", feature_column()("text").alias("features")).join(known, "doc_id")
            .select("quality", "features"))


def fit_table(labelled: DataFrame, tasks: int, penalty: float = 1e-3) -> QualityModel:
    """``fit_preferences`` on a table of any size with ``quality`` and ``features``, in ``tasks`` tasks a pass."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)
                body = np.column_stack((batch["quality"].to_numpy(zero_copy_only=False), rows)).astype(np.float64).tobytes()
                yield pa.RecordBatch.from_pydict({"block": pa.array([body], pa.binary())})

    shared_scratch(labelled.sparkSession)
    blocks = labelled.mapInArrow(pack, "block binary").checkpoint().rdd.coalesce(tasks)
    if blocks.isEmpty():
        return fit_preferences(np.zeros((0, N_FEATURES)), np.zeros(0))

    def reduce(part: Callable, how: Callable) -> np.ndarray:
        def run(rows: Iterator) -> Iterator[np.ndarray]:
            total = None
            for (block,) in rows:
                table = np.frombuffer(block).reshape(-1, 1 + N_FEATURES)
                own = part(table[:, 1:], table[:, 0])
                total = own if total is None else how(total, own)
            if total is not None:
                yield total

        return blocks.mapPartitions(run).treeReduce(how, depth=1 if tasks <= 64 else 2)

    return _fit(reduce, penalty)


def feature_column():
    """``features`` as a column function returning an array of doubles."""

    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(features, na_action=None)

    return compute


def score_column(model: QualityModel):
    """The model's score of a text as a column function."""

    @F.pandas_udf("double")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([features(t) for t in texts])) if len(texts) else [], dtype="float64")

    return compute


def held_out(doc_id: str) -> Column:
    """True for the quarter of the ids that is kept from fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents outside the held-out quarter."""
    return fit_table(labelled_features(docs, labels, ~held_out("doc_id")), labels.count() // TASK_ROWS + 1)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``held_out``, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on)."""
    score = score_column(train(docs, labels))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None) -> DataFrame:
    """The documents that the model accepts, with their own columns.

    The model is fitted on ``labelled_docs``, or on ``docs`` if none are given.
    """
    score = score_column(train(docs if labelled_docs is None else labelled_docs, labels))
    return docs.filter(score("text") >= THRESHOLD)
