"""Quality of texts, learnt from trusted good examples and unlabelled web text.

A text is described by measures of its make-up, such as the share of
symbols, capitals and repeated words.  Each measure is cut into ranges at
quantiles of the unlabelled text, and each range has a weight.  The weights
come from non-negative positive-unlabelled learning
(:mod:`ledgerlens.llm.pu_learning`) with an estimated class prior.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm import pu_learning
from ledgerlens.llm.batches import slices
from ledgerlens.llm.training_sample import draw, rows_by_score, score_texts

THRESHOLD = 0.7
QUANTILES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.85, 0.9, 0.95, 0.98, 0.99)
SYMBOLS = b"#*$%&|<>{}[]\\^~=_@/"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
SHOUTS = b"!?"


class QualityModel(NamedTuple):
    """Range ends of each measure and the weight of each range; without them every score is 1."""

    edges: list[np.ndarray]
    weights: list[np.ndarray]
    bias: float


def measures(text: str) -> tuple[float, ...]:
    """Shares of symbols, shouting marks, capitals, digits, repeated words and repeated lines; word length."""
    data = text.encode("utf-8")
    size = len(data) or 1
    words = data.split()
    lines = [x for x in data.split(b"\n") if x]
    held = [1 - len(data.translate(None, kind)) / size if data else 0.0 for kind in (SYMBOLS, SHOUTS, CAPITALS, DIGITS)]
    return (
        *held,
        1 - len(set(words)) / len(words) if words else 0.0,
        1 - len(set(lines)) / len(lines) if lines else 0.0,
        size / (len(words) or 1),
    )


def ranges(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """For each text and measure, the number of the range that holds the value."""
    return np.stack([np.searchsorted(e, v, side="left") for e, v in zip(edges, values.T, strict=True)], axis=1)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit on a bounded sample of ``docs``; only labels outside the held-out fold are read.

    Without any trusted text the model rejects nothing.
    """
    sample = draw(docs, labels, label)
    if sample is None:
        return QualityModel([], [], math.inf)

    def measured(batches):
        for b in slices(batches):
            values = pa.array([measures(t) for t in b.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column("positive"), values], ["positive", "values"])

    rows = sample.texts.mapInArrow(measured, "positive boolean, values array<double>").collect()
    good, mixed = (np.array([r["values"] for r in rows if r["positive"] == kind]) for kind in (True, False))
    if not len(good) or not len(mixed):
        return QualityModel([], [], math.inf)
    edges = [np.unique(np.quantile(v, QUANTILES)) for v in mixed.T]
    sizes = [len(e) + 1 for e in edges]
    first = np.concatenate([[0], np.cumsum(sizes)])
    examples = [pu_learning.Examples.of((ranges(x, edges) + first[:-1]).tolist()) for x in (good, mixed)]
    weights = pu_learning.fit(*examples, int(first[-1]), sample.prior)
    return QualityModel(edges, np.split(weights[:-1], first[1:-1]), float(weights[-1]))


def scorer_of(model: QualityModel):
    """A function that makes the scoring function of a task."""

    def make_scorer():
        def scorer(texts: list[str]) -> np.ndarray:
            z = np.full(len(texts), model.bias)
            if model.edges and texts:
                at = ranges(np.array([measures(t) for t in texts]), model.edges)
                z += sum(w[at[:, i]] for i, w in enumerate(model.weights))
            return pu_learning.sigmoid(z)

        return scorer

    return make_scorer


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.7) for every row's whole text.

    A null or empty text has all shares 0 and is scored like any other.
    Repeated rows and null ids give a row each; an empty table gives an empty
    result.  No other column is read.
    """
    return score_texts(docs, scorer_of(model), THRESHOLD)


def only_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` predicts to be good."""
    return rows_by_score(docs, scorer_of(model), lambda score: score >= THRESHOLD)
