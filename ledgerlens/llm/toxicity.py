"""Toxicity of texts, learnt from confirmed toxic examples and unlabelled text.

A text is described by which telling words and word beginnings it contains.
Word beginnings let inflected and compound forms share their evidence.  The
telling ones are chosen by how much more often confirmed toxic texts hold
them than unlabelled texts do; their weights come from non-negative
positive-unlabelled learning (:mod:`ledgerlens.llm.pu_learning`).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import pu_learning
from ledgerlens.llm.batches import forget_caches, slices, stored
from ledgerlens.llm.training_sample import draw, rows_by_score, score_texts

THRESHOLD = 0.3
MAX_FEATURES = 1_024
# Toxic texts that must hold a feature before it can be chosen.
MIN_TEXTS = 3
# Times more often that toxic texts must hold it.
MIN_LIFT = 3.0
BEGINNINGS = (4, 5)
MARKS = ".,;:!?\"'()[]{}<>*#$%&|_-…«»“”‘’¡¿"
# Words whose features a Python worker remembers.
CACHE_WORDS = 200_000


class ToxicityModel(NamedTuple):
    """Weight of each feature, and the bias; without features every score is that of the bias."""

    weights: dict[str, float]
    bias: float


def word_features(word: str) -> list[str]:
    """The word itself (marked by a final space) and its beginnings, without outer punctuation."""
    word = word.strip(MARKS)
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if word else []


def text_features(text: str) -> set[str]:
    return {f for w in set(text.lower().split()) for f in word_features(w)}


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit on a bounded sample of ``docs``; only labels outside the held-out fold are read.

    Without any confirmed toxic text the model gives every text the score 0.
    """
    sample = draw(docs, labels, label)
    if sample is None:
        return ToxicityModel({}, -math.inf)

    def described(batches):
        for b in slices(batches):
            features = [list(text_features(t)) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("positive"), pa.array(features, pa.list_(pa.string()))], ["positive", "features"]
            )

    examples = stored(sample.texts.mapInArrow(described, "positive boolean, features array<string>"), "toxicity-features")
    sizes = {r["positive"]: r["count"] for r in examples.groupBy("positive").count().collect()}
    n_pos, n_all = sizes.get(True, 0), sizes.get(False, 0)
    if not n_pos or not n_all:
        return ToxicityModel({}, -math.inf)
    counts = (
        examples.select("positive", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count_if("positive").alias("toxic"), F.count_if(~F.col("positive")).alias("other"))
    )
    lift = (F.col("toxic") / n_pos) / ((F.col("other") + 1) / (n_all + 1))
    chosen = (
        counts.where((F.col("toxic") >= MIN_TEXTS) & (lift >= MIN_LIFT))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "feature")
        .limit(MAX_FEATURES)
    )
    index = {r["feature"]: i for i, r in enumerate(chosen.select("feature").collect())}

    def indexed(batches):
        for b in slices(batches):
            held = [[index[f] for f in fs if f in index] for fs in b.column("features").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("positive"), pa.array(held, pa.list_(pa.int64()))], ["positive", "held"]
            )

    rows = examples.mapInArrow(indexed, "positive boolean, held array<long>").collect()
    held = {kind: pu_learning.Examples.of([sorted(r["held"]) for r in rows if r["positive"] == kind]) for kind in (True, False)}
    weights = pu_learning.fit(held[True], held[False], len(index), sample.prior).tolist()
    return ToxicityModel(dict(zip(index, weights)), weights[-1])


class WordHits(dict):
    """For each word met so far, the features of the model that it holds."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        hits = self[word] = tuple(f for f in word_features(word) if f in self.weights)
        return hits


def scorer_of(model: ToxicityModel):
    """A function that makes the scoring function of a task."""

    def make_scorer():
        forget_caches()
        hits = WordHits(model.weights)

        def scorer(texts: list[str]) -> list[float]:
            if len(hits) > CACHE_WORDS:
                hits.clear()
            out = []
            for text in texts:
                held = {f for found in filter(None, map(hits.__getitem__, set(text.lower().split()))) for f in found}
                z = model.bias + math.fsum(model.weights[f] for f in held)
                out.append(1 / (1 + math.exp(-z)) if z > -700 else 0.0)
            return out

        return scorer

    return make_scorer


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.3) for every row's whole text.

    A null or empty text holds no telling word, so it gets the score of the
    bias.  Repeated rows and null ids give a row each; an empty table gives
    an empty result.  No other column is read.
    """
    return score_texts(docs, scorer_of(model), THRESHOLD)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that :func:`score_toxicity` does not predict to be toxic."""
    return rows_by_score(docs, scorer_of(model), lambda score: score < THRESHOLD)
