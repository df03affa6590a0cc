"""The bounded samples on which the text classifiers are fitted."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import id_and_text, in_fold, slices, stored

# At most this many documents of each kind are read to fit a classifier.
MAX_POSITIVE = 4_000
MAX_UNLABELLED = 8_000
FOLDS = 4


class TrainingSample(NamedTuple):
    """``texts`` has columns text and positive; ``prior`` is the estimated share of positives."""

    texts: DataFrame
    prior: float


def draw(docs: DataFrame, labels: DataFrame, label: str) -> TrainingSample | None:
    """Confirmed positives and unlabelled documents outside the held-out fold, or None without positives.

    Rows are drawn by a hash of their id, so the sample does not depend on
    partitioning.  The class prior is the share of positives among the labels
    outside the held-out fold.  Null and contradictory labels are ignored.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & ~in_fold(F.col("doc_id"), FOLDS))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).alias("low"), F.max(label).alias("high"))
        .where("low = high and doc_id is not null")
    )
    n, positive = known.agg(F.count("*"), F.coalesce(F.sum("high"), F.lit(0))).first()
    if not positive:
        return None
    order = F.xxhash64("doc_id")
    chosen = known.where("high = 1").select("doc_id").orderBy(order, "doc_id").limit(MAX_POSITIVE)
    others = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"))
        .where(F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), FOLDS))
        .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
        .limit(MAX_UNLABELLED)
        .distinct()
    )
    # One row per sampled id: whether it serves as a positive, as an unlabelled example, or both.
    ids = (
        chosen.select("doc_id", F.lit(True).alias("positive"))
        .unionByName(others.select("doc_id", F.lit(False).alias("positive")))
    )
    texts = id_and_text(docs).join(F.broadcast(ids), "doc_id").select("text", "positive")
    # One label less than certain either way keeps the prior inside (0, 1).
    return TrainingSample(stored(texts, "training-sample"), (positive + 0.5) / (n + 1))


def score_texts(docs: DataFrame, make_scorer, threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted for every row's whole text.

    ``make_scorer()`` runs once a task and returns a function from a list of
    texts to their scores.
    """

    def run(batches):
        scorer = make_scorer()
        for b in slices(batches):
            scores = pa.array(scorer(b.column("text").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), scores], ["doc_id", "score"])

    scored = id_and_text(docs).mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def rows_by_score(docs: DataFrame, make_scorer, accepts) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a score that ``accepts`` takes."""
    at = docs.columns.index("text")

    def run(batches):
        scorer = make_scorer()
        for b in slices(batches):
            scores = scorer([t or "" for t in b.column(at).to_pylist()])
            yield b.filter(pa.array([bool(accepts(s)) for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
