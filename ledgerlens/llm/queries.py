"""The operators applied to the ``documents``, ``labels`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe,
    embedding_dedup,
    embedding_whitening,
    lm_scoring,
    ngram_join,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_store,
    tokenizer_alignment,
    toxicity,
)


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind and digests of the spans."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents"))

    def joined(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*pii.BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model fitted on part of the labels."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, table(spark, tables_dir, "labels")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word trigrams."""
    found = ngram_join.gram_components(table(spark, tables_dir, "documents"), n=3, threshold=0.9)
    return found.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into pieces and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(), capacity=2048)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted on part of the labels."""
    docs = table(spark, tables_dir, "documents")
    return quality_classifier.score_quality(docs, quality_classifier.train(docs, table(spark, tables_dir, "labels")))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return bpe.round_trip_digests(table(spark, tables_dir, "documents"), tokenizer_file())


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the token files written from all documents."""
    return token_store.token_index(table(spark, tables_dir, "documents"), tokenizer_file())


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return embedding_dedup.cosine_components(table(spark, tables_dir, "embeddings"), threshold=0.98)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of the other documents."""
    docs = table(spark, tables_dir, "documents")
    return lm_scoring.score_texts(docs, lm_scoring.train(docs))


def rule_based_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere too."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = F.col("repeats_removed")
    removed = F.aggregate(cut["spans"], F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["begin"])
    return repeated_passages.remove_repeats(docs, min_bytes=200).select(
        "doc_id",
        cut["n_bytes"].alias("n_bytes"),
        removed.alias("n_removed"),
        F.size(cut["spans"]).cast("long").alias("n_spans"),
        cut["kept_sha256"].alias("kept_sha256"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding, one row each."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    whitened, model = embedding_whitening.whiten(vectors, components=16)
    shares = [float(v / model.total_variance) for v in model.values] if model else []
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align on every document, and how usual their links are."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokenizer_alignment.align_documents(docs, tokenizer_file(), pieces).drop("text")
