"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, stored as Parquet, and passes
on the columns of ``documents``; the last one returns the place of every
piece in its sequence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import ngram_join, packing, pii, quality_classifier, toxicity
from ledgerlens.llm.queries import table, tokenizer_file
from ledgerlens.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.train(docs, table(spark, tables_dir, "labels"))
    return quality_classifier.only_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its word 5-grams."""
    return ngram_join.one_per_group(docs, n=5, threshold=0.8)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii.redact_column(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, tables_dir, "documents")
    base = f"{storage.shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
