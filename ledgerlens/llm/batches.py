"""Small helpers shared by the operators: Arrow batches and stored tables."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources import storage

# Rows handled at once inside a task, so that Python never holds a whole Arrow batch as objects.
SLICE_ROWS = 256
# Folders of tables stored in this run, while the tables are in use.
STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


# What this Python worker remembers from earlier tasks, by name; one operator's at a time.
REMEMBERED: dict[tuple, object] = {}


def remembered(name: tuple, make: Callable[[], object]) -> object:
    """A cache that stays in the Python worker between tasks, until another one is asked for."""
    if name not in REMEMBERED:
        forget_caches()
        REMEMBERED[name] = make()
    return REMEMBERED[name]


def forget_caches() -> None:
    """Free what other operators left in this Python worker, before work that needs the memory."""
    if REMEMBERED:
        REMEMBERED.clear()
        gc.collect()
    pa.default_memory_pool().release_unused()


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that text operators read, under fixed names; a null text is empty."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs a re-read and not a recomputation.
    """
    spark = df.sparkSession
    path = f"{storage.shared_dir(spark)}/ledgerlens-steps/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    STORED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables of this run that ``stored`` wrote, once nothing reads them any more."""
    for table in tables:
        path = STORED.pop(table, None)
        if path:
            storage.delete_own(table.sparkSession, path)


def in_fold(id_column: Column, folds: int, fold: int = 2) -> Column:
    """True for ids whose crc32 (of the id as text) falls in ``fold`` of ``folds``; false for null."""
    crc = F.crc32(id_column.cast("string").cast("binary"))
    return F.coalesce(F.pmod(crc, F.lit(folds)) == fold, F.lit(False))
