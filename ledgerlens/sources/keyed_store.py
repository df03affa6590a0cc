"""Stored tables that are updated by key, with one list of current files for all of them.

A store is a folder with several tables.  Each has one large ``base`` and some
small ``changes``, all Parquet.  A row has a ``version``, and of each key only
the rows of its highest version count.  A change also holds one row without
values (``live`` is false) for every key it replaces, so a key can lose all rows.

The files that make up the tables are listed in a numbered record.  An update
writes new files and then the next record, which only one writer can create.
Readers see the whole update or nothing of it, and what a stopped update left
behind is listed nowhere.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import storage

# A table's changes are merged into its base once there are this many.
MOST_CHANGES = 8


@dataclass
class Files:
    """Files of a table; ``newest`` is the highest version in its base, if known."""

    key: str
    base: str
    changes: list[str] = field(default_factory=list)
    newest: int | None = None


@dataclass
class State:
    """One record: the files of each table, and notes of the job that updates them."""

    number: int
    tables: dict[str, Files]
    notes: dict


def load(spark: SparkSession, root: str) -> State | None:
    """The newest state of a store, or None if there is no store yet."""
    names = [n for n in storage.list_names(spark, f"{root}/records") if n.endswith(".json")]
    if not names:
        return None
    record = json.loads(storage.read_text(spark, f"{root}/records/{names[-1]}"))
    return State(record["number"], {n: Files(**t) for n, t in record["tables"].items()}, record["notes"])


def commit(spark: SparkSession, root: str, state: State) -> None:
    """Make ``state`` current; fails if another writer has done the same step."""
    record = {"number": state.number, "tables": {n: vars(t) for n, t in state.tables.items()}, "notes": state.notes}
    if not storage.create_if_absent(spark, f"{root}/records/{state.number:010d}.json", json.dumps(record)):
        raise RuntimeError(f"another writer has updated {root}; run this update again")


def write(rows: DataFrame, root: str, table: str) -> str:
    """Store rows in new files, which no state lists yet; returns their folder's name."""
    name = f"{table}/{storage.run_id()}"
    rows.write.parquet(f"{root}/{name}")
    return name


def with_marks(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` as a change that replaces all ``keys`` (one row each, with their ``version``)."""
    marks = keys.select(key, "version", F.lit(False).alias("live"))
    return rows.withColumn("live", F.lit(True)).unionByName(marks, allowMissingColumns=True)


def _newest(base: DataFrame, changes: DataFrame, key: str, newest: int | None) -> DataFrame:
    """Rows of each key's highest version.

    The base is joined once, with one row per changed key.  Only if it may hold
    newer versions than a change are its own keys and versions compared before.
    """
    versions = changes.select(key, "version")
    if newest is None or (versions.agg(F.min("version")).first()[0] or 0) <= newest:
        changed = base.join(changes.select(key).distinct(), key, "left_semi").select(key, "version")
        versions = changed.unionByName(versions)
    highest = versions.groupBy(key).agg(F.max("version").alias("highest"))
    kept = base.join(highest.hint("shuffle_hash"), key, "left").where(F.col("highest").isNull() | (F.col("version") == F.col("highest")))
    return kept.drop("highest").unionByName(changes.join(highest, key).where("version = highest").drop("highest"))


def read(spark: SparkSession, root: str, files: Files, keys: DataFrame | None = None, marks: bool = False) -> DataFrame:
    """Current rows of a table, or of some ``keys`` of it; with ``marks``, also the rows without values."""

    def part(*names: str) -> DataFrame:
        rows = spark.read.parquet(*[f"{root}/{n}" for n in names])
        return rows if keys is None else rows.join(keys, files.key, "left_semi")

    rows = _newest(part(files.base), part(*files.changes), files.key, files.newest) if files.changes else part(files.base)
    return rows if marks else rows.where("live").drop("live")


def read_changed(spark: SparkSession, root: str, files: Files) -> DataFrame:
    """Current rows of the keys in the last change; the base is left alone if all their versions are newer."""
    last = spark.read.parquet(f"{root}/{files.changes[-1]}")
    keys = last.select(files.key).distinct()
    lowest = last.agg(F.min("version")).first()[0]
    if files.newest is None or lowest is None or lowest <= files.newest:
        return read(spark, root, files, keys)
    rows = spark.read.parquet(*[f"{root}/{n}" for n in files.changes]).join(keys, files.key, "left_semi")
    highest = rows.groupBy(files.key).agg(F.max("version").alias("highest"))
    return rows.join(highest, files.key).where("version = highest and live").drop("highest", "live")


def compacted(spark: SparkSession, root: str, state: State) -> State:
    """``state`` with tables of many changes merged into new bases."""
    tables = {}
    for name, files in state.tables.items():
        if len(files.changes) >= MOST_CHANGES:
            base = write(read(spark, root, files, marks=True), root, name)
            newest = spark.read.parquet(f"{root}/{base}").agg(F.max("version")).first()[0]
            files = Files(files.key, base, newest=newest)
        tables[name] = files
    return State(state.number, tables, state.notes)
