"""Sinks: write-once tables, versioned report files and CSV exports.

Write-once tables are staged in a sibling folder and moved into place by the
one run whose record is there first, so runs at once or a stop mid-write
never leave a doubled or half-written table.

The targeting list has one fixed location: each run puts its list there and
moves the earlier one aside.  Dashboard exports and reports go to a new
version folder per run.  Earlier versions stay as history and are never
deleted by the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import storage

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


OWNER = "_owner"


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless a table is already there.  Returns True if written.

    The table is written beside ``path`` first.  A small record in ``path``,
    which only one run can create, names the copy that becomes the table, and
    its files are then moved in, the ``_SUCCESS`` marker last.  So of several runs at
    once, one table stays, and a run that stopped half-way is finished by the
    next one.  A table that came from elsewhere is left as it is.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    owner = f"{path}/{OWNER}"
    if not storage.exists(spark, owner):
        if storage.exists(spark, path) and storage.has_data(spark, path):
            return False
        staging = f"{path}.staging-{storage.run_id()}"
        df.write.format(fmt).mode("errorifexists").save(staging)
        if storage.create_if_absent(spark, owner, staging.rsplit("/", 1)[1]):
            _move_in(spark, staging, path)
            return True
        storage.delete_own(spark, staging)
    if not storage.is_complete(spark, path):
        _move_in(spark, f"{path.rsplit('/', 1)[0]}/{storage.read_text(spark, owner)}", path)
    return False


def _move_in(spark: SparkSession, staging: str, path: str) -> None:
    """Move a finished table's files to ``path``; another run may be doing the same."""
    for name in sorted(storage.list_names(spark, staging), key=lambda n: n == "_SUCCESS"):
        if not storage.rename(spark, f"{staging}/{name}", f"{path}/{name}") and not storage.exists(spark, f"{path}/{name}"):
            raise RuntimeError(f"could not move {staging}/{name} to {path}")


def write_raw(raw: DataFrame, path: str) -> bool:
    """Store the combined raw log once."""
    return write_once(raw, path)


def write_clean(clean: DataFrame, path: str) -> bool:
    """Store the cleaned log once."""
    return write_once(clean, path)


def replace_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV to ``path``, in the frame's order.

    A finished write takes the place of what was there, which is kept beside
    it under a name with ``.replaced-``.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    run = storage.run_id()
    csv_writer(df.write.mode("errorifexists")).csv(f"{path}.staging-{run}")
    if storage.exists(spark, path) and not storage.rename(spark, path, f"{path}.replaced-{run}"):
        raise RuntimeError(f"could not move the earlier {path} aside")
    if not storage.rename(spark, f"{path}.staging-{run}", path):
        raise RuntimeError(f"could not put the new table in place at {path}")


def csv_writer(writer):
    """Header CSV options: quotes escaped by doubling, text kept exactly (no trimming)."""
    return (
        writer.option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("escape", '"')
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` as Parquet into a new ``attempt=<id>`` folder under ``folder``.

    Used for per-micro-batch outputs: a replayed micro-batch writes a second
    attempt with the same content instead of removing the first.
    """
    out = f"{folder.rstrip('/')}/attempt={storage.run_id()}"
    df.write.mode("errorifexists").parquet(out)
    return out


def finished_attempts(spark: SparkSession, root: str) -> list[str]:
    """One finished attempt folder per epoch folder under ``root`` (the earliest)."""
    paths = []
    for epoch_dir in storage.list_dirs(spark, root):
        for attempt in storage.list_dirs(spark, f"{root.rstrip('/')}/{epoch_dir}"):
            path = f"{root.rstrip('/')}/{epoch_dir}/{attempt}"
            if storage.is_complete(spark, path):
                paths.append(path)
                break
    return paths


def read_attempts(spark: SparkSession, root: str) -> DataFrame | None:
    """All epochs under ``root``, one attempt each; epoch folders become a column."""
    paths = finished_attempts(spark, root)
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths).drop("attempt")
