"""Readers of invoice-line logs.

All readers return the declared raw types, whatever the storage: Parquet
columns are cast, text columns are parsed strictly.  Column selection is
by name, so extra columns in the source do not disturb the raw layout and
Parquet scans read only the columns a query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import parsing
from ledgerlens.sources import storage
from ledgerlens.schema import RAW_COLUMNS, RAW_NAMES, TEXT_COLUMNS


def cast_to_raw(df: DataFrame) -> DataFrame:
    """Cast the raw columns to their declared types, keeping extra columns in place."""
    types = dict(RAW_COLUMNS)
    missing = [n for n in RAW_NAMES if n not in df.columns]
    if missing:
        raise ValueError(f"invoice log lacks columns: {sorted(missing)}")
    cols: list[Column] = []
    for name in df.columns:
        if name in types:
            c = F.col(name)
            if name == "customer_id":
                # NaN is a missing id, never a number.
                c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
            cols.append(c.cast(types[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def read_parquet_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet invoice log into the declared raw schema, keeping extra columns."""
    # Tables cached from earlier files of the same path would give old results.
    spark.catalog.refreshByPath(path)
    return cast_to_raw(spark.read.parquet(path))


def parse_text_log(text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw columns from an all-text log, with NULL for unreadable values.

    ``keep`` names extra columns to carry in front of the raw ones.
    """
    typed = {name: fn(F.col(name)) for name, fn, _ in parsing.PARSERS}
    cols = [F.col(k) for k in keep]
    for name in RAW_NAMES:
        if name in typed:
            cols.append(typed[name].alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return text.select(*cols)


def with_parse_status(text: DataFrame) -> DataFrame:
    """Adds ``reason``: the first unreadable field (NULL when the row parses)."""
    reason = F.lit(None).cast("string")
    for name, fn, label in reversed(parsing.PARSERS):
        reason = F.when(parsing.unreadable(F.col(name), fn(F.col(name))), F.lit(label)).otherwise(reason)
    return text.withColumn("reason", reason)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a header text log with every column as text.

    Quoted fields may hold quotes and line breaks (``multi_line``).  A
    multi-line file cannot be split, so large deliveries should arrive as
    many files rather than one.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_log(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a header text invoice log: raw columns by name, parsed to raw types."""
    text = read_csv_text(spark, path, multi_line)
    missing = [n for n in RAW_NAMES if n not in text.columns]
    if missing:
        raise ValueError(f"text log lacks columns: {sorted(missing)}")
    return parse_text_log(text)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    return storage.exists(spark, path)


def load_transactions(spark: SparkSession, path: str, fallback: str | None = None) -> DataFrame:
    """Read the full log at ``path`` if it exists, else ``fallback``.

    A location ending in ``.parquet`` is read as Parquet, any other as a
    header text log.  Works on any Hadoop file system.
    """
    chosen = path
    if not path_exists(spark, path):
        if fallback is None or not path_exists(spark, fallback):
            raise FileNotFoundError(f"neither {path!r} nor fallback {fallback!r} exists")
        chosen = fallback
    if chosen.rstrip("/").endswith(".parquet"):
        return read_parquet_log(spark, chosen)
    text = read_csv_text(spark, chosen)
    return parse_text_log(text, keep=tuple(c for c in text.columns if c not in RAW_NAMES))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_log(spark, f"{tables_dir.rstrip('/')}/invoice_lines.parquet")


__all__ = [
    "TEXT_COLUMNS",
    "cast_to_raw",
    "load_transactions",
    "parse_text_log",
    "path_exists",
    "read_csv_log",
    "read_csv_text",
    "read_invoice_lines",
    "read_parquet_log",
    "read_table",
    "with_parse_status",
]
