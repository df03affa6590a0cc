"""Exact global positions, tiles and ranks without a single-partition window.

A window with an ORDER BY and no PARTITION BY sends every row to one
task.  Instead, rows are assigned to ordered range buckets, each bucket is
ordered by its own window task, and a tiny per-bucket table of counts and
sums supplies the offsets of the buckets before it.  The results equal
those of the global window exactly; the buckets only spread the work.

Bucket boundaries come from a bounded random sample of the sort keys.
They are embedded in the plan as literals and assigned with a balanced
binary search of comparisons, so every evaluation buckets rows the same
way and each row pays O(log buckets) comparisons.  Because the sort keys
include a unique tie-breaker, even a value shared by a third of all rows
is split across buckets.
"""

from __future__ import annotations

import decimal
import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_money
from ledgerlens.functions.numeric import MONEY_TYPE
from ledgerlens.sources import storage

SAMPLE_PER_BUCKET = 32
SAMPLE_SEED = 7


@dataclass(frozen=True)
class SortKey:
    column: str
    descending: bool = False


def _order(keys: list[SortKey]) -> list[Column]:
    return [F.desc(k.column) if k.descending else F.asc(k.column) for k in keys]


def _compare(a: tuple, b: tuple, keys: list[SortKey]) -> int:
    for x, y, k in zip(a, b, keys):
        if x != y:
            less = x < y
            if k.descending:
                less = not less
            return -1 if less else 1
    return 0


def _split_at_or_before(split: tuple, keys: list[SortKey]) -> Column:
    """Column predicate: the literal ``split`` tuple sorts at or before the row."""
    expr: Column | None = None
    for value, key in reversed(list(zip(split, keys))):
        col, lit = F.col(key.column), F.lit(value)
        if expr is None:
            expr = (col <= lit) if key.descending else (col >= lit)
        else:
            after = (col < lit) if key.descending else (col > lit)
            expr = after | ((col == lit) & expr)
    assert expr is not None
    return expr


def _bucket_expr(splits: list[tuple], keys: list[SortKey]) -> Column:
    """Number of splits at or before the row: the row's bucket, by binary search."""

    def search(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_split_at_or_before(splits[mid], keys), search(mid + 1, hi)).otherwise(
            search(lo, mid)
        )

    return search(0, len(splits))


def plan_buckets(df: DataFrame, key_sets: list[list[SortKey]]) -> list[list[tuple]]:
    """Split points for each key set, from one bounded random sample of the rows.

    There are as many buckets as shuffle partitions, at every input size.  The
    sample holds at most ``SAMPLE_PER_BUCKET`` rows a bucket, of the key
    columns only.
    """
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = SAMPLE_PER_BUCKET * n_buckets
    names: list[str] = []
    for keys in key_sets:
        for k in keys:
            if k.column not in names:
                names.append(k.column)
    rows = df.select(*names).orderBy(F.rand(SAMPLE_SEED)).limit(size).collect()
    out = []
    for keys in key_sets:
        idx = [names.index(k.column) for k in keys]
        sample = [tuple(r[i] for i in idx) for r in rows]
        if any(v is None for t in sample for v in t):
            raise ValueError(f"sort keys {[k.column for k in keys]} must not be NULL")
        sample.sort(key=functools.cmp_to_key(lambda a, b: _compare(a, b, keys)))
        splits: list[tuple] = []
        for i in range(1, n_buckets if sample else 1):
            s = sample[(i * len(sample)) // n_buckets]
            if not splits or _compare(splits[-1], s, keys) < 0:
                splits.append(s)
        out.append(splits)
    return out


def _lookup(values: list, bucket: Column, cast: str | None = None) -> Column:
    """``values[bucket]`` from a literal array (one entry per bucket)."""
    lits = [F.lit(v) if cast is None else F.lit(v).cast(cast) for v in values]
    return F.element_at(F.array(*lits), bucket + F.lit(1))


def with_positions(df: DataFrame, orders: dict[str, list[SortKey]]) -> tuple[DataFrame, int]:
    """Adds one 0-based global position column per named order.

    Each order must be total (end with a unique key).  Returns the frame and
    the row count.  The input is evaluated three times (sample, counts,
    result), so persist it first when it is expensive.
    """
    names = list(orders)
    splits = plan_buckets(df, [orders[n] for n in names])
    bucketed = df.withColumns(
        {f"__bucket_{i}": _bucket_expr(splits[i], orders[n]) for i, n in enumerate(names)}
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("o"), F.col(f"__bucket_{i}").alias("b")) for i in range(len(names))])
    )
    stats = (
        bucketed.select(pairs.alias("ob"))
        .groupBy(F.col("ob.o").alias("o"), F.col("ob.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    counts: dict[int, dict[int, int]] = {i: {} for i in range(len(names))}
    for row in stats:
        counts[row["o"]][row["b"]] = row["n"]
    total = sum(counts[0].values()) if names else 0
    out = bucketed
    for i, name in enumerate(names):
        n_b = len(splits[i]) + 1
        offsets, acc = [], 0
        for b in range(n_b):
            offsets.append(acc)
            acc += counts[i].get(b, 0)
        bucket = F.col(f"__bucket_{i}")
        w = Window.partitionBy(bucket).orderBy(*_order(orders[name]))
        out = out.withColumn(
            name, (_lookup(offsets, bucket, "long") + F.row_number().over(w) - F.lit(1)).cast("long")
        )
    return out.drop(*[f"__bucket_{i}" for i in range(len(names))]), total


def tile_of_position(position: Column, n: int, k: int) -> Column:
    """Equal-count tile (1..k) of a 0-based position among n rows.

    The first ``n mod k`` tiles hold one extra row, as SQL NTILE does.
    """
    q, r = divmod(n, k)
    big = r * (q + 1)
    first = F.floor(position / F.lit(q + 1)) + F.lit(1)
    rest = F.lit(r) + F.floor((position - F.lit(big)) / F.lit(max(q, 1))) + F.lit(1)
    return F.when(position < F.lit(big), first).otherwise(rest).cast("long")


def with_rank_and_running_sum(
    df: DataFrame, value: str, tie: str, rank_out: str, running_out: str
) -> tuple[DataFrame, int, decimal.Decimal]:
    """Global descending rank of ``value`` and its exact running sum.

    ``rank_out`` is 1 + the number of rows with a strictly greater value
    (ties share a rank, gaps follow).  ``running_out`` is the exact decimal
    sum of ``value`` over rows ordered by value descending, then ``tie``
    ascending, up to and including the row.  Buckets split on (value, tie),
    so a large tie group may span buckets; the per-bucket table records how
    many rows equal to a bucket's first value lie in earlier buckets.
    Returns the frame, the row count and the exact grand total.
    """
    keys = [SortKey(value, True), SortKey(tie)]
    (splits,) = plan_buckets(df, [keys])
    bucket = F.col("__bucket")
    bucketed = df.withColumn("__bucket", _bucket_expr(splits, keys))
    per_value = bucketed.groupBy("__bucket", value).agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_money(F.col(value))).alias("s")
    )
    stats = {
        r["__bucket"]: r
        for r in per_value.groupBy("__bucket")
        .agg(
            F.sum("n").alias("n"),
            F.sum("s").alias("s"),
            F.max(value).alias("first_value"),
            F.min(value).alias("last_value"),
            F.min_by("n", value).alias("n_last_value"),
        )
        .collect()
    }
    n_b = len(splits) + 1
    offsets, sum_offsets, first_values, equal_before = [], [], [], []
    count, running = 0, decimal.Decimal(0)
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        for b in range(n_b):
            offsets.append(count)
            sum_offsets.append(str(running))
            st = stats.get(b)
            first = st["first_value"] if st is not None else None
            first_values.append(first)
            eq = 0
            if first is not None:
                for j in range(b - 1, -1, -1):
                    prev = stats.get(j)
                    if prev is None:
                        continue
                    if prev["last_value"] != first:
                        break
                    eq += prev["n_last_value"]
                    if prev["first_value"] != first:
                        break
            equal_before.append(eq)
            if st is not None:
                count += st["n"]
                running += st["s"]
    by_value = Window.partitionBy(bucket).orderBy(F.desc(value))
    by_value_then_tie = Window.partitionBy(bucket).orderBy(F.desc(value), F.asc(tie)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    adjust = F.when(
        F.col(value) == _lookup(first_values, bucket, "double"), _lookup(equal_before, bucket, "long")
    ).otherwise(F.lit(0))
    out = bucketed.withColumns(
        {
            rank_out: (_lookup(offsets, bucket, "long") - adjust + F.rank().over(by_value)).cast("long"),
            running_out: (
                _lookup(sum_offsets, bucket, MONEY_TYPE)
                + F.sum(exact_money(F.col(value))).over(by_value_then_tie)
            ).cast(MONEY_TYPE),
        }
    )
    return out.drop("__bucket"), count, running


def with_tiles_in_groups(df: DataFrame, group: str, tiles: dict[str, list[SortKey]], k: int) -> DataFrame:
    """Adds equal-count tiles 1..``k`` within each group, one column per named order.

    A window per group would put each group into one task.  Here one sort over
    (group, order) is spread over range partitions; a row's position in its group
    is its place in the partition, plus the rows of earlier partitions, less those
    of earlier groups.  Orders must be total and groups not NULL.  There may be
    many groups, but their sizes are broadcast.  Each sorted table is
    checkpointed, since places must not change between its uses.
    """
    storage.shared_dir(df.sparkSession)
    before = Window.orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    for name, keys in tiles.items():
        order = [F.asc(group), *_order(keys)]
        placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
        placed = placed.withColumn("__place", F.monotonically_increasing_id()).checkpoint()
        # The upper bits of the place are the partition, the lower 33 the row in it.
        placed = placed.withColumn("__part", F.shiftright("__place", 33))

        def counted(column: str, size: str, earlier: str, placed: DataFrame = placed) -> DataFrame:
            sizes = placed.groupBy(F.col(column).alias("__of")).agg(F.count(F.lit(1)).alias(size))
            return F.broadcast(
                sizes.select(F.col("__of").alias(column), size, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(earlier))
            )

        placed = placed.join(counted("__part", "__rows", "__rows_before"), "__part").join(counted(group, "__n", "__n_before"), group)
        position = F.expr("__place - shiftleft(__part, 33) + __rows_before - __n_before")
        placed = placed.withColumn("__position", position)
        # The first n mod k tiles hold one row more than the others.
        tile = F.expr(
            f"""if(__position < (__n % {k}) * (__n div {k} + 1),
                   __position div (__n div {k} + 1),
                   __n % {k} + (__position - (__n % {k}) * (__n div {k} + 1)) div greatest(__n div {k}, 1)) + 1"""
        )
        df = placed.withColumn(name, tile.cast("long")).select(*df.columns, name)
    return df
