"""Best-fit packing of tokenized documents into sequences of fixed length.

A plan is made from the number of pieces of each length alone, at most one
number per length, so it costs the same for any corpus.  For each length,
longest first, the plan looks for one, two or three shorter lengths whose
sum is exactly the gap that is left, and uses that combination as often as
the counts allow.  What no combination completes goes, longest first, to
the open sequence with the smallest sufficient gap.  The pieces then take
their places by joining the plan on their length and their rank among the
pieces of that length.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import id_and_text, slices, stored
from ledgerlens.llm.tokens import library_encoder

# Pieces of one length that are numbered within one task.
RANK_GROUP = 200_000


class Place(NamedTuple):
    """``n`` pieces of one length, from rank ``first``, go to sequences ``sequence_id`` onwards."""

    length: int
    first: int
    n: int
    sequence_id: int
    offset: int


def exact_fill(left: np.ndarray, gap: int, top: int) -> list[int] | None:
    """One, two or three available lengths up to ``top`` that sum to ``gap``, longest first."""

    def pair(total: int, most: int, taken: int) -> list[int] | None:
        high = min(most, total - 1)
        low = (total + 1) // 2
        if high < low:
            return None
        longer = left[low : high + 1] > 0
        shorter = left[total - high : total - low + 1][::-1] > 0
        for a in (low + np.flatnonzero(longer & shorter)[::-1]).tolist():
            b = total - a
            need = 1 + (a == b)
            if left[a] >= need + (a == taken) and left[b] >= need + (b == taken):
                return [a, b]
        return None

    if gap <= top and left[gap] > 0:
        return [gap]
    if found := pair(gap, top, 0):
        return found
    for a in (1 + np.flatnonzero(left[1 : min(top, gap - 2) + 1])[::-1]).tolist():
        if 3 * a < gap:
            break
        if found := pair(gap - a, a, a):
            return [a, *found]
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[Place]:
    """Places for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns: list[tuple[list[int], int]] = []
    residual: list[tuple[int, int]] = []
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            left[length] -= 1
            rest = exact_fill(left, capacity - length, length) if length < capacity else []
            left[length] += 1
            if rest is None:
                residual.append((length, int(left[length])))
                left[length] = 0
                break
            pattern = [length, *rest]
            times = min(int(left[x]) // pattern.count(x) for x in set(pattern))
            for x in pattern:
                left[x] -= times
            patterns.append((pattern, times))
    # Open sequences by gap: each entry is a pattern so far and how many sequences have it.
    open_by_gap: list[list[tuple[list[int], int]]] = [[] for _ in range(capacity + 1)]
    for length, n in residual:
        while n:
            gap = next((g for g in range(length, capacity) if open_by_gap[g]), None)
            if gap is None:
                each = min(capacity // length, n)
                pattern, times = [length] * each, n // each
                n -= times * each
            else:
                pattern, available = open_by_gap[gap].pop()
                times = min(n, available)
                if available > times:
                    open_by_gap[gap].append((pattern, available - times))
                pattern = [*pattern, length]
                n -= times
            open_by_gap[capacity - sum(pattern)].append((pattern, times))
    patterns += [group for groups in open_by_gap for group in groups]

    places, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            places.append(Place(length, int(used[length]), times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return places


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every row's whole text followed by ``end_id``.

    Only longer documents are cut; their first piece takes the odd length.
    Columns: doc_id, piece, start, length, ids_crc32 (of little-endian
    32-bit ids), and the ids themselves when ``with_ids`` is set.  A null or
    empty text is the end id alone.
    """
    end = int(end_id).to_bytes(4, "little")

    def run(batches):
        encoder = library_encoder(tokenizer_file)
        for b in slices(batches):
            rows = []
            for doc_id, ids in zip(b.column("doc_id").to_pylist(), encoder.encode(b.column("text").to_pylist()), strict=True):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part))
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]]
            if with_ids:
                arrays.append(pa.array([np.frombuffer(x, "<i4") for x in columns[5]], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = "doc_id long, piece long, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return id_and_text(docs).mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read twice and must give the same rows each time (a stored
    table).  Places in a sequence are gapless from 0.  Equal rows get places
    of their own; an empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not length or not 0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = spark.createDataFrame(
        plan_packing(counts, capacity), "length long, first long, n long, sequence_id long, offset long"
    )
    # Rank within a length: number the rows of bounded groups, then add the sizes of earlier groups.
    keys = [c for c in pieces.columns if c not in ("length", "ids")]
    groups = spark.createDataFrame(
        [(length, 1 + n // RANK_GROUP) for length, n in counts.items()], "length long, groups long"
    )
    spread = pieces.join(F.broadcast(groups), "length").withColumn(
        "group", F.pmod(F.xxhash64(*keys), F.col("groups"))
    )
    sizes = spread.groupBy("length", "group").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "group").orderBy(*keys)
    ranked = (
        spread.withColumn("in_group", F.row_number().over(within) - 1)
        .join(bases, ["length", "group"])
        .withColumn("rank", F.col("base") + F.col("in_group"))
    )
    # The plan has a few rows per length, whatever the number of pieces.
    p = F.broadcast(plan).alias("p")
    at = F.col("r.rank") - F.col("p.first")
    return (
        ranked.alias("r")
        .join(p, (F.col("r.length") == F.col("p.length")) & (at >= 0) & (at < F.col("p.n")))
        .select(*[F.col(f"r.{c}") for c in pieces.columns], (F.col("p.sequence_id") + at).alias("sequence_id"), "p.offset")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every row's whole text into pieces and place each piece in a sequence."""
    return pack(stored(token_pieces(docs, tokenizer_file, capacity, end_id), "pieces"), capacity)
