"""Removes passages that occur more than once in a corpus, byte for byte.

A byte is removed if a string of ``min_bytes`` bytes that covers it also
starts anywhere else, in the same text or in another.

1. Meeting places.  Each string has a key: the least hash of its 64-byte
   substrings.  Equal strings have equal keys, and neighbouring strings mostly
   share one, so a text is cut into pieces, each a run of starts with one key.
   Only keys found twice matter, and pieces that may repeat a string of their own.  Pieces with equal bytes are compared once and
   carry their number as a weight.
2. Common prefixes.  The pieces of a key meet in one block.  There, a
   Burrows-Wheeler transform is expanded breadth first: intervals of suffixes
   that share a prefix are extended backwards by one symbol at a time, which
   finds the borders between neighbouring suffixes by increasing length of
   their common prefix.  The expansion stops at ``min_bytes``; suffixes with no
   border between them share at least that much.
3. The pieces of a key that has more of them than a block takes get new keys from
   longer substrings, up to whole strings, whose keys have one content each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from ledgerlens.llm.batches import discard, slices, stored
from ledgerlens.llm.heavy_keys import match

# Bytes hashed together for a first key.
KEY_BYTES = 64
# Bytes of a long text looked at together.
TEXT_BLOCK = 1 << 20
# A block of pieces is expanded once it has this many bytes.
BLOCK_BYTES = 400_000
# Pieces of one key that fit into a block; with the bytes above they stay below 2**21 bytes.
KEY_PIECES = 4096
BYTE_HASHES = np.random.default_rng(64).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

PIECE = "key long, content long, first long, n_starts long, again boolean"


def sliding_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` bytes in a row."""
    hashes, factor, done = BYTE_HASHES[data], np.full(1, 0x9E3779B97F4A7C15, np.uint64), 1
    while done < width:
        step = min(done, width - done)
        hashes = hashes[:-step] * factor + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        factor, done = factor * factor, done + step
    return hashes


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cut_pieces(data: np.ndarray, min_bytes: int, key_bytes: int = KEY_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and key of each piece of a text."""
    if len(data) < min_bytes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width = min_bytes - key_bytes + 1
    keys = sliding_least(sliding_hashes(data, key_bytes), width)
    runs = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(runs, len(keys)))
    # A text with a period has endless runs, which may be cut anywhere.
    parts = -(-sizes // width)
    offset = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * width
    first = np.repeat(runs, parts) + offset
    return first, np.minimum(width, np.repeat(sizes, parts) - offset), keys[first]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text``, read as a ring, by the ``depth`` symbols that follow; at most 2**21."""
    n = len(text)
    ring = np.resize(text, n + 8)
    key, known = np.zeros(n, np.uint64), 8
    for i in range(8):
        key = key << np.uint64(8) | ring[i : i + n]
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        ranks = np.empty(n, np.uint64)
        ranks[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        far = min(2 * known, depth - known)
        near = min(known, far)
        key = ranks << np.uint64(42) | np.roll(ranks, -near) << np.uint64(21) | np.roll(ranks, -far)
        known += far


def groups_by_prefix(text: np.ndarray, depth: int) -> np.ndarray:
    """A number for each position; two are equal where the next ``depth`` symbols are (``text`` is a ring)."""
    n = len(text)
    order = suffix_order(text, depth)
    transform = text[order - 1]
    # forward[i]: the row of the suffix that starts one symbol after that of row i; back is its inverse.
    forward = np.argsort(transform, kind="stable").astype(np.int32)
    back = np.empty(n, np.int32)
    back[forward] = np.arange(n, dtype=np.int32)
    symbols = transform[forward]
    symbol_starts = np.concatenate([[True], symbols[1:] != symbols[:-1], [True]])
    forward = np.append(forward, np.int32(n))
    # Borders found so far: the row starts a new prefix of the length reached, or a shorter one.
    border = symbol_starts.copy()
    lows = np.flatnonzero(border[:n]).astype(np.int32)
    highs = np.append(lows[1:], np.int32(n))
    for _ in range(1, depth):
        if not len(lows):
            break
        sizes = highs - lows
        ends = np.cumsum(sizes)
        steps = np.ones(int(ends[-1]), np.int32)
        steps[0] = lows[0]
        steps[ends[:-1]] = lows[1:] - highs[:-1] + 1
        longer = back[np.cumsum(steps, dtype=np.int32)]
        # Within an interval, rows with one symbol before them lead to one interval of longer prefixes.
        begins = (forward[longer - 1] < np.repeat(lows, sizes)) | symbol_starts[longer]
        stops = (forward[longer + 1] >= np.repeat(highs, sizes)) | symbol_starts[longer + 1]
        lows, highs = np.sort(longer[begins]), np.sort(longer[stops]) + 1
        new = ~border[lows]
        lows, highs = lows[new], highs[new]
        border[lows] = True
    groups = np.empty(n, np.int64)
    groups[order] = np.cumsum(border[:n])
    return groups


def repeated_in_block(pieces: list[bytes], weights: list[int], min_bytes: int) -> list[list[tuple[int, int]]]:
    """For each piece, the runs of starts (end exclusive) whose strings occur twice or more in the block."""
    lengths = np.array([len(p) for p in pieces])
    ends = np.cumsum(lengths)
    groups = groups_by_prefix(np.frombuffer(b"".join(pieces), np.uint8), min_bytes)
    # Strings that begin near the end of a piece would run into the next one: they count nothing.
    inside = np.arange(ends[-1]) <= np.repeat(ends - min_bytes, lengths)
    found = np.bincount(groups, np.repeat(weights, lengths) * inside)[groups] >= 2
    change = np.flatnonzero(np.diff(np.concatenate([[False], found & inside, [False]]).astype(np.int8)))
    runs: list[list[tuple[int, int]]] = [[] for _ in pieces]
    for a, b in change.reshape(-1, 2).tolist():
        i = int(np.searchsorted(ends, a, side="right"))
        begin = int(ends[i] - lengths[i])
        runs[i].append((a - begin, b - begin))
    return runs


def _rows(docs: DataFrame, text_col: str) -> DataFrame:
    """``doc`` (all columns), ``text`` as bytes, and two hashes that tell rows apart even if ids repeat or are null."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    ids = [F.col(c) for c in docs.columns if c == "doc_id"]
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(
        doc.alias("doc"), text.alias("text"), F.xxhash64(text, *ids).alias("row_a"), F.xxhash64(F.lit(1), text, *ids).alias("row_b")
    )


def may_repeat(piece: bytes, min_bytes: int, key_bytes: int = KEY_BYTES) -> bool:
    """False if all strings of ``min_bytes`` in a piece surely differ.

    Two equal strings that start ``p`` bytes apart give everything between them the
    period ``p``.  A piece is so short that this always takes in the ``key_bytes`` probed here.
    """
    return piece.find(piece[min_bytes - key_bytes : min_bytes], min_bytes - key_bytes + 1) >= 0


def _all_pieces(rows: DataFrame, min_bytes: int) -> DataFrame:
    def run(batches):
        for b in slices(batches):
            out: list[list[np.ndarray]] = [[], [], [], [], [], []]
            for i, text in enumerate(b.column("text").to_pylist()):
                for at in range(0, len(text) - min_bytes + 1, TEXT_BLOCK):
                    part = text[at : at + TEXT_BLOCK + min_bytes - 1]
                    first, n_starts, keys = cut_pieces(np.frombuffer(part, np.uint8), min_bytes)
                    spans = zip(first.tolist(), (first + n_starts + min_bytes - 1).tolist(), strict=True)
                    pieces = [part[x:y] for x, y in spans]
                    content = np.array([xxhash.xxh3_64_intdigest(p) for p in pieces], np.uint64)
                    again = np.array([may_repeat(p, min_bytes) for p in pieces], bool)
                    found = [np.full(len(first), i), keys.view(np.int64), content.view(np.int64), first + at, n_starts, again]
                    for column, values in zip(out, found, strict=True):
                        column.append(values)
            if out[0]:
                of, *columns = (np.concatenate(c) for c in out)
                rows_of = [b.column(name).take(pa.array(of)) for name in ("row_a", "row_b")]
                yield pa.RecordBatch.from_arrays([*rows_of, *map(pa.array, columns)], names)

    names = ["row_a", "row_b", "key", "content", "first", "n_starts", "again"]
    return rows.mapInArrow(run, f"row_a long, row_b long, {PIECE}")


def _with_bytes(rows: DataFrame, pieces: DataFrame, min_bytes: int) -> DataFrame:
    """``pieces`` (distinct contents with the row and place of one copy) with their bytes."""
    wanted = pieces.groupBy("row_a", "row_b").agg(F.collect_list(F.struct("key", "content", "weight", "first", "n_starts")).alias("wanted"))

    def run(batches):
        for b in slices(batches):
            out = []
            for text, wanted in zip(b.column("text"), b.column("wanted").to_pylist(), strict=True):
                text = text.as_py()
                out += [(w["key"], w["content"], w["weight"], text[w["first"] : w["first"] + w["n_starts"] + min_bytes - 1]) for w in wanted]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["key", "content", "weight", "data"])

    found = rows.join(wanted, ["row_a", "row_b"]).select("text", "wanted")
    return found.mapInArrow(run, "key long, content long, weight long, data binary")


RUNS = "array<struct<begin:long,stop:long>>"


def _expand(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated starts of each piece, where all pieces of a key fit into a block."""

    def solve(block):
        runs = repeated_in_block([p[3] for p in block], [p[2] for p in block], min_bytes)
        kept = [(p[0], p[1], [{"begin": a, "stop": b} for a, b in r]) for p, r in zip(block, runs, strict=True) if r]
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("stop", pa.int64())]))
        columns = list(zip(*kept, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), kind], strict=True)], ["key", "content", "runs"])

    def run(batches):
        block, size, last = [], 0, None
        for b in slices(batches):
            for piece in zip(*(b.column(c).to_pylist() for c in ("key", "content", "weight", "data")), strict=True):
                if piece[:2] == last:  # the text came from two equal rows
                    continue
                if size >= BLOCK_BYTES and piece[0] != last[0]:
                    yield solve(block)
                    block, size = [], 0
                block.append(piece)
                size += len(piece[3])
                last = piece[:2]
        if block:
            yield solve(block)

    spark = pieces.sparkSession
    total = pieces.agg(F.sum(F.length("data"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (8 * BLOCK_BYTES))
    return pieces.repartition(parts, "key").sortWithinPartitions("key", "content").mapInArrow(run, f"key long, content long, runs {RUNS}")


def _recut(pieces: DataFrame, min_bytes: int, key_bytes: int) -> DataFrame:
    """Parts of pieces by keys of ``key_bytes``: ``part_key``, ``part``, its place ``at`` in the piece and its bytes."""

    def run(batches):
        for b in slices(batches):
            out = []
            for key, content, weight, data in zip(*(b.column(c).to_pylist() for c in ("key", "content", "weight", "data")), strict=True):
                first, n_starts, keys = cut_pieces(np.frombuffer(data, np.uint8), min_bytes, key_bytes)
                for at, n, part_key in zip(first.tolist(), n_starts.tolist(), keys.view(np.int64).tolist(), strict=True):
                    part = data[at : at + n + min_bytes - 1]
                    out.append((key, content, weight, at, part_key, xxhash.xxh3_64_intdigest(part) - (1 << 63), part))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 6 + [pa.binary()], strict=True)], names)

    names = ["key", "content", "weight", "at", "part_key", "part", "data"]
    return pieces.select("key", "content", "weight", "data").mapInArrow(run, ", ".join(f"{n} long" for n in names[:-1]) + ", data binary")


def _repeated_starts(pieces: DataFrame, min_bytes: int, key_bytes: int = KEY_BYTES) -> DataFrame:
    """``runs`` of repeated starts for the ``key`` and ``content`` of stored pieces that have any."""
    crowded = pieces.groupBy("key").agg(F.count("*").alias("uses")).where(F.col("uses") > KEY_PIECES)
    crowded = stored(crowded, "crowded-keys")
    if key_bytes == min_bytes or crowded.isEmpty():
        return _expand(pieces, min_bytes)
    longer = min_bytes - (min_bytes - key_bytes) // 4
    parts = stored(_recut(match(pieces, crowded, ["key"]), min_bytes, longer), "parts")
    merged = parts.groupBy(F.col("part_key").alias("key"), F.col("part").alias("content")).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("uses"), F.first("data").alias("data")
    )
    merged = stored(merged, "merged-parts")
    of_parts = _repeated_starts(merged.drop("uses"), min_bytes, longer).join(merged.select("key", "content", "uses"), ["key", "content"])
    of_parts = stored(of_parts.withColumnsRenamed({"key": "part_key", "content": "part"}), "part-runs")
    from_parts = match(parts.select("key", "content", "at", "part_key", "part"), of_parts, ["part_key", "part"])
    from_parts = from_parts.groupBy("key", "content").agg(F.flatten(F.collect_set(_shifted(F.col("at")))).alias("runs"))
    rest = pieces.join(crowded.select("key"), "key", "left_anti")
    return _expand(rest, min_bytes).unionByName(from_parts)


def _shifted(by: Column) -> Column:
    return F.transform("runs", lambda r: F.struct((r["begin"] + by).alias("begin"), (r["stop"] + by).alias("stop")))


def _spans(rows: DataFrame, min_bytes: int) -> DataFrame:
    """``row_a``, ``row_b`` and the runs of repeated starts in each text that has any."""
    pieces = stored(_all_pieces(rows, min_bytes), "pieces")
    keys = pieces.groupBy("key").agg(F.count("*").alias("uses"), F.max("again").alias("again"))
    keys = stored(keys.where("uses > 1 or again").drop("again"), "repeated-keys")
    shared = stored(match(pieces.drop("again"), keys, ["key"]), "shared-pieces")
    discard(pieces, keys)
    copy = F.struct("row_a", "row_b", "first", "n_starts")
    distinct = shared.groupBy("key", "content").agg(F.count("*").alias("weight"), F.min(copy).alias("copy"))
    distinct = stored(distinct.select("key", "content", "weight", "copy.*"), "distinct-pieces")
    with_bytes = stored(_with_bytes(rows, distinct, min_bytes), "piece-bytes")
    runs = _repeated_starts(with_bytes, min_bytes).join(distinct.select("key", "content", "weight"), ["key", "content"])
    runs = stored(runs, "repeated-starts")
    discard(with_bytes, distinct)
    found = match(shared.select("row_a", "row_b", "first", "key", "content"), runs, ["key", "content"], uses="weight")
    # Equal rows send equal runs, which are merged later.
    spans = stored(found.groupBy("row_a", "row_b").agg(F.flatten(F.collect_set(_shifted(F.col("first")))).alias("runs")), "repeated-spans")
    discard(shared, runs)
    return spans


def covered(runs: list[dict], min_bytes: int) -> list[tuple[int, int]]:
    """Maximal spans of bytes covered by strings that start in ``runs``."""
    spans: list[tuple[int, int]] = []
    for begin, stop in sorted((r["begin"], r["stop"] + min_bytes - 1) for r in runs):
        if spans and begin <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(stop, spans[-1][1])
        else:
            spans.append((begin, stop))
    return spans


def remove_repeats(docs: DataFrame, text_col: str = "text", min_bytes: int = 200) -> DataFrame:
    """All columns of ``docs`` and what is left of each text.

    Adds ``repeats_removed`` (a struct): ``n_bytes`` of the whole text in UTF-8,
    the ``spans`` removed from it (begin and stop in bytes, stop exclusive),
    ``kept`` (the remaining bytes) and ``kept_sha256``.  An earlier column of
    that name is replaced.  A cut may fall inside a character, so ``kept`` is
    binary.  A null text is empty.  Texts shorter
    than ``min_bytes``, which must be 128 or more, stay whole.  Every row
    counts as a text of its own, so equal rows are repeats of each other.
    """
    if min_bytes < 2 * KEY_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * KEY_BYTES}")
    docs = docs.drop("repeats_removed").withColumn(text_col, F.col(text_col).cast("string"))
    rows = _rows(docs, text_col)
    spans = _spans(rows.select("row_a", "row_b", "text"), min_bytes)
    span = pa.struct([("begin", pa.int64()), ("stop", pa.int64())])
    result = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary()), ("kept_sha256", pa.string())])

    def run(batches):
        for b in slices(batches):
            out = []
            texts = b.column("doc").field(text_col).cast(pa.binary())
            for text, runs in zip(texts, b.column("runs").to_pylist(), strict=True):
                text, cut = text.as_py() or b"", covered(runs or [], min_bytes)
                edges = [0, *(x for s in cut for x in s), len(text)]
                kept = b"".join(text[edges[i] : edges[i + 1]] for i in range(0, len(edges), 2))
                found = [{"begin": x, "stop": y} for x, y in cut]
                out.append({"n_bytes": len(text), "spans": found, "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest()})
            yield pa.RecordBatch.from_arrays([b.column("doc"), pa.array(out, result)], ["doc", "repeats_removed"])

    whole = rows.select("doc", "row_a", "row_b").join(spans, ["row_a", "row_b"], "left").select("doc", "runs")
    schema = StructType([whole.schema["doc"], StructField("repeats_removed", from_arrow_type(result))])
    return whole.mapInArrow(run, schema).select("doc.*", "repeats_removed")
