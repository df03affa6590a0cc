"""Token ids on disk: one concatenated id array per segment, with compact document boundaries.

A segment is one binary value: a header, the document ids and the document
ends as Elias-Fano sequences, and the token ids of its documents in
ascending document order.  An Elias-Fano sequence keeps the low bits of each
value packed and its high bits in unary, about two bits a value more than
the information needs; a small directory of counts lets ``select`` find the
i-th value without decoding the others.  Spark writes the segments as a
Parquet table, which gives atomic commits on any store.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ledgerlens.llm.batches import id_and_text, slices
from ledgerlens.llm.tokens import library_encoder
from ledgerlens.sources import storage

MAGIC = b"TOKS"
SEGMENT_TOKENS = 1 << 20
# High bits between two entries of the select directory.
BLOCK_BITS = 512


class EliasFano:
    """A non-decreasing sequence of integers from 0, in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        blocks = np.unpackbits(high).reshape(-1, BLOCK_BITS).sum(axis=1) if len(high) else np.zeros(0, int)
        self.ones_before = np.concatenate([[0], np.cumsum(blocks)]).astype(np.uint32)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8))
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(-(-(int(ones[-1]) + 1) // BLOCK_BITS) * BLOCK_BITS, np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits))

    def to_bytes(self) -> bytes:
        return struct.pack("<QBQQ", self.n, self.low_bits, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        n, low_bits, n_low, n_high = struct.unpack_from("<QBQQ", data, at)
        at += struct.calcsize("<QBQQ")
        low = np.frombuffer(data, np.uint8, n_low, at)
        high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        return cls(n, low_bits, low, high), at + n_low + n_high

    def _low(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, np.uint64)
        start, stop = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-stop // 8)])[start % 8 :][: stop - start]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(count, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)

    def __getitem__(self, i: int) -> int:
        """The i-th value: select on the high bits, through the directory."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.ones_before, i, side="right")) - 1
        bits = np.unpackbits(self.high[block * BLOCK_BITS // 8 : (block + 1) * BLOCK_BITS // 8])
        one = block * BLOCK_BITS + int(np.flatnonzero(bits)[i - int(self.ones_before[block])])
        return ((one - i) << self.low_bits) | int(self._low(i, 1)[0])

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high)).astype(np.uint64) - np.arange(self.n, dtype=np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low(0, self.n)


class Segment:
    """Documents in ascending id order (null ids first) with their token ids."""

    def __init__(self, data: bytes):
        view = memoryview(data)
        magic, self.width, self.n_null, self.base = struct.unpack_from("<4sBQq", view, 0)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        self.doc_ids, at = EliasFano.read(view, struct.calcsize("<4sBQq"))
        self.ends, at = EliasFano.read(view, at)
        self.ids = np.frombuffer(view, f"<u{self.width}", offset=at)

    @staticmethod
    def pack(doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
        """``ids`` hold little-endian 32-bit ids; ``width`` is the bytes kept for each."""
        known = [d for d in doc_ids if d is not None]
        base = known[0] if known else 0
        ends = np.cumsum([len(x) // 4 for x in ids])
        return b"".join(
            [
                struct.pack("<4sBQq", MAGIC, width, len(doc_ids) - len(known), base),
                EliasFano.of(np.array([d - base for d in known], np.uint64)).to_bytes(),
                EliasFano.of(ends).to_bytes(),
                np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes(),
            ]
        )

    def __len__(self) -> int:
        return self.ends.n

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document, found through two selects."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def all_doc_ids(self) -> list[int | None]:
        return [None] * self.n_null + [self.base + int(v) for v in self.doc_ids.values()]


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode every row's whole text, append ``end_id`` and write segments in ascending doc_id order.

    ``path`` must not exist.  Rows are range-partitioned by id, so each task
    sorts and writes its own range.  A null text is empty; null ids come
    first; repeated rows are all written.
    """
    end = int(end_id).to_bytes(4, "little")

    def run(batches):
        encoder = library_encoder(tokenizer_file)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        shard, written = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def segment():
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in ((shard, pa.int64()), (written, pa.int64()), (size, pa.int64()), (Segment.pack(doc_ids, ids, width), pa.binary()))],
                ["shard", "shard_offset", "n_tokens", "data"],
            )

        for b in slices(batches):
            for doc_id, x in zip(b.column("doc_id").to_pylist(), encoder.encode(b.column("text").to_pylist()), strict=True):
                doc_ids.append(doc_id)
                ids.append(x + end)
                size += len(x) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, ids, size, written = [], [], 0, written + size
        if doc_ids:
            yield segment()

    (
        id_and_text(docs)
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
        .mapInArrow(run, "shard long, shard_offset long, n_tokens long, data binary")
        .write.parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document of a written table, in file order: doc_id, start, n_tokens, ids_crc32 and, if asked, ids.

    ``start`` counts the ids of all documents before it in the whole table.
    """
    table = spark.read.parquet(path)
    # Ids before each shard: one row for every task that wrote, so the table stays small.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = table.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))

    def run(batches):
        for batch in batches:
            for base, data in zip(batch.column("base").to_pylist(), batch.column("data"), strict=True):
                s = Segment(data.as_py())
                ends = s.ends.values().astype(np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                parts = [s.ids[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                arrays = [
                    pa.array(s.all_doc_ids(), pa.int64()),
                    pa.array(base + begins, pa.int64()),
                    pa.array(ends - begins, pa.int64()),
                    pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64()),
                ]
                if with_ids:
                    arrays.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    placed = table.join(F.broadcast(shards), "shard")
    return placed.select((F.col("shard_start") + F.col("shard_offset")).alias("base"), "data").mapInArrow(run, schema)


def token_index(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write all documents to a new table in the shared folder and read their index back."""
    spark = docs.sparkSession
    path = f"{storage.shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, tokenizer_file, path, end_id)
    return read_tokens(spark, path)
