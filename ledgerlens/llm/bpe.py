"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array.  Each round looks up every
neighbouring pair in the sorted pair keys by binary search, takes the pair
of lowest rank in each word, and merges its occurrences from left to right.
Words without a mergeable pair leave the array.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import id_and_text, slices
from ledgerlens.llm.tokens import ChunkCache, byte_alphabet

# How byte-level BPE cuts a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int64).max


class BpeModel:
    """Merge tables and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.added.values()])
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(alphabet[c] for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode("utf-8")
        self.byte_ids = np.zeros(256, np.int64)
        for char, b in alphabet.items():
            self.byte_ids[b] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.cache = ChunkCache(self.encode_many, added=self.added)

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each non-empty word."""
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            joined = (self.keys[at] == pair) & (owner[1:] == owner[:-1])
            rank = np.append(np.where(joined, self.ranks[at], NO_PAIR), NO_PAIR)
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            active = lowest != NO_PAIR
            for s, n in zip(starts[~active].tolist(), sizes[~active].tolist(), strict=True):
                out[owner[s]] = symbols[s : s + n]
            hit = (rank == np.repeat(lowest, sizes)) & (rank != NO_PAIR)
            # In a run such as "aaa" every second hit starts a merge.
            position = np.flatnonzero(hit)
            run_start = np.r_[True, np.diff(position) != 1] if len(position) else np.empty(0, bool)
            first = position[run_start][np.cumsum(run_start) - 1] if len(position) else position
            chosen = position[(position - first) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            keep = np.repeat(active, sizes)
            keep[chosen + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return out

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; added tokens in a text keep their own id."""
        cut: list[list[str | int]] = []
        words: dict[str, int] = {}
        for text in texts:
            pieces: list[str | int] = []
            for part in self.specials.split(text) if self.specials else [text]:
                pieces += [self.added[part]] if part in self.added else SPLIT.findall(part)
            cut.append(pieces)
            for p in pieces:
                if isinstance(p, str):
                    words.setdefault(p, len(words))
        ids = [a.astype("<u4").tobytes() for a in self.merge_words([w.encode("utf-8") for w in words])]
        return [
            b"".join(ids[words[p]] if isinstance(p, str) else int(p).to_bytes(4, "little") for p in pieces)
            for pieces in cut
        ]

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.cache.encode(texts)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that are not UTF-8 become U+FFFD."""
        pieces = map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(pieces).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def bpe_model(path: str) -> BpeModel:
    """One model per Python worker and file."""
    return BpeModel(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every row's whole text.

    A null or empty text has no ids.  Repeated rows and null ids give a row
    each; an empty table gives an empty result.  Other columns are dropped.
    """

    def run(batches):
        model = bpe_model(tokenizer_file)
        for b in slices(batches):
            ids = model.encode(b.column("text").to_pylist())
            ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), flat)], ["doc_id", "ids"]
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ``text`` of rows with ``ids``; null ids decode to the empty text."""

    def run(batches):
        model = bpe_model(tokenizer_file)
        for b in slices(batches):
            texts = [model.decode(np.array(x or [], "<u4").tobytes()) for x in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row: number of ids and SHA-256 of the ids and of the text decoded from them.

    Encodes and decodes in one pass, so neither ids nor texts are shipped.
    Odd rows are treated as in :func:`encode_documents`.
    """

    def run(batches):
        model = bpe_model(tokenizer_file)
        for b in slices(batches):
            ids = model.encode(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("doc_id"),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(model.decode(x).encode()).hexdigest() for x in ids], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
