"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and how often ids meet.

Places where tokens of both tokenizers end cut a text into groups.  Tokens of
one group are linked, and a pair of ids counts the documents that link it.

1. A first pass finds the pairs of each task's documents.  A minimal perfect hash
   numbers the distinct ones.
2. Tasks write their pairs' documents into dense vectors with a place for each
   number, which are added up in a tree of tasks.
3. A second pass aligns the documents again and looks the counts up.  Each entry
   also keeps its pair, against which a look-up is verified.

Neither tokenizer joins a word to a space after it, so texts are cut there, and
a word met before is looked up with its tokens, groups and pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.taskcontext import TaskContext
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from ledgerlens.llm.batches import SLICE_ROWS, discard, remembered, stored
from ledgerlens.llm.perfect_hash import PerfectHash

# Distinct pairs numbered, counted and broadcast together (12 bytes each); more take several rounds.
PAIRS_AT_ONCE = 1 << 22
# Places of a count vector that travel as one row.
SPAN = 1 << 16
# Characters of texts aligned together, and of words kept in a Python worker.
BATCH_CHARS = 1 << 21
CACHE_CHARS = 8_000_000
# A group with more links than this is linked by distinct ids.
WIDE_GROUP = 1 << 12
# How byte-level BPE cuts texts into words.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_RUN = re.compile(r"\s(?:\s|\Z)")
WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the other bytes
    are, in order, the characters from 256.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(path: str) -> list[bytes]:
    """Bytes of each id of a byte-level BPE file, empty for ids that texts never get.

    Merges must be numbered in their order, so that ids serve as ranks.
    """
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    before, vocabulary = file["pre_tokenizer"], file["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    made = [vocabulary[a + b] for a, b in merges]
    if before["type"] != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"] or file["normalizer"] or made != sorted(made):
        raise ValueError("not a plain byte-level BPE file with merges in order of their ids")
    symbols, tokens = byte_symbols(), [b""] * (max(vocabulary.values()) + 1)
    for token in [*symbols, *(a + b for a, b in merges)]:
        tokens[vocabulary[token]] = bytes(symbols[c] for c in token)
    return tokens


class Side:
    """Bytes of each token id, and the ids as text before a comma and before the end of their part of a group."""

    def __init__(self, tokens: list[bytes], end: str):
        self.tokens, self.end = tokens, end
        self.lengths = np.array([len(t) for t in tokens])
        self.names = [f"{i}," for i in range(len(tokens))] + [f"{i}{end}" for i in range(len(tokens))]


class Aligner:
    """Aligns words and remembers them, by number, in this Python worker.

    ``spans`` are the begins of each word's pairs in ``pairs`` and ``times``.
    """

    def __init__(self, byte_level_file: str, piece_file: str):
        tokens = byte_level_tokens(byte_level_file)
        # The special tokens of the file are ordinary text here, so they need no rank.
        self.tokenizer = Encoding("words", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks={t: i for i, t in enumerate(tokens) if t}, special_tokens={})
        self.a = Side(tokens, "|")
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search("[^▁]▁|.\n|\n.", n) for n in names):
            raise ValueError("pieces reach over a word's end, so texts cannot be aligned word by word")
        self.b = Side(
            [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], ";"
        )
        self.lead = self.pieces.encode("\n")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chars = 0
        self.names: list[str] = []
        # Words with bytes that a tokenizer changes.
        self.broken: set[int] = set()
        self.measures = np.zeros((0, 4), np.int64)
        self.spans = np.zeros(1, np.int64)
        self.pairs = np.zeros(0, np.int64)
        self.times = np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        """The words of a space and ``text``: without their space, but with a line break or longer white space before them."""
        if not SPACE_RUN.search(text) and not text[:1].isspace():
            return text.replace("\n", " \n").split(" ")
        parts = WORD_START.split(" " + text)
        return [p[1:] if p[0] == " " and not p[1:2].isspace() and len(p) > 1 else p for p in parts]

    def learn(self, words: list[str]) -> None:
        self.chars += sum(map(len, words))
        # White space at the end of a text may belong together with what comes next, so it is aligned alone.
        alone = [w for w in words if w[-1].isspace()]
        words = [w for w in words if not w[-1].isspace()]
        for part in [*(words[i : i + 20_000] for i in range(0, len(words), 20_000)), *([w] for w in alone)]:
            self.numbers.update(zip(part, range(len(self.names), len(self.names) + len(part)), strict=True))
            self.align([w if w[0].isspace() else " " + w for w in part])

    def align(self, words: list[str]) -> None:
        """Append the tokens, groups and pairs of words that each start with white space."""
        text = "".join(words)
        data = text.encode()
        ids_a = np.array(self.tokenizer.encode_ordinary(text), np.int64)
        ids_b = np.array(self.pieces.encode("\n" + text)[len(self.lead) :], np.int64)
        if any(b"".join(map(s.tokens.__getitem__, ids)) != data for s, ids in ((self.a, ids_a.tolist()), (self.b, ids_b.tolist()))):
            if len(words) > 1:
                self.align(words[: len(words) // 2])
                self.align(words[len(words) // 2 :])
            else:  # some byte has no token
                self.broken.add(len(self.names))
                self.append([""], np.zeros((1, 4), np.int64), np.zeros(1, np.int64), self.pairs[:0], self.times[:0])
            return
        ends_a, ends_b = np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        n_a, n_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        word_ends = np.cumsum([len(w.encode()) for w in words])
        word = np.searchsorted(word_ends, ends)
        last_groups = np.searchsorted(ends, word_ends)
        # Names of tokens in order of group, those of tokenizer A first.
        codes = np.concatenate([ids_a + len(self.a.tokens) * np.isin(ends_a, ends, assume_unique=True), ids_b + len(self.b.tokens) * np.isin(ends_b, ends, assume_unique=True)])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        parts = [*map(self.a.names.__getitem__, codes[: len(ids_a)].tolist()), *map(self.b.names.__getitem__, codes[len(ids_a) :].tolist())]
        until = np.cumsum(n_a + n_b)[last_groups].tolist()
        parts = [parts[i] for i in order.tolist()]
        names = ["".join(parts[i:j]) for i, j in zip([0, *until], until, strict=False)]
        # All pairs of a group, or pairs of distinct ids where it is wide.
        wide = n_a * n_b > WIDE_GROUP
        per_a = np.where(wide, 0, n_b)[group_a]
        first_b = np.cumsum(n_b) - n_b
        within = np.arange(per_a.sum()) - np.repeat(np.cumsum(per_a) - per_a, per_a)
        pairs = np.repeat(ids_a, per_a) * len(self.b.tokens) + ids_b[np.repeat(first_b[group_a], per_a) + within]
        times, owner = np.ones(len(pairs), np.int64), word[np.repeat(group_a, per_a)]
        for g in np.flatnonzero(wide):
            (x, x_times), (y, y_times) = (np.unique(i[k == g], return_counts=True) for i, k in ((ids_a, group_a), (ids_b, group_b)))
            pairs = np.concatenate([pairs, np.add.outer(x * len(self.b.tokens), y).ravel()])
            times = np.concatenate([times, np.outer(x_times, y_times).ravel()])
            owner = np.concatenate([owner, np.full(len(x) * len(y), word[g])])
        if wide.any():
            order = np.argsort(owner, kind="stable")
            pairs, times, owner = pairs[order], times[order], owner[order]
        sums = [np.add.reduceat(v, np.concatenate([[0], last_groups[:-1] + 1])) for v in (n_a, n_b, np.ones_like(n_a), n_a * n_b)]
        self.append(names, np.stack(sums, axis=1), np.searchsorted(owner, np.arange(len(words)), side="right"), pairs, times)

    def append(self, names, measures, spans, pairs, times) -> None:
        self.names += names
        self.measures = np.concatenate([self.measures, measures])
        self.spans = np.concatenate([self.spans, len(self.pairs) + spans])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.times = np.concatenate([self.times, times])

    def documents(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of all texts by number, and each text's number of words; 0 if it is empty or has bytes without a token."""
        split = [self.words(t) if t else [] for t in texts]
        found = [list(map(self.numbers.get, words)) for words in split]
        gaps = [(words, f) for words, f in zip(split, found, strict=True) if None in f]
        if gaps:
            if self.chars > CACHE_CHARS:
                self.forget()
                self.learn(list(set(chain.from_iterable(split))))
                return self.documents(texts)
            gaps = [(words, f, [i for i, n in enumerate(f) if n is None]) for words, f in gaps]
            self.learn(list({words[i] for words, _, gap in gaps for i in gap}))
            for words, f, gap in gaps:
                for i in gap:
                    f[i] = self.numbers[words[i]]
        if self.broken:
            found = [f if self.broken.isdisjoint(f) else [] for f in found]
        return np.fromiter(chain.from_iterable(found), np.int64), np.array([len(f) for f in found], np.int64)

    def pairs_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``pairs`` of all pairs of ``words``, and how many each word has."""
        sizes = self.spans[words + 1] - self.spans[words]
        return np.arange(sizes.sum()) + np.repeat(self.spans[words] - (np.cumsum(sizes) - sizes), sizes), sizes


def aligner(*files: str) -> Aligner:
    """One aligner per Python worker and pair of files."""
    return remembered(("aligner", *files), lambda: Aligner(*files))


def sums_by_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, which may be empty."""
    ends = np.cumsum(sizes)
    running = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    return running[ends] - running[ends - sizes]


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of few rows and, but for single long texts, a bounded number of characters."""
    for batch in batches:
        start, chars = 0, 0
        for i, size in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            chars += size
            if chars >= BATCH_CHARS or i + 1 - start == SLICE_ROWS or i + 1 == batch.num_rows:
                rows = batch.slice(start, i + 1 - start)
                yield rows, rows.column("text").to_pylist()
                start, chars = i + 1, 0


@dataclass
class PairCounts:
    """Document counts of one round's pairs by their number, with the pairs themselves and marks of each A id's highest."""

    number: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray


class Numbered:
    """Numbers of an aligner's pairs, computed once for each; -1 for pairs of other rounds."""

    def __init__(self, aligner: Aligner, number: PerfectHash, rounds: int, turn: int):
        self.aligner, self.number, self.rounds, self.turn = aligner, number, rounds, turn
        self.of, self.known = aligner.pairs[:0], aligner.numbers

    def all(self) -> np.ndarray:
        if self.known is not self.aligner.numbers:  # the aligner has started anew
            self.of, self.known = self.aligner.pairs[:0], self.aligner.numbers
        new = self.aligner.pairs[len(self.of) :]
        if len(new):
            here = new // len(self.aligner.b.tokens) % self.rounds == self.turn
            self.of = np.concatenate([self.of, np.where(here, self.number(new), -1)])
        return self.of


def linked_pairs(texts: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Linked pairs of ids with the ``documents`` of a task that link them; a pair may come from several tasks.

    ``pair`` is ``a * (size of vocabulary B) + b``.
    """

    def merged(parts):
        pairs, documents = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.argsort(pairs)
        first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        return (pairs[order][first], np.add.reduceat(documents[order], first)) if len(pairs) else (pairs, documents)

    def run(batches):
        align = aligner(*files)
        parts, size = [(np.zeros(0, np.int64),) * 2], 0
        for _, part in text_batches(batches):
            words, sizes = align.documents(part)
            at, per_word = align.pairs_of(words)
            text_of = np.repeat(np.repeat(np.arange(len(part)), sizes), per_word)
            once = np.unique(text_of << 48 | align.pairs[at]) & ((1 << 48) - 1)
            parts.append(np.unique(once, return_counts=True))
            size += len(parts[-1][0])
            if size > PAIRS_AT_ONCE:
                parts, size = [merged(parts)], 0
        pairs, documents = merged(parts)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (pairs // len(align.b.tokens), pairs, documents))), ["a", "pair", "documents"])

    return texts.select("text").mapInArrow(run, "a long, pair long, documents long")


def count_pairs(linked: DataFrame, pairs: np.ndarray) -> PairCounts:
    """Count the documents of each of ``pairs``, in dense vectors added up by a tree of tasks."""
    number = PerfectHash(pairs)
    shared = linked.sparkSession.sparkContext.broadcast(number)
    n = len(pairs)

    def partial(batches):
        counts = np.zeros(n, np.int64)
        for b in batches:
            np.add.at(counts, shared.value(np.asarray(b.column("pair"))), np.asarray(b.column("documents")))
        yield spans(TaskContext.get().partitionId(), enumerate(counts[i : i + SPAN] for i in range(0, n, SPAN)))

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for b in batches:
            for span, data in zip(b.column("span").to_pylist(), b.column("counts"), strict=True):
                totals[span] = totals.get(span, 0) + np.frombuffer(data.as_buffer(), "<i8")
        yield spans(TaskContext.get().partitionId(), totals.items())

    def spans(part, items):
        rows = [(part, span, counts.tobytes()) for span, counts in items if counts.any()]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["part", "span", "counts"])

    schema = "part long, span long, counts binary"
    tree = linked.select("pair", "documents").mapInArrow(partial, schema)
    # First the vectors of some tasks each, then those sums.
    tree = tree.repartition("span", F.floor(F.sqrt("part"))).mapInArrow(add, schema).repartition("span").mapInArrow(add, schema)
    counts = np.zeros(n, np.int64)
    for row in tree.collect():
        values = np.frombuffer(bytes(row.counts), "<i8")
        counts[row.span * SPAN : row.span * SPAN + len(values)] += values
    shared.unpersist()
    ordered = np.empty_like(pairs)
    ordered[number(pairs)] = pairs
    return PairCounts(number, ordered, counts, np.zeros(0, bool))


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with measures of how two tokenizers align on each text.

    Tokenizer A is a byte-level BPE file and B a sentencepiece model; both
    read a space and the text.  Added are ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest
    of their A id), ``count_sum`` (over links) and ``groups_sha256``, a digest of
    all groups as ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty, or
    have bytes that a tokenizer changes have no tokens: zeros and an empty
    digest.  Every row is a document.  Earlier columns of these names are replaced.
    """
    docs = docs.drop(*MEASURES, "groups_sha256").withColumn(text_col, F.col(text_col).cast("string"))
    files = byte_level_file, piece_file
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    text = F.coalesce(F.col(text_col), F.lit(""))
    ids = [F.col(c) for c in docs.columns if c == "doc_id"]
    rows = docs.select(doc.alias("doc"), text.alias("text"), F.xxhash64(text, *ids).alias("row_a"), F.xxhash64(F.lit(1), text, *ids).alias("row_b"))
    pairs = stored(linked_pairs(rows, files), "token-pairs")
    rounds = max(1, -(-pairs.select("pair").distinct().count() // PAIRS_AT_ONCE))
    first = _look_up(rows, files, pairs, rounds, 0)
    if rounds > 1:
        # Each round knows the counts of its own pairs, so these add up; equal rows agree in every round.
        parts = []
        for turn in range(1, rounds):
            part = _look_up(rows, files, pairs, rounds, turn).groupBy("row_a", "row_b")
            parts.append(stored(part.agg(F.max("n_best").alias("more_best"), F.max("count_sum").alias("more_sum")), "pair-counts"))
        sums = reduce(DataFrame.union, parts).groupBy("row_a", "row_b")
        first = first.join(sums.agg(F.sum("more_best").alias("more_best"), F.sum("more_sum").alias("more_sum")), ["row_a", "row_b"])
        first = first.withColumns({"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_sum")})
    discard(pairs)
    return first.select("doc.*", *MEASURES, "groups_sha256")


def _look_up(rows: DataFrame, files: tuple[str, str], pairs: DataFrame, rounds: int, turn: int) -> DataFrame:
    """Measures of each row, where only pairs of this round count for ``n_best`` and ``count_sum``."""
    linked = pairs.where(F.col("a") % rounds == turn)
    of_turn = linked.select("a", "pair").distinct().toArrow()
    keys, of_a = (np.asarray(of_turn.column(c), np.int64) for c in ("pair", "a"))
    found = count_pairs(linked, keys)
    numbers = found.number(keys)
    highest = np.zeros(int(of_a.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, of_a, found.counts[numbers])
    found.best = np.zeros(len(keys), bool)
    found.best[numbers] = found.counts[numbers] == highest[of_a]
    shared = rows.sparkSession.sparkContext.broadcast(found)

    def run(batches):
        align, table = aligner(*files), shared.value
        numbered = Numbered(align, table.number, rounds, turn)
        of_words, known = np.zeros((0, 2), np.int64), align.numbers
        for b, texts in text_batches(batches):
            words, sizes = align.documents(texts)
            if known is not align.numbers:
                of_words, known = of_words[:0], align.numbers
            new = np.arange(len(of_words), len(align.names))
            if len(new):
                at, per_word = align.pairs_of(new)
                numbers = numbered.all()[at]
                # The worker may remember words of other corpora, whose pairs are not in the table.
                here = numbers >= 0
                here[here] = table.pairs[numbers[here]] == align.pairs[at[here]]
                values = np.zeros((len(at), 2), np.int64)
                values[here] = np.stack([table.best[numbers[here]], table.counts[numbers[here]]], axis=1)
                of_words = np.concatenate([of_words, sums_by_text(values * align.times[at][:, None], per_word)])
            measures = sums_by_text(np.concatenate([align.measures[words], of_words[words]], axis=1), sizes)
            ends = np.cumsum(sizes).tolist()
            names = list(map(align.names.__getitem__, words.tolist()))
            digests = [hashlib.sha256("".join(names[i:j])[:-1].encode()).hexdigest() if i < j else "" for i, j in zip([0, *ends], ends, strict=False)]
            kept = [b.column(c) for c in ("doc", "row_a", "row_b")]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, measures.T), pa.array(digests, pa.string())], schema.names)

    kept = rows.select("doc", "row_a", "row_b")
    schema = StructType([*kept.schema, *(StructField(m, LongType()) for m in MEASURES), StructField("groups_sha256", StringType())])
    return rows.mapInArrow(run, schema)
