"""Language-model scores from exact word counts and log-frequency Bloom filters of word pairs.

Counting covers every word and every pair of neighbouring words of the
training texts.  The counts are split into shards by ranges of the key, and the
number of shards grows with the corpus, so that each of them stays small:

* Words are counted exactly under a 64-bit hash.
* Pairs go to a Bloom filter, one for each shard.  A count is kept as a level
  on a logarithmic scale, and the filter holds one entry for each level up to
  it, so probing for level 1, 2, ... until a miss gives the count back: exactly
  for small counts, within a factor and right on average for others.

To be scored, texts are dealt into parts of bounded size.  A part asks each shard
once for the counts of its distinct words and pairs.

The probability of a word mixes its frequency after the previous word with
its overall frequency.  Overall frequencies are smoothed by adding one.  Each of
the two adds up to one over all next words, the first within the filter's error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import key_counts
from ledgerlens.llm.batches import id_and_text, in_fold, slices, stored
from ledgerlens.llm.key_counts import (
    BITS_PER_ENTRY, LogFrequencyFilter, in_shards, n_parts, packed, packed_keys, summed, unpacked, unpacked_keys,
)
from ledgerlens.llm.ngram_join import ODD, mixed, word_hashes

FOLDS = 7
# Weight of the pair frequency where the previous word is known.
PAIR_WEIGHT = 0.6
# Stands for the end of a text, as no word's hash.
END = np.uint64(0)
WORD_BITS, PAIR_BITS = 64, 48


def hashes_of(texts: list[str]) -> list[np.ndarray]:
    """The words of each text as hashes, and then the end."""
    return [np.append(word_hashes(t), END) for t in texts]


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A key for each word and the one before it; before the first word of a text stands the end of another."""
    return mixed(np.append(END, words[:-1]) * np.uint64(ODD) + words) >> np.uint64(64 - PAIR_BITS)


class LanguageModel(NamedTuple):
    """``shards`` has a row for each shard: its words, their counts and the filter of its pairs."""

    shards: DataFrame
    n_shards: int
    n_tokens: int
    n_words: int


def train(docs: DataFrame) -> LanguageModel:
    """Count the words and pairs of all documents outside the held-out fold."""
    texts = id_and_text(docs).where(~in_fold(F.col("doc_id"), FOLDS)).select("text")
    n_shards = n_parts(texts)

    def counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(hashes)
        columns = [pa.array(range(n_shards), pa.int32())]
        for keys, bits in ((words, WORD_BITS), (pair_keys(words), PAIR_BITS)):
            keys, n = np.unique(keys, return_counts=True)
            places = in_shards(keys, n_shards, bits)
            columns += [pa.array([packed_keys(keys[at]) for at in places]), pa.array([packed(n[at]) for at in places])]
        return pa.RecordBatch.from_arrays(columns, ["shard", "words", "word_n", "pairs", "pair_n"])

    def run(batches):
        held, size = [], 0
        for b in slices(batches):
            for hashes in hashes_of(b.column("text").to_pylist()):
                held.append(hashes)
                size += len(hashes)
            if size > key_counts.COUNTED_AT_ONCE:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def merged(rows: pa.Table) -> pa.Table:
        column = lambda name, read: [read(x) for x in rows[name].to_pylist()]
        words, word_n = summed(column("words", unpacked_keys), column("word_n", lambda x: unpacked(x, np.int64)))
        pairs, pair_n = summed(column("pairs", unpacked_keys), column("pair_n", lambda x: unpacked(x, np.int64)))
        levels = LogFrequencyFilter.levels(pair_n)
        filled = LogFrequencyFilter(max(64, BITS_PER_ENTRY * int(levels.sum())))
        filled.add(pairs, levels)
        row = {
            "shard": rows["shard"][0].as_py(), "n_words": len(words), "n_tokens": int(word_n.sum()),
            "words": packed_keys(words), "word_n": packed(word_n), "n_bits": filled.n_bits, "bits": filled.bits.tobytes(),
        }
        return pa.Table.from_pylist([row], pa.schema(
            [("shard", pa.int32()), ("n_words", pa.int64()), ("n_tokens", pa.int64()),
             ("words", pa.binary()), ("word_n", pa.binary()), ("n_bits", pa.int64()), ("bits", pa.binary())]
        ))

    parts = texts.mapInArrow(run, "shard int, words binary, word_n binary, pairs binary, pair_n binary")
    schema = "shard int, n_words long, n_tokens long, words binary, word_n binary, n_bits long, bits binary"
    shards = stored(parts.groupBy("shard").applyInArrow(merged, schema), "lm-shards")
    n_tokens, n_words = shards.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    return LanguageModel(shards, n_shards, n_tokens, n_words)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: tokens, tokens known from training, and the log10 probability by words and by the model.

    ``base_score`` uses overall word frequencies alone, ``score`` the mixture
    with pair frequencies.  A null or empty text is the end token alone.
    Repeated rows and null ids give a row each; an empty table gives an empty
    result.  Without training text every token is unknown and scores 0.
    """
    n_shards, n_tokens = model.n_shards, model.n_tokens
    total = n_tokens + model.n_words + 1
    source = id_and_text(docs)
    parts = n_parts(source)
    # Where more text is scored than was counted, several groups of parts ask the same shard.
    groups = -(-parts // n_shards)
    texts = source.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))

    def asked(rows: pa.Table) -> pa.Table:
        words = np.concatenate(hashes_of(rows["text"].to_pylist()))
        part = rows["part"][0].as_py()
        pairs, words = np.unique(pair_keys(words)), np.unique(words)
        return pa.table({
            "part": pa.array([part] * n_shards, pa.int32()),
            "group": pa.array([part % groups] * n_shards, pa.int32()),
            "shard": pa.array(range(n_shards), pa.int32()),
            "words": [packed_keys(words[at]) for at in in_shards(words, n_shards, WORD_BITS)],
            "pairs": [packed_keys(pairs[at]) for at in in_shards(pairs, n_shards, PAIR_BITS)],
        })

    def answered(shard: pa.Table, questions: pa.Table) -> pa.Table:
        known, known_n, pairs = np.empty(0, np.uint64), np.empty(0), None
        for row in shard.to_pylist():
            known, known_n = unpacked_keys(row["words"]), unpacked(row["word_n"], np.int64).astype(np.float64)
            pairs = LogFrequencyFilter(row["n_bits"], np.frombuffer(row["bits"], np.uint8))

        def word_n(keys: np.ndarray) -> np.ndarray:
            n = np.zeros(len(keys))
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                n = np.where(known[at] == keys, known_n[at], 0.0)
            return n

        pair_n = lambda keys: pairs.counts(keys) if pairs else np.zeros(len(keys))
        return pa.table({
            "part": questions["part"],
            "shard": questions["shard"],
            "word_n": pa.array([packed(word_n(unpacked_keys(x.as_py()))) for x in questions["words"]], pa.binary()),
            "pair_n": pa.array([packed(pair_n(unpacked_keys(x.as_py()))) for x in questions["pairs"]], pa.binary()),
        })

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        hashes = hashes_of(rows["text"].to_pylist())
        sizes = np.array([len(h) for h in hashes])
        words = np.concatenate(hashes)
        # Shards are ranges of the keys, so their answers in turn fit the distinct keys in order.
        answers = answers.sort_by("shard")
        of_key = lambda name: np.concatenate([unpacked(x.as_py(), np.float64) for x in answers[name]])
        distinct, at = np.unique(words, return_inverse=True)
        word_n = of_key("word_n")
        count = word_n[at]
        before = np.append(word_n[np.searchsorted(distinct, END)], count[:-1])
        pair_n = of_key("pair_n")[np.unique(pair_keys(words), return_inverse=True)[1]]
        overall = (count + 1) / total
        follows = np.minimum(1.0, pair_n / np.maximum(before, 1))
        mixture = np.where(before > 0, PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * overall, overall)
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": rows["doc_id"],
            "n_tokens": sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(overall), starts),
            "score": np.add.reduceat(np.log10(mixture), starts),
        })

    questions = texts.groupBy("part").applyInArrow(asked, "part int, group int, shard int, words binary, pairs binary")
    shards = model.shards.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "words", "word_n", "n_bits", "bits"
    )
    answers = (
        shards.groupBy("shard", "group").cogroup(questions.groupBy("shard", "group"))
        .applyInArrow(answered, "part int, shard int, word_n binary, pair_n binary")
    )
    # Both uses of the texts have one plan up to here, so they are dealt into parts once.
    scores = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scores.select(
        "doc_id",
        in_fold(F.col("doc_id"), FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
