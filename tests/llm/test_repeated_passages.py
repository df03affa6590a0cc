"""Passages that occur twice are removed, as in a brute-force count of all strings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import repeated_passages


def expected(texts, size):
    """Spans covered by strings of ``size`` bytes that start in two places."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    spans = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone[i + 1 : i + 1 + size] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
        spans.append([tuple(e) for e in edges.tolist()])
    return data, spans


def made_up_texts(n=60, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghé中", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(k):
        return " ".join(rng.choices(words, k=k))

    passage, line = prose(60), prose(20) + "\n"
    texts = [prose(rng.randint(0, 150)) for _ in range(n)]
    texts += [prose(10) + passage + prose(rng.randint(0, 40)) for _ in range(n)]
    texts += [texts[3], texts[3], texts[4] + "x", "y" + texts[4]]
    texts += [line * 9, "ab" * 700, "z" * 199, "z" * 200, "z" * 200, None, "", None, "\x00" * 450]
    return texts


def check(spark, texts, size=200, ids=None):
    rows = [(i if ids is None else ids[i], t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = repeated_passages.remove_repeats(docs, min_bytes=size).collect()
    data, spans = expected(texts, size)
    want = []
    for d, cut in zip(data, spans, strict=True):
        kept = b"".join(d[a:b] for a, b in zip([0, *(s[1] for s in cut)], [*(s[0] for s in cut), len(d)], strict=True))
        want.append((len(d), cut, hashlib.sha256(kept).hexdigest()))
    got = [(r.doc_id, r.repeats_removed) for r in found]
    as_rows = [(i, (c["n_bytes"], [(s["begin"], s["stop"]) for s in c["spans"]], c["kept_sha256"])) for i, c in got]
    keys = range(len(texts)) if ids is None else ids
    assert sorted(as_rows, key=repr) == sorted(zip(keys, want, strict=True), key=repr)
    assert all(r.runs == "kept" for r in found)


def test_removes_what_a_full_count_finds(spark):
    check(spark, made_up_texts())


def test_repeated_and_null_ids(spark):
    texts = made_up_texts(12, seed=2)
    check(spark, texts, ids=[None if i % 3 else 7 for i in range(len(texts))])


def test_crowded_keys_are_cut_and_long_texts_read_in_blocks(spark, monkeypatch):
    # The Spark workers start from this process's modules, so only what runs in the driver can be patched.
    monkeypatch.setattr(repeated_passages, "KEY_PIECES", 3)
    check(spark, made_up_texts(40, seed=3), size=150)


def test_short_periodic_passage_that_no_other_text_has(spark):
    # Made up for the test: each text repeats a string of its own within a few bytes, and shares nothing.
    rng = random.Random(6)
    texts = ["-" * 201, "=" * 250]
    for period in (1, 7, 50, 100, 136, 137, 150):
        unit = "".join(rng.choices("abcdefghijklmnop", k=period))
        lead, tail = ("".join(rng.choices("qrstuvwxyz", k=90)) for _ in range(2))
        texts += [lead + (unit * 300)[: 200 + period + more] + tail for more in (-1, 0, 5)]
    check(spark, texts)


def test_text_longer_than_a_block(spark):
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefgh ", k=repeated_passages.TEXT_BLOCK + 5000))
    at = repeated_passages.TEXT_BLOCK - 130
    passage = long[at : at + 300]
    docs = spark.createDataFrame([(1, long), (2, passage)], "doc_id long, text string")
    found = {r.doc_id: r.repeats_removed["spans"] for r in repeated_passages.remove_repeats(docs).collect()}
    assert {k: [(s["begin"], s["stop"]) for s in v] for k, v in found.items()} == {1: [(at, at + 300)], 2: [(0, 300)]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeats(docs).collect() == []


@pytest.mark.parametrize("symbols", [1, 2, 5])
def test_prefix_groups_equal_a_dictionary(symbols):
    rng = np.random.default_rng(symbols)
    for n in (1, 2, 7, 40, 300):
        text = np.resize(rng.integers(0, symbols, max(1, n // 2)), n).astype(np.uint8)
        ring = np.resize(text, n + 20).tobytes()
        groups = repeated_passages.groups_by_prefix(text, 20).tolist()
        pairs = {(ring[i : i + 20], g) for i, g in enumerate(groups)}
        assert len(pairs) == len({p for p, _ in pairs}) == len({g for _, g in pairs})
