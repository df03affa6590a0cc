"""BPE, token files and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, packing, token_store
from ledgerlens.llm.tokens import LibraryEncoder
from tests.llm.conftest import ODD_ROWS

TEXTS = [
    "", " ", "  ", "a  b", "a\nb", "a\n\nb", "a\n\n\nb\n", "x \n y", "\n", "end\n", "end\n\n", " lead", "don't we'll",
    "<|endoftext|>", "a <|endoftext|>b<|endoftext|>", "aaaaaaaaaaaaaaaa", "日本語 テスト", "١٢٣ ½ Ⅷ", "a  b", "\ttab\x1f x", "a \tb.", "a\t \tb", "a. B, c",
    "\n\n<|endoftext|>", "a\t <|endoftext|> b",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choice(" \n\taé'1!sx　") for _ in range(rng.randint(1, 14))) for _ in range(1500)]
    return TEXTS + mixed


def test_both_encoders_equal_the_library(tokenizer_file, texts):
    library = Tokenizer.from_file(tokenizer_file)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for encoder in (bpe.BpeModel(tokenizer_file), LibraryEncoder(tokenizer_file)):
        for _ in range(2):  # the second time from the cache
            got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
            assert got == want


def test_new_words_are_encoded_together(tokenizer_file):
    encoder, given = LibraryEncoder(tokenizer_file), []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    for name, value in list(vars(encoder).items()):
        if isinstance(value, Tokenizer):
            setattr(encoder, name, Counting(value))
    # Made-up words, with letters alone and with digits.
    text = " ".join(f"{a}{b}é{c} {a}{b}{i}" for i, (a, b, c) in enumerate(product("abcdefghijkl", repeat=3)))
    [ids] = encoder.encode([text])
    assert len(given) < 10
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids


def test_decoding_equals_the_library_also_for_broken_bytes(tokenizer_file, texts):
    library, model = Tokenizer.from_file(tokenizer_file), bpe.BpeModel(tokenizer_file)
    rng = random.Random(6)
    ids = [library.encode(t, add_special_tokens=False).ids for t in texts]
    ids += [[rng.randrange(256) for _ in range(rng.randint(1, 6))] for _ in range(500)]
    for x in ids:
        assert model.decode(np.array(x, "<u4").tobytes()) == library.decode(x, skip_special_tokens=False)


def test_documents_round_trip(make_docs, tokenizer_file):
    docs = make_docs(ODD_ROWS)
    back = bpe.decode_documents(bpe.encode_documents(docs, tokenizer_file), tokenizer_file)
    assert sorted((str(r.doc_id), r.text) for r in back.collect()) == sorted((str(i), t or "") for i, t in ODD_ROWS)
    assert bpe.round_trip_digests(make_docs([]), tokenizer_file).count() == 0


def test_elias_fano_selects_every_value():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5, 5, 5], [0, 2**63], np.sort(rng.integers(0, 10**9, 3000)), np.arange(2000)):
        values = np.asarray(values, np.uint64)
        data = token_store.EliasFano.of(values).to_bytes()
        coded, end = token_store.EliasFano.read(memoryview(data), 0)
        assert end == len(data)
        assert coded.values().tolist() == values.tolist()
        assert [coded[i] for i in range(0, len(values), 37)] == values[::37].tolist()


def test_token_files_hold_all_documents_in_order(make_docs, tokenizer_file, spark, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_TOKENS", 500)
    library = Tokenizer.from_file(tokenizer_file)
    rows = ODD_ROWS + [(i, f"text {i} " * (i % 9)) for i in range(10, 90)]
    token_store.write_tokens(make_docs(rows).repartition(5), tokenizer_file, scratch + "/tokens")
    got = token_store.read_tokens(spark, scratch + "/tokens", with_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    want = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows)
    assert sorted((str(r.doc_id), r.ids) for r in got) == want
    at = 0
    for r in got:
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += r.n_tokens


def test_empty_token_files(make_docs, tokenizer_file, spark, scratch):
    token_store.write_tokens(make_docs([]), tokenizer_file, scratch + "/none")
    assert token_store.read_tokens(spark, scratch + "/none").count() == 0


def packed_lengths(rows):
    """Lengths by sequence; checks that places are gapless."""
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
    return {k: sum(n for _, n in v) for k, v in by_sequence.items()}


def test_pieces_are_packed_tightly(make_docs, tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "RANK_GROUP", 20)
    rng = random.Random(2)
    rows = ODD_ROWS + [(i, "word " * int(rng.paretovariate(1) * 8)) for i in range(100, 700)]
    got = packing.pack_documents(make_docs(rows), tokenizer_file, capacity=64).collect()
    lengths = packed_lengths(got)
    assert max(lengths.values()) <= 64
    assert len(lengths) <= 1.01 * sum(lengths.values()) / 64 + 1
    for doc_id in (6, 1, 100):
        pieces = sorted((r.piece, r.start, r.length) for r in got if r.doc_id == doc_id)
        assert [n for _, _, n in pieces[1:]] == [64] * (len(pieces) - 1)
        assert [s for _, s, _ in pieces] == [sum(n for _, _, n in pieces[:k]) for k in range(len(pieces))]
    assert packing.pack_documents(make_docs([]), tokenizer_file).count() == 0


@pytest.mark.parametrize("counts", [{5: 3}, {8: 2, 3: 1}, {4: 3, 3: 1, 2: 1, 1: 2}, {7: 5, 1: 3}, {2: 9}])
def test_plan_places_every_piece_once(counts):
    places = packing.plan_packing(counts, 8)
    for length, n in counts.items():
        ranks = sorted(r for p in places if p.length == length for r in range(p.first, p.first + p.n))
        assert ranks == list(range(n))
    used = {}
    for p in places:
        for s in range(p.sequence_id, p.sequence_id + p.n):
            used[s] = used.get(s, 0) + p.length
    assert max(used.values()) <= 8
