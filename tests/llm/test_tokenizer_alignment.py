"""Alignment of two tokenizers against whole texts encoded one by one, and the perfect hash."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm import tokenizer_alignment
from ledgerlens.llm.perfect_hash import PerfectHash
from tests.llm.conftest import ODD_ROWS


@pytest.fixture(scope="module")
def files(tokenizer_file):
    return tokenizer_file, os.path.join(os.path.dirname(tokenizer_file), "piece_bpe_32k.model")


def groups_of(text, tokenizer, pieces):
    """Groups of ids that cover the same bytes, from offsets in the whole text."""
    whole = (" " + text).encode()
    symbols = tokenizer_alignment.byte_symbols()
    ids_a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    bytes_a = [bytes(symbols[c] for c in tokenizer.id_to_token(i)) for i in ids_a]
    ids_b = pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids_b, names)]
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return []
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in (bytes_a, bytes_b)]
    groups, a, b = [], 0, 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        next_a, next_b = ends[0].index(cut) + 1, ends[1].index(cut) + 1
        groups.append((ids_a[a:next_a], ids_b[b:next_b]))
        a, b = next_a, next_b
    return groups


def expected(texts, files):
    tokenizer, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    aligned = [groups_of(t or "", tokenizer, pieces) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in aligned]
    counts = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for g, found in zip(aligned, links, strict=True):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        yield (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
            sum(n for p, n in found.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in found.items()),
            hashlib.sha256(text.encode()).hexdigest() if g else "",
        )


def made_up_texts():
    rng = random.Random(9)
    words = ["the", "don't", "Zürich", "naïve,", "12345", "x=y*z;", "\tcell", "end.\nNew", "日本語", "😀", "e.g.", "foo<s>", "<|endoftext|>", "<0x41>", "qzxv", "--", "</s>", "\x1cfs", "a b"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80)]
    gaps = [" ", "  ", "   ", "\n", "\n\n", " \n", "\n  ", "\t", "\r\n", "　"]
    texts += ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(30)) for _ in range(60)]
    texts += [" lead", "  lead", "\nlead", "tail ", "tail  ", "tail\n", " ", "\n", "  ", "a▁b", "word ▁", "\x00", "ab" * 3000, "".join(rng.choices("qzxjkv", k=4000))]
    return texts + [t for _, t in ODD_ROWS]


@pytest.mark.parametrize("at_once", [1 << 22, 700])
def test_equals_whole_texts_aligned_one_by_one(spark, make_docs, files, monkeypatch, at_once):
    monkeypatch.setattr(tokenizer_alignment, "PAIRS_AT_ONCE", at_once)
    texts = made_up_texts()
    docs = make_docs(list(enumerate(texts))).withColumnRenamed("label", "n_a").repartition(4)
    found = {r.doc_id: r for r in tokenizer_alignment.align_documents(docs, *files).collect()}
    names = [*tokenizer_alignment.MEASURES, "groups_sha256"]
    for i, want in enumerate(expected(texts, files)):
        assert tuple(found[i][n] for n in names) == want, repr(texts[i][:80])


def test_repeated_rows_and_empty_table(make_docs, files):
    found = tokenizer_alignment.align_documents(make_docs(ODD_ROWS), *files).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in found) == sorted((str(i), t or "") for i, t in ODD_ROWS)
    assert tokenizer_alignment.align_documents(make_docs(ODD_ROWS).where("false"), *files).collect() == []


def test_forgotten_words_are_aligned_again(files):
    align = tokenizer_alignment.Aligner(*files)
    first = align.documents(["one two", "three"])
    names = [align.names[n] for n in first[0]]
    align.forget()
    assert [align.names[n] for n in align.documents(["one two", "three"])[0]] == names


def test_perfect_hash_numbers_all_keys():
    for n in (0, 1, 2, 63, 5000, 200_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 40, n))
        number = PerfectHash(keys)
        assert np.array_equal(np.sort(number(keys)), np.arange(len(keys)))
        assert len(number.bits) * 8 < 5 * len(keys) + 3000
    with pytest.raises(ValueError):
        PerfectHash(np.array([3, 3]))
