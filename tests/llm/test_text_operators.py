"""Personal data, classifiers, n-gram join, language model and quality rules on small tables."""

from __future__ import annotations

import itertools
import math
import random
import re
import time
import zlib
from collections import Counter

import pytest

from ledgerlens.llm import key_counts, lm_scoring, ngram_join, pii, quality_classifier, quality_rules, toxicity
from tests.llm.conftest import ODD_ROWS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# Personal data.  All addresses and numbers are made up for the tests.

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(pii.digits(s)) <= 19 and pii.luhn(pii.digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(pii.digits(s)) <= 15),
}


def plain_spans(text):
    return sorted(
        (m.start(), list(PLAIN).index(kind), m.end())
        for kind, (pattern, valid) in PLAIN.items()
        for m in re.finditer(pattern, text)
        if valid(m[0])
    )


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", "@x.org", "_", ".", "-", " ", "+", "1", "42", "255", "256.", "1.2.3.4", "4111 1111 1111 1111", "+1 (444) 555-4984", "é", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(6000)]
    for text in texts:
        got = [(s.start, pii.KINDS.index(s.kind), s.end) for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS]
        assert got == plain_spans(text), text


def test_checksums_and_context():
    found = lambda text: [(s.kind, text[s.start : s.end]) for s in pii.find_spans(text)]
    assert found("pay GB82 WEST 1234 5698 7654 32 now") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found("pay GB82 WEST 1234 5698 7654 32 EUR 40") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found("pay GB83 WEST 1234 5698 7654 32 now") == []
    assert found("phone 020 7946 0958") == [("national_phone", "020 7946 0958")]
    assert found("order 020 7946 0958") == [] and found("see 020 7946 0958") == []


def test_redaction_keeps_other_columns_and_nulls(make_docs):
    docs = make_docs([*ODD_ROWS, (8, "write to ann@example.org today")])
    got = pii.redact_column(docs)
    assert got.schema == docs.schema
    texts = Counter((r.doc_id, r.text) for r in got.collect())
    assert texts == Counter([*ODD_ROWS, (8, "write to [EMAIL] today")])
    assert pii.find_personal_data(docs).count() == len(ODD_ROWS) + 1
    assert pii.find_personal_data(make_docs([])).count() == 0


@pytest.mark.parametrize("text", ["1" * 200_000, "1." * 90_000, "a" * 200_000 + "@", "+1 " + "-" * 200_000, "AB12 " * 40_000])
def test_long_runs_take_linear_time(text):
    pii.find_spans(text)


def test_texts_full_of_finds_take_linear_time():
    text = "ann@example.org, phone 020 7946 0958; GB82 WEST 1234 5698 7654 32 EUR\n" * 30_000
    started = time.monotonic()
    kinds = Counter(s.kind for s in pii.find_spans(text))
    assert kinds == {"email": 30_000, "national_phone": 30_000, "iban": 30_000}
    assert time.monotonic() - started < 60


# N-gram join


def plain_components(rows, n, threshold):
    sets = []
    for _, text in rows:
        words = WORD.findall(lower(text))
        k = min(n, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    least = [i for i, _ in rows]
    changed = True
    links = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * threshold) * len(sets[a] | sets[b]) and sets[b]
    ]
    while changed:
        changed = False
        for a, b in links:
            m = min((x for x in (least[a], least[b]) if x is not None), default=None)
            if (least[a], least[b]) != (m, m):
                least[a] = least[b] = m
                changed = True
    return Counter((i, len(s), c) for (i, _), s, c in zip(rows, sets, least))


def near_copies(seed, n_docs):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    while len(rows) < n_docs:
        base = rng.choices(words, k=rng.choice([1, 2, 3, 9, 12, 20, 40, 60, 150, 400]))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, len(base) // 40])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) + 10, " ".join(copy)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("n", "threshold", "small_tiles"), [(3, 0.9, False), (5, 0.8, True)])
def test_join_finds_the_components_of_all_pairs(make_docs, monkeypatch, n, threshold, small_tiles):
    if small_tiles:
        monkeypatch.setattr(ngram_join, "TILE_SETS", 3)
        monkeypatch.setattr(ngram_join, "BROADCAST_MEMBERS", 0)
    rows = [*near_copies(n, 350), *ODD_ROWS, (9000, "Equal Rows"), (9001, "equal\trows ")]
    got = ngram_join.gram_components(make_docs(rows), n, threshold)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == plain_components(rows, n, threshold)


def test_linked_sets_always_share_a_part_key():
    import numpy as np

    rng, bands = np.random.default_rng(4), ngram_join.Bands(ngram_join.Fraction("0.8"))
    for size in (*range(1, 60), 200, 900, 5000):
        for _ in range(12):
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            # As different as the threshold allows: some removed, some added.
            most = int(bands.share * 2 * size)
            gone = int(rng.integers(0, most + 1))
            b = np.unique(np.r_[a[gone:], rng.integers(0, 2**64, most - gone, np.uint64)])
            same = len(np.intersect1d(a, b))
            if same and 10 * same >= 8 * (len(a) + len(b) - same):
                for common in (a[:0], a[::7], a):
                    assert np.isin(bands.keys(a, common), bands.keys(b, common)).any(), (size, gone)


def test_common_passages_are_found_in_all_documents(spark):
    passage = "five words in a row"
    docs = spark.range(200_000).selectExpr("id as doc_id", f"concat('a', id, ' b', id, if(id % 2000 = 7, ' {passage}', ' c d e'), ' f', id) as text")
    common = ngram_join.common_grams(docs, 5)
    held = lambda text: common.counts(ngram_join.common_keys(ngram_join.gram_set(text, 5))) > 0
    assert held(passage).all() and not held("a7 b7 five words in").any()


def test_one_document_of_each_group_stays(make_docs):
    rows = near_copies(9, 120)
    components = ngram_join.gram_components(make_docs(rows)).collect()
    got = ngram_join.one_per_group(make_docs([*rows, rows[0], (1, None), (2, "")]))
    assert sorted(r.doc_id for r in got.collect()) == sorted({r.component_id for r in components} | {1, 2})
    assert got.columns == make_docs([]).columns


# Classifiers


def labelled_corpus(seed=1, n=600):
    """Made-up prose; bad words mark toxic texts, and symbols mark poor ones."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ba", "ti", "lo", "mer") for b in ("na", "ro", "du") for c in ("s", "n", "ka", "li", "po")]
    rows, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(20, 90))
        toxic, poor = rng.random() < 0.2, rng.random() < 0.2
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["zurk", "zurkish", "vexol"])
        text = [w + "$$" if poor and rng.random() < 0.6 else w for w in text]
        rows.append((i, " ".join(text)))
        if i % 2:
            labels.append((i, int(not poor), int(toxic)))
    return rows, labels


@pytest.mark.parametrize(("module", "score", "label"), [(toxicity, "score_toxicity", 2), (quality_classifier, "score_quality", 1)])
def test_classifiers_hold_on_unseen_labels(spark, make_docs, module, score, label):
    rows, labels = labelled_corpus()
    table = spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    model = module.train(make_docs(rows), table)
    got = {r.doc_id: r for r in getattr(module, score)(make_docs(rows), model).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in got.items())
    held = [x for x in labels if got[x[0]].held_out]
    assert len(held) > 40
    assert sum(got[x[0]].predicted == x[label] for x in held) / len(held) > 0.93
    odd = getattr(module, score)(make_docs(ODD_ROWS), model)
    assert odd.count() == len(ODD_ROWS) and odd.where("score is null or held_out is null").count() == 0
    assert getattr(module, score)(make_docs([]), model).count() == 0


def test_without_labels_nothing_is_rejected(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = make_docs(ODD_ROWS)
    assert toxicity.without_toxic(docs, toxicity.train(docs, none)).count() == len(ODD_ROWS)
    assert quality_classifier.only_good(docs, quality_classifier.train(docs, none)).count() == len(ODD_ROWS)


# Language model


def test_word_scores_equal_a_plain_count(make_docs, monkeypatch):
    monkeypatch.setattr(key_counts, "PART_CHARS", 20_000)  # many shards and parts
    monkeypatch.setattr(key_counts, "COUNTED_AT_ONCE", 3_000)
    rows = near_copies(2, 150) + ODD_ROWS
    tokens = [[*WORD.findall(lower(t)), None] for _, t in rows]
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows]
    count = Counter(w for ws, h in zip(tokens, held) if not h for w in ws)
    n, v = sum(count.values()), len(count)
    want = sorted(
        (str(i), h, len(ws), sum(count[w] > 0 for w in ws), n, round(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in ws), 6))
        for (i, _), ws, h in zip(rows, tokens, held)
    )
    docs = make_docs(rows)
    got = lm_scoring.score_texts(docs, lm_scoring.train(docs)).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    empty = make_docs([])
    assert lm_scoring.score_texts(empty, lm_scoring.train(empty)).count() == 0


def test_pairs_make_usual_word_order_likelier(make_docs):
    docs = make_docs([(i, "the cat sat on the mat " * 5) for i in range(200)])
    model = lm_scoring.train(docs)
    usual, shuffled = lm_scoring.score_texts(make_docs([(1, "the cat sat on the mat"), (2, "mat the on cat the sat")]), model).orderBy("doc_id").collect()
    assert usual.score > shuffled.score + 1 and abs(usual.base_score - shuffled.base_score) < 1e-9


def test_pairs_of_rare_words_count_in_a_large_corpus(make_docs, monkeypatch):
    monkeypatch.setattr(key_counts, "PART_CHARS", 300_000)
    filler = [(i, "the cat sat on the mat " * 500) for i in range(100)]
    model = lm_scoring.train(make_docs([*filler, *((None, "quince marmalade") for _ in range(4))]))
    assert model.n_shards > 2 and model.n_tokens > 200_000
    usual, turned = lm_scoring.score_texts(make_docs([(1, "quince marmalade"), (2, "marmalade quince")]), model).orderBy("doc_id").collect()
    assert usual.score > turned.score + 3 and abs(usual.base_score - turned.base_score) < 1e-9


def test_next_words_add_up_to_one(make_docs):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    corpus = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(40)], k=rng.randint(0, 60))) for _ in range(400)]
    model = lm_scoring.train(make_docs([(None, t) for t in corpus]))
    vocabulary, before = [*words, "unseen"], ["w0", "w3", "w20", "w39"]
    texts = ["", *(f"unseen {w}" for w in vocabulary), *before, *(f"{a} {b}" for a in before for b in vocabulary)]
    scores = {texts[r.doc_id]: r for r in lm_scoring.score_texts(make_docs(list(enumerate(texts))), model).collect()}
    end = scores[""].base_score
    overall = {w: (scores[f"unseen {w}"].base_score - end) for w in vocabulary}
    unseen = overall["unseen"] / 2
    overall = {w: x - unseen for w, x in overall.items()}
    # After an unseen word stand overall frequencies, so what is left of the score is how likely the text ends.
    opening = math.log10(1 - lm_scoring.PAIR_WEIGHT) + unseen
    ends = {w: scores[f"unseen {w}"].score - opening - overall[w] for w in vocabulary}
    for a in before:
        start = scores[a].score - ends[a]
        total = 10 ** ends[a] + sum(10 ** (scores[f"{a} {b}"].score - start - ends[b]) for b in vocabulary)
        assert abs(total - 1) < 0.05, (a, total)


def test_filter_gives_counts_back_within_a_level():
    import numpy as np

    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 2**63, 5000).astype(np.uint64), rng.integers(1, 4000, 5000)
    levels = lm_scoring.LogFrequencyFilter.levels(counts)
    f = lm_scoring.LogFrequencyFilter(12 * int(levels.sum()))
    f.add(keys, levels)
    got = f.counts(keys)
    assert (got >= counts / 2).all() and np.mean(got <= counts * 2) > 0.98
    assert np.mean(f.counts(rng.integers(0, 2**63, 5000).astype(np.uint64)) > 0) < 0.02


# Quality rules


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        len(words) < 10 or 100 * len(covered) > 20 * len(words),
    )


def test_measures_equal_a_plain_count(make_docs):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices(["a ", "b ", "c ", "é# ", "\n", "x y z v w ", " ", "\t", "|"], k=rng.randint(0, 120)))) for i in range(400)]
    rows += ODD_ROWS
    got = quality_rules.judge_quality(make_docs(rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter((r.doc_id, *(r[c] for c in names)) for r in got) == Counter((i, *plain_measures(t)) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in got)
    assert quality_rules.judge_quality(make_docs([])).count() == 0


def test_votes_separate_good_from_poor_texts(make_docs):
    rows, labels = labelled_corpus(4)
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(make_docs(rows)).collect()}
    assert all(kept[i] for i, good, _ in labels if good)
    poor = [i for i, good, _ in labels if not good]
    assert len(poor) > 40 and sum(kept[i] for i in poor) < 0.1 * len(poor)


def test_a_few_faults_outweigh_good_votes_of_most_rules():
    rng = random.Random(9)
    # Made-up votes: good texts err in one rule in a hundred, bad ones show three of eight faults.
    good = [tuple(-1 if rng.random() < 0.01 else 1 for _ in range(8)) for _ in range(9_000)]
    bad = [tuple(-1 if r in faults else 1 for r in range(8)) for faults in (rng.sample(range(8), 3) for _ in range(1_000))]
    posterior = quality_rules.fit_votes(Counter(good + bad))
    assert sum(posterior[v] >= 0.5 for v in good) > 0.99 * len(good)
    assert sum(posterior[v] < 0.5 for v in bad) > 0.9 * len(bad)
    assert quality_rules.fit_votes({}) == {}


def test_few_different_words_are_voted_bad_at_any_length(make_docs):
    rng = random.Random(5)
    few, many = [f"word{i}" for i in range(30)], [f"word{i}" for i in range(5000)]
    sizes = (300, 2000, 2001, 9000)
    rows = [(n * sign, " ".join(rng.choices(words, k=n))) for n in sizes for sign, words in ((-1, few), (1, many))]
    measured = quality_rules.text_measures(make_docs(rows)).select("doc_id", quality_rules.votes()["varied_words"].alias("vote"))
    assert {r.doc_id: r.vote for r in measured.collect()} == {n * sign: sign for n in sizes for sign in (-1, 1)}


def test_rules_run_without_python(make_docs):
    plan = quality_rules.text_measures(make_docs([]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
