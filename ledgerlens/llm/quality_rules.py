"""Quality rules as weak supervision, in DataFrame expressions only.

Each rule looks at one property of a text and votes for good, votes for bad,
or abstains.  Limits for bad votes are drawn where hardly any good text lies, so
a bad vote weighs more than a good one.  How often the rules agree shows how
accurate each of them is:
expectation-maximisation estimates the accuracies and the share of good texts
from the counts of vote patterns, without labels.  A text is kept when its
posterior probability of being good reaches one half.  Two plain limits, on
length and on repeated passages, reject a text whatever the votes say.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD_LINE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[^#*$%&|<>]+"
WINDOW = 5
# Words among which different ones are counted: the share of different words falls with length, so all texts are measured alike.
BLOCK = 200
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
KEEP_FROM = 0.5
EM_ROUNDS = 200
# A word of letters and digits, with at most one mark of each kind around it.
PLAIN_WORD = r"""^[\p{Ps}\p{Pi}"'¿¡]?[\p{L}\p{M}\p{N}][\p{L}\p{M}\p{N}'’.,:/@_-]*+[\p{Pe}\p{Pf}"']?[.,;:!?…]?[\p{Pe}\p{Pf}"']?$"""
# Belief before any text is seen, and how many texts it is worth: the share of good texts, and how often
# a rule that votes is right about a good text (1) and about a bad one (-1), which may be good in most respects.
START_GOOD, BELIEF = 0.8, 10.0
START_ACCURACY = {1: 0.97, -1: 0.4}


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per text from which rules and limits are read; a null text has no words.

    Repeated passages are five-word windows that occur twice or more in one text.
    Different words are counted in each block of 200 words and added up.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words")
    )
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD_LINE))
    in_block = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(BLOCK)),
        lambda i: F.size(F.array_distinct(F.slice("words", i, BLOCK))),
    )
    counted = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOL, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        lines.alias("lines"),
        F.size(F.filter("words", lambda w: w.rlike(PLAIN_WORD))).cast("long").alias("n_plain"),
        F.aggregate(in_block, F.lit(0), lambda a, x: a + x).cast("long").alias("n_distinct"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = F.transform(
        F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1),
        lambda i: F.xxhash64(*[F.element_at("hashes", i + k) for k in range(WINDOW)]),
    )
    windows = counted.select(
        "*",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("hashes") >= WINDOW, window).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    ).drop("lines", "hashes")
    # Only texts with a repeated window sort their windows, to bring equal ones together.
    in_order = F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    ordered = windows.select(
        "*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), in_order).alias("ordered")
    ).drop("windows")

    def repeated(e: Column, k: Column) -> Column:
        return (F.get("ordered", k - 1)["x"] == e["x"]) | (F.get("ordered", k + 1)["x"] == e["x"])

    starts = F.array_sort(F.transform(F.filter("ordered", lambda e, k: F.coalesce(repeated(e, k), F.lit(False))), lambda e: e["i"]))
    covered = ordered.select("*", starts.alias("starts")).drop("ordered")
    # A window covers five words, or as many as lie before the next repeated window.
    steps = F.transform("starts", lambda s, k: F.least(F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(steps, F.lit(0), lambda a, x: a + x)
    return covered.select("*", F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words")).drop("starts")


def votes() -> dict[str, Column]:
    """One column a rule: 1 votes good, -1 bad, 0 abstains."""
    words = F.col("n_words")

    def rule(good: Column, bad: Column) -> Column:
        return F.when(words == 0, -1).when(bad, -1).when(good, 1).otherwise(0)

    chars = F.col("word_chars")
    length = chars / words
    distinct = F.col("n_distinct") / words
    return {
        "plain_words": rule(10 * F.col("n_plain") >= 9 * words, 10 * F.col("n_plain") < 7 * words),
        "few_symbols": rule(100 * F.col("n_symbols") <= chars, 100 * F.col("n_symbols") > 3 * chars),
        "few_capitals": rule(100 * F.col("n_capitals") <= 8 * chars, 100 * F.col("n_capitals") > 30 * chars),
        "word_length": rule((length >= 3) & (length <= 9), (length < 2) | (length > 14)),
        "no_repeated_lines": rule(F.col("n_dup_lines") == 0, 4 * F.col("n_dup_lines") > words / 10),
        "no_repeated_passages": rule(F.col("n_repeat_words") * 50 <= words, F.col("n_repeat_words") * 10 > words),
        "varied_words": rule(distinct >= 0.4, distinct < 0.2),
        "long_enough": rule(words >= 20, words < 5),
    }


def fit_votes(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Posterior probability of good for each vote pattern, from how many texts show it.

    Expectation-maximisation over a two-class model in which the rules err
    independently.  Accuracy is estimated apart for good and bad texts.
    """
    n_rules = len(next(iter(patterns), ()))
    good = START_GOOD
    right = {truth: [start] * n_rules for truth, start in START_ACCURACY.items()}
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(EM_ROUNDS):
        for pattern in patterns:
            odds = math.log(good / (1 - good))
            for r, vote in enumerate(pattern):
                if vote == 1:
                    odds += math.log(right[1][r] / (1 - right[-1][r]))
                elif vote == -1:
                    odds += math.log((1 - right[1][r]) / right[-1][r])
            posterior[pattern] = 1 / (1 + math.exp(-odds))
        total = sum(patterns.values())
        good = (sum(posterior[p] * n for p, n in patterns.items()) + START_GOOD * BELIEF) / (total + BELIEF)
        for r in range(n_rules):
            for truth in (1, -1):
                share = {p: (posterior[p] if truth == 1 else 1 - posterior[p]) * n for p, n in patterns.items() if p[r]}
                agree = sum(s for p, s in share.items() if p[r] == truth)
                right[truth][r] = (agree + START_ACCURACY[truth] * BELIEF) / (sum(share.values()) + BELIEF)
    return posterior


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures, ``base_failed``, ``posterior`` and ``kept`` for every row.

    A null or empty text has no words and fails.  Repeated rows and null ids
    give a row each; an empty table gives an empty result.  Columns other than
    doc_id and text are not read.
    """
    rules = votes()
    pattern = reduce(lambda a, b: a * 3 + b, [v + 1 for v in rules.values()], F.lit(0))
    judged = stored(text_measures(docs).withColumn("pattern", pattern), "quality-measures")
    # At most three to the number of rules different patterns.
    counts = {r["pattern"]: r["count"] for r in judged.groupBy("pattern").count().collect()}
    places = [3**i for i in reversed(range(len(rules)))]
    posterior = fit_votes({tuple(code // p % 3 - 1 for p in places): n for code, n in counts.items()})
    table = [(sum((v + 1) * p for v, p in zip(votes_, places, strict=True)), x) for votes_, x in posterior.items()]
    known = docs.sparkSession.createDataFrame(table, "pattern int, posterior double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.join(F.broadcast(known), "pattern").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("posterior") >= KEEP_FROM)).alias("kept"),
        "posterior",
    )
