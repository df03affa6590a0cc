"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Four kinds are found by pattern and number rules alone: ``email``, ``ip``,
``card`` (Luhn checksum) and ``phone`` (international form).  Two more depend
on a score: ``iban`` (mod-97 checksum) and ``national_phone`` (a number of 9
to 11 digits without a country code).  Their score is a base, raised by a
valid checksum or by a word such as "phone" shortly before the span and
lowered by a word such as "order"; spans that reach the threshold count.

All patterns are written so that a search takes time in proportion to the
text, also on very long runs of digits or letters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import id_and_text, slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# After the first character, a look behind it makes sure that no search starts inside a run.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}")
# Characters of an account number by country, without spaces.
IBAN_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27
GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27
MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SD18 SE24 SI19 SK24 SM27 ST25 SV28
TL23 TN24 TR26 UA29 VA22 VG24 XK20
"""
IBAN_REST = {x[:2]: re.compile(rf"(?: ?[A-Z0-9]){{{int(x[2:]) - 4}}}(?![A-Za-z0-9])") for x in IBAN_LENGTHS.split()}
NATIONAL_PHONE = re.compile(r"[(0-9](?<![0-9A-Za-z+.-].)[0-9]{1,4}\)?(?:[ -][0-9]{2,4}){2,3}+(?![0-9A-Za-z-])")

THRESHOLD = 0.6
BASE_SCORE = {"iban": 0.3, "national_phone": 0.3}
CHECKSUM_BONUS = 0.5
CONTEXT_STEP = 0.4
CONTEXT_CHARS = 40
# Words shortly before a span that speak for or against its kind.
SUPPORTING = {
    "iban": re.compile(r"\b(iban|account|bank|konto|compte|cuenta)\b", re.I),
    "national_phone": re.compile(r"\b(phone|telephone|mobile|call|fax|telefon|téléphone|teléfono)\b", re.I),
}
OPPOSING = re.compile(r"\b(order|invoice|isbn|version|article|part no|serial)\b", re.I)


class Span(NamedTuple):
    """A find at code points ``start`` to ``end`` (exclusive)."""

    start: int
    kind: str
    end: int
    score: float


def digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def emails(text: str):
    """Each ``@`` with the run of local-part characters before it and a dotted domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def ibans(text: str):
    """Each country code and check digits with as many characters after them as the country's numbers have."""
    for m in IBAN_START.finditer(text):
        rest = IBAN_REST.get(m[0][:2])
        if rest and (found := rest.match(text, m.end())):
            yield m.start(), found.end()


def valid_ip(text: str) -> bool:
    return all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in text.split("."))


def valid_card(text: str) -> bool:
    number = digits(text) if len(text) <= 40 else ""
    return 14 <= len(number) <= 19 and luhn(number)


def scored(kind: str, text: str, start: int, end: int) -> float:
    context = text[max(0, start - CONTEXT_CHARS) : start]
    score = BASE_SCORE[kind]
    if kind == "iban":
        score += CHECKSUM_BONUS if mod97(text[start:end]) else -CHECKSUM_BONUS
    score += CONTEXT_STEP * bool(SUPPORTING[kind].search(context))
    score -= CONTEXT_STEP * bool(OPPOSING.search(context))
    return min(1.0, max(0.0, score))


def find_spans(text: str) -> list[Span]:
    """All spans of a text, by start and then by kind; spans of different kinds may overlap."""
    spans = [Span(a, "email", b, 1.0) for a, b in emails(text)]
    base = (("ip", IP, valid_ip), ("card", CARD, valid_card), ("phone", PHONE, lambda s: 10 <= len(digits(s)) <= 15))
    for kind, pattern, valid in base:
        spans += [Span(m.start(), kind, m.end(), 1.0) for m in pattern.finditer(text) if valid(m[0])]
    for kind, finds in (("iban", ibans(text)), ("national_phone", (m.span() for m in NATIONAL_PHONE.finditer(text)))):
        taken = sorted((s.start, s.end) for s in spans)
        starts = [a for a, _ in taken]
        # How far the spans up to each one reach, so that one lookup tells whether a find touches any of them.
        reach = [0, *accumulate((b for _, b in taken), max)]
        for start, end in finds:
            free = reach[bisect_left(starts, end)] <= start
            if free and (score := scored(kind, text, start, end)) >= THRESHOLD:
                spans.append(Span(start, kind, end, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (array of start, kind, end, score) for every row's whole text.

    A null or empty text has no spans.  Repeated rows and null ids give a row
    each; an empty table gives an empty result.  Other columns are dropped.
    """

    def run(batches):
        for b in slices(batches):
            found = [[s._asdict() for s in find_spans(t)] for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("score", pa.float64())]))
    schema = "doc_id long, spans array<struct<start: long, kind: string, end: long, score: double>>"
    return id_and_text(docs).mapInArrow(run, schema)


def redacted(text: str) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for s in find_spans(text):
        if s.start >= done:
            out += [text[done : s.start], f"[{s.kind.upper()}]"]
        done = max(done, s.end)
    return "".join([*out, text[done:]])


def redact_column(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; nulls and all other columns stay."""
    at = docs.columns.index(text_col)

    def run(batches):
        for b in slices(batches):
            texts = [None if t is None else redacted(t) for t in b.column(at).to_pylist()]
            yield b.set_column(at, b.schema.field(at), pa.array(texts, b.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
