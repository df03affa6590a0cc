"""Cosine components against all pairs, and connected components against a plain search."""

from __future__ import annotations

import math
import random

import numpy as np

from ledgerlens.llm import components, embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def plain(rows, threshold):
    """n_links and component of each row, by comparing all pairs."""
    ok = [v is not None and lab is not None and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v, lab, _ in rows]
    unit = [np.array(v, np.float32).astype(float) if o else None for o, (_, v, _, _) in zip(ok, rows)]
    links = {i: set() for i in range(len(rows))}
    for a in range(len(rows)):
        for b in range(a):
            if ok[a] and ok[b] and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]):
                if unit[a] @ unit[b] / np.linalg.norm(unit[a]) / np.linalg.norm(unit[b]) >= threshold:
                    links[a].add(b)
                    links[b].add(a)
    out = []
    for a in links:
        seen, todo = {a}, [a]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        least = min((rows[i][0] for i in seen if rows[i][0] is not None), default=None)
        out.append((rows[a][0], len(links[a]), least, least == rows[a][0]))
    return sorted(out, key=str)


def test_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 15)
    rng = np.random.default_rng(2)
    rows, i = [], 0
    for label in (0, 1, None):
        for _ in range(12):
            centre = rng.normal(size=24)
            for _ in range(int(rng.integers(1, 12))):
                noise = rng.choice([0.0, 0.1, 0.2, 0.3])
                rows.append((i, (centre + noise * rng.normal(size=24)).tolist(), label, "x"))
                i += 1
    rows += [(900, None, 1, ""), (901, [0.0] * 24, 1, ""), (902, [1.0, None] * 12, 1, ""), (903, [math.nan] * 24, 1, ""),
             (904, [math.inf] + [1.0] * 23, 1, ""), (905, [], 1, ""), (906, [1.0, 2.0], 1, ""), (907, [2.0, 4.0], 1, ""), (907, [2.0, 4.0], 1, "")]
    got = embedding_dedup.cosine_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, 0.98)
    assert embedding_dedup.cosine_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_with_one_id_or_none_are_told_apart(spark):
    a, b, c, d = [1.0, 0.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(1, a), (1, c), (2, b), (3, c), (None, b), (None, d), (None, [0.0, 0.01, 1.0]), (None, [1.0, 1.0, 1.0]), (4, None), (None, None)]
    rows = [(i, v, 1, "") for i, v in rows]
    got = embedding_dedup.cosine_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, 0.98)


def test_connected_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = chain + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(None, 3), (200, 200)]
    least = {x: x for e in edges if None not in e and e[0] != e[1] for x in e}
    for _ in least:
        for a, b in edges:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(least.items())
