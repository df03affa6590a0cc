"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import discard, stored

MAX_ROUNDS = 60


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in columns a and b.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours and
    itself to the smallest of them.  The number of edges never grows, and the
    rounds needed grow with the logarithm of the longest path.  Edges with a
    null end and loops are ignored.
    """

    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), label
    )
    state = None
    for _ in range(MAX_ROUNDS):
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).union(current.select("b", "a"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        # From here on every edge leads from a node u to a smaller one, v.
        down = both.join(least, "u").where("v > u").select(F.col("v").alias("x"), F.least("m", "u").alias("v"))
        down = down.withColumnRenamed("x", "u").distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            down.join(least, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
            .union(least.select("u", "m"))
            .distinct()
        )
        before, current = current, stored(small, label)
        discard(before)
        was, state = state, current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == was:
            break
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
