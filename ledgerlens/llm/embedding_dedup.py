"""Near-duplicate vectors by cosine, compared in tiles along principal axes.

Vectors are scaled to length one and turned to their principal axes, so the
first coordinates carry most of each product.  Two unit vectors with cosine
c lie at most sqrt(2 - 2c) apart, also along each axis; cells of that width
on the leading axes therefore confine the comparisons to a cell and its
neighbours.  Inside a tile the products of the leading coordinates are
accumulated first.  What the remaining coordinates can add is bounded by the
product of their norms, and pairs that cannot reach the threshold any more
are dropped.  The remaining pairs are decided by the cosine of the original
vectors in double precision.

Equal vectors are compared once and count with their number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import stored
from ledgerlens.llm.components import connected_components

# Axes that place a vector in a cell, and vectors of one side of a tile.
CELL_AXES = 2
TILE_VECTORS = 2_000
# Coordinates after which the bound is tested.
STEPS = (8, 16, 32)
SLACK = 1e-9


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """id, label and vector of the rows that may link with others."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("vector", lambda x: x != 0)
    return (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), v.alias("vector"))
        .where("label is not null")
        .where(F.coalesce(finite & nonzero, F.lit(False)))
    )


def rows_of(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each vector length in a batch, the row numbers and their vectors as a matrix."""
    lists = column.to_pylist()
    by_length: dict[int, list[int]] = {}
    for i, x in enumerate(lists):
        by_length.setdefault(len(x), []).append(i)
    return {n: (np.array(at), np.array([lists[i] for i in at], float)) for n, at in by_length.items()}


def unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Axes by falling variance for each vector length, from the product sums of every task."""

    def run(batches):
        for b in batches:
            if b.num_rows:
                sums = [(n, (u.T @ u).ravel().tolist()) for n, (_, m) in rows_of(b.column("vector")).items() for u in [unit(m)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in sums], pa.int32()), pa.array([s for _, s in sums], pa.list_(pa.float64()))], ["n", "sums"]
                )

    parts = vectors.select("vector").mapInArrow(run, "n int, sums array<double>")
    cells = parts.select("n", F.posexplode("sums").alias("at", "x")).groupBy("n", "at").agg(F.sum("x").alias("x"))
    totals: dict[int, dict[int, float]] = {}
    for r in cells.collect():
        totals.setdefault(r["n"], {})[r["at"]] = r["x"]
    return {
        n: np.linalg.eigh(np.array([x[i] for i in range(n * n)]).reshape(n, n))[1][:, ::-1] for n, x in totals.items()
    }


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in ``a`` and ``b`` of all pairs whose cosine reaches the threshold."""
    ta, tb = unit(a) @ axes, unit(b) @ axes
    first = min(STEPS[0], ta.shape[1])
    rest = lambda t, k: np.sqrt(np.maximum(0.0, (t[:, k:] ** 2).sum(axis=1)))
    product = ta[:, :first] @ tb[:, :first].T
    i, j = np.nonzero(product + np.outer(rest(ta, first), rest(tb, first)) >= threshold - SLACK)
    so_far = product[i, j]
    done = first
    for k in (*STEPS[1:], ta.shape[1]):
        if k <= done or not len(i):
            continue
        so_far = so_far + np.einsum("ij,ij->i", ta[i, done:k], tb[j, done:k])
        alive = so_far + rest(ta, k)[i] * rest(tb, k)[j] >= threshold - SLACK
        i, j, so_far, done = i[alive], j[alive], so_far[alive], k
    norms = np.linalg.norm(a[i], axis=1) * np.linalg.norm(b[j], axis=1)
    exact = np.einsum("ij,ij->i", a[i], b[j]) / norms >= threshold
    return i[exact], j[exact]


def spanning_links(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node reachable through the pairs."""
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, i, least[j])
        np.minimum.at(new, j, least[i])
        new = new[new]
        if (new == least).all():
            return least
        least = new


def cosine_components(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row; only rows of one label link.

    A vector that is null, zero, or holds a null or non-finite component
    links with nothing, and so does a row without a label.  Vectors of
    different length never link.  A repeated row is a vector of its own, so
    it links with its copy; rows with one id and different vectors are told
    apart.  A component is named after its smallest id that is not null, and
    rows without an id are kept only if none of their component has one.  An
    empty table gives an empty result.
    """
    rows = usable(vectors, id_col, vector_col, label_col)
    # -0.0 and 0.0 are one value to group by.
    equal = rows.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    # Numbers instead of ids, which may repeat; they are fixed once the table is stored.
    numbered = stored(equal.withColumn("node", F.monotonically_increasing_id()), "vector-groups")
    groups = numbered.select("label", "vector", "node", "copies")
    axes = principal_axes(groups)
    width = math.sqrt(2 - 2 * threshold) + SLACK

    def placed(batches):
        for b in batches:
            if not b.num_rows:
                continue
            cells = np.zeros((b.num_rows, CELL_AXES), np.int64)
            for n, (at, m) in rows_of(b.column("vector")).items():
                turned = unit(m) @ axes[n][:, :CELL_AXES]
                cells[at, : turned.shape[1]] = np.floor(turned / width)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cells[:, 0]), pa.array(cells[:, 1])], names)

    names = [*groups.columns, "x", "y"]
    label_type = groups.schema["label"].dataType.simpleString()
    cells = stored(
        groups.mapInArrow(placed, f"label {label_type}, vector array<double>, node long, copies long, x long, y long"), "vector-cells"
    )
    place = ["label", "n", "x", "y"]
    cells = cells.withColumn("n", F.size("vector"))
    blocks = cells.groupBy(*place).agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("blocks"))
    home = cells.join(blocks, place).withColumn("block", F.pmod(F.hash("node"), "blocks").cast("int"))
    # A tile compares a block of one cell with a block of the same cell or of a neighbour further on.
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), (1, -1), (1, 0), (1, 1), (0, 1))])
    step = home.withColumn("step", F.explode(steps))
    other = blocks.select("label", "n", F.col("x").alias("x2"), F.col("y").alias("y2"), F.col("blocks").alias("others"))
    x, y, dx, dy = F.col("x"), F.col("y"), F.col("step.dx"), F.col("step.dy")

    def side(is_left: bool) -> DataFrame:
        sign = 1 if is_left else -1
        ends = step.withColumn("x2", x + sign * dx).withColumn("y2", y + sign * dy).join(other, ["label", "n", "x2", "y2"])
        same = (dx == 0) & (dy == 0)
        ends = ends.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        ends = ends.where(~same | ((F.col("partner") >= F.col("block")) if is_left else (F.col("partner") < F.col("block"))))
        from_x, from_y = (x, y) if is_left else (F.col("x2"), F.col("y2"))
        own, partner = (F.col("block"), F.col("partner")) if is_left else (F.col("partner"), F.col("block"))
        tile = F.struct("label", "n", from_x.alias("x"), from_y.alias("y"), "step", own.alias("i"), partner.alias("j"))
        return ends.select(tile.alias("tile"), F.lit(is_left).alias("left"), "node", "copies", "vector")

    def compared(pdf: pd.DataFrame) -> pd.DataFrame:
        tile = pdf["tile"].iloc[0]
        within = not tile["step"]["dx"] and not tile["step"]["dy"] and tile["i"] == tile["j"]
        m = np.array(pdf["vector"].tolist(), float)
        node, copies, left = pdf["node"].to_numpy(), pdf["copies"].to_numpy(), pdf["left"].to_numpy()
        a = np.flatnonzero(left)
        b = a if within else np.flatnonzero(~left)
        if not len(a) or not len(b):
            return pd.DataFrame({"node": [], "n_links": [], "next": []}).astype("int64")
        i, j = close_pairs(m[a], m[b], axes[m.shape[1]], threshold)
        if within:
            i, j = i[i < j], j[i < j]
        i, j = a[i], b[j]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        found = links > 0
        least = spanning_links(i, j, len(node))
        return pd.DataFrame({"node": node[found], "n_links": links[found].astype("int64"), "next": node[least[found]]})

    tiles = side(True).unionByName(side(False))
    links = stored(tiles.groupBy("tile").applyInPandas(compared, "node long, n_links long, next long"), "vector-links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("next").alias("b")), "vector-components")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    members = numbered.select("node", "first_id").join(components, "node")
    names_of = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = (
        numbered.join(counts, "node", "left").join(components, "node", "left").join(names_of, "component", "left")
        .select(
            "label", "vector",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    every = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    return every.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
