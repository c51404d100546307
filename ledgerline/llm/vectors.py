"""Similarity join of vectors by their order on a grid.

Vectors are projected on their leading principal axes and sorted by the cells of a grid
whose width is the largest distance at which unit vectors are similar enough. Runs of
this order become blocks with bounds on every axis. Two blocks are joined only if their
bounds are close enough, and the join halves the longer block again and again, skipping
the halves that are provably too far apart, down to small products of matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import stored

AXES = 8
LEAF = 256


def principal_axes(rows: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """For each vector length, the leading principal axes of at most `sample` vectors."""
    by_length: dict[int, list] = {}
    for row in rows.select("vector").limit(sample).collect():
        by_length.setdefault(len(row.vector), []).append(row.vector)
    axes = {}
    for length, vectors in by_length.items():
        unit = np.array(vectors, np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        axes[length] = np.linalg.eigh(np.cov(unit.T, bias=True).reshape(length, length))[1][:, ::-1][:, :AXES]
    return axes


def _projected(unit: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    places = np.zeros((len(unit), AXES))
    if unit.shape[1] in axes:
        own = unit @ axes[unit.shape[1]]
        places[:, :own.shape[1]] = own
    return places


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def join_intervals(a: np.ndarray, b: np.ndarray, places_a: np.ndarray, places_b: np.ndarray, reach: float, cosine: float):
    """Index pairs of the similar unit vectors of two sequences."""
    todo, found = [(0, len(a), 0, len(b))], [np.empty((0, 2), np.int64)]
    while todo:
        i, j, k, m = todo.pop()
        low = np.maximum(places_a[i:j].min(axis=0), places_b[k:m].min(axis=0))
        gap = low - np.minimum(places_a[i:j].max(axis=0), places_b[k:m].max(axis=0))
        if math.sqrt((np.maximum(gap, 0) ** 2).sum()) > reach:
            continue
        if j - i <= LEAF and m - k <= LEAF:
            found.append(np.argwhere(a[i:j] @ b[k:m].T >= cosine) + (i, k))
        elif j - i >= m - k:
            todo += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
        else:
            todo += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]
    return np.concatenate(found)


def _roots(pairs: np.ndarray, count: int) -> np.ndarray:
    """The smallest member of each node's component."""
    root = np.arange(count)
    while True:
        before = root.copy()
        least = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        np.minimum.at(root, pairs[:, 0], least)
        np.minimum.at(root, pairs[:, 1], least)
        root = root[root]
        if (root == before).all():
            return root


def group_similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = 0.93,
    block_rows: int = 512,
    sample: int = 10_000,
) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    Two vectors are linked if their labels are equal and not null and their cosine, in
    double precision, is at least `cosine`. Vectors that are null, zero or hold null or
    non-finite numbers link with nothing, nor do those of different lengths. The
    component is the smallest id reachable over links, and `kept` marks the vector that
    has it. Repeated rows are vectors of their own; equal vectors of a label are always
    linked. An empty table gives an empty one.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    text = F.concat_ws(",", F.size("vector").cast("string"), F.col("vector").cast("array<string>"), "label")
    every = stored(
        vectors.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"),
            F.col(vector_column).cast("array<double>").alias("vector"),
        ).withColumn("same", F.when(usable, F.sha2(text, 256))),
        "vectors",
    )
    # Equal vectors of a label are joined as one, which stands for all its copies.
    distinct = stored(
        every.where(F.col("same").isNotNull()).groupBy("same").agg(
            F.any_value("label").alias("label"), F.any_value("vector").alias("vector"),
            F.min("id").alias("first_id"), F.count("*").alias("copies"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    axes = principal_axes(distinct, sample)
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9

    def cells(batches):
        for batch in batches:
            grid = [
                np.floor(_projected(_units(np.array([v.as_py()])), axes)[0] / reach).astype(int).tolist()
                for v in batch.column("vector")
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(grid, pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"]
            )

    placed = distinct.select("label", F.size("vector").alias("length"), "row", "copies", "vector").mapInArrow(
        cells, "label string, length int, row long, copies long, vector array<double>, cells array<long>"
    )
    order = ["label", "length", "cells", "row"]

    def blocks(batches):
        held, key = [], None
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("label", "length", "row", "copies", "vector"))
            for label, length, *member in zip(*columns):
                if held and ((label, length) != key or len(held) == block_rows):
                    yield block_of(key, held)
                    held = []
                key = (label, length)
                held.append(member)
        if held:
            yield block_of(key, held)

    def block_of(key, held):
        rows, values = np.array([member[:2] for member in held]), np.array([member[2] for member in held])
        places = _projected(_units(values), axes)
        return pa.RecordBatch.from_pydict({
            "label": [key[0]], "length": pa.array([key[1]], pa.int32()), "block": [int(rows[0, 0])],
            "low": [places.min(axis=0).tolist()], "high": [places.max(axis=0).tolist()],
            "rows": [rows.tobytes()], "vectors": [values.tobytes()],
        })

    table = stored(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            blocks, "label string, length int, block long, low array<double>, high array<double>, rows binary, vectors binary"
        ),
        "vector-blocks",
    )
    # Blocks meet in the cells of the first axis that they reach, so that not all pairs are looked at.
    bounds = table.select("label", "length", "block", "low", "high")
    first, last = (F.floor(F.element_at(c, 1) / reach) for c in ("low", "high"))
    one = bounds.withColumn("cell", F.explode(F.sequence(first - 1, last + 1))).alias("a")
    other = bounds.withColumn("cell", F.explode(F.sequence(first, last))).alias("b")
    gaps = F.zip_with(
        F.zip_with("a.low", "b.low", lambda x, y: F.greatest(x, y)),
        F.zip_with("a.high", "b.high", lambda x, y: F.least(x, y)),
        lambda low, high: F.pow(F.greatest(low - high, F.lit(0.0)), 2),
    )
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.length") == F.col("b.length")) & (F.col("a.cell") == F.col("b.cell"))
    close = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap) <= reach * reach
    pairs = one.join(other, same & (F.col("a.block") <= F.col("b.block"))).where(close).select(
        F.col("a.block").alias("a"), F.col("b.block").alias("b")
    ).distinct()
    content = table.select("block", "length", "rows", "vectors")
    work = pairs.join(content.withColumnsRenamed({"block": "a", "rows": "rows_a", "vectors": "vectors_a"}), "a").join(
        content.drop("length").withColumnsRenamed({"block": "b", "rows": "rows_b", "vectors": "vectors_b"}), "b"
    )

    def links(batches):
        for batch in batches:
            for a, b, length, rows_a, vectors_a, rows_b, vectors_b in zip(*batch.columns):
                rows = [np.frombuffer(r.as_py(), np.int64).reshape(-1, 2) for r in (rows_a, rows_b)]
                units = [_units(np.frombuffer(v.as_py()).reshape(-1, length.as_py())) for v in (vectors_a, vectors_b)]
                found = join_intervals(*units, *(_projected(u, axes) for u in units), reach, cosine)
                if a == b:
                    found = found[found[:, 0] < found[:, 1]]
                else:
                    found = found + (0, len(rows[0]))
                if len(found):
                    names, copies = (rows[0] if a == b else np.concatenate(rows)).T
                    counts, roots = np.zeros(len(names), np.int64), _roots(found, len(names))
                    np.add.at(counts, found, copies[found[:, ::-1]])
                    linked = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict(
                        {"row": names[linked], "n": counts[linked], "root": names[roots[linked]]}
                    )

    linked = stored(
        work.select("a", "b", "length", "rows_a", "vectors_a", "rows_b", "vectors_b").mapInArrow(links, "row long, n long, root long"),
        "vector-links",
    )
    groups = connected_components(linked.select("row", "root")).withColumnRenamed("node", "row")
    members = distinct.select("same", "row", "first_id", "copies").join(groups, "row", "left").withColumn(
        "component", F.coalesce("component", "row")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = linked.groupBy("row").agg(F.sum("n").alias("n"))
    found = members.join(smallest, "component").join(counted, "row", "left").select(
        "same", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "id")
    return every.select("id", "same").join(found, "same", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )
