"""Near-duplicate embeddings within a label, by tiled comparison in the order of principal components.

Unit vectors are turned so that the leading dimensions carry most variance.
Vectors whose first two coordinates differ by more than the chord of the
threshold angle can't be close enough, so only tiles from neighbouring cells
meet.  Inside a pair of tiles the products of the leading dimensions are summed
first; what the others can still add is at most the product of the two suffix
norms, and pairs that can't reach the threshold are dropped there.  The rest is
decided by the cosine of the original vectors in double precision.

Vectors that are null or zero, or that hold null or non-finite components, link
with nothing, and neither does a vector without a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import join_hot, settle
from clickscope.llm.components import LocalGroups, connected_components

THRESHOLD = 0.98
TILE = 2048
STEP = 8
PAIR_VALUES = 4_000_000


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), "float64")


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Columns are the axes of the unit vectors' second moments, largest first; only dims x dims sums leave the tasks."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(dims)), pa.array(list(total))], ["i", "row"])

    parts = vectors.select("embedding").mapInArrow(moments, "i long, row array<double>")
    sums = parts.select("i", F.posexplode("row")).groupBy("i", "pos").agg(F.sum("col")).collect()
    second = np.zeros((dims, dims))
    for i, j, value in sums:
        second[i, j] = value
    return np.linalg.eigh(second)[1][:, ::-1]


def near_rows(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (rows of x, rows of y) whose cosine is at least ``threshold``, for some rows of x at a time.

    However many pairs are close, a step holds at most about ``PAIR_VALUES`` numbers of them.
    """
    (nx, ux), (ny, uy) = ((n, v / n[:, None]) for v in (x, y) for n in [np.linalg.norm(v, axis=1)])
    zx, zy = ux @ axes, uy @ axes
    suffix_x, suffix_y = (np.sqrt(np.maximum(0, np.cumsum((z * z)[:, ::-1], axis=1)[:, ::-1])) for z in (zx, zy))
    dims = zx.shape[1]
    lead, height = min(STEP, dims), max(1, PAIR_VALUES // (len(y) * dims))
    for top in range(0, len(x), height):
        here = slice(top, top + height)
        partial = zx[here, :lead] @ zy[:, :lead].T
        rest = np.outer(suffix_x[here, lead], suffix_y[:, lead]) if lead < dims else 0
        i, j = np.nonzero(partial + rest >= threshold - 1e-9)
        sums, i = partial[i, j], i + top
        for at in range(lead, dims, STEP):
            to = at + STEP
            sums = sums + np.einsum("ij,ij->i", zx[i, at:to], zy[j, at:to])
            rest = suffix_x[i, to] * suffix_y[j, to] if to < dims else 0
            on = sums + rest >= threshold - 1e-9
            i, j, sums = i[on], j[on], sums[on]
        on = np.einsum("ij,ij->i", x[i], y[j]) / (nx[i] * ny[j]) >= threshold
        yield i[on], j[on]


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id (unique), embedding (arrays of one length) and label.
    n_links counts the other vectors of the label with a cosine of at least
    ``threshold``; component_id is the smallest vec_id reachable over links.
    """
    every = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    valid = settle(
        every.where(usable).select("vec_id", F.struct("label", F.size("embedding").alias("dims"), "embedding").alias("same")), "vectors"
    )
    copies = valid.groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    members = settle(join_hot(valid, copies, "same", "vec_id"), "members")
    firsts = members.where("vec_id = first").select("vec_id", "copies", "same.*")

    found = [_links_of(firsts.where(F.col("dims") == d), d, threshold) for (d,) in firsts.select("dims").distinct().collect()]
    facts = firsts.select(F.col("vec_id").alias("first"), (F.col("copies") - 1).alias("more"))
    if found:
        links = found[0]
        for more in found[1:]:
            links = links.union(more)
        links = settle(links, "links")
        counted = links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
        components = connected_components(links.select("vec_id", "root")).toDF("first", "component_id")
        facts = facts.join(counted, "first", "left").join(components, "first", "left")
    else:
        facts = facts.withColumns({"links": F.lit(0), "component_id": F.col("first")})
    facts = facts.select(
        "first", (F.coalesce("links", F.lit(0)) + F.col("more")).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    )
    linked = join_hot(members.select("vec_id", "first"), facts, "first", "vec_id").select("vec_id", "n_links", "component_id")
    alone = every.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links_of(vectors: DataFrame, dims: int, threshold: float) -> DataFrame:
    """vec_id, links and root for each vector and pair of tiles in which it has links."""
    axes = principal_axes(vectors, dims)
    chord = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(3)).reshape(-1, dims)
            z = x @ axes[:, :2] / np.linalg.norm(x, axis=1, keepdims=True)
            cells = np.floor(z / chord).astype("int64")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells[:, 0]), pa.array(cells[:, -1])], [*batch.schema.names, "c0", "c1"]
            )

    label = vectors.schema["label"].dataType.simpleString()
    inputs = vectors.select("vec_id", "copies", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    celled = settle(
        inputs.mapInArrow(place, f"vec_id long, copies long, label {label}, embedding array<double>, c0 long, c1 long"), "cells"
    )
    cell = ["label", "c0", "c1"]
    tiles = celled.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).alias("n_tiles"))
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    # For each cell, the tiles of its neighbours that its own vectors have to meet.
    near = tiles.select("label", F.col("c0").alias("n0"), F.col("c1").alias("n1"), "n_tiles", F.explode(steps).alias("s"))
    near = near.select("label", (F.col("n0") + F.col("s.a")).alias("c0"), (F.col("n1") + F.col("s.b")).alias("c1"), "n0", "n1", "n_tiles")
    near = near.groupBy(*cell).agg(F.collect_list(F.struct("n0", "n1", "n_tiles")).alias("near"))
    directory = tiles.join(near, cell)

    own = F.struct("c0", "c1", F.pmod(F.xxhash64("vec_id"), "n_tiles").alias("tile"))
    partners = F.flatten(F.transform("near", lambda n: F.transform(
        F.sequence(F.lit(0), n["n_tiles"] - 1), lambda t: F.struct(n["n0"].alias("c0"), n["n1"].alias("c1"), t.alias("tile")))))
    met = celled.join(directory, cell).select("vec_id", "copies", "label", "embedding", own.alias("own"), F.explode(partners).alias("other"))
    units = met.select(
        F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
        F.xxhash64("own").alias("tile"), "vec_id", "copies", "embedding", (F.col("own") == F.col("other")).alias("inner"),
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held = None, []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a < b:
                    if keys[a] != unit:
                        yield compare(held)
                        unit, held = keys[a], []
                    held.append(batch.slice(a, b - a))
        yield compare(held)

    def compare(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        names, out = ["vec_id", "links", "root"], [np.empty(0, "int64")] * 3
        if held:
            rows = pa.Table.from_batches(held).combine_chunks()
            tile, ids, copies = (rows.column(c).to_numpy() for c in ("tile", "vec_id", "copies"))
            x = np.concatenate([_matrix(b.column(4)) for b in held])
            first = tile == tile[0]
            left = np.flatnonzero(first)
            inner = rows.column("inner")[0].as_py()
            right = left if inner else np.flatnonzero(~first)
            links, groups = np.zeros(len(ids), "int64"), LocalGroups(len(ids))
            for i, j in near_rows(x[left], x[right], axes, threshold) if len(right) else ():
                i, j = left[i], right[j]
                i, j = i[i != j], j[i != j]
                np.add.at(links, i, copies[j])
                if not inner:
                    np.add.at(links, j, copies[i])
                starts = np.flatnonzero(np.diff(i, prepend=-1))
                for row, others in zip(i[starts], np.split(j, starts[1:]), strict=bool(len(starts))):
                    groups.link(row, others)
            on = np.flatnonzero(links)
            out = [ids[on], links[on], ids[groups.root[on]]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names)

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(check, "vec_id long, links long, root long")
