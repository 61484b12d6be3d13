"""Grids over points: the finest one whose occupied cells fit a given number, and its weighted centres."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell sizes tried, each smaller than the one before by the square root of two.
_SIZES = 48


def cell_of(cols: Sequence[str], size: float | Column) -> Column:
    """The grid cell of a point, as an array of whole numbers."""
    return F.array(*[F.floor(F.col(c) / size).cast("long") for c in cols])


def finest_size(points: DataFrame, cols: Sequence[str], max_cells: int) -> float:
    """The smallest cell size at which at most ``max_cells`` cells are occupied.

    One pass estimates the occupied cells of every size (HyperLogLog); the smallest
    size expected to fit is then counted, and grows only if the estimate was low.
    The last size is a ten-millionth of the data's width, so that few distinct
    points get a cell each.
    """
    box = points.agg(*[F.min(c).alias(f"lo{c}") for c in cols], *[F.max(c).alias(f"hi{c}") for c in cols]).first()
    span = max((box[f"hi{c}"] or 0.0) - (box[f"lo{c}"] or 0.0) for c in cols) or 1.0
    sizes = [span * 2.0 ** (-j / 2.0) for j in range(_SIZES)]
    tried = points.select(*cols, F.explode(F.array(*[F.lit(s) for s in sizes])).alias("size"))
    occupied = tried.groupBy("size").agg(F.approx_count_distinct(cell_of(cols, F.col("size")), 0.02).alias("n")).collect()
    size = min([r["size"] for r in occupied if r["n"] <= 0.95 * max_cells], default=span)
    while points.select(cell_of(cols, size)).distinct().count() > max_cells:
        size *= math.sqrt(2.0)
    return size


def micro_clusters(points: DataFrame, cols: Sequence[str], max_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """(mean points, numbers of points) of at most ``max_cells`` grid cells that hold every point."""
    xs = [f"x{i}" for i in range(len(cols))]
    pts = points.select(*[F.col(c).cast("double").alias(x) for c, x in zip(cols, xs)])
    cells = pts.groupBy(cell_of(xs, finest_size(pts, xs, max_cells)).alias("cell"))
    rows = cells.agg(F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(x) for x in xs]).collect()
    rows.sort(key=lambda r: tuple(r[x] for x in xs))
    centres = np.array([[r[x] for x in xs] for r in rows], dtype=float).reshape(len(rows), len(xs))
    return centres, np.array([r["n"] for r in rows], dtype=float)
