"""Ward hierarchical clustering over a bounded summary of the points.

Ward's merge order depends only on cluster sizes and centroids, so a set of
weighted micro-clusters stands in for the rows.  Spark reduces all points
to the cells of the finest grid that occupies at most ``n_micro`` of them; few
distinct points get a cell each, and their merge table is exact.  Only that
bounded summary is merged on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from clickscope.operators.grid import micro_clusters


def ward_merges(centroids: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, int, float, int]]:
    """Ward merge table (step, left, right, height, size) of weighted clusters.

    Leaves are 0..m-1; the cluster formed at step ``s`` is ``m + s``.  The
    height of merging a and b is ``sqrt(2 n_a n_b / (n_a + n_b)) * |c_a - c_b|``.
    """
    m = len(centroids)
    cent = centroids.copy()
    size = weights.copy()
    ids = list(range(m))
    active = np.ones(m, dtype=bool)
    out = []
    for step in range(m - 1):
        idx = np.flatnonzero(active)
        c, w = cent[idx], size[idx]
        d2 = ((c[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        cost = 2.0 * (w[:, None] * w[None, :]) / (w[:, None] + w[None, :]) * d2
        np.fill_diagonal(cost, np.inf)
        flat = int(np.argmin(cost))
        i, j = divmod(flat, len(idx))
        a, b = idx[min(i, j)], idx[max(i, j)]
        height = math.sqrt(max(cost[i, j], 0.0))
        merged = size[a] + size[b]
        cent[a] = (cent[a] * size[a] + cent[b] * size[b]) / merged
        left, right = sorted((ids[a], ids[b]))
        out.append((step, left, right, height, int(merged)))
        size[a] = merged
        ids[a] = m + step
        active[b] = False
    return out


def ward_linkage(points: DataFrame, cols: Sequence[str], n_micro: int = 500) -> list[tuple[int, int, int, float, int]]:
    centroids, weights = micro_clusters(points, cols, n_micro)
    return ward_merges(centroids, weights)
