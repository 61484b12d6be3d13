"""Quality scores and summaries of a clustering (a labelled point table).

A labelling is a table ``(key, cluster, x_1, ..., x_d)``.  Per-cluster
moments come from one grouped aggregate (``k`` rows); scores that need each
point's distance to its own cluster mean take a second pass in which the
``k`` means are literals of the plan.  Silhouette needs the distances from
a point to all others, so it is averaged over a seeded sample of points: the
sample goes to the tasks, and each task adds up the distances from every
sampled point to its own rows, by cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions import squared_distance
from clickscope.operators.clean import sample_rows

SILHOUETTE_SAMPLE = 10_000
# Rows whose distances to the whole sample are computed together.
_SILHOUETTE_BLOCK = 32


def cluster_moments(labelled: DataFrame, cols: Sequence[str]) -> dict[int, tuple[int, list[float]]]:
    """{cluster: (size, mean vector)} for every non-empty cluster (``k`` rows)."""
    rows = (
        labelled.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)])
        .collect()
    )
    return {int(r["cluster"]): (int(r["n"]), [float(r[f"m{i}"]) for i in range(len(cols))]) for r in rows}


def _own_mean_sqdist(cols: Sequence[str], moments: dict[int, tuple[int, list[float]]]) -> Column:
    xs = [F.col(c).cast("double") for c in cols]
    expr = None
    for cl, (_, mean) in sorted(moments.items()):
        d2 = squared_distance(xs, mean)
        expr = F.when(F.col("cluster") == cl, d2) if expr is None else expr.when(F.col("cluster") == cl, d2)
    return expr


def wcss(labelled: DataFrame, cols: Sequence[str]) -> tuple[int, int, float]:
    """(points, non-empty clusters, sum of squared distances to the own cluster mean)."""
    moments = cluster_moments(labelled, cols)
    if not moments:
        return 0, 0, 0.0
    total = labelled.agg(F.sum(_own_mean_sqdist(cols, moments)).alias("w")).first()["w"]
    return sum(n for n, _ in moments.values()), len(moments), float(total or 0.0)


def calinski_harabasz(labelled: DataFrame, cols: Sequence[str]) -> float | None:
    """(B / (k - 1)) / (W / (n - k)); null for one cluster or W = 0."""
    moments = cluster_moments(labelled, cols)
    n, k, w = wcss(labelled, cols) if moments else (0, 0, 0.0)
    if k < 2 or w == 0:
        return None
    d = len(cols)
    overall = [sum(size * mean[i] for size, mean in moments.values()) / n for i in range(d)]
    b = sum(size * sum((mean[i] - overall[i]) ** 2 for i in range(d)) for size, mean in moments.values())
    return (b / (k - 1)) / (w / (n - k))


def davies_bouldin(labelled: DataFrame, cols: Sequence[str]) -> float | None:
    """Mean over clusters of the largest (s_i + s_j) / d_ij; null with fewer than two clusters."""
    moments = cluster_moments(labelled, cols)
    if len(moments) < 2:
        return None
    spread = {
        int(r["cluster"]): float(r["s"])
        for r in labelled.groupBy("cluster").agg(F.avg(F.sqrt(_own_mean_sqdist(cols, moments))).alias("s")).collect()
    }
    keys = sorted(moments)
    worst = []
    for i in keys:
        best = None
        for j in keys:
            if i == j:
                continue
            dij = math.dist(moments[i][1], moments[j][1])
            if dij == 0:
                continue
            r = (spread[i] + spread[j]) / dij
            best = r if best is None or r > best else best
        if best is not None:
            worst.append(best)
    return sum(worst) / len(worst) if worst else None


def _distance_sums(sample: np.ndarray, clusters: np.ndarray):
    """Task-side step: per cluster, the summed distances of its rows to each sampled point."""

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(clusters), len(sample)))
        for pdf in batches:
            own = np.searchsorted(clusters, pdf["cluster"].to_numpy())
            x = pdf.drop(columns="cluster").to_numpy(dtype=float)
            for start in range(0, len(x), _SILHOUETTE_BLOCK):
                part = slice(start, start + _SILHOUETTE_BLOCK)
                dist = np.sqrt(sum((x[part, i, None] - sample[None, :, i]) ** 2 for i in range(x.shape[1])))
                sums += (own[part] == np.arange(len(clusters))[:, None]).astype(float) @ dist
        yield pd.DataFrame({"cluster": np.arange(len(clusters)), "sums": list(sums)})

    return step


def silhouette(
    labelled: DataFrame,
    cols: Sequence[str],
    key: str = "user_id",
    sample_size: int = SILHOUETTE_SAMPLE,
    seed: int = 42,
) -> float | None:
    """Mean silhouette with Euclidean distance; null with fewer than two clusters.

    The mean is taken over a seeded sample of ``sample_size`` points (all, if there
    are no more), each compared with every point of the table.
    """
    moments = cluster_moments(labelled, cols)
    if len(moments) < 2:
        return None
    clusters = np.array(sorted(moments))
    sizes = np.array([moments[c][0] for c in clusters], dtype=float)[:, None]
    points = labelled.select("cluster", *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    rows = sample_rows(labelled.select(key, "cluster", *cols), sample_size, key, seed).collect()
    sample = np.array([[float(r[c]) for c in cols] for r in rows])
    parts = points.mapInPandas(_distance_sums(sample, clusters), "cluster int, sums array<double>")
    # One row per cluster and sampled point, whatever the number of points.
    totals = parts.select("cluster", F.posexplode("sums").alias("i", "s")).groupBy("cluster", "i").agg(F.sum("s"))
    cluster, i, total = totals.toArrow().columns
    sums = np.zeros((len(clusters), len(sample)))
    sums[cluster.to_numpy(), i.to_numpy()] = total.to_numpy()
    own = np.searchsorted(clusters, [r["cluster"] for r in rows]), np.arange(len(rows))
    alone = sizes[own[0], 0] == 1
    a = sums[own] / np.where(alone, 1, sizes[own[0], 0] - 1)
    means = sums / sizes
    means[own] = np.inf
    b = means.min(axis=0)
    larger = np.maximum(a, b)
    return float(np.where(alone | (larger == 0), 0.0, (b - a) / np.where(larger == 0, 1, larger)).mean())


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """(cluster, n, share, rank): points per cluster, largest first."""
    counts = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the k per-cluster rows only.
    everything = Window.partitionBy(F.lit(0))
    ranked = Window.partitionBy(F.lit(0)).orderBy(F.col("n").desc(), F.col("cluster"))
    return counts.select(
        F.col("cluster").cast("int"),
        F.col("n").cast("bigint"),
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )
