"""k-means on keyed point tables: assignment, centroid update, Lloyd rounds, seeding.

Points are rows ``(key, x_1, ..., x_d)`` with a few numeric columns (the
segmentation uses three component scores).  Centroids are a small list
(``k`` vectors) held on the driver and written into each round's plan as
literals, so the final assignment is an unrolled, code-generated
expression per row: no join and no broadcast table.

One Lloyd round is **one grouped aggregate**: each task assigns its rows to
their nearest centroids (vectorised numpy over Arrow batches) and emits
only sums per (model, cluster), so at most ``models x k`` rows per task are
shuffled.  Several
models (for example every ``k`` of an elbow search) are fitted in the same
scan, each tracking its own convergence.

Random choices (initial points, k-means++ draws) come from a hash of the
seed, the round and the row key, so results do not depend on partitioning
or on task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions import argmin_index, squared_distance, uniform_hash

Vector = list[float]


def _cols(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).cast("double") for c in cols]


def nearest(cols: Sequence[str], centroids: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centroid, squared distance to it); ties to the smaller index, null without centroids."""
    if not len(centroids):
        return F.lit(None).cast("int"), F.lit(None).cast("double")
    xs = _cols(cols)
    dists = [squared_distance(xs, [float(v) for v in c]) for c in centroids]
    best = dists[0] if len(dists) == 1 else F.least(*dists)
    return argmin_index(dists).cast("int"), best


def complete_points(df: DataFrame, cols: Sequence[str], key: str = "user_id") -> DataFrame:
    """Rows whose coordinates are all present, as (key, coordinates as double)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).select(key, *[F.col(c).cast("double").alias(c) for c in cols])


def assign_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]], cols: Sequence[str], key: str = "user_id"
) -> DataFrame:
    """(key, cluster, distance) with the nearest centroid and the Euclidean distance to it."""
    cluster, d2 = nearest(cols, centroids)
    return points.select(key, cluster.alias("cluster"), F.sqrt(d2).alias("distance"))


def update_centroids(labelled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(cluster, center, size): component-wise mean and size of each non-empty cluster."""
    return labelled.groupBy("cluster").agg(
        F.array(*[F.avg(F.col(c).cast("double")) for c in cols]).alias("center"),
        F.count(F.lit(1)).alias("size"),
    )


@dataclass
class KMeansFit:
    """Final centroids of one model, the rounds run and whether assignments settled."""

    centroids: list[Vector]
    rounds: int
    converged: bool


def _round_partials(current: list[np.ndarray | None], previous: list[np.ndarray | None], d: int):
    """Task-side step of one Lloyd round: per (model, cluster) counts and coordinate sums.

    Each task reduces its rows to at most ``models x k`` records before
    anything is shuffled.  The task function closes over numpy only, so it
    ships to the Python workers by value.
    """

    def nearest_rows(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        # Nearest centroid per row, first on ties, as the column expression does it.
        d2 = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        return d2.argmin(axis=1)

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple[int, int], np.ndarray] = {}
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            if not len(x):
                continue
            for m, cents in enumerate(current):
                if cents is None:
                    continue
                lab = nearest_rows(x, cents)
                moved = lab != nearest_rows(x, previous[m]) if previous[m] is not None else np.ones(len(x), bool)
                for j in np.unique(lab):
                    rows = lab == j
                    part = np.concatenate([[rows.sum(), moved[rows].sum()], x[rows].sum(axis=0)])
                    key = (m, int(j))
                    acc[key] = acc[key] + part if key in acc else part
        out = [(m, j, int(v[0]), int(v[1]), *map(float, v[2:])) for (m, j), v in acc.items()]
        yield pd.DataFrame(out, columns=["model", "cluster", "n", "moved", *[f"s{i}" for i in range(d)]])

    return step


def lloyd(
    points: DataFrame,
    cols: Sequence[str],
    inits: Sequence[Sequence[Sequence[float]]],
    max_iter: int = 50,
) -> list[KMeansFit]:
    """Lloyd's algorithm for several models at once, one aggregate per round.

    Round ``r`` assigns every point to its nearest centroid of round
    ``r - 1`` and moves each centroid to the mean of its points; a centroid
    without points keeps its position.  A model stops when no assignment
    changed from the previous round, or after ``max_iter`` rounds.  Changes
    are counted in the same pass by also assigning against the previous
    centroids, so labels are never stored or joined between rounds.

    The per-row work runs as vectorised numpy over Arrow batches inside
    each task and emits only per-(model, cluster) partial sums; the plan is
    the same in every round, so nothing is recompiled as centroids move.
    Callers should persist ``points``.
    """
    d = len(cols)
    current = [np.array(init, dtype=float) for init in inits]
    previous: list[np.ndarray | None] = [None] * len(inits)
    rounds = [0] * len(inits)
    done = [False] * len(inits)
    base = points.select(*_cols(cols)).toDF(*[f"x{i}" for i in range(d)])
    schema = "model int, cluster int, n long, moved long, " + ", ".join(f"s{i} double" for i in range(d))
    for _ in range(max_iter):
        active = [m for m in range(len(inits)) if not done[m]]
        if not active:
            break
        cur = [current[m] if m in active else None for m in range(len(inits))]
        stats = (
            base.mapInPandas(_round_partials(cur, previous, d), schema)
            .groupBy("model", "cluster")
            .agg(*[F.sum(c).alias(c) for c in ["n", "moved", *[f"s{i}" for i in range(d)]]])
            .collect()
        )
        by_model: dict[int, dict[int, object]] = {}
        for r in stats:
            by_model.setdefault(r["model"], {})[r["cluster"]] = r
        for m in active:
            rounds[m] += 1
            cells = by_model.get(m, {})
            new = current[m].copy()
            for j, r in cells.items():
                new[j] = [r[f"s{i}"] / r["n"] for i in range(d)]
            moved = sum(r["moved"] for r in cells.values())
            settled = previous[m] is not None and moved == 0
            previous[m], current[m] = current[m], new
            if settled:
                done[m] = True
    return [KMeansFit([list(map(float, c)) for c in current[m]], rounds[m], done[m]) for m in range(len(inits))]


def random_initial_centroids(
    points: DataFrame, cols: Sequence[str], k: int, seed: int, key: str = "user_id"
) -> list[Vector]:
    """``k`` points with pairwise different coordinates, drawn by seeded hash.

    Each distinct coordinate vector takes the smallest hash among its rows;
    the ``k`` smallest are chosen (a bounded top-k, merged per task).
    """
    per_point = points.groupBy(*cols).agg(F.min(uniform_hash(seed, key)).alias("__u"))
    rows = per_point.orderBy("__u", *cols).limit(k).collect()
    return [[float(r[c]) for c in cols] for r in rows]


def _draw_candidates(seeds: np.ndarray, r: int, d: int):
    """Task-side step of one k-means++ draw: the task's row with the smallest key ``-ln(u) / D^2``."""

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for pdf in batches:
            x = pdf[[f"x{i}" for i in range(d)]].to_numpy(dtype=float)
            if not len(x):
                continue
            d2 = ((x[:, None, :] - seeds[None, :, :]) ** 2).sum(axis=2).min(axis=1)
            u = np.array([row[r] for row in pdf["u"]], dtype=float)
            with np.errstate(divide="ignore"):
                score = np.where(d2 > 0, -np.log(u) / np.where(d2 > 0, d2, 1.0), np.inf)
            ok = np.isfinite(score)
            if not ok.any():
                continue
            keys = pdf["k"].to_numpy()
            cand = sorted(zip(score[ok], keys[ok], np.flatnonzero(ok)))[0]
            if best is None or (cand[0], cand[1]) < (best[0], best[1]):
                best = (cand[0], cand[1], x[cand[2]])
        if best is not None:
            yield pd.DataFrame([(float(best[0]), best[1], *map(float, best[2]))], columns=["score", "k", *[f"x{i}" for i in range(d)]])

    return step


def kmeans_pp_seeds(
    points: DataFrame, cols: Sequence[str], k: int, seed: int, key: str = "user_id"
) -> list[tuple[str, Vector]]:
    """k-means++ seeding: (key, center) of each chosen point, in draw order.

    The first seed is the row with the smallest uniform hash.  Each next
    seed is drawn with probability proportional to D^2, the squared
    distance to the nearest seed so far, by the exponential-key method: the
    row minimising ``-ln(u) / D^2`` for a uniform ``u`` is such a draw.
    Rows with ``D^2 = 0`` (copies of a seed) are never drawn.  The uniforms
    are hashed from (seed, draw, key) in Spark; each draw is one pass in
    which every task proposes its best row, and the smallest proposal wins
    (ties to the smaller key).  Callers should persist ``points``.
    """
    d = len(cols)
    xs = _cols(cols)
    first = points.agg(
        F.min_by(F.struct(F.col(key), *xs), F.struct(uniform_hash(seed, F.lit(0), key), F.col(key))).alias("p")
    ).first()["p"]
    if first is None:
        return []
    seeds = [(first[0], [float(v) for v in first[1:]])]
    if k <= 1:
        return seeds
    keyed = points.select(
        F.col(key).alias("k"),
        *[x.alias(f"x{i}") for i, x in enumerate(xs)],
        F.array(*[uniform_hash(seed, F.lit(r), key) for r in range(k)]).alias("u"),
    )
    schema = "score double, k string, " + ", ".join(f"x{i} double" for i in range(d))
    for r in range(1, k):
        current = np.array([c for _, c in seeds], dtype=float)
        proposals = keyed.mapInPandas(_draw_candidates(current, r, d), schema).collect()
        if not proposals:
            break
        p = min(proposals, key=lambda row: (row["score"], row["k"]))
        seeds.append((p["k"], [float(p[f"x{i}"]) for i in range(d)]))
    return seeds


def total_squared_distance(points: DataFrame, cols: Sequence[str], models: Sequence[Sequence[Vector]]) -> list[float]:
    """For each model, the sum over points of the squared distance to the nearest centroid."""
    aggs = []
    for m, centroids in enumerate(models):
        _, d2 = nearest(cols, centroids)
        aggs.append(F.sum(d2).alias(f"w{m}"))
    row = points.agg(*aggs).first()
    return [float(row[f"w{m}"] or 0.0) for m in range(len(models))]


def elbow(ks: Sequence[int], wcss: Sequence[float]) -> int:
    """The ``k`` farthest from the chord through the first and last points, axes scaled to 0..1."""
    if len(ks) <= 2:
        return ks[0]
    k0, k1 = min(ks), max(ks)
    w0, w1 = min(wcss), max(wcss)
    xs = [(k - k0) / (k1 - k0) if k1 > k0 else 0.0 for k in ks]
    ys = [(w - w0) / (w1 - w0) if w1 > w0 else 0.0 for w in wcss]
    ax, ay, bx, by = xs[0], ys[0], xs[-1], ys[-1]
    norm = math.hypot(bx - ax, by - ay)
    best, best_d = ks[0], -1.0
    for k, x, y in zip(ks, xs, ys):
        dist = abs((by - ay) * x - (bx - ax) * y + bx * ay - by * ax) / norm if norm else 0.0
        if dist > best_d + 1e-15:
            best, best_d = k, dist
    return best
