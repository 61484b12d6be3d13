"""Density summaries of user points: mean-shift bandwidth, mean-shift modes and labels.

Both methods look at neighbourhoods of a radius, which naively compares
every point with every other.  Here a bounded set of places is compared with
all points, at every size of the table:

* **Bandwidth.** The radius is the mean, over points, of the distance to the
  ``m``-th nearest point.  It is averaged over probes drawn from the cells of a
  grid, each standing for the points of its share of a cell.  That distance
  changes by no more than the distance between two points, so probes of one cell
  differ little and their weighted mean is close.  Each probe's distance is found
  by refining a bracket: every pass, each task counts its distances under a few
  dozen thresholds, and the bracket shrinks to the interval holding rank ``m``.
* **Mean shift.** Windows first climb over the weighted cells of a grid, on the
  driver; the few that remain then move over all points, in Spark, until they
  rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions import uniform_hash
from clickscope.operators.grid import cell_of, finest_size, micro_clusters

BANDWIDTH_PROBES = 4_000
_THRESHOLDS = 64
_PASSES = 3
# Grid cells over which mean-shift windows climb first.
MEAN_SHIFT_CELLS = 2_000
# Rows whose distances to all probes or windows are computed together.
_BLOCK = 64


def _distances(batches: Iterator[pd.DataFrame], places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of a task's points with their distances to every place."""
    for pdf in batches:
        x = pdf.to_numpy(dtype=float)
        for start in range(0, len(x), _BLOCK):
            block = x[start : start + _BLOCK]
            yield block, np.sqrt(sum((block[:, i, None] - places[None, :, i]) ** 2 for i in range(x.shape[1])))


def _threshold_counts(probes: np.ndarray, lo: np.ndarray, width: np.ndarray):
    """Task-side step of one refinement pass: per probe, distance counts per threshold bin."""
    bins = _THRESHOLDS + 2
    first_bin = np.arange(len(probes)) * bins
    step_width = np.where(width > 0, width, 1.0)

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(len(probes) * bins, dtype=np.int64)
        for _, dist in _distances(batches, probes):
            bin_no = np.clip(np.ceil((dist - lo) / step_width), 0, bins - 1).astype(np.int64)
            acc += np.bincount((bin_no + first_bin).ravel(), minlength=len(acc))
        hit = np.flatnonzero(acc)
        yield pd.DataFrame({"probe": hit // bins, "bin": hit % bins, "n": acc[hit]})

    return step


def _probes(points: DataFrame, xs: Sequence[str], n: int, n_probes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(points, weights): at most ``n_probes`` points, drawn from every occupied cell by its share of all points."""
    cell = cell_of(xs, finest_size(points, xs, n_probes // 2)).alias("cell")
    cells = points.groupBy(cell).agg(F.count(F.lit(1)).alias("in_cell"))
    shares = F.ceil(F.col("in_cell") / F.lit(n) * (n_probes - n_probes // 2))
    drawn = (
        points.select("*", cell)
        .join(F.broadcast(cells), "cell")
        .groupBy("cell", F.floor(uniform_hash(seed, "key") * shares).alias("share"))
        .agg(F.min_by(F.array(*xs), F.struct(F.xxhash64("key", F.lit(seed)), *xs)).alias("x"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return np.array([r["x"] for r in drawn], dtype=float), np.array([r["n"] for r in drawn], dtype=float)


def estimate_bandwidth(
    points: DataFrame,
    cols: Sequence[str],
    quantile: float = 0.3,
    key: str = "user_id",
    n_probes: int = BANDWIDTH_PROBES,
    seed: int = 42,
) -> tuple[int, float | None]:
    """(number of points, mean distance to the ``max(1, floor(quantile * n))``-th nearest point).

    The point itself counts as the first neighbour at distance 0 and exact
    copies count separately.  Distances are found up to the bracket width (about
    ``1e-5`` of the data's diameter).  Null without points.
    """
    xs = [f"x{i}" for i in range(len(cols))]
    keyed = points.select(F.col(key).alias("key"), *[F.col(c).cast("double").alias(x) for c, x in zip(cols, xs)])
    box = keyed.agg(F.count(F.lit(1)), *[F.max(x) - F.min(x) for x in xs]).first()
    n = int(box[0])
    if n == 0:
        return 0, None
    m = max(1, int(math.floor(quantile * n)))
    probes, weights = _probes(keyed, xs, n, n_probes, seed)
    lo = np.zeros(len(probes))
    hi = np.full(len(probes), math.hypot(*box[1:]) or 1.0)
    for _ in range(_PASSES):
        width = (hi - lo) / _THRESHOLDS
        counts = keyed.select(*xs).mapInPandas(_threshold_counts(probes, lo, width), "probe int, bin int, n long")
        grid = np.zeros((len(probes), _THRESHOLDS + 2), dtype=np.int64)
        probe, bin_no, found = counts.groupBy("probe", "bin").agg(F.sum("n")).toArrow().columns
        grid[probe.to_numpy(), bin_no.to_numpy()] = found.to_numpy()
        # Bin 0 holds the distances up to the bracket's lower end.
        first = (grid.cumsum(axis=1) >= m).argmax(axis=1)
        lo, hi = lo + np.maximum(first - 1, 0) * width, lo + first * width
    return n, float(np.average((lo + hi) / 2.0, weights=weights))


def _window_sums(windows: np.ndarray, bandwidth: float):
    """Task-side step of one round: per window, the number and the sum of the points within ``bandwidth``."""

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = np.zeros(len(windows)), np.zeros(windows.shape)
        for block, dist in _distances(batches, windows):
            inside = (dist <= bandwidth).astype(float)
            n += inside.sum(axis=0)
            sums += inside.T @ block
        yield pd.DataFrame({"w": np.arange(len(windows)), "n": n, **{f"s{i}": s for i, s in enumerate(sums.T)}})

    return step


def _climb(windows: np.ndarray, bandwidth: float, max_iter: int, sums) -> tuple[np.ndarray, np.ndarray]:
    """Move windows to the mean of the points inside until they rest: (windows, points inside), met ones merged."""
    tol = 1e-3 * bandwidth
    inside = np.zeros(len(windows))
    for _ in range(max_iter):
        inside, total = sums(windows)
        moved = np.where(inside[:, None] > 0, total / np.maximum(inside, 1)[:, None], windows)
        shift = np.abs(moved - windows).max(initial=0.0)
        _, kept = np.unique(np.round(moved / tol), axis=0, return_index=True)
        windows, inside = moved[kept], inside[kept]
        if shift < tol:
            break
    return windows, inside


def _apart(windows: np.ndarray, inside: np.ndarray, bandwidth: float) -> np.ndarray:
    """The windows that lie at least ``bandwidth`` from every fuller one that stays."""
    modes: list[np.ndarray] = []
    for i in sorted(range(len(windows)), key=lambda i: (-inside[i], tuple(windows[i]))):
        if not modes or np.sqrt(((np.array(modes) - windows[i]) ** 2).sum(axis=1)).min() >= bandwidth:
            modes.append(windows[i])
    return np.array(modes).reshape(len(modes), windows.shape[1])


def _nearest_mode(key: str, modes: np.ndarray):
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [(d.argmin(axis=1), d.min(axis=1)) for _, d in _distances(iter([pdf.drop(columns=key)]), modes)]
            if found:
                cluster, distance = map(np.concatenate, zip(*found))
                yield pd.DataFrame({key: pdf[key], "cluster": cluster, "distance": distance})

    return step


def mean_shift(
    points: DataFrame,
    cols: Sequence[str],
    bandwidth: float,
    max_iter: int = 300,
    key: str = "user_id",
) -> tuple[list[list[float]], DataFrame]:
    """Flat-kernel mean shift: (modes, labels of every point).

    Windows move to the mean of the points within ``bandwidth`` until they
    move less than ``1e-3 * bandwidth``.  Modes are ranked by the number of
    points within ``bandwidth``; a mode within ``bandwidth`` of a stronger
    one is dropped.  Every point is labelled with its nearest mode.  Without points
    there are no modes.
    """
    xs = [f"x{i}" for i in range(len(cols))]
    keyed = points.select(key, *[F.col(c).cast("double").alias(x) for c, x in zip(cols, xs)])
    centres, weights = micro_clusters(points, cols, MEAN_SHIFT_CELLS)

    def over_cells(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = np.sqrt(sum((windows[:, i, None] - centres[None, :, i]) ** 2 for i in range(len(cols)))) <= bandwidth
        return near @ weights, near @ (centres * weights[:, None])

    def over_points(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = ["n", *[f"s{i}" for i in range(len(cols))]]
        parts = keyed.select(*xs).mapInPandas(
            _window_sums(windows, bandwidth), "w int, " + ", ".join(f"{c} double" for c in names)
        )
        out = np.zeros((len(windows), len(names)))
        for r in parts.groupBy("w").agg(*[F.sum(c) for c in names]).collect():
            out[r["w"]] = r[1:]
        return out[:, 0], out[:, 1:]

    modes = centres
    if len(centres):
        modes = _apart(*_climb(centres, bandwidth, max_iter, over_cells), bandwidth)
        modes = _apart(*_climb(modes, bandwidth, max_iter, over_points), bandwidth)
    key_type = points.schema[key].dataType.simpleString()
    labels = keyed.mapInPandas(_nearest_mode(key, modes), f"{key} {key_type}, cluster int, distance double")
    return modes.tolist(), labels
