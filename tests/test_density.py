"""Density jobs and summaries against brute force, on small invented points with crowded places, copies and ties."""

from __future__ import annotations

import numpy as np
import pytest

from clickscope.operators import density, evaluate, grid, hierarchy

COLS = ["a", "b", "c"]


def _table(spark, points):
    rows = [(f"u{i:05d}", *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "user_id string, a double, b double, c double")


def _distances(points):
    diff = points[:, None] - points[None]
    return np.sqrt((diff[..., 0] ** 2 + diff[..., 1] ** 2) + diff[..., 2] ** 2)


@pytest.fixture(scope="module")
def crowded():
    rng = np.random.default_rng(5)
    line = np.column_stack([np.arange(12) * 0.25, np.full(12, 3.0), np.zeros(12)])
    return np.vstack([
        rng.normal(0, 0.01, (120, 3)),  # many points in one cell
        rng.normal(0.6, 0.2, (80, 3)),
        rng.uniform(-2, 2, (60, 3)),
        np.repeat([[1.5, 1.5, 1.5], [-0.0, 5.0, 0.0]], [7, 2], axis=0),  # copies
        line,  # steps of exactly the radius
    ])


def _expected_clusters(points, eps, min_samples):
    near = _distances(points) <= eps
    core = near.sum(axis=1) >= min_samples
    root = np.arange(len(points))
    while True:
        lower = np.array([root[near[i] & core].min() if core[i] else root[i] for i in range(len(points))])
        if (lower == root).all():
            break
        root = lower
    out = []
    for i, row in enumerate(_distances(points)):
        options = [(row[j], j) for j in np.flatnonzero(near[i] & core)]
        key = root[i] if core[i] else root[min(options)[1]] if options else None
        out.append((f"u{i:05d}", bool(core[i]), None if key is None else f"u{key:05d}"))
    return out


def test_bandwidth_from_few_probes_is_close(spark):
    rng = np.random.default_rng(6)
    # A third of all points lie in one narrow place, and a few far away.
    points = np.vstack([rng.normal(0, 0.01, (700, 3)), rng.normal(0, 1, (1400, 3)), rng.normal(0, 9, (20, 3))])
    n, bandwidth = density.estimate_bandwidth(_table(spark, points), COLS, n_probes=400)
    kth = np.sort(_distances(points), axis=1)[:, int(0.3 * len(points)) - 1]
    assert n == len(points) and bandwidth == pytest.approx(kth.mean(), rel=0.03)


def test_mean_shift_finds_the_groups(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0, 0], [6, 0, 0], [0, 6, 6]], dtype=float)
    points = np.vstack([rng.normal(c, 0.4, (n, 3)) for c, n in zip(centres, (300, 200, 100))])
    modes, labels = density.mean_shift(_table(spark, points), COLS, 2.0)
    assert np.allclose(modes, centres, atol=0.15)
    rows = labels.orderBy("user_id").collect()
    assert [r["cluster"] for r in rows] == [0] * 300 + [1] * 200 + [2] * 100
    for mode in np.array(modes):  # a mode is the mean of the points around it
        inside = points[np.sqrt(((points - mode) ** 2).sum(axis=1)) <= 2.0]
        assert np.allclose(inside.mean(axis=0), mode, atol=0.01)


def test_micro_clusters_keep_weight_and_mean(spark):
    points = np.random.default_rng(8).normal(size=(900, 3))
    for limit, exact in ((100, False), (2000, True)):
        centres, weights = grid.micro_clusters(_table(spark, points), COLS, limit)
        assert weights.sum() == 900 and len(weights) <= limit and (len(weights) == 900) == exact
        assert np.allclose(np.average(centres, axis=0, weights=weights), points.mean(axis=0))
    merges = hierarchy.ward_linkage(_table(spark, points), COLS, 100)
    assert merges[-1][4] == 900 and all(a[3] <= b[3] + 1e-9 for a, b in zip(merges, merges[1:]))


def test_silhouette_of_a_sample_compares_with_all_points(spark):
    rng = np.random.default_rng(9)
    points = np.vstack([rng.normal(0, 1, (600, 3)), rng.normal(3, 1, (300, 3))])
    labelled = _table(spark, points).selectExpr("*", "if(user_id < 'u00600', 4, 9) AS cluster")
    whole = evaluate.silhouette(labelled, COLS)
    own = np.arange(900) < 600
    dist = _distances(points)
    inner = np.array([dist[i, own == own[i]].sum() / ((own == own[i]).sum() - 1) for i in range(900)])
    outer = np.array([dist[i, own != own[i]].mean() for i in range(900)])
    assert whole == pytest.approx(((outer - inner) / np.maximum(inner, outer)).mean())
    assert evaluate.silhouette(labelled, COLS, sample_size=400) == pytest.approx(whole, rel=0.08)


def _expected_hierarchy(points, max_eps, min_samples):
    """Join core points by ever longer steps and note when each first meets a smaller one."""
    dist = _distances(points)
    core = np.sort(dist, axis=1)[:, min_samples - 1]
    steps = np.maximum(dist, np.maximum(core[:, None], core[None]))
    root, out = np.arange(len(points)), {}
    for step in np.unique(steps[steps <= max_eps]):
        for a, b in np.argwhere(steps == step):
            low, high = sorted((root[a], root[b]))
            root[root == high] = low
        for i in np.flatnonzero((root < np.arange(len(points))) & (core <= step)):
            out.setdefault(f"u{i:05d}", (step, f"u{root[i]:05d}"))
    return [(f"u{i:05d}", c if c <= max_eps else None, *out.get(f"u{i:05d}", (None, None))) for i, c in enumerate(core)]
