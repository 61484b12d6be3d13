"""Component analyses, pruning and the segmentation jobs against NumPy on the feature table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from clickscope.operators import stats
from clickscope.plans import analysis, features, inputs, segments

NUMERIC, CATEGORICAL, NAMES = analysis.KEPT_NUMERIC, analysis.KEPT_CATEGORICAL, analysis.SCORE_NAMES


@pytest.fixture(scope="module")
def table(spark, sf_small) -> pd.DataFrame:
    return features.user_features(spark, sf_small).toPandas().set_index("user_id")


def scaled(x: np.ndarray) -> np.ndarray:
    return (x - x.mean(axis=0)) / x.std(axis=0)


def principal(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and signed directions of standardised columns, from their singular values."""
    _, s, v = np.linalg.svd(x / np.sqrt(len(x)), full_matrices=False)
    return s**2, (v * np.sign(v[np.arange(len(v)), np.abs(v).argmax(axis=1)])[:, None]).T


def level_columns(rows: pd.DataFrame) -> np.ndarray:
    """(indicator - share) / sqrt(share) of each level of each categorical column."""
    levels = np.column_stack([pd.get_dummies(rows[c].astype(str)).to_numpy(float) for c in CATEGORICAL])
    share = levels.mean(axis=0)
    return (levels - share) / np.sqrt(share)


def test_principal_components(spark, sf_small, table):
    rows = table[NUMERIC].dropna().astype(float)
    z = scaled(rows.to_numpy())
    values, directions = principal(z)
    fit = analysis.pca_fit(spark, sf_small).toPandas().sort_values("component")
    assert np.allclose(fit.eigenvalue, values) and np.allclose(fit.cum_pct_variance, np.cumsum(values) * 20)

    loadings = analysis.pca_factor_pattern(spark, sf_small).toPandas().pivot(index="variable", columns="component", values="loading")
    want = np.array([[np.corrcoef(z[:, i], z @ directions[:, c])[0, 1] for c in range(5)] for i in range(5)])
    assert np.allclose(loadings.loc[NUMERIC].to_numpy(), want)

    kept = analysis.pca_communalities(spark, sf_small).toPandas().set_index("variable")
    assert np.allclose(kept.communality[NUMERIC], (want[:, :3] ** 2).sum(axis=1))
    assert kept.sort_values("rank").communality.is_monotonic_decreasing

    found = analysis.pca_scree(spark, sf_small, threshold=80.0).first()
    assert found.n_components == 1 + int((np.cumsum(values) * 20 < 80).sum())

    scores = analysis.pca_scores(spark, sf_small).toPandas().set_index("user_id")
    assert len(scores) == len(rows) and np.allclose(scores.loc[rows.index, NAMES], z @ directions[:, :3])


def test_correspondence_analyses(spark, sf_small, table):
    rows = table.dropna(subset=CATEGORICAL)
    levels = level_columns(rows)
    values = principal(levels)[0] / len(CATEGORICAL)
    got = analysis.mca_eigenvalues(spark, sf_small).toPandas()
    assert np.allclose(got.eigenvalue, values[:5])
    assert np.allclose(got.pct_variance, 100 * values[:5] / (levels.shape[1] / len(CATEGORICAL) - 1))

    rows = table.dropna(subset=NUMERIC + CATEGORICAL)
    both = np.column_stack([scaled(rows[NUMERIC].to_numpy(float)), level_columns(rows)])
    values = principal(both)[0]
    got = analysis.famd_eigenvalues(spark, sf_small).toPandas()
    assert np.allclose(got.eigenvalue, values[:5]) and np.allclose(got.pct_variance, 100 * values[:5] / values.sum())


def test_reduced_features_hold_scores_and_codes(spark, sf_small, table):
    got = analysis.reduced_features(spark, sf_small).toPandas().set_index("user_id")
    scores = analysis.pca_scores(spark, sf_small).toPandas().set_index("user_id")
    assert np.allclose(got[NAMES], scores.loc[got.index, NAMES]) and len(got) == len(scores)
    for c in ("favorite_genre", "favorite_time_day"):
        codes = {v: i for i, v in enumerate(sorted(table[c].dropna().unique()))}
        assert got[c].dropna().astype(int).to_dict() == table.loc[got.index, c].dropna().map(codes).to_dict()


def test_pruning_rules():
    corr = {("a", "b"): -0.95, ("a", "c"): 0.5, ("b", "c"): 0.4, ("a", "d"): 0.01, ("b", "d"): 0.0, ("c", "d"): None}
    assoc = {("p", "q"): 0.9}
    pairs = [[(x, y, v) for (a, b), v in table.items() for x, y in ((a, b), (b, a))] for table in (corr, assoc)]
    got = stats.prune_features(*pairs, ["a", "b", "c", "d"], ["p", "q"], ["b", "q"])
    assert got == [
        ("b", "numeric", True, None), ("q", "categorical", True, None), ("a", "numeric", False, "duplicate"),
        ("c", "numeric", True, None), ("d", "numeric", False, "unrelated"), ("p", "categorical", False, "duplicate"),
    ]


def test_pruning_the_feature_table(spark, sf_small, table):
    got = analysis.prune_features(spark, sf_small).toPandas().set_index("feature")
    kept = [f for f in got.index if got.kept[f] and got.kind[f] == "numeric"]
    corr = table[analysis.NUMERIC_FEATURES].astype(float).corr().abs()
    assert len(got) == 15 and all(corr.loc[a, b] < 0.9 for a in kept for b in kept if a != b)


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)


def test_segments_are_nearest_to_their_means(spark, sf_small):
    got = segments.segment_users(spark, sf_small).toPandas()
    x = got[NAMES].to_numpy()
    centres = got.groupby("cluster")[NAMES].mean().to_numpy()
    assert (nearest(x, centres) == got.cluster).all() and len(centres) == 3
    shares = segments.profile_segments(spark, sf_small).toPandas()
    for name in NAMES:
        bins = np.searchsorted(np.quantile(got[name], [0.25, 0.5, 0.75]), got[name], side="left")
        want = pd.crosstab(got.cluster, bins, normalize="index").reindex(columns=range(4), fill_value=0) * 100
        own = shares[shares.column_name == name].pivot(index="cluster", columns="bin", values="pct")
        assert np.allclose(own, want, atol=0.051)


def test_later_segments_use_the_earlier_model(spark, sf_small):
    got = segments.segment_migration(spark, sf_small).toPandas().set_index("user_id")
    clicks = inputs.clean_view_log(spark, sf_small)
    years = [features.build_user_features(clicks.where(F.year("datetime") == y)).toPandas().set_index("user_id")[NUMERIC].dropna().astype(float) for y in (2021, 2022)]
    before, after = years
    directions = principal(scaled(before.to_numpy()))[1][:, :3]
    old, new = (((y - before.mean()) / before.std(ddof=0)).to_numpy() @ directions for y in years)
    assert set(got.index) == set(before.index) | set(after.index)
    assert np.allclose(got.loc[after.index, NAMES].astype(float), new)
    assert got.segment.notna().sum() == len(after) and got.previous_segment.notna().sum() == len(before)
    previous = got.loc[before.index, "previous_segment"].to_numpy(int)
    centres = np.array([old[previous == c].mean(axis=0) for c in range(3)])
    assert (nearest(old, centres) == previous).all() and (nearest(new, centres) == got.loc[after.index, "segment"]).all()
