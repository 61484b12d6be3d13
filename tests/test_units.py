"""Golden examples, brute-force comparisons and laws on small hand-built inputs."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pandas as pd
import pytest

from clickscope.operators import evaluate as EV
from clickscope.operators import kmeans as KM
from clickscope.operators import quantiles as Q
from clickscope.operators import stats as ST
from clickscope.operators.clean import clean_clicks, sample_rows
from clickscope.operators.density import estimate_bandwidth
from clickscope.operators.exam import best_exam_scores
from clickscope.operators.hierarchy import ward_merges
from clickscope.plans import recommend
from clickscope.sources import RAW_CLICK_SCHEMA, read_csv_table, write_csv_table


# --- exam puzzle -----------------------------------------------------------


def _brute_force(start: int, marks: list[int]) -> int:
    best = None
    for order in itertools.permutations(range(len(marks))):
        score, left = start, list(marks)
        values = {i: m for i, m in enumerate(marks)}
        for i in order:
            p = values.pop(i)
            shift = score - p
            score = p
            values = {j: v + shift for j, v in values.items()}
        best = score if best is None else max(best, score)
    return start if best is None else best


def test_exam_examples_and_brute_force(spark):
    rng = random.Random(7)
    cases = [(1, "8\n5 7 1"), (2, "25\n18 24 21 32 27"), (3, "30\n13 27 41 59 28 33 39 19 52 48 55 79")]
    for i in range(4, 40):
        marks = [rng.randint(0, 100) for _ in range(rng.randint(0, 6))]
        cases.append((i, f"{rng.randint(0, 100)}\n" + " ".join(map(str, marks))))
    got = {r["case_id"]: r["best_score"] for r in best_exam_scores(spark.createDataFrame(cases, "case_id long, statement string")).collect()}
    assert got[1] == 11 and got[2] == 44 and got[3] == 205
    for cid, text in cases[3:]:
        first, second = text.split("\n")
        marks = [int(t) for t in second.split()]
        assert got[cid] == _brute_force(int(first), marks), text


def test_exam_dirty_statements(spark):
    cases = [
        (1, "8 \r\n5  7 1 "),  # trailing spaces, CRLF, double space
        (2, "40"),  # no second line
        (3, "40\n"),  # empty second line
        (4, "12\n3 x7 5"),  # non-numeric token
        (5, "abc\n1 2"),  # bad first line
    ]
    rows = {r["case_id"]: r for r in best_exam_scores(spark.createDataFrame(cases, "case_id long, statement string")).collect()}
    assert (rows[1]["initial_score"], rows[1]["n_marks"], rows[1]["best_score"]) == (8, 3, 11)
    assert (rows[2]["n_marks"], rows[2]["best_score"]) == (0, 40)
    assert (rows[3]["n_marks"], rows[3]["best_score"]) == (0, 40)
    assert (rows[4]["initial_score"], rows[4]["n_marks"], rows[4]["best_score"]) == (12, None, None)
    assert (rows[5]["initial_score"], rows[5]["best_score"]) == (None, None)
    assert not rows[4]["valid"] and rows[1]["valid"]


# --- recommendation ----------------------------------------------------------


# --- statistics --------------------------------------------------------------


def test_chi_square_and_cramers_v_example(spark):
    rows = [("x", "p")] * 10 + [("y", "q")] * 10
    df = spark.createDataFrame(rows, "a string, b string")
    chi = ST.chi_square(df, "a", "b").first()
    assert (chi["n"], chi["r"], chi["k"]) == (20, 2, 2)
    assert chi["chi2"] == pytest.approx(16.2)
    assert ST.cramers_v(df, "a", "b").first()["v"] == pytest.approx(0.894117, abs=1e-6)
    const = spark.createDataFrame([("x", "p")] * 5, "a string, b string")
    assert ST.chi_square(const, "a", "b").first()["chi2"] is None


# --- cluster scores on {0, 1} and {4, 5} -----------------------------------


@pytest.fixture()
def two_groups(spark):
    rows = [("a", 0, 0.0), ("b", 0, 1.0), ("c", 1, 4.0), ("d", 1, 5.0)]
    return spark.createDataFrame(rows, "user_id string, cluster int, x double")


def test_cluster_scores_example(two_groups):
    assert EV.wcss(two_groups, ["x"]) == (4, 2, pytest.approx(1.0))
    assert EV.silhouette(two_groups, ["x"]) == pytest.approx(0.746032, abs=1e-6)
    assert EV.calinski_harabasz(two_groups, ["x"]) == pytest.approx(32.0)
    assert EV.davies_bouldin(two_groups, ["x"]) == pytest.approx(0.25)


def test_quantile_examples(spark):
    df = spark.createDataFrame([(f"u{i}", float(v)) for i, v in enumerate([1, 2, 3, 4, 5])], "user_id string, v double")
    bins = {r["user_id"]: r["bin"] for r in Q.quantile_bins(df, "v").collect()}
    assert [bins[f"u{i}"] for i in range(5)] == [0, 0, 1, 2, 3]
    df2 = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]] + [(None,)], "v double")
    assert Q.exact_percentiles(df2, "v", [0.25, 0.5, 0.75]) == pytest.approx([1.75, 2.5, 4.75])


def test_exact_percentiles_match_numpy_across_partitions(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=2001).round(3)  # repeated values included
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    probs = [0.1, 0.25, 0.5, 0.75, 0.99]
    assert Q.exact_percentiles(df, "v", probs) == pytest.approx(list(np.quantile(values, probs)))


# --- k-means -----------------------------------------------------------------


@pytest.fixture()
def blobs(spark):
    rng = np.random.default_rng(42)
    centres = [(-10.0, -10.0), (0.0, 10.0), (10.0, -5.0)]
    rows = []
    for c, (cx, cy) in enumerate(centres):
        for i in range(100):
            rows.append((f"p{c}_{i:03d}", float(cx + rng.normal()), float(cy + rng.normal()), c))
    return spark.createDataFrame(rows, "user_id string, x double, y double, truth int").repartition(5)


def test_lloyd_recovers_blobs_and_obeys_laws(blobs):
    cols = ["x", "y"]
    fit = KM.lloyd(blobs, cols, [[[-5.0, -5.0], [0.0, 5.0], [5.0, 0.0]]], 50)[0]
    assert fit.converged
    labels = KM.assign_clusters(blobs, fit.centroids, cols).join(blobs, "user_id")
    pairs = {(r["truth"], r["cluster"]) for r in labels.collect()}
    assert len(pairs) == 3 and len({t for t, _ in pairs}) == 3
    means = EV.cluster_moments(labels, cols)
    for j, (_, mean) in means.items():
        assert mean == pytest.approx(fit.centroids[j])
    pts = np.array([[r["x"], r["y"]] for r in labels.orderBy("user_id").collect()])
    lab = np.array([r["cluster"] for r in labels.orderBy("user_id").collect()])
    d2 = ((pts[:, None, :] - np.array(fit.centroids)[None]) ** 2).sum(2)
    assert (d2.argmin(1) == lab).all()


def test_kmeans_pp_seeds_are_distinct_and_partition_free(blobs):
    cols = ["x", "y"]
    a = KM.kmeans_pp_seeds(blobs, cols, 3, 11)
    b = KM.kmeans_pp_seeds(blobs.repartition(2), cols, 3, 11)
    assert a == b
    assert len({tuple(c) for _, c in a}) == 3


def test_many_models_match_single_fits(blobs):
    cols = ["x", "y"]
    seeds = [c for _, c in KM.kmeans_pp_seeds(blobs, cols, 4, 5)]
    together = KM.lloyd(blobs, cols, [seeds[:2], seeds[:4]], 30)
    alone = [KM.lloyd(blobs, cols, [seeds[:k]], 30)[0] for k in (2, 4)]
    for t, a in zip(together, alone):
        assert t.rounds == a.rounds
        assert np.allclose(t.centroids, a.centroids)


def test_elbow_choice():
    assert KM.elbow([2, 3, 4, 5], [100.0, 30.0, 25.0, 22.0]) == 3


# --- density and hierarchy ---------------------------------------------------


def test_bandwidth_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(size=(150, 3)), rng.normal(5, 0.5, size=(50, 3)), np.zeros((5, 3))])
    df = spark.createDataFrame([(f"u{i}", *map(float, p)) for i, p in enumerate(pts)], "user_id string, a double, b double, c double")
    n, bw = estimate_bandwidth(df, ["a", "b", "c"], 0.3)
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(2))
    d.sort(axis=1)
    m = int(0.3 * len(pts))
    assert n == len(pts)
    assert bw == pytest.approx(d[:, m - 1].mean(), rel=1e-4)


def test_ward_merges_match_naive_ward():
    rng = np.random.default_rng(2)
    pts = rng.normal(size=(12, 2))
    merges = ward_merges(pts, np.ones(len(pts)))
    clusters = {i: [i] for i in range(len(pts))}
    for step, left, right, height, size in merges:
        best = None
        for a, b in itertools.combinations(sorted(clusters), 2):
            ca, cb = pts[clusters[a]], pts[clusters[b]]
            na, nb = len(ca), len(cb)
            h = math.sqrt(2 * na * nb / (na + nb)) * np.linalg.norm(ca.mean(0) - cb.mean(0))
            if best is None or h < best[0] - 1e-12:
                best = (h, a, b)
        assert height == pytest.approx(best[0])
        assert {left, right} == {best[1], best[2]}
        clusters[len(pts) + step] = clusters.pop(best[1]) + clusters.pop(best[2])
        assert size == len(clusters[len(pts) + step])


# --- sampling and CSV --------------------------------------------------------


def test_sample_rows_exact_and_partition_independent(spark):
    df = spark.range(5000).withColumnRenamed("id", "click_id")
    a = sorted(r[0] for r in sample_rows(df.repartition(3), 700, "click_id", 9).collect())
    b = sorted(r[0] for r in sample_rows(df.repartition(11), 700, "click_id", 9).collect())
    assert a == b and len(a) == 700 and len(set(a)) == 700
    assert sample_rows(df, 10_000, "click_id", 9).count() == 5000


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up titles with separators, quotes, line breaks and non-ASCII letters.
    rows = [
        ("u1", 'Say "Hi", then leave', 1.0 / 3.0, None),
        ("u2", "Ёлка, 雪国\nsecond line", 1e-300, 7),
        ("u3", "", -0.0, 1),
        ("u4", None, 12345.678901234567, 2),
    ]
    df = spark.createDataFrame(rows, "user_id string, title string, v double, n int")
    path = os.path.join(scratch, "csv-round-trip")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r["user_id"]) == sorted(df.collect(), key=lambda r: r["user_id"])


def test_clean_clicks_rules(spark):
    raw = spark.createDataFrame(
        [
            (1, "2021-02-30 10:00:00", 5.0, "T", "Drama, Comedy", "NOT AVAILABLE", "m1", "u1"),
            (1, "2021-02-30 10:00:00", 5.0, "T", "Drama, Comedy", "NOT AVAILABLE", "m1", "u1"),
            (2, "2021-03-01 25:00:00", None, "T ", None, "2009-12-31", "m1", None),
            (3, "2021-03-01 07:05:09", -1.0, "t", "Drama,Comedy", "2010-1-1", "m1", "u2"),
        ],
        RAW_CLICK_SCHEMA,
    )
    rows = {r["click_id"]: r for r in clean_clicks(raw).collect()}
    assert len(rows) == 3
    assert rows[1]["datetime"] is None and rows[1]["release_date"] is None and rows[1]["genres"] == ["Drama", "Comedy"]
    assert rows[2]["datetime"] is None and rows[2]["genres"] is None and str(rows[2]["release_date"]) == "2009-12-31"
    assert str(rows[3]["datetime"]) == "2021-03-01 07:05:09" and rows[3]["genres"] == ["Drama,Comedy"]
    assert rows[3]["release_date"] is None and rows[3]["duration"] == -1.0


@pytest.mark.parametrize("job", ["similar_users", "common_titles", "recommend_titles"])
def test_small_files_do_not_lead_to_broadcasts_of_large_tables(spark, sf_small, job):
    # Genre sets compress so well that Spark would broadcast what is made of them at any number of accounts.
    plan = getattr(recommend, job)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
