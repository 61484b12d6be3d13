"""Segmentation jobs over user points: k-means, cluster scores and profiles.

Points are the saved per-user segment inputs (three component scores keyed
by ``user_id``), or the scores the segmentation job derives from the click
log.  Rows with a missing score are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import density_clusters as DC
from clickscope.operators import evaluate as EV
from clickscope.operators import kmeans as KM
from clickscope.operators import quantiles as Q
from clickscope.operators import reduce as R
from clickscope.operators.features import user_features as build_features
from clickscope.plans import inputs
from clickscope.plans.analysis import KEPT_NUMERIC, SCORE_NAMES, score_table
from clickscope.runtime import join_path, new_run_dir, written

SCORES = inputs.SCORE_COLUMNS
# Starting centroids of the fixed labelling used by the cluster scores.
DEFAULT_CENTROIDS = [[0.0, 0.0, 0.0], [3.0, 1.0, -1.0], [-1.0, 4.0, 2.0]]
DEFAULT_SEED = 42
CHOOSE_K_RANGE = range(2, 10)


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return KM.complete_points(inputs.segment_points(spark, data_dir), SCORES)


def _labelled(pts: DataFrame, centroids=DEFAULT_CENTROIDS) -> DataFrame:
    cluster, _ = KM.nearest(SCORES, centroids)
    return pts.select("user_id", cluster.alias("cluster"), *SCORES)


def assign_clusters(spark: SparkSession, data_dir: str, centroids=DEFAULT_CENTROIDS) -> DataFrame:
    return KM.assign_clusters(points(spark, data_dir), centroids, SCORES)


def update_centroids(spark: SparkSession, data_dir: str, centroids=DEFAULT_CENTROIDS) -> DataFrame:
    return KM.update_centroids(_labelled(points(spark, data_dir), centroids), SCORES).select(
        F.col("cluster").cast("int"), "center", F.col("size").cast("bigint")
    )


def _final_labels(pts: DataFrame, fit: KM.KMeansFit) -> DataFrame:
    return KM.assign_clusters(pts, fit.centroids, SCORES)


def kmeans_from_centroids(
    spark: SparkSession, data_dir: str, centroids=DEFAULT_CENTROIDS, max_iter: int = 50
) -> DataFrame:
    pts = written(points(spark, data_dir), "points")
    fit = KM.lloyd(pts, SCORES, [centroids], max_iter)[0]
    return _final_labels(pts, fit).withColumn("rounds", F.lit(fit.rounds).cast("int"))


def kmeans(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED, max_iter: int = 50) -> DataFrame:
    pts = written(points(spark, data_dir), "points")
    init = KM.random_initial_centroids(pts, SCORES, k, seed)
    fit = KM.lloyd(pts, SCORES, [init], max_iter)[0]
    return _final_labels(pts, fit)


def kmeans_pp_seeds(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    pts = points(spark, data_dir)
    seeds = KM.kmeans_pp_seeds(pts, SCORES, k, seed)
    return spark.createDataFrame(
        [(i, uid, center) for i, (uid, center) in enumerate(seeds)],
        "seed_no int, user_id string, center array<double>",
    )


def fit_kmeans_pp(pts: DataFrame, k: int, seed: int, max_iter: int, cols=SCORES) -> KM.KMeansFit:
    seeds = KM.kmeans_pp_seeds(pts, cols, k, seed)
    return KM.lloyd(pts, cols, [[c for _, c in seeds]], max_iter)[0]


def kmeans_pp(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED, max_iter: int = 50) -> DataFrame:
    pts = written(points(spark, data_dir), "points")
    return _final_labels(pts, fit_kmeans_pp(pts, k, seed, max_iter))


def choose_k(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, max_iter: int = 50) -> DataFrame:
    """Elbow of the distortion curve over k = 2..9.

    k-means++ draws seeds one after another, so the seeds for a smaller
    ``k`` are the first seeds drawn for the largest; one seeding serves
    every ``k``, and all models run their Lloyd rounds in the same scans.
    """
    pts = written(points(spark, data_dir), "points")
    ks = list(CHOOSE_K_RANGE)
    seeds = [c for _, c in KM.kmeans_pp_seeds(pts, SCORES, max(ks), seed)]
    fits = KM.lloyd(pts, SCORES, [seeds[:k] for k in ks], max_iter)
    wcss = KM.total_squared_distance(pts, SCORES, [f.centroids for f in fits])
    best = KM.elbow(ks, wcss)
    return spark.createDataFrame(
        [(k, w, k == best) for k, w in zip(ks, wcss)], "k int, wcss double, chosen boolean"
    )


def choose_k_by_silhouette(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, max_iter: int = 50, out_dir: str | None = None
) -> DataFrame:
    """Mean silhouette of the k-means clusters for k = 2..9; the largest chooses k, the smallest k among equals.

    Writes ``clusters`` (k, user_id, cluster and the point's scores) under ``out_dir``.
    """
    pts = written(points(spark, data_dir), "points")
    ks = list(CHOOSE_K_RANGE)
    seeds = [c for _, c in KM.kmeans_pp_seeds(pts, SCORES, max(ks), seed)]
    fits = KM.lloyd(pts, SCORES, [seeds[:k] for k in ks], max_iter)
    labels = F.array(*[F.struct(F.lit(k).alias("k"), KM.nearest(SCORES, f.centroids)[0].alias("cluster")) for k, f in zip(ks, fits)])
    path = join_path(out_dir or new_run_dir(spark, "choose_k_by_silhouette"), "clusters")
    pts.select("user_id", *SCORES, F.explode(labels).alias("label")).select("label.*", "user_id", *SCORES).write.partitionBy("k").parquet(path)
    clusters = spark.read.parquet(path)
    curve = [(k, EV.silhouette(clusters.where(F.col("k") == k), SCORES, seed=seed)) for k in ks]
    best = max(curve, key=lambda row: (-2.0 if row[1] is None else row[1], -row[0]))[0]
    return spark.createDataFrame([(k, s, k == best) for k, s in curve], "k int, silhouette double, chosen boolean")


def cluster_wcss(spark: SparkSession, data_dir: str) -> DataFrame:
    n, k, w = EV.wcss(_labelled(points(spark, data_dir)), SCORES)
    return spark.createDataFrame([(n, k, w)], "n_points bigint, k int, wcss double")


def silhouette_score(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    s = EV.silhouette(_labelled(points(spark, data_dir)), SCORES, seed=seed)
    return spark.createDataFrame([(s,)], "silhouette double")


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    v = EV.calinski_harabasz(_labelled(points(spark, data_dir)), SCORES)
    return spark.createDataFrame([(v,)], "calinski_harabasz_index double")


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    v = EV.davies_bouldin(_labelled(points(spark, data_dir)), SCORES)
    return spark.createDataFrame([(v,)], "davies_bouldin_index double")


def compare_clusterings(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Scores of the labellings by the first two and by all three default centroids."""
    pts = written(points(spark, data_dir), "points")
    rows = []
    for name, centroids in (("k2", DEFAULT_CENTROIDS[:2]), ("k3", DEFAULT_CENTROIDS)):
        lab = _labelled(pts, centroids)
        rows.append(
            (
                name,
                EV.silhouette(lab, SCORES, seed=seed),
                EV.calinski_harabasz(lab, SCORES),
                EV.davies_bouldin(lab, SCORES),
            )
        )
    return spark.createDataFrame(
        rows, "name string, silhouette double, calinski_harabasz double, davies_bouldin double"
    )


def quantile_bins(spark: SparkSession, data_dir: str, col: str = "active_users", q: int = 4) -> DataFrame:
    return Q.quantile_bins(inputs.segment_points(spark, data_dir), col, q)


def cluster_profile(spark: SparkSession, data_dir: str, col: str = "active_users", q: int = 4) -> DataFrame:
    labels = _labelled(points(spark, data_dir))
    bins = Q.quantile_bins(inputs.segment_points(spark, data_dir), col, q)
    return Q.bin_profile(labels, bins, q)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.cluster_sizes(_labelled(points(spark, data_dir)))


def quantile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = inputs.segment_points(spark, data_dir)
    rows = []
    for c in SCORES:
        vals = Q.exact_percentiles(pts, c, [0.25, 0.5, 0.75])
        rows.append((c, *[None if v is None else v for v in vals]))
    df = spark.createDataFrame(rows, "column_name string, p25 double, p50 double, p75 double")
    return df.select("column_name", *[F.bround(c, 2).alias(c) for c in ("p25", "p50", "p75")])


def segment_users(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    seed: int = DEFAULT_SEED,
    max_iter: int = 50,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole segmentation job from the raw click log.

    Cleans the log, writes the user feature table, writes the principal
    component scores, clusters the scores with k-means++ seeding and Lloyd
    rounds, and writes the labels and the centroids.  Each written table is
    read back before the next step, so later stages start from files rather
    than from the whole lineage, and the iterative step scans a small,
    persisted score table.
    """
    out_dir = out_dir or new_run_dir(spark, "segment_users")
    feature_path = join_path(out_dir, "user_features")
    build_features(inputs.clean_view_log(spark, data_dir)).write.mode("error").parquet(feature_path)
    score_path = join_path(out_dir, "scores")
    score_table(spark.read.parquet(feature_path)).write.mode("error").parquet(score_path)
    scores = spark.read.parquet(score_path).persist()
    fit = fit_kmeans_pp(scores, k, seed, max_iter, SCORE_NAMES)
    cluster, _ = KM.nearest(SCORE_NAMES, fit.centroids)
    label_path = join_path(out_dir, "labels")
    scores.select("user_id", *SCORE_NAMES, cluster.alias("cluster")).write.mode("error").parquet(label_path)
    spark.createDataFrame(
        [(j, c) for j, c in enumerate(fit.centroids)], "cluster int, center array<double>"
    ).coalesce(1).write.mode("error").parquet(join_path(out_dir, "centroids"))
    scores.unpersist()
    return spark.read.parquet(label_path)


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    year: int = 2022,
    k: int = 3,
    seed: int = DEFAULT_SEED,
    max_iter: int = 50,
    out_dir: str | None = None,
) -> DataFrame:
    """Each account's segment in ``year - 1`` and in ``year``, both by the earlier year's segmentation.

    Feature means and deviations, components and centroids are fitted to the
    clicks of ``year - 1`` and applied unchanged to those of ``year``.  Writes the
    model (``components``, ``centroids``) and ``segments`` under ``out_dir``.
    Values of a year in which an account has no scores are null.
    """
    out_dir = out_dir or new_run_dir(spark, "segment_migration")
    clicks = inputs.clean_view_log(spark, data_dir)
    before, after = (written(build_features(clicks.where(F.year("datetime") == y)), "features") for y in (year - 1, year))
    model = R.fit_pca(before, KEPT_NUMERIC)
    scores = written(R.pca_scores(before, model, SCORE_NAMES), "scores")
    fit = fit_kmeans_pp(scores, k, seed, max_iter, SCORE_NAMES)
    spark.createDataFrame(
        list(zip(model.columns, model.means, model.stds, model.vectors.tolist(), strict=True)),
        "variable string, mean double, deviation double, weights array<double>",
    ).coalesce(1).write.mode("error").parquet(join_path(out_dir, "components"))
    spark.createDataFrame(
        list(enumerate(fit.centroids)), "cluster int, center array<double>"
    ).coalesce(1).write.mode("error").parquet(join_path(out_dir, "centroids"))

    cluster, _ = KM.nearest(SCORE_NAMES, fit.centroids)
    earlier = scores.select("user_id", cluster.alias("previous_segment"))
    later = R.pca_scores(after, model, SCORE_NAMES).select("user_id", cluster.alias("segment"), *SCORE_NAMES)
    path = join_path(out_dir, "segments")
    earlier.join(later, "user_id", "full").write.mode("error").parquet(path)
    return spark.read.parquet(path)


def profile_segments(spark: SparkSession, data_dir: str, q: int = 4, out_dir: str | None = None) -> DataFrame:
    """Per score column, cluster and quartile bin: the percentage of the cluster's accounts."""
    labels = segment_users(spark, data_dir, out_dir=out_dir)
    parts = []
    for c in SCORE_NAMES:
        bins = Q.quantile_bins(labels, c, q)
        parts.append(Q.bin_profile(labels, bins, q).select(F.lit(c).alias("column_name"), "cluster", "bin", "pct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def estimate_bandwidth(spark: SparkSession, data_dir: str, quantile: float = 0.3, seed: int = DEFAULT_SEED) -> DataFrame:
    from clickscope.operators.density import estimate_bandwidth as estimate

    n, bw = estimate(points(spark, data_dir), SCORES, quantile, seed=seed)
    return spark.createDataFrame([(n, bw)], "n_points bigint, bandwidth double")


def mean_shift(spark: SparkSession, data_dir: str, bandwidth: float | None = None, max_iter: int = 300) -> DataFrame:
    """Mean-shift labels of the user points; the bandwidth is estimated when not given."""
    from clickscope.operators.density import estimate_bandwidth as estimate
    from clickscope.operators.density import mean_shift as shift

    pts = written(points(spark, data_dir), "points")
    if bandwidth is None:
        bandwidth = estimate(pts, SCORES)[1]
    _, labels = shift(pts, SCORES, bandwidth, max_iter)
    return labels


def optics_reachability(spark: SparkSession, data_dir: str, min_samples: int = 5, max_eps: float = 0.1) -> DataFrame:
    """Each user point's distance to its ``min_samples``-th nearest point, null beyond ``max_eps``."""
    return DC.core_distances(points(spark, data_dir), SCORES, max_eps, min_samples)


def density_clusters(spark: SparkSession, data_dir: str, eps: float = 0.1, min_samples: int = 5) -> DataFrame:
    """Clusters of densely lying user points, with noise marked by a null cluster."""
    return DC.density_clusters(points(spark, data_dir), SCORES, eps, min_samples)


def density_hierarchy(spark: SparkSession, data_dir: str, min_samples: int = 5, max_eps: float = 0.1) -> DataFrame:
    """How density clusters of the user points merge as the radius grows, so that any radius can be chosen afterwards."""
    return DC.density_hierarchy(points(spark, data_dir), SCORES, max_eps, min_samples)


def ward_linkage(spark: SparkSession, data_dir: str, n_micro: int = 500) -> DataFrame:
    from clickscope.operators.hierarchy import ward_linkage as ward

    merges = ward(points(spark, data_dir), SCORES, n_micro)
    return spark.createDataFrame(merges, "step int, left int, right int, height double, size bigint")


# Reference SQL (DuckDB) for the fixed labelling, its scores and density
# clusters.  Silhouette is stated exactly (all pairs); the job matches it while
# the points fit in one sample.

_POINTS_CTE = """
pts AS (
  SELECT user_id, CAST(active_users AS DOUBLE) AS x, CAST(occasional_high_watchtime AS DOUBLE) AS y,
         CAST(rewatchers AS DOUBLE) AS z
  FROM segment_points
  WHERE active_users IS NOT NULL AND occasional_high_watchtime IS NOT NULL AND rewatchers IS NOT NULL)
"""


def _label_cte(centroids) -> str:
    values = ", ".join(f"({i}, {c[0]}, {c[1]}, {c[2]})" for i, c in enumerate(centroids))
    return f"""
, cent AS (SELECT * FROM (VALUES {values}) t(cluster, cx, cy, cz))
, dist AS (SELECT user_id, x, y, z, cluster,
                  ((x - cx) * (x - cx) + (y - cy) * (y - cy)) + (z - cz) * (z - cz) AS d2
           FROM pts, cent)
, lab AS (SELECT user_id, x, y, z, CAST(cluster AS INTEGER) AS cluster, d2 FROM dist
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY d2, cluster) = 1)
"""


_MEANS_CTE = """
, means AS (SELECT cluster, count(*) AS n, avg(x) AS mx, avg(y) AS my, avg(z) AS mz FROM lab GROUP BY cluster)
, own AS (SELECT l.*, m.mx, m.my, m.mz,
                 (l.x - m.mx) ** 2 + (l.y - m.my) ** 2 + (l.z - m.mz) ** 2 AS od2 FROM lab l JOIN means m USING (cluster))
"""

_SCORES_CTE = (
    _MEANS_CTE
    + """
, w AS (SELECT count(*) AS n, sum(od2) AS wcss FROM own)
, kk AS (SELECT count(*) AS k FROM means)
, overall AS (SELECT avg(x) AS gx, avg(y) AS gy, avg(z) AS gz FROM lab)
, b AS (SELECT sum(n * ((mx - gx) ** 2 + (my - gy) ** 2 + (mz - gz) ** 2)) AS b FROM means, overall)
, ch AS (SELECT CASE WHEN k >= 2 AND wcss > 0 THEN (b / (k - 1)) / (wcss / (n - k)) END AS v FROM w, kk, b)
, spread AS (SELECT cluster, avg(sqrt(od2)) AS s FROM own GROUP BY cluster)
, dbp AS (SELECT a.cluster, max((sa.s + sb.s) / sqrt((a.mx - c.mx) ** 2 + (a.my - c.my) ** 2 + (a.mz - c.mz) ** 2)) AS r
          FROM means a JOIN means c ON a.cluster <> c.cluster
          JOIN spread sa ON sa.cluster = a.cluster JOIN spread sb ON sb.cluster = c.cluster
          WHERE (a.mx - c.mx) ** 2 + (a.my - c.my) ** 2 + (a.mz - c.mz) ** 2 > 0
          GROUP BY a.cluster)
, db AS (SELECT CASE WHEN (SELECT k FROM kk) >= 2 THEN avg(r) END AS v FROM dbp)
, sizes AS (SELECT cluster, count(*) AS sz FROM lab GROUP BY cluster)
, pair AS (SELECT p.user_id, p.cluster AS own_c, q.cluster AS other_c,
                  sum(sqrt((p.x - q.x) ** 2 + (p.y - q.y) ** 2 + (p.z - q.z) ** 2)) AS dsum
           FROM lab p JOIN lab q ON p.user_id <> q.user_id GROUP BY ALL)
, ab AS (SELECT l.user_id, s.sz AS own_size,
                (SELECT dsum FROM pair WHERE pair.user_id = l.user_id AND other_c = l.cluster) / (s.sz - 1) AS a,
                (SELECT min(dsum / s2.sz) FROM pair JOIN sizes s2 ON s2.cluster = pair.other_c
                 WHERE pair.user_id = l.user_id AND other_c <> l.cluster) AS b
         FROM lab l JOIN sizes s USING (cluster))
, sil AS (SELECT CASE WHEN (SELECT k FROM kk) >= 2 THEN
                 avg(CASE WHEN own_size > 1 AND greatest(a, b) > 0 THEN (b - a) / greatest(a, b) ELSE 0 END) END AS v
          FROM ab)
"""
)

_DEFAULT = "WITH" + _POINTS_CTE + _label_cte(DEFAULT_CENTROIDS)

ASSIGN_CLUSTERS_SQL = _DEFAULT + "SELECT user_id, cluster, sqrt(d2) AS distance FROM lab"

UPDATE_CENTROIDS_SQL = (
    _DEFAULT + "SELECT cluster, [avg(x), avg(y), avg(z)] AS center, count(*) AS size FROM lab GROUP BY cluster"
)

CLUSTER_WCSS_SQL = _DEFAULT + _SCORES_CTE + "SELECT n AS n_points, CAST(k AS INTEGER) AS k, wcss FROM w, kk"

CALINSKI_HARABASZ_SQL = _DEFAULT + _SCORES_CTE + "SELECT v AS calinski_harabasz_index FROM ch"

DAVIES_BOULDIN_SQL = _DEFAULT + _SCORES_CTE + "SELECT v AS davies_bouldin_index FROM db"

SILHOUETTE_SCORE_SQL = _DEFAULT + _SCORES_CTE + "SELECT v AS silhouette FROM sil"

COMPARE_CLUSTERINGS_SQL = " UNION ALL ".join(
    "(WITH"
    + _POINTS_CTE
    + _label_cte(c)
    + _SCORES_CTE
    + f"SELECT '{name}' AS name, sil.v AS silhouette, ch.v AS calinski_harabasz, db.v AS davies_bouldin FROM sil, ch, db)"
    for name, c in (("k2", DEFAULT_CENTROIDS[:2]), ("k3", DEFAULT_CENTROIDS))
)

CLUSTER_SIZES_SQL = (
    _DEFAULT
    + """
SELECT cluster, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cluster) AS INTEGER) AS rank
FROM lab GROUP BY cluster
"""
)

_BINS_CTE = """
, edges AS (SELECT quantile_cont(active_users, [0.25, 0.5, 0.75]) AS e FROM segment_points)
, bins AS (SELECT user_id,
                  CASE WHEN active_users IS NOT NULL THEN CAST(
                    (active_users > e[1])::INT + (active_users > e[2])::INT + (active_users > e[3])::INT AS INTEGER)
                  END AS bin
           FROM segment_points, edges)
"""

QUANTILE_BINS_SQL = "WITH" + _POINTS_CTE + _BINS_CTE + "SELECT user_id, bin FROM bins"

CLUSTER_PROFILE_SQL = (
    _DEFAULT
    + _BINS_CTE
    + """
, cnt AS (SELECT cluster, bin, count(*) AS n FROM lab JOIN bins USING (user_id) WHERE bin IS NOT NULL GROUP BY ALL)
, tot AS (SELECT cluster, sum(n) AS total FROM cnt GROUP BY cluster)
SELECT t.cluster, CAST(g.bin AS INTEGER) AS bin, round_even(100.0 * coalesce(c.n, 0) / t.total, 1) AS pct
FROM tot t CROSS JOIN range(4) AS g(bin) LEFT JOIN cnt c ON c.cluster = t.cluster AND c.bin = g.bin
"""
)

QUANTILE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, round_even(quantile_cont({c}, 0.25), 2) AS p25, "
    f"round_even(quantile_cont({c}, 0.5), 2) AS p50, round_even(quantile_cont({c}, 0.75), 2) AS p75 "
    f"FROM segment_points"
    for c in SCORES
)

_CORE_CTE = (
    "WITH RECURSIVE"
    + _POINTS_CTE
    + """
, pair AS (SELECT p.user_id AS a, q.user_id AS b,
                  sqrt(((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) + (p.z - q.z) * (p.z - q.z)) AS dist
           FROM pts p, pts q)
, core AS (SELECT a, dist FROM pair WHERE dist <= 0.1
           QUALIFY row_number() OVER (PARTITION BY a ORDER BY dist) = 5)
"""
)

OPTICS_REACHABILITY_SQL = (
    _CORE_CTE + "SELECT user_id, dist AS core_distance FROM pts LEFT JOIN core ON core.a = pts.user_id"
)

DENSITY_CLUSTERS_SQL = (
    _CORE_CTE
    + """
, link AS (SELECT a, b FROM pair WHERE dist <= 0.1 AND a IN (SELECT a FROM core) AND b IN (SELECT a FROM core))
, reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b)
, member AS (SELECT a, min(b) AS cluster_key FROM reach GROUP BY a)
, border AS (SELECT pair.a, m.cluster_key FROM pair JOIN member m ON m.a = pair.b
             WHERE dist <= 0.1 AND pair.a NOT IN (SELECT a FROM core)
             QUALIFY row_number() OVER (PARTITION BY pair.a ORDER BY dist, pair.b) = 1)
SELECT user_id, m.a IS NOT NULL AS is_core, coalesce(m.cluster_key, b.cluster_key) AS cluster_key
FROM pts LEFT JOIN member m ON m.a = user_id LEFT JOIN border b ON b.a = user_id
"""
)
