"""Jobs over the feature table: correlation, association, pruning, encoding, reduction.

Each job builds the per-account feature table from the click log in-plan
(see ``clickscope.plans.features``) and runs one analysis over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators import encode as E
from clickscope.operators import reduce as R
from clickscope.operators import stats as S
from clickscope.plans.features import USER_FEATURES_SQL, features_of
from clickscope.runtime import join_path, new_run_dir, written
from clickscope.sources import read_csv_table, write_csv_table

# The nine numeric and six categorical behaviour features examined for redundancy.
NUMERIC_FEATURES = [
    "mean_duration",
    "duration_per_day",
    "total_watchtime",
    "iterations",
    "active_days",
    "n_movies",
    "max_rewatches",
    "longest_iteration",
    "most_active_year",
]
CATEGORICAL_FEATURES = [
    "favorite_genre",
    "favorite_time_day",
    "is_oldmovies_lover",
    "favorite_day",
    "favorite_month",
    "is_weekend_user",
]
# Features kept after pruning, which feed the reductions and the clustering.
KEPT_NUMERIC = ["mean_duration", "total_watchtime", "active_days", "n_movies", "max_rewatches"]
KEPT_CATEGORICAL = ["favorite_genre", "favorite_time_day", "is_oldmovies_lover", "favorite_month", "is_weekend_user"]
# Pruning order: earlier features win a near-duplicate pair; the rest follow alphabetically.
PRUNE_PRIORITY = [
    "mean_duration",
    "total_watchtime",
    "active_days",
    "n_movies",
    "max_rewatches",
    "favorite_genre",
    "favorite_time_day",
    "is_oldmovies_lover",
    "favorite_month",
    "is_weekend_user",
]
# Names given to the first three principal components.
SCORE_NAMES = ["Active_users", "Occasional_high_watchtime", "Rewatchers"]

EIGEN_SCHEMA = "component int, eigenvalue double, pct_variance double, cum_pct_variance double"


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, kept for the job: analyses scan it several times.

    It has one row per account, far smaller than the click log it is built
    from.
    """
    return written(features_of(spark, data_dir, "all"), "features")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.correlation_matrix(_features(spark, data_dir), NUMERIC_FEATURES)


def contingency_table(
    spark: SparkSession, data_dir: str, a: str = "favorite_time_day", b: str = "is_weekend_user"
) -> DataFrame:
    return S.contingency_table(_features(spark, data_dir), a, b)


def chi_square(
    spark: SparkSession, data_dir: str, a: str = "favorite_time_day", b: str = "is_weekend_user"
) -> DataFrame:
    return S.chi_square(_features(spark, data_dir), a, b)


def cramers_v(
    spark: SparkSession, data_dir: str, a: str = "favorite_time_day", b: str = "is_weekend_user"
) -> DataFrame:
    return S.cramers_v(_features(spark, data_dir), a, b)


def feature_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.association_matrix(_features(spark, data_dir), CATEGORICAL_FEATURES)


def prune_features(
    spark: SparkSession, data_dir: str, high: float = 0.9, low: float = 0.05
) -> DataFrame:
    """Keep/drop decision per feature from the two small pair tables."""
    feats = _features(spark, data_dir)
    corr = [tuple(r) for r in S.correlation_matrix(feats, NUMERIC_FEATURES).collect()]
    assoc = [tuple(r) for r in S.association_matrix(feats, CATEGORICAL_FEATURES).collect()]
    rows = S.prune_features(corr, assoc, NUMERIC_FEATURES, CATEGORICAL_FEATURES, PRUNE_PRIORITY, high, low)
    return spark.createDataFrame(rows, "feature string, kind string, kept boolean, reason string")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.standardize(_features(spark, data_dir), KEPT_NUMERIC)


def label_encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.label_legend(_features(spark, data_dir), KEPT_CATEGORICAL)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.one_hot_long(_features(spark, data_dir), KEPT_CATEGORICAL)


def pca_model(spark: SparkSession, data_dir: str) -> R.PcaModel:
    return R.fit_pca(_features(spark, data_dir), KEPT_NUMERIC)


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    model = pca_model(spark, data_dir)
    rows = R.eigen_summary(model.eigenvalues, float(len(KEPT_NUMERIC)))
    return spark.createDataFrame(rows, EIGEN_SCHEMA)


def pca_scree(spark: SparkSession, data_dir: str, threshold: float = 90.0) -> DataFrame:
    model = pca_model(spark, data_dir)
    found = R.scree(R.eigen_summary(model.eigenvalues, float(len(KEPT_NUMERIC))), threshold)
    return spark.createDataFrame([found] if found else [], "n_components int, cum_pct_variance double")


def pca_factor_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    model = pca_model(spark, data_dir)
    return spark.createDataFrame(R.loadings(model), "variable string, component int, loading double")


def pca_communalities(spark: SparkSession, data_dir: str, n_components: int = 3) -> DataFrame:
    model = pca_model(spark, data_dir)
    return spark.createDataFrame(
        R.communalities(model, n_components), "variable string, communality double, rank int"
    )


def score_table(features: DataFrame) -> DataFrame:
    """Per account, the first three component scores of the kept numeric features."""
    model = R.fit_pca(features, KEPT_NUMERIC)
    return R.pca_scores(features, model, SCORE_NAMES)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_table(_features(spark, data_dir))


def mca_eigenvalues(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    values, total = R.mca_eigenvalues(_features(spark, data_dir), KEPT_CATEGORICAL)
    return spark.createDataFrame(R.eigen_summary(values, total, k), EIGEN_SCHEMA)


def famd_eigenvalues(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    values, total = R.famd_eigenvalues(_features(spark, data_dir), KEPT_NUMERIC, KEPT_CATEGORICAL)
    return spark.createDataFrame(R.eigen_summary(values, total, k), EIGEN_SCHEMA)


REDUCED_FEATURES_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType())]
    + [T.StructField(n, T.DoubleType()) for n in SCORE_NAMES]
    + [
        T.StructField(n, T.IntegerType())
        for n in [
            "most_active_year",
            "favorite_genre",
            "favorite_time_day",
            "is_oldmovies_lover",
            "favorite_month",
            "is_weekend_user",
        ]
    ]
)


def reduced_table(features: DataFrame) -> DataFrame:
    """Scores joined to integer-coded categorical features (codes over all accounts)."""
    scores = score_table(features)
    coded = E.label_encode(features, ["most_active_year"] + KEPT_CATEGORICAL, ["user_id"])
    return scores.join(coded, "user_id").select([f.name for f in REDUCED_FEATURES_SCHEMA.fields])


def reduced_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clustering input as headered CSV and return it read back."""
    out_dir = out_dir or new_run_dir(spark, "reduced_features")
    path = join_path(out_dir, "reduced_features")
    write_csv_table(reduced_table(_features(spark, data_dir)), path)
    return read_csv_table(spark, path, REDUCED_FEATURES_SCHEMA)


_UF = "WITH uf AS (" + USER_FEATURES_SQL + ")\n"


def _text(c: str) -> str:
    return f"CAST({c} AS VARCHAR)"


def _grid(cols: list[str]) -> str:
    names = ", ".join(f"('{c}')" for c in cols)
    return f"(SELECT a.c AS col_a, b.c AS col_b FROM (VALUES {names}) a(c), (VALUES {names}) b(c))"


FEATURE_CORRELATIONS_SQL = (
    _UF
    + ", wide AS (SELECT user_id, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_FEATURES)
    + " FROM uf)\n, long AS (UNPIVOT wide ON "
    + ", ".join(NUMERIC_FEATURES)
    + " INTO NAME col VALUE val)\n"
    + """, pairs AS (SELECT a.col AS col_a, b.col AS col_b, a.val AS va, b.val AS vb
               FROM long a JOIN long b USING (user_id))
, stat AS (SELECT col_a, col_b, count(*) AS n, covar_pop(va, vb) AS cv,
                  stddev_pop(va) AS sa, stddev_pop(vb) AS sb FROM pairs GROUP BY ALL)
SELECT g.col_a, g.col_b,
       CASE WHEN n >= 2 AND sa * sb > 0 THEN CASE WHEN g.col_a = g.col_b THEN 1.0 ELSE cv / (sa * sb) END END AS corr
FROM """
    + _grid(NUMERIC_FEATURES)
    + " g LEFT JOIN stat USING (col_a, col_b)"
)

CONTINGENCY_TABLE_SQL = (
    _UF
    + "SELECT CAST(favorite_time_day AS VARCHAR) AS value_a, CAST(is_weekend_user AS VARCHAR) AS value_b, "
    "count(*) AS n FROM uf WHERE favorite_time_day IS NOT NULL AND is_weekend_user IS NOT NULL GROUP BY ALL"
)


def _pair_chi_sql(cols: list[str]) -> str:
    """SQL CTEs ``chi`` (col_a, col_b, n, r, k, chi2) for every ordered pair of ``cols``."""
    return (
        ", wide AS (SELECT user_id, "
        + ", ".join(f"{_text(c)} AS {c}" for c in cols)
        + " FROM uf)\n, long AS (UNPIVOT wide ON "
        + ", ".join(cols)
        + """ INTO NAME col VALUE val)
, cells AS (SELECT a.col AS col_a, b.col AS col_b, a.val AS va, b.val AS vb, count(*) AS o
            FROM long a JOIN long b USING (user_id) GROUP BY ALL)
, rt AS (SELECT col_a, col_b, va, sum(o) AS r FROM cells GROUP BY ALL)
, ct AS (SELECT col_a, col_b, vb, sum(o) AS c FROM cells GROUP BY ALL)
, tot AS (SELECT col_a, col_b, sum(o) AS n FROM cells GROUP BY ALL)
, dims AS (SELECT col_a, col_b, (SELECT count(*) FROM rt WHERE rt.col_a = t.col_a AND rt.col_b = t.col_b) AS nr,
                  (SELECT count(*) FROM ct WHERE ct.col_a = t.col_a AND ct.col_b = t.col_b) AS nk, n FROM tot t)
, grid AS (SELECT rt.col_a, rt.col_b, rt.va, ct.vb, r, c, coalesce(cells.o, 0) AS o
           FROM rt JOIN ct USING (col_a, col_b) LEFT JOIN cells USING (col_a, col_b, va, vb))
, chi AS (SELECT g.col_a, g.col_b, d.n, d.nr AS r, d.nk AS k,
          CASE WHEN d.nr <= 1 OR d.nk <= 1 OR d.n = 0 THEN NULL
               WHEN (d.nr - 1) * (d.nk - 1) = 1 THEN sum(greatest(abs(o - r * c / d.n) - 0.5, 0) ** 2 / (r * c / d.n))
               ELSE sum((o - r * c / d.n) ** 2 / (r * c / d.n)) END AS chi2
          FROM grid g JOIN dims d USING (col_a, col_b) GROUP BY g.col_a, g.col_b, d.n, d.nr, d.nk)
, cv AS (SELECT *, CASE WHEN chi2 IS NOT NULL AND n >= 2
                    AND least(k - (k - 1) ** 2 / (n - 1), r - (r - 1) ** 2 / (n - 1)) - 1 > 0
               THEN sqrt(greatest(chi2 / n - (k - 1) * (r - 1) / (n - 1), 0)
                         / (least(k - (k - 1) ** 2 / (n - 1), r - (r - 1) ** 2 / (n - 1)) - 1)) END AS v
         FROM chi)
"""
    )


_PAIR = "favorite_time_day", "is_weekend_user"

CHI_SQUARE_SQL = (
    _UF
    + _pair_chi_sql(list(_PAIR))
    + f"SELECT n, r, k, chi2 FROM chi WHERE col_a = '{_PAIR[0]}' AND col_b = '{_PAIR[1]}'"
)

CRAMERS_V_SQL = (
    _UF + _pair_chi_sql(list(_PAIR)) + f"SELECT n, v FROM cv WHERE col_a = '{_PAIR[0]}' AND col_b = '{_PAIR[1]}'"
)

FEATURE_ASSOCIATIONS_SQL = (
    _UF
    + _pair_chi_sql(CATEGORICAL_FEATURES)
    + "SELECT g.col_a, g.col_b, CASE WHEN g.col_a = g.col_b AND v IS NOT NULL THEN 1.0 ELSE v END AS v FROM "
    + _grid(CATEGORICAL_FEATURES)
    + " g LEFT JOIN cv USING (col_a, col_b)"
)

STANDARDIZE_FEATURES_SQL = (
    _UF
    + "SELECT user_id, "
    + ", ".join(
        f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in KEPT_NUMERIC
    )
    + " FROM uf"
)


def _legend_sql(c: str, kind: str) -> str:
    if kind == "string":
        code = f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS INTEGER)"
    else:
        code = f"CAST({c} AS INTEGER)"
    return f"SELECT '{c}' AS column_name, {_text(c)} AS value, {code} AS code FROM (SELECT DISTINCT {c} FROM uf WHERE {c} IS NOT NULL)"


_KINDS = {
    "favorite_genre": "string",
    "favorite_time_day": "string",
    "is_oldmovies_lover": "boolean",
    "favorite_month": "integer",
    "is_weekend_user": "boolean",
}

LABEL_ENCODE_FEATURES_SQL = _UF + "\nUNION ALL\n".join(_legend_sql(c, _KINDS[c]) for c in KEPT_CATEGORICAL)

ONE_HOT_FEATURES_SQL = (
    _UF
    + ", wide AS (SELECT user_id, "
    + ", ".join(f"{_text(c)} AS {c}" for c in KEPT_CATEGORICAL)
    + " FROM uf)\nSELECT user_id, column_name, level, 1 AS indicator FROM (UNPIVOT wide ON "
    + ", ".join(KEPT_CATEGORICAL)
    + " INTO NAME column_name VALUE level)"
)
