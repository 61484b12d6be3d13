"""Jobs that build, write and export the per-account feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickscope.operators.features import user_features as build_user_features
from clickscope.plans import inputs
from clickscope.plans.clean_sql import CLEAN_CLICKS_CTE
from clickscope.runtime import join_path, new_run_dir
from clickscope.sources import read_csv_table, write_csv_table

USER_FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("favorite_genre", T.StringType()),
        T.StructField("mean_duration", T.DoubleType()),
        T.StructField("favorite_time_day", T.StringType()),
        T.StructField("is_oldmovies_lover", T.BooleanType()),
        T.StructField("duration_per_day", T.DoubleType()),
        T.StructField("total_watchtime", T.DoubleType()),
        T.StructField("iterations", T.LongType()),
        T.StructField("active_days", T.LongType()),
        T.StructField("n_movies", T.LongType()),
        T.StructField("max_rewatches", T.LongType()),
        T.StructField("favorite_day", T.IntegerType()),
        T.StructField("favorite_month", T.IntegerType()),
        T.StructField("most_active_year", T.IntegerType()),
        T.StructField("is_weekend_user", T.BooleanType()),
        T.StructField("longest_iteration", T.DoubleType()),
    ]
)


def features_of(spark: SparkSession, data_dir: str, which: str = "all") -> DataFrame:
    return build_user_features(inputs.clean_view_log(spark, data_dir), which)


def user_features_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir, "base")


def user_features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir, "extended")


def user_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build all fifteen features and write them as the user feature table."""
    out_dir = out_dir or new_run_dir(spark, "user_features")
    path = join_path(out_dir, "user_features")
    features_of(spark, data_dir, "all").write.mode("error").parquet(path)
    return spark.read.parquet(path)


def export_user_features_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table as headered CSV and read it back with its schema."""
    out_dir = out_dir or new_run_dir(spark, "user_features_csv")
    path = join_path(out_dir, "user_features_csv")
    write_csv_table(features_of(spark, data_dir, "all"), path)
    return read_csv_table(spark, path, USER_FEATURES_SCHEMA)


USER_FEATURES_SQL = (
    "WITH"
    + CLEAN_CLICKS_CTE
    + """
, acc AS (SELECT * FROM clean WHERE user_id IS NOT NULL)
, act AS (
  SELECT user_id,
         avg(duration) AS mean_duration,
         sum(duration) AS total_watchtime,
         count(*) AS iterations,
         count(DISTINCT CAST(datetime AS DATE)) AS active_days,
         count(*) FILTER (WHERE year(release_date) <= 2010)
           > count(*) FILTER (WHERE year(release_date) > 2010) AS is_oldmovies_lover,
         count(*) FILTER (WHERE isodow(datetime) >= 6)
           > count(*) FILTER (WHERE isodow(datetime) <= 5) AS is_weekend_user,
         max(duration) AS longest_iteration
  FROM acc GROUP BY user_id)
, per AS (
  SELECT user_id,
         CASE WHEN hour(datetime) >= 6 AND hour(datetime) < 14 THEN 'morning'
              WHEN hour(datetime) >= 14 AND hour(datetime) < 20 THEN 'afternoon'
              ELSE 'night' END AS period,
         sum(coalesce(duration, 0)) AS s
  FROM acc WHERE datetime IS NOT NULL GROUP BY ALL)
, fper AS (SELECT user_id, period FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, period) AS rn FROM per) WHERE rn = 1)
, gen AS (
  SELECT user_id, g, sum(coalesce(duration, 0)) AS s
  FROM (SELECT user_id, unnest(genres) AS g, duration FROM acc) GROUP BY ALL)
, fgen AS (SELECT user_id, g FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, g) AS rn FROM gen) WHERE rn = 1)
, mov AS (
  SELECT user_id, count(*) AS n_movies, max(n) AS max_rewatches
  FROM (SELECT user_id, movie_id, count(*) AS n FROM acc GROUP BY ALL) GROUP BY ALL)
, fday AS (SELECT user_id, v FROM (
    SELECT user_id, v, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, v) AS rn
    FROM (SELECT user_id, isodow(datetime) - 1 AS v FROM acc WHERE datetime IS NOT NULL) GROUP BY user_id, v)
  WHERE rn = 1)
, fmon AS (SELECT user_id, v FROM (
    SELECT user_id, v, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, v) AS rn
    FROM (SELECT user_id, month(datetime) AS v FROM acc WHERE datetime IS NOT NULL) GROUP BY user_id, v)
  WHERE rn = 1)
, fyear AS (SELECT user_id, v FROM (
    SELECT user_id, v, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, v) AS rn
    FROM (SELECT user_id, year(datetime) AS v FROM acc WHERE datetime IS NOT NULL) GROUP BY user_id, v)
  WHERE rn = 1)
SELECT act.user_id,
       fgen.g AS favorite_genre,
       mean_duration,
       fper.period AS favorite_time_day,
       is_oldmovies_lover,
       total_watchtime / nullif(active_days, 0) AS duration_per_day,
       total_watchtime,
       iterations,
       active_days,
       n_movies,
       max_rewatches,
       CAST(fday.v AS INTEGER) AS favorite_day,
       CAST(fmon.v AS INTEGER) AS favorite_month,
       CAST(fyear.v AS INTEGER) AS most_active_year,
       is_weekend_user,
       longest_iteration
FROM act
JOIN mov USING (user_id)
LEFT JOIN fgen USING (user_id)
LEFT JOIN fper USING (user_id)
LEFT JOIN fday USING (user_id)
LEFT JOIN fmon USING (user_id)
LEFT JOIN fyear USING (user_id)
"""
)

USER_FEATURES_BASE_SQL = (
    "SELECT user_id, favorite_genre, mean_duration, favorite_time_day, is_oldmovies_lover, "
    "duration_per_day FROM (" + USER_FEATURES_SQL + ")"
)

USER_FEATURES_EXTENDED_SQL = (
    "SELECT user_id, total_watchtime, iterations, active_days, n_movies, max_rewatches, "
    "favorite_day, favorite_month, most_active_year, is_weekend_user, longest_iteration FROM ("
    + USER_FEATURES_SQL
    + ")"
)
