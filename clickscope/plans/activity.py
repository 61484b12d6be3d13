"""Jobs on accounts' activity and on the titles that reach them, with reference SQL where it can state the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import activity as A
from clickscope.operators import sequences
from clickscope.plans import inputs
from clickscope.plans.clean_sql import CLEAN_CLICKS_CTE


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.active_accounts(inputs.clean_view_log(spark, data_dir))


ACTIVE_ACCOUNTS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
active AS (SELECT DISTINCT user_id, datetime::DATE AS day FROM clean WHERE user_id IS NOT NULL AND datetime IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM active)
SELECT d.day, count(DISTINCT CASE WHEN a.day = d.day THEN user_id END),
  count(DISTINCT CASE WHEN a.day > d.day - 7 THEN user_id END), count(DISTINCT user_id)
FROM days d LEFT JOIN active a ON a.day <= d.day AND a.day > d.day - 30 GROUP BY d.day
"""


def account_survival(spark: SparkSession, data_dir: str, quiet_days: int = A.QUIET_DAYS) -> DataFrame:
    return A.account_survival(inputs.clean_view_log(spark, data_dir), quiet_days)


ACCOUNT_SURVIVAL_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
active AS (SELECT DISTINCT user_id, datetime::DATE AS day FROM clean WHERE user_id IS NOT NULL AND datetime IS NOT NULL),
pauses AS (
  SELECT user_id, day, coalesce(lead(day) OVER (PARTITION BY user_id ORDER BY day), (SELECT max(day) FROM active)) - day AS pause FROM active
),
lives AS (
  SELECT user_id, min(day) FILTER (pause >= {A.QUIET_DAYS}) AS quiet,
    (coalesce(min(day) FILTER (pause >= {A.QUIET_DAYS}), max(day)) - min(day))::INT AS days
  FROM pauses GROUP BY user_id
),
risk AS (
  SELECT q.days, count(*) AS at_risk, count(*) FILTER (l.days = q.days AND l.quiet IS NOT NULL) AS went_quiet
  FROM (SELECT DISTINCT days FROM lives WHERE quiet IS NOT NULL) q JOIN lives l ON l.days >= q.days GROUP BY q.days
)
SELECT days, at_risk, went_quiet, product(1 - went_quiet / at_risk) OVER (ORDER BY days) FROM risk
"""


def simultaneous_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.simultaneous_views(inputs.clean_view_log(spark, data_dir))


SIMULTANEOUS_VIEWS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
views AS (
  SELECT user_id, epoch(datetime)::DECIMAL(38, 9) AS a, epoch(datetime)::DECIMAL(38, 9) + duration::DECIMAL(38, 9) AS b
  FROM clean WHERE user_id IS NOT NULL AND datetime IS NOT NULL AND duration > 0 AND isfinite(duration)
),
moments AS (
  SELECT user_id, moment, sum(change) AS change
  FROM (SELECT user_id, a AS moment, 1 AS change FROM views UNION ALL SELECT user_id, b, -1 FROM views) GROUP BY ALL
),
running AS (
  SELECT user_id, moment, sum(change) OVER w AS n, lead(moment) OVER w - moment AS lasts FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY moment)
),
counts AS (SELECT user_id, count(*) AS views FROM views GROUP BY user_id)
SELECT user_id, any_value(views), max(n)::BIGINT, make_timestamp((arg_min(moment, (-n, moment)) * 1000000)::BIGINT),
  coalesce(sum(lasts) FILTER (n >= 2), 0)::DOUBLE
FROM running JOIN counts USING (user_id) GROUP BY user_id
"""


def widest_reach_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return A.widest_reach(inputs.clean_view_log(spark, data_dir), k)


def frequent_title_sequences(spark: SparkSession, data_dir: str, min_share: float = sequences.MIN_SHARE) -> DataFrame:
    return sequences.frequent_sequences(inputs.clean_view_log(spark, data_dir), min_share)
