"""Jobs on how viewing develops over time, each with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import trends as T
from clickscope.plans import inputs
from clickscope.plans.clean_sql import CLEAN_CLICKS_CTE
from clickscope.runtime import written


def user_sessions(spark: SparkSession, data_dir: str, gap: int = T.SESSION_GAP_SECONDS) -> DataFrame:
    """Write the session table; return each account's number of sessions and their lengths."""
    return T.session_summary(written(T.sessions(inputs.clean_view_log(spark, data_dir), gap), "sessions"))


# Each timed click with the number of its session within the account.
NUMBERED_CLICKS_CTE = f"""{CLEAN_CLICKS_CTE},
gaps AS (
  SELECT user_id, datetime, duration, date_diff('second', lag(datetime) OVER w, datetime) AS since
  FROM clean WHERE user_id IS NOT NULL AND datetime IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY datetime)
),
numbered AS (
  SELECT *, sum(CASE WHEN since IS NULL OR since > {T.SESSION_GAP_SECONDS} THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY datetime) AS session FROM gaps
)
"""

USER_SESSIONS_SQL = f"""
WITH {NUMBERED_CLICKS_CTE},
lengths AS (
  SELECT user_id, count(*) AS clicks, date_diff('second', min(datetime), max(datetime)) AS length
  FROM numbered GROUP BY user_id, session
)
SELECT user_id, sum(clicks)::BIGINT, count(*), avg(length), max(length)::DOUBLE FROM lengths GROUP BY user_id
"""


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.genre_trends(inputs.clean_view_log(spark, data_dir))


GENRE_TRENDS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
named AS (SELECT unnest(genres) AS genre, date_trunc('month', datetime)::DATE AS month, duration FROM clean),
months AS (SELECT DISTINCT date_trunc('month', datetime)::DATE AS month FROM clean WHERE datetime IS NOT NULL),
filled AS (
  SELECT g.genre, m.month, count(n.genre) AS clicks, coalesce(sum(n.duration), 0) AS watch_time
  FROM (SELECT DISTINCT genre FROM named) g CROSS JOIN months m
  LEFT JOIN named n ON n.genre = g.genre AND n.month = m.month GROUP BY ALL
)
SELECT *, clicks - lag(clicks) OVER (PARTITION BY genre ORDER BY month) FROM filled
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.retention_cohorts(inputs.clean_view_log(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
WITH {CLEAN_CLICKS_CTE},
active AS (
  SELECT DISTINCT user_id, date_trunc('month', datetime)::DATE AS month
  FROM clean WHERE user_id IS NOT NULL AND datetime IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later, count(*) AS accounts,
  count(*) / (SELECT count(*) FROM cohorts s WHERE s.cohort = c.cohort) AS retention
FROM active JOIN cohorts c USING (user_id) GROUP BY cohort, months_later
"""
