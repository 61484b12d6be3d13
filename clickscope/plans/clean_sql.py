"""Reference SQL (DuckDB dialect) for the clean click table.

Used by the tests as an independent statement of the cleaning rules; other
reference queries build on ``CLEAN_CLICKS_CTE``.  Views are named after the
input tables (``view_log``, ``rec_targets``, ...).
"""

CLEAN_CLICKS_CTE = r"""
clean AS (
  SELECT
    click_id,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
         THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime,
    duration,
    title,
    CASE WHEN genres IS NOT NULL THEN string_split(genres, ', ') END AS genres,
    CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
    movie_id,
    user_id
  FROM (SELECT DISTINCT ON (click_id) * FROM view_log ORDER BY click_id)
)
"""

CLEAN_CLICKS_SQL = "WITH" + CLEAN_CLICKS_CTE + "SELECT * FROM clean"
