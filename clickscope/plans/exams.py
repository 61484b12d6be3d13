"""Job scoring every exam-score puzzle instance of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.exam import best_exam_scores
from clickscope.plans import inputs
from clickscope.runtime import join_path, new_run_dir


def best_exam_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and score each statement of ``exam_cases``.

    Writes ``scores`` (case_id, initial_score, n_marks, best_score) and
    ``quarantine`` (case_id, statement of each invalid instance) under
    ``out_dir`` and returns the scores as written.
    """
    out_dir = out_dir or new_run_dir(spark, "best_exam_score")
    scored = best_exam_scores(inputs.exam_cases(spark, data_dir)).persist()
    path = join_path(out_dir, "scores")
    scored.select("case_id", "initial_score", "n_marks", "best_score").write.mode("error").parquet(path)
    scored.where(~F.col("valid")).select("case_id", "statement").write.mode("error").parquet(
        join_path(out_dir, "quarantine")
    )
    scored.unpersist()
    return spark.read.parquet(path)


# Reference SQL (DuckDB): the same rule with list functions.
BEST_EXAM_SCORE_SQL = r"""
WITH p AS (
  SELECT case_id,
         regexp_replace(string_split_regex(statement, '\r?\n')[1], '^\s+|\s+$', '', 'g') AS first,
         regexp_replace(coalesce(string_split_regex(statement, '\r?\n')[2], ''), '^\s+|\s+$', '', 'g') AS second
  FROM exam_cases),
t AS (
  SELECT case_id,
         CASE WHEN regexp_full_match(first, '[+-]?[0-9]+') THEN TRY_CAST(first AS BIGINT) END AS s,
         CASE WHEN second = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(second, '\s+') END AS tokens
  FROM p),
m AS (
  SELECT case_id, s, len(tokens) AS n,
         list_bool_and(list_transform(tokens, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) AS ok,
         list_sort(list_transform(tokens, lambda x: TRY_CAST(x AS BIGINT))) AS marks
  FROM t)
SELECT case_id, s AS initial_score,
       CASE WHEN s IS NOT NULL AND (n = 0 OR ok) THEN CAST(n AS INTEGER) END AS n_marks,
       CASE WHEN s IS NOT NULL AND (n = 0 OR ok) THEN CAST(
         coalesce(list_sum(marks[n // 2 + 1:]), 0) - coalesce(list_sum(marks[1:n // 2]), 0)
         + CASE WHEN n % 2 = 0 THEN s ELSE 0 END AS BIGINT) END AS best_score
FROM m
"""
