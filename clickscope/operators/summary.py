"""Whole-log summary questions: top title, mean click gap, top account.

Each is a scan, a partial and final aggregate, and at most a global top-k;
no step needs the rows in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """Global top-k, then a 1-based rank over those k rows only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def title_click_counts(clicks: DataFrame) -> DataFrame:
    return (
        clicks.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def most_clicked_titles(clicks: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` titles with most clicks; ties go to the smaller title."""
    order = [F.col("click_count").desc(), F.col("title").asc()]
    return _ranked_top(title_click_counts(clicks), order, k).select(
        "rank", "title", F.col("click_count").cast("bigint")
    )


def user_watch_totals(clicks: DataFrame) -> DataFrame:
    """Per non-null account: summed non-null duration (0 if none)."""
    return (
        clicks.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.coalesce(F.sum("duration"), F.lit(0.0)).alias("total_duration"))
    )


def top_users_by_watchtime(clicks: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` accounts with the largest total duration; ties to smaller id."""
    order = [F.col("total_duration").desc(), F.col("user_id").asc()]
    return _ranked_top(user_watch_totals(clicks), order, k).select(
        "rank", "user_id", "total_duration"
    )


def mean_click_gap(clicks: DataFrame) -> DataFrame:
    """Mean seconds between consecutive clicks of the whole log.

    Sorted by time, consecutive differences telescope: their mean is
    ``(latest - earliest) / (n - 1)``.  So one global aggregate replaces a
    sort of the whole log.
    """
    timed = clicks.where(F.col("datetime").isNotNull())
    agg = timed.agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.min("datetime").alias("first"),
        F.max("datetime").alias("last"),
    )
    span = F.expr("timestampdiff(MICROSECOND, first, last)").cast("double") / F.lit(1e6)
    return agg.select(
        F.col("n_clicks").cast("bigint"),
        F.when(F.col("n_clicks") >= 2, span / (F.col("n_clicks") - 1)).alias("mean_gap_seconds"),
    )


def summary_questions(clicks: DataFrame) -> DataFrame:
    """The three log questions as rows of (question, answer, value)."""
    top_title = most_clicked_titles(clicks, 1).select(
        F.lit("top_title").alias("question"),
        F.col("title").alias("answer"),
        F.col("click_count").cast("double").alias("value"),
    )
    gap = mean_click_gap(clicks).select(
        F.lit("mean_gap_seconds").alias("question"),
        F.lit(None).cast("string").alias("answer"),
        F.col("mean_gap_seconds").alias("value"),
    )
    top_user = top_users_by_watchtime(clicks, 1).select(
        F.lit("top_user").alias("question"),
        F.col("user_id").alias("answer"),
        F.col("total_duration").alias("value"),
    )
    return top_title.unionByName(gap).unionByName(top_user)
