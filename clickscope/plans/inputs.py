"""Loading the input tables of a data folder in their cleaned or keyed form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.clean import clean_clicks, type_clicks
from clickscope.sources import (
    read_exam_cases,
    read_rec_targets,
    read_segment_points,
    read_view_log,
    table_path,
)

SCORE_COLUMNS = ["active_users", "occasional_high_watchtime", "rewatchers"]


def raw_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_view_log(spark, table_path(data_dir, "view_log"))


def clean_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean click table of ``data_dir``'s view_log, computed in-plan."""
    return clean_clicks(raw_view_log(spark, data_dir))


def click_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and genre list of every click, copies included.

    For sets of genres, which copies of a click don't change; removing them would shuffle the whole log.
    """
    return type_clicks(raw_view_log(spark, data_dir)).select("user_id", "genres")


def rec_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rec_targets(spark, table_path(data_dir, "rec_targets"))


def target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested account ids, matched later exactly as stored."""
    return rec_targets(spark, data_dir).select("user_id").distinct()


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_segment_points(spark, table_path(data_dir, "segment_points"))


def score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved user points with all three scores present, keyed by user_id."""
    pts = segment_points(spark, data_dir)
    cond = F.lit(True)
    for c in SCORE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return pts.where(cond).select("user_id", *SCORE_COLUMNS)


def exam_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exam_cases(spark, table_path(data_dir, "exam_cases"))
