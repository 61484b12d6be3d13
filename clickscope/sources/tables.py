"""Declared schemas and readers for the input tables.

Inputs are read with a declared schema, never inferred: inference costs an
extra pass over the data and silently changes types when a file is dirty.
Parquet readers select columns by name, so Catalyst can prune the columns a
job does not use and push its filters into the scan.
"""

from __future__ import annotations

import functools
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.runtime import join_path

# The raw click log as the export delivers it: every field is text except the
# id and the duration.
RAW_CLICK_SCHEMA = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)

EXAM_CASES_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("statement", T.StringType()),
    ]
)

SEGMENT_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("active_users", T.DoubleType()),
        T.StructField("occasional_high_watchtime", T.DoubleType()),
        T.StructField("rewatchers", T.DoubleType()),
        T.StructField("most_active_year", T.IntegerType()),
        T.StructField("favorite_genre", T.IntegerType()),
        T.StructField("favorite_time_day", T.IntegerType()),
        T.StructField("is_oldmovies_lover", T.IntegerType()),
        T.StructField("favorite_month", T.IntegerType()),
        T.StructField("is_weekend_user", T.IntegerType()),
    ]
)

REC_TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return join_path(data_dir, f"{name}.parquet")


def _files_by_header(spark: SparkSession, path: str, names: list[str]) -> list[str | list[str]]:
    """The CSV files under ``path`` in groups with equal header lines; ``path`` itself if all have the same.

    Headers are lines that name every column but the first, which the original export leaves unnamed.
    """
    cells = F.split(F.regexp_replace("value", '["\r\ufeff]', ""), ",")
    lines = spark.read.text(path).select("value", "_metadata.file_path")
    headers = lines.where(F.size(F.array_except(F.array(*map(F.lit, names[1:])), cells)) == 0)
    if headers.select("value").distinct().count() < 2:
        return [path]
    # A path per file, as the reader needs them.
    return [[unquote(f) for f in r.files] for r in headers.groupBy("value").agg(F.collect_set("file_path").alias("files")).collect()]


def _read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        # Columns are found by their header, in any order, which may differ between files.  The original
        # export leaves the id column's header empty, which Spark calls _c and its position.
        tables = []
        for files in _files_by_header(spark, path, schema.names):
            raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(files)
            unnamed = [c for c in raw.columns if re.fullmatch(r"_c\d+", c)]
            first = schema.names[0]
            if first not in raw.columns and len(unnamed) == 1:
                raw = raw.withColumnRenamed(unnamed[0], first)
            tables.append(raw.select([F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields]))
        return functools.reduce(DataFrame.union, tables)
    raise ValueError(f"unsupported format {fmt!r}")


def read_view_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw click log with the declared :data:`RAW_CLICK_SCHEMA`."""
    return _read_declared(spark, path, RAW_CLICK_SCHEMA, fmt)


def read_exam_cases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read_declared(spark, path, EXAM_CASES_SCHEMA, fmt)


def read_segment_points(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read_declared(spark, path, SEGMENT_POINTS_SCHEMA, fmt)


def read_rec_targets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read_declared(spark, path, REC_TARGETS_SCHEMA, fmt)
