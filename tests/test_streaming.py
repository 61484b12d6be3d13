"""Streaming jobs: files arrive in parts, the job stops and resumes, results stay exact."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clickscope.operators.clean import clean_clicks
from clickscope.operators.features import user_features
from clickscope.sources import read_view_log, table_path
from clickscope.streaming import (
    feature_upsert_stream,
    ingest_stream,
    title_count_stream,
    user_watchtime_stream,
)
from helpers import rows_of_spark


def _arrive(spark, raw, source: str, part: int, lo: int, hi: int) -> None:
    """Write the raw rows with lo <= click_id < hi as one new file of the source folder."""
    chunk = raw.where((F.col("click_id") >= lo) & (F.col("click_id") < hi)).coalesce(1)
    staging = os.path.join(source, f"_staging_{part}")
    chunk.write.parquet(staging)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staging, name), os.path.join(source, f"part-{part:03d}.parquet"))


def _split_points(raw):
    ids = sorted(r[0] for r in raw.select("click_id").distinct().collect())
    return ids[0], ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1] + 1


def test_streams_resume_without_loss_or_repeats(spark, sf_small):
    raw = read_view_log(spark, table_path(sf_small, "view_log"))
    a, b, c, end = _split_points(raw)
    source = tempfile.mkdtemp(prefix="clicks-source-")
    out = {name: tempfile.mkdtemp(prefix=f"{name}-") for name in ("ingest", "titles", "users", "features")}
    _arrive(spark, raw, source, 0, a, b)
    # A copy of a row from the first file arrives again with the second.
    again = raw.where(F.col("click_id") == a).limit(1)
    _arrive(spark, raw.where((F.col("click_id") >= b) & (F.col("click_id") < c)).unionByName(again), source, 1, a, end)

    def run_all():
        ingest_stream(spark, source, out["ingest"], max_files_per_trigger=1)
        return [
            spark.read.parquet(job(spark, source, out[name], max_files_per_trigger=1))
            for name, job in (("titles", title_count_stream), ("users", user_watchtime_stream), ("features", feature_upsert_stream))
        ]

    run_all()
    _arrive(spark, raw, source, 2, c, end)
    titles, users, feats = run_all()  # resumes from the checkpoints and reads only the new file

    clean = clean_clicks(raw)
    ingested = spark.read.parquet(os.path.join(out["ingest"], "clicks")).drop("batch_id")
    assert rows_of_spark(ingested) == rows_of_spark(clean)

    want_titles = clean.where("title IS NOT NULL").groupBy("title").agg(F.count(F.lit(1)).alias("click_count"))
    assert rows_of_spark(titles.select("title", "click_count")) == rows_of_spark(want_titles)

    want_users = clean.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("total_duration"),
        F.max("datetime").alias("last_click"),
    )
    assert rows_of_spark(users.select("user_id", "clicks", "total_duration", "last_click")) == rows_of_spark(want_users)

    want = user_features(clean)
    assert rows_of_spark(feats.select(*want.columns)) == rows_of_spark(want)
