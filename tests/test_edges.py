"""Inputs at the edge of what the jobs promise: odd text, empty tables, files that change during a session."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from clickscope.functions import strict_date, strict_timestamp_ntz
from clickscope.operators import clean, kmeans, stats
from clickscope.operators.features import user_features
from clickscope.plans import analysis, inputs, recommend, segments
from clickscope.sources import read_csv_table, read_view_log, write_csv_table
from clickscope.sources.tables import RAW_CLICK_SCHEMA


def test_times_outside_the_layout_are_null(spark):
    texts = ["2021-05-01 10:30:59", "2021-05-01 10:30:60", "2021-05-01 10:30:00\n", "2021-02-30 00:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_timestamp_ntz("t")).collect()
    assert [r[0] for r in got] == [dt.datetime(2021, 5, 1, 10, 30, 59), None, None, None]
    assert spark.range(1).select(strict_date(F.lit("2021-05-01\n"))).first()[0] is None


def test_missing_release_dates_are_quarantined_with_their_own_reason(spark):
    rows = [(1, None, "NOT AVAILABLE"), (2, "x", "2020-13-01"), (3, None, "2020-01-01")]
    raw = spark.createDataFrame(rows, "click_id long, datetime string, release_date string")
    got = {r.click_id: r.reason for r in clean.quarantined_clicks(raw).collect()}
    assert got == {1: "release_date_missing", 2: "datetime,release_date"}


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = [(" Drama ",), ("",), (None,), ("a, \"b\"",)]
    write_csv_table(spark.createDataFrame(rows, "t string"), str(tmp_path / "t"))
    assert sorted(map(repr, read_csv_table(spark, str(tmp_path / "t")).collect())) == sorted(f"Row(t={r[0]!r})" for r in rows)


def test_raw_log_with_an_unnamed_column_in_any_place(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        'title,,user_id,duration,datetime,genres,release_date,movie_id\n'
        '"One, ""two""",7,u1,1.5,2021-01-01 00:00:00,"Drama, War",,m1\n'
    )
    row = read_view_log(spark, str(tmp_path / "log.csv"), fmt="csv").first()
    assert (row.click_id, row.title, row.duration, row.genres, row.release_date) == (7, 'One, "two"', 1.5, "Drama, War", None)


def test_raw_logs_with_different_column_orders_in_one_folder(spark, tmp_path):
    (tmp_path / "a 1.csv").write_text(',datetime,duration,title,genres,release_date,movie_id,user_id\n1,t1,5.0,"x,\ny",g,r,m1,u1\n')
    (tmp_path / "b.csv").write_text('user_id,movie_id,,"title",genres,release_date,duration,datetime\nu2,m2,2,z,g,r,6.5,t2\n')
    got = {r.click_id: (r.datetime, r.duration, r.title, r.movie_id, r.user_id) for r in read_view_log(spark, str(tmp_path), fmt="csv").collect()}
    assert got == {1: ("t1", 5.0, "x,\ny", "m1", "u1"), 2: ("t2", 6.5, "z", "m2", "u2")}


def test_associations_without_rows(spark):
    none = spark.createDataFrame([], "a string, b string")
    assert tuple(stats.chi_square(none, "a", "b").first()) == (0, 0, 0, None)
    assert tuple(stats.cramers_v(none, "a", "b").first()) == (0, None)


def test_clustering_an_empty_table(spark, tmp_path, sf_small):
    spark.read.parquet(os.path.join(sf_small, "segment_points.parquet")).limit(0).write.parquet(str(tmp_path / "segment_points.parquet"))
    for job in (segments.kmeans, segments.kmeans_pp):
        assert job(spark, str(tmp_path)).count() == 0
    assert segments.choose_k(spark, str(tmp_path)).count() == len(segments.CHOOSE_K_RANGE)
    assert kmeans.nearest(["x"], [])


def test_a_replaced_log_gives_the_new_answer(spark, tmp_path, sf_small):
    path = str(tmp_path / "view_log.parquet")
    log = spark.read.parquet(os.path.join(sf_small, "view_log.parquet"))
    counts = []
    for share in (1, 2):
        if os.path.exists(path):
            shutil.rmtree(path)
        log.where(F.crc32("user_id") % share == 0).write.parquet(path)
        counts.append(analysis.contingency_table(spark, str(tmp_path)).agg(F.sum("n")).first()[0])
    assert 0 < counts[1] < counts[0]


def test_features_read_clicks_once_and_settle_ties(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    times = [dt.datetime(2022, 3, 5, 9), dt.datetime(2021, 2, 1, 9), dt.datetime(2021, 2, 1, 10), dt.datetime(2022, 3, 5, 23), None]
    rows = [("u", "m", ["g"], 1.0, t, None) for t in times] + [("v", "m", None, None, None, dt.date(2001, 1, 1))]
    schema = "user_id string, movie_id string, genres array<string>, duration double, datetime timestamp_ntz, release_date date"
    clicks = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    u, v = user_features(clicks).orderBy("user_id").collect()
    assert read.value == len(rows)
    assert (u.favorite_day, u.favorite_month, u.most_active_year, u.active_days, u.is_weekend_user) == (0, 2, 2021, 2, False)
    assert (u.iterations, u.mean_duration, u.duration_per_day, u.favorite_time_day) == (5, 1.0, 2.5, "morning")
    assert (v.favorite_day, v.most_active_year, v.active_days, v.mean_duration, v.is_oldmovies_lover) == (None, None, 0, None, True)


def test_genre_sets_need_no_removal_of_copies(spark, sf_small):
    plan = recommend.user_genre_matrix(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "genre_idx" in plan and "click_id" not in plan


def test_copies_of_clicks_are_sorted_out_once(spark, sf_small):
    plan = inputs.clean_view_log(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange"):]
    assert "click_id" in before_shuffle and "Aggregate" not in before_shuffle


def test_more_input_gives_more_tasks_for_removing_copies(spark):
    raw = spark.createDataFrame([(i // 2, None, 1.0, "t", "a, b", None, "m", "u") for i in range(60)], RAW_CLICK_SCHEMA).repartition(30)
    once = clean.distinct_clicks(raw.localCheckpoint())
    assert once.count() == 30 and once.rdd.getNumPartitions() == 30
