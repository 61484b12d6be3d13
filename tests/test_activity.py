"""Activity, title sequences, reach, exams given as rows and live sessions against plain versions on small rows."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clickscope.operators import activity, exam, sequences
from clickscope.operators.clean import clean_clicks
from clickscope.operators.trends import watched_sessions
from clickscope.plans import segments
from clickscope.sources import RAW_CLICK_SCHEMA, read_view_log, table_path
from clickscope.streaming import feature_upsert_stream, ingest_stream, title_count_stream, user_session_stream, user_watchtime_stream
from helpers import rows_of_spark

CLICKS = "user_id string, title string, datetime timestamp_ntz, duration double"


def clicks_of(spark, rows):
    """Clicks from (account, title, second, duration)."""
    at = "timestampadd(SECOND, second, timestamp_ntz'2021-03-01 00:00:00')"
    table = spark.createDataFrame(rows, "user_id string, title string, second int, duration double")
    return table.selectExpr("user_id", "title", f"{at} AS datetime", "duration")


def follows(moments: list[tuple[int, str]], titles: tuple[str, ...]) -> bool:
    done = -1
    for title in titles:
        later = [t for t, other in moments if other == title and t > done]
        if not later:
            return False
        done = min(later)
    return True


def test_frequent_sequences_match_all_sequences(spark):
    draw = random.Random(4)
    rows = [(f"u{u}", draw.choice("aaabbcd"), draw.randrange(9), 1.0) for u in range(30) for _ in range(draw.randrange(1, 7))]
    rows += [("busy", t, s, 1.0) for t in "abcd" for s in range(40)] + [(None, "a", 1, 1.0), ("u1", None, 1, 1.0), ("u2", "a", None, 1.0)]
    moments: dict[str, list] = {}
    for user, title, second, _ in rows:
        if None not in (user, title, second):
            moments.setdefault(user, []).append((second, title))
    least, want = 0.15, {}
    for n in range(2, 7):
        for titles in itertools.product("abcd", repeat=n):
            accounts = sum(follows(m, titles) for m in moments.values())
            if accounts / len(moments) >= least:
                want[titles] = accounts
    got = {tuple(r.titles): r.accounts for r in sequences.frequent_sequences(clicks_of(spark, rows), least).collect()}
    assert got == want and max(map(len, got)) in (3, 4, 5)
    assert sequences.frequent_sequences(spark.createDataFrame([], CLICKS)).count() == 0


def test_simultaneous_views_example(spark):
    rows = [("a", "x", 0, 10.0), ("a", "x", 5, 10.0), ("a", "y", 10, 2.0), ("b", "x", 0, 0.5), ("b", "x", 3, float("inf")), ("c", "x", 1, 0.0)]
    got = {r.user_id: tuple(r)[1:] for r in activity.simultaneous_views(clicks_of(spark, rows)).collect()}
    assert {u: (v, p, t.second, s) for u, (v, p, t, s) in got.items()} == {"a": (3, 2, 5, 7.0), "b": (1, 1, 0, 0.0)}


def test_survival_example(spark):
    day = 86_400
    rows = [("a", "x", 0, 1.0), ("b", "x", 0, 1.0), ("b", "x", 3 * day, 1.0), ("c", "x", 98 * day, 1.0), ("c", "x", 100 * day, 1.0)]
    got = activity.account_survival(clicks_of(spark, rows)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.went_quiet) for r in got] == [(0, 3, 1), (3, 1, 1)]
    assert [r.surviving for r in got] == pytest.approx([2 / 3, 0])


def test_widest_reach_takes_the_best_title_each_time(spark):
    fans = {"ä": "abcd", "b": "abce", "c": "ef", "d": "gh", "e": "hg", "f": "a"}
    rows = [(u, t, 0, 1.0) for t, users in fans.items() for u in users * 2]
    got = [tuple(r) for r in activity.widest_reach(clicks_of(spark, rows), 20).collect()]
    assert got == [(1, "b", 4, 4, 0.5), (2, "d", 2, 6, 0.75), (3, "c", 1, 7, 0.875), (4, "ä", 1, 8, 1.0)]
    assert [tuple(r) for r in activity.widest_reach(clicks_of(spark, rows), 2).collect()] == got[:2]


def test_activity_without_clicks(spark):
    none = spark.createDataFrame([], CLICKS)
    for job in (activity.active_accounts, activity.account_survival, activity.simultaneous_views, activity.widest_reach):
        assert job(none).count() == 0


@pytest.mark.parametrize("parts", [None, 9])
def test_exams_given_as_rows(spark, parts):
    draw = random.Random(8)
    marks = {7: [5] * 4000 + draw.sample(range(3000), 1501), 8: [5, 7, 1], 25: [18, 24, 21, 32, 27], 3: [], -4: [2**63 - 1, -(2**63)] * 3}
    rows = spark.createDataFrame([(s, m) for s, own in marks.items() for m in own], "initial_score long, mark long")
    exams = spark.createDataFrame([(s,) for s in [*marks, 8]], "initial_score long")

    def best(start, own):
        own, half = sorted(own), len(own) // 2
        return sum(own[half:]) - sum(own[:half]) + (start if len(own) % 2 == 0 else 0)

    got = {r.initial_score: (r.n_marks, int(r.best_score)) for r in exam.best_scores_from_rows(exams, rows, parts).collect()}
    assert got == {s: (len(own), best(s, own)) for s, own in marks.items()}
    assert got[8] == (3, 11) and got[25] == (5, 44)


def test_a_sum_too_large_spoils_only_its_own_statement(spark):
    cases = spark.createDataFrame([(1, f"1\n{-9 * 10**18} {9 * 10**18}"), (2, "8\n5 7 1")], "case_id long, statement string")
    got = {r.case_id: (r.initial_score, r.best_score, r.valid) for r in exam.best_exam_scores(cases).collect()}
    assert got == {1: (1, None, False), 2: (8, 11, True)}


def test_silhouette_chooses_k(spark, sf_small, tmp_path):
    curve = segments.choose_k_by_silhouette(spark, sf_small, out_dir=str(tmp_path)).collect()
    assert [r.k for r in curve] == list(range(2, 10)) and all(-1 <= r.silhouette <= 1 for r in curve)
    assert [r.k for r in curve if r.chosen] == [max(curve, key=lambda r: (r.silhouette, -r.k)).k]
    written = spark.read.parquet(str(tmp_path / "clusters")).groupBy("k").agg(F.count("*").alias("n"), F.count_distinct("cluster").alias("c"))
    assert {(r.k, r.n, r.c) for r in written.collect()} == {(k, segments.points(spark, sf_small).count(), k) for k in range(2, 10)}


def test_sessions_follow_clicks_in_any_order(spark, sf_small, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    raw = read_view_log(spark, table_path(sf_small, "view_log"))
    part = F.pmod(F.xxhash64("click_id"), F.lit(3))
    for n in range(3):
        # Neighbouring clicks come in different files, so that late ones join sessions; some rows come again.
        raw.where((part == n) | (F.col("click_id") % 50 == n)).coalesce(1).write.mode("append").parquet(source)
        table = user_session_stream(spark, source, out, max_files_per_trigger=1)
    want = watched_sessions(clean_clicks(raw))
    assert rows_of_spark(spark.read.parquet(table).select(*want.columns), 3) == rows_of_spark(want, 3)


def test_streams_before_any_file(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    jobs = (ingest_stream, title_count_stream, user_watchtime_stream, feature_upsert_stream, user_session_stream)
    for job in jobs:
        assert spark.read.parquet(job(spark, str(source), str(tmp_path / job.__name__))).count() == 0
    click = (1, "2021-03-01 10:00:00", 5.0, "t", "Drama", "2020-01-01", "m", "u")
    spark.createDataFrame([click], RAW_CLICK_SCHEMA).write.mode("append").parquet(str(source))
    for job in jobs:
        assert spark.read.parquet(job(spark, str(source), str(tmp_path / job.__name__))).count() == 1


def test_reach_writes_accounts_once(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(activity, "written", lambda df, job: tables.append(job) or df.localCheckpoint())
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("c", "y"), ("d", "z"), (None, "z")]
    got = activity.widest_reach(spark.createDataFrame(rows, "user_id string, title string")).collect()
    assert [tuple(r) for r in got] == [(1, "x", 2, 2, 0.5), (2, "y", 1, 3, 0.75), (3, "z", 1, 4, 1.0)]
    assert tables == ["reach"]
