"""How viewing develops over time: sessions, genre trends and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SESSION_GAP_SECONDS = 10_800


def _timed(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())


def _month(time: str) -> F.Column:
    return F.trunc(F.col(time).cast("date"), "month")


def sessions(clicks: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """user_id, start, end and clicks of each session.

    A click more than ``gap`` seconds after the account's previous one starts a
    new session.  Clicks at the same second are summed before the accounts are
    put in order.
    """
    moments = _timed(clicks).groupBy("user_id", "datetime").agg(F.count("*").alias("clicks"))
    order = Window.partitionBy("user_id").orderBy("datetime")
    since = F.timestamp_diff("SECOND", F.lag("datetime").over(order), F.col("datetime"))
    begun = moments.withColumn("_new", F.coalesce((since > gap).cast("int"), F.lit(1)))
    numbered = begun.withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("datetime").alias("start"), F.max("datetime").alias("end"), F.sum("clicks").alias("clicks")
    ).drop("_session")


def merged_sessions(intervals: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join each account's sessions, or single clicks, that lie at most ``gap`` seconds apart.

    Columns: user_id, session_start, session_end, clicks and watch_time.
    """
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    since = F.timestamp_diff("SECOND", before, F.col("session_start"))
    begun = intervals.withColumn("_new", F.coalesce((since > gap).cast("int"), F.lit(1)))
    return begun.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("clicks").alias("clicks"), F.sum("watch_time").alias("watch_time"),
    ).drop("_session")


def watched_sessions(clicks: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions of :func:`merged_sessions` that clicks form.  Null durations add no watch time."""
    moments = _timed(clicks).groupBy("user_id", F.col("datetime").alias("session_start")).agg(
        F.count("*").alias("clicks"), F.coalesce(F.sum("duration"), F.lit(0.0)).alias("watch_time")
    )
    return merged_sessions(moments.withColumn("session_end", F.col("session_start")), gap)


def session_summary(found: DataFrame) -> DataFrame:
    """Per account: clicks, sessions, and the mean and longest length in seconds."""
    length = F.timestamp_diff("SECOND", F.col("start"), F.col("end")).cast("double")
    return found.groupBy("user_id").agg(
        F.sum("clicks").alias("clicks"), F.count("*").alias("sessions"),
        F.avg(length).alias("mean_length"), F.max(length).alias("longest_length"),
    )


def genre_trends(clicks: DataFrame) -> DataFrame:
    """Clicks and watch time of every genre in every month that has clicks, and the change in clicks."""
    named = clicks.select(F.explode("genres").alias("genre"), _month("datetime").alias("month"), "duration")
    counted = named.groupBy("genre", "month").agg(F.count("*").alias("clicks"), F.sum("duration").alias("watch_time"))
    # At most twelve months for each year of the log.
    months = clicks.where("datetime IS NOT NULL").select(_month("datetime").alias("month")).distinct().collect()
    listed = F.array(*[F.lit(r.month) for r in months]).cast("array<date>")
    every = named.select("genre").distinct().select("genre", F.explode(listed).alias("month"))
    filled = every.join(counted, ["genre", "month"], "left").select(
        "genre", "month", F.coalesce("clicks", F.lit(0)).alias("clicks"), F.coalesce("watch_time", F.lit(0.0)).alias("watch_time")
    )
    before = F.lag("clicks").over(Window.partitionBy("genre").orderBy("month"))
    return filled.withColumn("clicks_change", F.col("clicks") - before)


def retention_cohorts(clicks: DataFrame) -> DataFrame:
    """Per month of first click and months since: the accounts that clicked, and their share of the cohort."""
    active = _timed(clicks).select("user_id", _month("datetime").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort").cast("int")
    counted = active.withColumn("cohort", first).groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("accounts"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("accounts"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("retention", F.col("accounts") / size)
