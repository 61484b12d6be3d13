"""Per-account behaviour features for segmentation.

Fifteen features per account, built from three aggregates over the same written
clicks: sums per account and day, a count per (account, movie) and a duration sum
per (account, genre).  Partial aggregation runs before every shuffle, so an
account holding a large share of all clicks is reduced inside each task rather
than sent whole to one.

Time features look only at clicks with a parsed time; an account whose clicks
all lack a time keeps its row, with null time features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.runtime import written

BASE_FEATURES = [
    "favorite_genre",
    "mean_duration",
    "favorite_time_day",
    "is_oldmovies_lover",
    "duration_per_day",
]

EXTENDED_FEATURES = [
    "total_watchtime",
    "iterations",
    "active_days",
    "n_movies",
    "max_rewatches",
    "favorite_day",
    "favorite_month",
    "most_active_year",
    "is_weekend_user",
    "longest_iteration",
]

ALL_FEATURES = BASE_FEATURES + EXTENDED_FEATURES

# Day periods by clock hour: morning [6, 14), afternoon [14, 20), night otherwise.
DAY_PERIODS = ("afternoon", "morning", "night")
# Releases up to and including this year count as old movies.
OLD_MOVIE_LAST_YEAR = 2010


def day_period(ts: Column) -> Column:
    h = F.hour(ts)
    return (
        F.when(ts.isNull(), F.lit(None))
        .when((h >= 6) & (h < 14), F.lit("morning"))
        .when((h >= 14) & (h < 20), F.lit("afternoon"))
        .otherwise(F.lit("night"))
    )


def _account_clicks(clicks: DataFrame) -> DataFrame:
    """What the features need of the clicks of known accounts, written once as three aggregates read it."""
    known = clicks.where(F.col("user_id").isNotNull())
    return written(known.select("user_id", "movie_id", "genres", "duration", "datetime", F.year("release_date").alias("release_year")), "account_clicks")


def _most_frequent(counts: dict[int, str]) -> Column:
    """The value whose count column is largest, the smallest of equal ones; null if nothing was counted."""
    cands = [F.when(F.col(c) > 0, F.struct((-F.col(c)).alias("neg"), F.lit(v).alias("value"))) for v, c in counts.items()]
    return F.array_min(F.array(*cands)).getField("value")


def _activity_aggregate(clicks: DataFrame) -> DataFrame:
    """Everything that follows from an account's days: clicks are summed per day, then per year, then per account.

    Only sums, counts and maxima of numbers are kept on the way, and an account
    sends at most one row per day and task however often it clicks.
    """
    dur0 = F.coalesce(F.col("duration"), F.lit(0.0))
    period = day_period(F.col("datetime"))
    sums = {
        "__clicks": F.count(F.lit(1)),
        "__durations": F.count("duration"),
        "total_watchtime": F.sum("duration"),
        "__old": F.count_if(F.col("release_year") <= OLD_MOVIE_LAST_YEAR),
        "__new": F.count_if(F.col("release_year") > OLD_MOVIE_LAST_YEAR),
    }
    for p in DAY_PERIODS:
        sums |= {f"__sum_{p}": F.sum(F.when(period == p, dur0)), f"__n_{p}": F.count_if(period == p)}
    longest = F.max("duration").alias("longest_iteration")
    days = clicks.groupBy("user_id", F.to_date("datetime").alias("day")).agg(*[v.alias(c) for c, v in sums.items()], longest)
    days = days.repartition("user_id")  # serves both groupings below

    weekdays, months = {w: f"__weekday_{w}" for w in range(7)}, {m: f"__month_{m}" for m in range(1, 13)}
    parts = {c: F.sum(c) for c in sums} | {"active_days": F.count("day")}
    parts |= {c: F.sum(F.when(F.weekday("day") == w, F.col("__clicks")).otherwise(0)) for w, c in weekdays.items()}
    parts |= {c: F.sum(F.when(F.month("day") == m, F.col("__clicks")).otherwise(0)) for m, c in months.items()}
    longest = F.max("longest_iteration").alias("longest_iteration")
    years = days.groupBy("user_id", F.year("day").alias("year")).agg(*[v.alias(c) for c, v in parts.items()], longest)
    # Clicks and year in one number, of which the largest has most clicks and then the earliest year.
    busiest = F.max(F.col("__clicks") * 10_000 + (9_999 - F.col("year")))
    total = years.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in parts], longest, busiest.alias("__busiest"))
    weekend, workdays = (sum((F.col(weekdays[w]) for w in span), F.lit(0)) for span in (range(5, 7), range(5)))
    return total.withColumns({
        "mean_duration": F.try_divide("total_watchtime", "__durations"),
        "iterations": F.col("__clicks"),
        "favorite_day": _most_frequent(weekdays),
        "favorite_month": _most_frequent(months),
        "most_active_year": 9_999 - F.col("__busiest") % 10_000,
        "is_weekend_user": weekend > workdays,
        "is_oldmovies_lover": F.col("__old") > F.col("__new"),
    })


def _favorite_period(prefix_sum: str = "__sum_", prefix_n: str = "__n_") -> Column:
    """Period with the largest duration sum among periods that occur.

    ``array_min`` over (negated sum, name) structs picks the largest sum and
    breaks ties by the alphabetically smallest name; absent periods are null
    and skipped.
    """
    cands = [
        F.when(
            F.col(f"{prefix_n}{p}") > 0,
            F.struct((-F.col(f"{prefix_sum}{p}")).alias("neg"), F.lit(p).alias("name")),
        )
        for p in DAY_PERIODS
    ]
    return F.array_min(F.array(*cands)).getField("name")


def _movie_aggregate(clicks: DataFrame) -> DataFrame:
    per_movie = clicks.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.max("n").alias("max_rewatches"),
    )


def _genre_aggregate(clicks: DataFrame) -> DataFrame:
    per_genre = (
        clicks.select("user_id", F.explode("genres").alias("genre"), "duration")
        .groupBy("user_id", "genre")
        .agg(F.sum(F.coalesce(F.col("duration"), F.lit(0.0))).alias("total"))
    )
    return per_genre.groupBy("user_id").agg(
        F.min_by("genre", F.struct((-F.col("total")).alias("neg"), F.col("genre"))).alias(
            "favorite_genre"
        )
    )


def user_features(clicks: DataFrame, which: str = "all") -> DataFrame:
    """One row per non-null account with the ``base``, ``extended`` or ``all`` features."""
    acc = _account_clicks(clicks)
    activity = _activity_aggregate(acc)
    movies = _movie_aggregate(acc)
    genres = _genre_aggregate(acc)
    joined = activity.join(movies, "user_id", "inner").join(genres, "user_id", "left")
    # Distinct calendar days with a timed click; no such day gives null.
    per_day = F.try_divide(
        F.col("total_watchtime"), F.nullif(F.col("active_days"), F.lit(0)).cast("double")
    )
    table = joined.select(
        "user_id",
        F.col("favorite_genre"),
        F.col("mean_duration").cast("double"),
        _favorite_period().alias("favorite_time_day"),
        F.col("is_oldmovies_lover"),
        per_day.alias("duration_per_day"),
        F.col("total_watchtime").cast("double"),
        F.col("iterations").cast("bigint"),
        F.col("active_days").cast("bigint"),
        F.col("n_movies").cast("bigint"),
        F.col("max_rewatches").cast("bigint"),
        F.col("favorite_day").cast("int"),
        F.col("favorite_month").cast("int"),
        F.col("most_active_year").cast("int"),
        F.col("is_weekend_user"),
        F.col("longest_iteration").cast("double"),
    )
    if which == "all":
        cols = ALL_FEATURES
    elif which == "base":
        cols = BASE_FEATURES
    elif which == "extended":
        cols = EXTENDED_FEATURES
    else:
        raise ValueError(f"which must be all, base or extended, not {which!r}")
    return table.select("user_id", *cols)
