"""How many accounts are active, how long they stay, how many people use one, and which titles reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.runtime import written

QUIET_DAYS = 90
# Name and length in days of the spans in which an account counts as active.
SPANS = {"daily": 1, "weekly": 7, "monthly": 30}
# More than any log spans; keeps absurd durations within whole numbers.
_MAX_SECONDS = 10**15


def _active_days(clicks: DataFrame) -> DataFrame:
    return clicks.where("user_id IS NOT NULL AND datetime IS NOT NULL").select("user_id", F.col("datetime").cast("date").alias("day")).distinct()


def active_accounts(clicks: DataFrame) -> DataFrame:
    """Accounts active on each day and in the 7 and 30 days that end with it, every day from the first to the last click.

    An active day makes its account count from that day on, until the span has passed or
    the next active day takes over.  So an account is counted by where it starts and stops,
    and never once per day.
    """
    days = _active_days(clicks).withColumn("next", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))
    zero = {name: F.lit(0).alias(name) for name in SPANS}
    stops = [
        F.struct(F.least(F.date_add("day", n), "next").alias("day"), *[F.lit(-1).alias(m) if m == name else zero[m] for m in SPANS])
        for name, n in SPANS.items()
    ]
    starts = F.struct("day", *[F.lit(1).alias(name) for name in SPANS])
    changes = days.select(F.explode(F.array(starts, *stops)).alias("c")).select("c.*").groupBy("day").agg(*[F.sum(n).alias(n) for n in SPANS])
    calendar = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    # One row per calendar day from here on.
    so_far = Window.partitionBy(F.lit(0)).orderBy("day")
    return calendar.join(changes, "day", "left").select("day", *[F.sum(F.coalesce(n, F.lit(0))).over(so_far).alias(n) for n in SPANS])


def account_survival(clicks: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Share of accounts that stay longer than each number of days (Kaplan-Meier estimate).

    An account goes quiet on its first active day that no other follows within
    ``quiet_days``.  Accounts still active when the log ends count as long as they were seen.
    """
    days = _active_days(clicks)
    end = days.agg(F.max("day").alias("end"))
    order = Window.partitionBy("user_id").orderBy("day")
    followed = days.withColumn("next", F.lead("day").over(order)).join(F.broadcast(end))
    pauses = followed.withColumn("pause", F.date_diff(F.coalesce("next", "end"), "day"))
    lives = pauses.groupBy("user_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.min(F.when(F.col("pause") >= quiet_days, F.col("day"))).alias("quiet")
    )
    counted = lives.groupBy(F.date_diff(F.coalesce("quiet", "last"), "first").alias("days")).agg(
        F.count("*").alias("ended"), F.count("quiet").alias("went_quiet")
    )
    # One row per number of days from here on.
    longer, shorter = Window.partitionBy(F.lit(0)).orderBy(F.desc("days")), Window.partitionBy(F.lit(0)).orderBy("days")
    risk = counted.withColumn("at_risk", F.sum("ended").over(longer)).where("went_quiet > 0")
    return risk.select("days", "at_risk", "went_quiet", F.product(1 - F.col("went_quiet") / F.col("at_risk")).over(shorter).alias("surviving"))


def simultaneous_views(clicks: DataFrame) -> DataFrame:
    """Per account: its views, the most that ran at once and when first, and the seconds with two or more.

    A view lasts from its click for its duration, the end not included.  Views without
    a positive finite duration are left out.  Times are whole seconds and a fraction, so that
    an end and a start at the same moment are told exactly.
    """
    views = clicks.where("user_id IS NOT NULL AND datetime IS NOT NULL AND duration > 0 AND duration < double('infinity')")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start, whole = F.timestamp_diff("SECOND", epoch, F.col("datetime")), F.floor(F.least("duration", F.lit(float(_MAX_SECONDS))))
    fraction = F.when(F.col("duration") < _MAX_SECONDS, F.col("duration") - whole).otherwise(0.0)

    def moment(second, fraction, views, change):
        return F.struct(second.alias("second"), fraction.alias("fraction"), F.lit(views).alias("views"), F.lit(change).alias("change"))

    ends = F.array(moment(start, F.lit(0.0), 1, 1), moment(start + whole, fraction, 0, -1))
    moments = views.select("user_id", F.explode(ends).alias("m")).select("user_id", "m.*").groupBy("user_id", "second", "fraction").agg(
        F.sum("views").alias("views"), F.sum("change").alias("change")
    )
    order = Window.partitionBy("user_id").orderBy("second", "fraction")
    lasts = (F.lead("second").over(order) - F.col("second")) + (F.lead("fraction").over(order) - F.col("fraction"))
    running = moments.withColumns({"running": F.sum("change").over(order), "lasts": lasts})
    found = running.groupBy("user_id").agg(
        F.sum("views").alias("views"), F.max("running").alias("peak"),
        F.min(F.struct((-F.col("running")).alias("running"), "second")).alias("top"),
        F.coalesce(F.sum(F.when(F.col("running") >= 2, F.col("lasts"))), F.lit(0.0)).alias("overlap_seconds"),
    )
    return found.select("user_id", "views", "peak", F.timestamp_add("SECOND", F.col("top.second"), epoch).alias("peak_time"), "overlap_seconds")


def widest_reach(clicks: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` titles, each the one that reaches most accounts that the titles before it don't.

    Equal titles are taken in the order of their names.  Accounts are kept with their
    titles, so that each round leaves out those reached without a join.  It counts titles
    within tasks first, and only the best title comes to the driver.
    """
    known = clicks.where("user_id IS NOT NULL AND title IS NOT NULL")
    accounts = written(known.groupBy("user_id").agg(F.collect_set("title").alias("titles")), "reach")
    total, reached, chosen = accounts.count(), 0, []
    left = accounts
    while len(chosen) < k:
        best = left.select(F.explode("titles").alias("title")).groupBy("title").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "title").first()
        if best is None:
            break
        reached += best["n"]
        chosen.append((len(chosen) + 1, best["title"], best["n"], reached, reached / total))
        left = left.where(~F.array_contains("titles", best["title"]))
    return clicks.sparkSession.createDataFrame(chosen, "rank int, title string, new_accounts bigint, reached bigint, share double")
