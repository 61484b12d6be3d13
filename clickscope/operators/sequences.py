"""Frequent sequences of titles: the orders in which many accounts move from one to the next.

Sequences grow by one title a level.  Only a sequence whose parts without the
first and without the last title are frequent can be so itself.  For each account
the earliest time at which it has followed a sequence is kept; a title can follow
if its last click there is later.  An account thus takes part with a row per
frequent sequence and title, however many clicks it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.runtime import written

MIN_SHARE = 0.02


def frequent_sequences(clicks: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(titles, accounts) of every sequence of two or more titles that at least ``min_share`` of the accounts follow.

    An account follows a sequence if it clicked its titles in that order, each later
    than the one before; other clicks may lie between.  Clicks without account, title
    or time don't count.
    """
    timed = clicks.where("user_id IS NOT NULL AND title IS NOT NULL AND datetime IS NOT NULL")
    moments = written(timed.select("user_id", "title", "datetime").distinct(), "title-moments")
    n_accounts = moments.select("user_id").distinct().count()

    def frequent(followed: DataFrame) -> DataFrame:
        """Of sequences with a row per account, the frequent ones."""
        counted = followed.groupBy("titles").agg(F.count("*").alias("accounts"))
        return written(counted.where(F.col("accounts") / n_accounts >= min_share), "frequent-sequences")

    ends = moments.groupBy("user_id", "title").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    single = frequent(ends.select(F.array("title").alias("titles")))
    ends = written(ends.withColumn("titles", F.array("title")).join(single, "titles", "left_semi"), "title-ends")
    state = ends.select("user_id", "titles", F.col("first").alias("done"))
    nexts = ends.select("user_id", F.col("title").alias("next"), "last")
    found, level = single.where("false"), single
    while not level.isEmpty():
        grown = state.join(nexts, "user_id").where("last > done").select(
            "user_id", F.concat("titles", F.array("next")).alias("titles"), "next", "done"
        )
        if level is not single:
            known = level.select(F.col("titles").alias("rest"))
            rest = F.slice("titles", 2, F.size("titles") - 1)
            grown = grown.join(known, rest == F.col("rest"), "left_semi")
        grown = written(grown, "grown-sequences")
        level = frequent(grown)
        found = found.unionByName(level)
        kept = grown.join(level, "titles", "left_semi")
        later = moments.select("user_id", F.col("title").alias("next"), "datetime")
        state = written(
            kept.join(later, ["user_id", "next"]).where("datetime > done").groupBy("user_id", "titles").agg(F.min("datetime").alias("done")),
            "followed-sequences",
        )
    return found
