"""Cleaning, validation and basic row selection over the click log.

``clean_clicks`` is the typed click table every other operator starts from:
one row per distinct ``click_id``; click time and release date parsed
strictly (a bad value becomes null, the row is kept); genres split into a
list.  Late rows keep their id and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions import split_genres, strict_date, strict_timestamp_ntz, uniform_hash
from clickscope.functions.columns import GENRE_SEPARATOR
from clickscope.runtime import fits_broadcast

CLEAN_COLUMNS = [
    "click_id",
    "datetime",
    "duration",
    "title",
    "genres",
    "release_date",
    "movie_id",
    "user_id",
]

# Marker the export writes for a release date or a genre list it does not know.
MISSING_MARKER = "NOT AVAILABLE"

# Largest side, in rows, that an operator broadcasts after measuring it.
BROADCAST_ROWS = 2_000_000


def _by_click(raw: DataFrame) -> DataFrame:
    """``raw`` with all rows of a ``click_id`` in one task.

    There are at least as many tasks as the input has parts, so that more clicks make more tasks, not larger ones.
    """
    parts = raw.rdd.getNumPartitions()
    if parts > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return raw.repartition(parts, "click_id")
    return raw.repartition("click_id")


def distinct_clicks(raw: DataFrame) -> DataFrame:
    """One raw row per ``click_id``; rows sharing an id are identical copies.

    Ids are near-unique, so no key is hot, and removing copies before the
    shuffle too would only sort all rows once more.
    """
    return _by_click(raw).dropDuplicates(["click_id"])


def type_clicks(raw: DataFrame) -> DataFrame:
    """Parse the text columns of raw clicks into their typed form."""
    return raw.select(
        F.col("click_id").cast("bigint").alias("click_id"),
        strict_timestamp_ntz("datetime").alias("datetime"),
        F.col("duration").cast("double").alias("duration"),
        F.col("title"),
        split_genres("genres").alias("genres"),
        strict_date("release_date").alias("release_date"),
        F.col("movie_id"),
        F.col("user_id"),
    )


def clean_clicks(raw: DataFrame) -> DataFrame:
    """The clean click table: de-duplicated by id and typed."""
    return type_clicks(distinct_clicks(raw))


def quarantined_clicks(raw: DataFrame) -> DataFrame:
    """Rows whose non-null time or release-date text does not parse.

    The raw text is kept so the export can be fixed at the source.  The
    ``NOT AVAILABLE`` release-date marker, a known missing value rather than a
    defect, has a reason of its own, ``release_date_missing``.
    """
    bad_time = F.col("datetime").isNotNull() & strict_timestamp_ntz("datetime").isNull()
    bad_date = F.col("release_date").isNotNull() & strict_date("release_date").isNull()
    missing = F.col("release_date") == F.lit(MISSING_MARKER)
    reason = F.concat_ws(
        ",",
        F.when(bad_time, F.lit("datetime")),
        F.when(missing, F.lit("release_date_missing")).when(bad_date, F.lit("release_date")),
    )
    return (
        distinct_clicks(raw)
        .where(bad_time | bad_date)
        .select(
            "click_id",
            F.col("datetime").alias("raw_datetime"),
            F.col("release_date").alias("raw_release_date"),
            reason.alias("reason"),
        )
    )


def validation_summary(raw: DataFrame) -> DataFrame:
    """One-row data-quality summary of a raw click log.

    Copies are counted while de-duplicating (one aggregate keyed by id), then
    a single global aggregate counts every defect.
    """
    others = [c for c in raw.columns if c != "click_id"]
    dedup = _by_click(raw).groupBy("click_id").agg(
        F.count(F.lit(1)).alias("__copies"), *[F.first(c).alias(c) for c in others]
    )
    ts = strict_timestamp_ntz("datetime")
    rd = strict_date("release_date")
    return dedup.agg(
        F.sum("__copies").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.sum(F.col("__copies") - 1).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime"),
        F.count_if(F.col("datetime").isNotNull() & ts.isNull()).alias("bad_datetime"),
        F.count_if(
            F.col("release_date").isNotNull()
            & (F.col("release_date") != F.lit(MISSING_MARKER))
            & rd.isNull()
        ).alias("bad_release_date"),
        F.count_if(F.col("duration").isNull()).alias("null_duration"),
        F.count_if(F.col("duration") < 0).alias("negative_duration"),
        F.count_if(F.col("duration") > 86400).alias("over_a_day_duration"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null count, and the table's row count.

    One aggregation computes every count; ``stack`` turns it into rows.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(names)
    ]
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack_args = ", ".join(
        f"'{c}', '{types[c]}', `__nn_{i}`" for i, c in enumerate(names)
    )
    return wide.selectExpr(
        f"stack({len(names)}, {stack_args}) AS (column_name, data_type, non_null)",
        "`__rows` AS rows",
    ).select(
        "column_name",
        "data_type",
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def consistency_violations(
    clicks: DataFrame,
    key: str = "movie_id",
    attrs: tuple[str, ...] = ("title", "genres", "release_date"),
) -> DataFrame:
    """Keys whose rows disagree on an attribute; null counts as one value.

    Each attribute value is encoded as JSON of a one-field struct, so null,
    empty and list values compare exactly.  The first aggregate removes
    repeated (key, attribute, value) triples before any row crosses the
    network, so a very popular movie costs no more than an unpopular one.
    """
    stack_args = ", ".join(f"'{a}', to_json(named_struct('v', `{a}`))" for a in attrs)
    triples = clicks.selectExpr(
        f"`{key}`", f"stack({len(attrs)}, {stack_args}) AS (attribute, value)"
    )
    return (
        triples.groupBy(key, "attribute", "value")
        .agg(F.lit(1).alias("one"))
        .groupBy(key, "attribute")
        .agg(F.count(F.lit(1)).alias("n_values"))
        .where(F.col("n_values") > 1)
        .select(key, "attribute", F.col("n_values").cast("bigint"))
    )


def movie_catalog(clicks: DataFrame) -> DataFrame:
    """One row per movie with the title, genre list and release date that most of its clicks have.

    Each attribute is settled on its own; nulls don't compete, ties go to the
    smallest text.  A genre list that only says ``NOT AVAILABLE`` is taken when
    the movie has no other.  Clicks are counted per value before they are
    compared, so a popular movie costs no more than another.
    """
    texts = {
        "clicks": F.lit(""),
        "title": F.col("title"),
        "genres": F.array_join("genres", GENRE_SEPARATOR),
        "release_date": F.col("release_date").cast("string"),
    }
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), text.alias("value")) for name, text in texts.items()])
    counted = (
        clicks.select("movie_id", F.inline(values))
        .where(F.col("value").isNotNull())
        .groupBy("movie_id", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    unknown = (F.col("attribute") == "genres") & (F.col("value") == MISSING_MARKER)
    place = F.struct(unknown.alias("unknown"), (-F.col("n")).alias("fewer"), "value")

    def settled(attribute: str) -> Column:
        return F.min(F.when(F.col("attribute") == attribute, place))["value"]

    return counted.groupBy("movie_id").agg(
        settled("title").alias("title"),
        split_genres(settled("genres")).alias("genres"),
        settled("release_date").cast("date").alias("release_date"),
        F.max(F.when(F.col("attribute") == "clicks", F.col("n"))).alias("clicks"),
    )


def explode_genres(clicks: DataFrame) -> DataFrame:
    """One row per click and position in its genre list."""
    return clicks.select(
        "click_id",
        F.posexplode("genres").alias("pos", "genre"),
        "user_id",
        "duration",
    ).select(
        "click_id", F.col("pos").cast("int"), "genre", "user_id", "duration"
    )


def restrict_to_users(df: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is one of ``users[key]`` (exact match).

    A semi join; the user list is broadcast after its size is measured,
    otherwise the join shuffles and adaptive execution splits hot keys.
    """
    wanted = users.select(key).where(F.col(key).isNotNull()).distinct()
    if fits_broadcast(wanted, BROADCAST_ROWS):
        wanted = F.broadcast(wanted)
    return df.join(wanted, on=key, how="left_semi")


def user_history(clicks: DataFrame, targets: DataFrame) -> DataFrame:
    """All clean clicks of the requested accounts, each click once."""
    return restrict_to_users(clicks, targets).select(
        "click_id", "user_id", "datetime", "title", "movie_id", "duration"
    )


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, count)`` rows without replacement, reproducible by seed.

    Each row gets a uniform hash of (seed, key); the sample is the ``n``
    rows with the smallest hash.  To avoid funnelling every partition's top
    ``n`` into one task, a first pass keeps only rows under a hash threshold
    sized for about ``n`` rows plus a margin; the exact top ``n`` is then
    taken from that small set.  Key uniqueness makes the choice independent
    of partitioning.
    """
    keyed = df.withColumn("__u", uniform_hash(seed, key))
    total = df.count()
    if total <= n:
        return df
    frac = min(1.0, (n + 10.0 * (n ** 0.5) + 100.0) / total)
    while True:
        cand = keyed.where(F.col("__u") < F.lit(frac))
        if frac >= 1.0 or cand.count() >= n:
            break
        frac = min(1.0, frac * 2.0)
    return cand.orderBy("__u", key).limit(n).drop("__u")
