"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.runtime import join_path, new_run_dir
from clickscope.sources import table_path

# Joins on a key that may hold a large share of all rows spread it over this many slots.
SLOTS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back.

    Cuts the lineage: work behind the table isn't repeated when it is used
    twice or when an executor is lost.
    """
    spark = df.sparkSession
    path = join_path(new_run_dir(spark, "llm"), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, size: int, uses: str = "uses") -> DataFrame:
    """The rows of ``counts`` with the highest ``uses``, at most ``size`` of them.

    Rows are never sorted or sent to one task: a histogram on a logarithmic scale,
    of a few thousand steps at most, tells from which step on they fit.
    """
    step = F.floor(F.log2(uses) * 64)
    room, least = size, None
    for at, rows in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        if rows > room:
            break
        room, least = room - rows, at
    return counts.where(F.lit(False) if least is None else step >= least)


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def join_hot(rows: DataFrame, facts: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join of ``rows`` to one-row-per-key ``facts`` where a key may hold most rows.

    A key's rows are dealt over ``SLOTS`` slots by a hash of ``spread_by``; the
    facts are copied only to the slots in use.  ``rows`` is read twice, so pass
    a written table.
    """
    slotted = rows.withColumn("_slot", F.pmod(F.xxhash64(spread_by), F.lit(SLOTS)))
    slots = slotted.select(key, "_slot").distinct().join(facts, key)
    return slotted.join(slots, [key, "_slot"]).drop("_slot")
