"""Scaling and encoding of feature columns.

Column statistics (means, deviations, distinct levels) come from single
aggregates; applying them is a per-row projection, so every encoder is one
or two passes whatever the data size.  Level tables are small (bounded by a
column's cardinality) and are broadcast when measured small enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators.stats import as_text
from clickscope.runtime import broadcast_if_small


def standardize(df: DataFrame, cols: list[str], key: str = "user_id") -> DataFrame:
    """Population z-scores of ``cols``; nulls stay null, a constant column gives null."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)],
    )
    # One row of 2 x len(cols) numbers; applied as literals so the
    # projection stays a narrow, codegen-friendly map over the rows.
    row = stats.first()
    zs = []
    for i, c in enumerate(cols):
        mean, sd = row[f"m_{i}"], row[f"s_{i}"]
        if mean is None or sd is None or sd == 0:
            zs.append(F.lit(None).cast("double").alias(c))
        else:
            zs.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(key, *zs)


def _kind(df: DataFrame, c: str) -> str:
    t = df.schema[c].dataType
    if isinstance(t, T.BooleanType):
        return "boolean"
    if isinstance(t, T.StringType):
        return "string"
    return "integer"


def label_legend(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, code) for every distinct non-null value of ``cols``.

    Strings are coded 0.. in code-point order (Spark compares strings by
    their UTF-8 bytes, which is code-point order); booleans as 0 and 1;
    integers keep their value.  The distinct step is a partial aggregate, so
    only the (small) level sets are shuffled.
    """
    parts = []
    for c in cols:
        kind = _kind(df, c)
        levels = df.where(F.col(c).isNotNull()).select(F.col(c).alias("v")).distinct()
        if kind == "string":
            w = Window.partitionBy(F.lit(c)).orderBy("v")
            code = (F.row_number().over(w) - 1).cast("int")
        elif kind == "boolean":
            code = F.col("v").cast("int")
        else:
            code = F.col("v").cast("int")
        parts.append(
            levels.select(F.lit(c).alias("column_name"), F.col("v").cast("string").alias("value"), code.alias("code"))
        )
    return reduce(DataFrame.unionByName, parts)


def label_encode(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Replace each of ``cols`` by its integer code; other ``keep`` columns pass through."""
    legend = label_legend(df, [c for c in cols if _kind(df, c) == "string"])
    out = df
    for c in cols:
        kind = _kind(df, c)
        if kind == "string":
            codes = broadcast_if_small(
                legend.where(F.col("column_name") == c).select(
                    F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__c_{c}")
                )
            )
            out = out.join(codes, out[c] == codes[f"__v_{c}"], "left").drop(f"__v_{c}", c).withColumnRenamed(
                f"__c_{c}", c
            )
        else:
            out = out.withColumn(c, F.col(c).cast("int"))
    return out.select(*keep, *cols)


def one_hot_long(df: DataFrame, cols: list[str], key: str = "user_id") -> DataFrame:
    """(key, column_name, level, indicator=1) for every non-null cell of ``cols``.

    The long form keeps the output linear in rows x columns whatever the
    number of levels; absent (key, column, level) means 0.
    """
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("level")) for c in cols]
    )
    return (
        df.select(key, F.explode(cells).alias("cell"))
        .where(F.col("cell.level").isNotNull())
        .select(key, "cell.column_name", "cell.level", F.lit(1).cast("int").alias("indicator"))
    )
