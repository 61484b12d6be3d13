"""Exact interpolated percentiles and quantile bins.

Exact percentiles need order statistics.  Collecting all values of a column
into one aggregation buffer (as ``percentile`` does) does not scale, so the
order statistics are found by a distributed sort instead: the column is
range-partitioned and sorted, each row gets a position id that increases
in sorted order, one small aggregate counts rows per sorted partition, and
the wanted ranks are then fetched by id.  Only per-partition counts and the
few selected values reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above this bit.
_PARTITION_SHIFT = 33


def order_statistics(values: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """Values at the given 0-based ranks of the non-null ``col`` sorted ascending."""
    wanted = sorted(set(int(r) for r in ranks))
    if not wanted:
        return {}
    ordered = (
        values.select(F.col(col).cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .orderBy("v")
        .select("v", F.monotonically_increasing_id().alias("pos_id"))
        .persist()
    )
    try:
        parts = (
            ordered.groupBy(F.shiftright("pos_id", _PARTITION_SHIFT).alias("part"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("pos_id").alias("first_id"))
            .orderBy("part")
            .collect()
        )
        ids: dict[int, int] = {}
        start = 0
        for p in parts:
            for r in wanted:
                if start <= r < start + p["n"]:
                    ids[p["first_id"] + (r - start)] = r
            start += p["n"]
        if not ids:
            return {}
        found = ordered.where(F.col("pos_id").isin(list(ids))).collect()
        return {ids[row["pos_id"]]: row["v"] for row in found}
    finally:
        ordered.unpersist()


def exact_percentiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Percentiles of the non-null values with linear interpolation between order statistics."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    positions = [(n - 1) * float(p) for p in probs]
    ranks = [math.floor(x) for x in positions] + [math.ceil(x) for x in positions]
    stats = order_statistics(df, col, ranks)
    out = []
    for x in positions:
        lo, hi = math.floor(x), math.ceil(x)
        a, b = stats[lo], stats[hi]
        out.append(a + (x - lo) * (b - a))
    return out


def quartile_edges(df: DataFrame, col: str, q: int = 4) -> list[float | None]:
    """The 1/q, ..., (q-1)/q interpolated percentiles of ``col``."""
    return exact_percentiles(df, col, [i / q for i in range(1, q)])


def bin_code(value: Column, edges: Sequence[float]) -> Column:
    """Number of edges strictly below the value (bins closed on the right); null stays null."""
    code = F.lit(0)
    for e in edges:
        code = code + F.when(value > F.lit(float(e)), 1).otherwise(0)
    return F.when(value.isNotNull(), code.cast("int"))


def quantile_bins(df: DataFrame, col: str, q: int = 4, key: str = "user_id") -> DataFrame:
    """(key, bin) for every row; the edges come from one exact-percentile pass."""
    edges = quartile_edges(df, col, q)
    if any(e is None for e in edges):
        return df.select(key, F.lit(None).cast("int").alias("bin"))
    return df.select(key, bin_code(F.col(col).cast("double"), edges).alias("bin"))


def bin_profile(labels: DataFrame, bins: DataFrame, q: int = 4, key: str = "user_id") -> DataFrame:
    """(cluster, bin, pct): share of each cluster's points in each bin, in percent.

    Points with a null bin are left out; every present cluster gets all
    ``q`` bins, 0 where none of its points fall, rounded half to even to one
    decimal.
    """
    joined = labels.select(key, "cluster").join(bins.where(F.col("bin").isNotNull()), key)
    counts = joined.groupBy("cluster", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("cluster").agg(F.sum("n").alias("total"))
    grid = totals.select("cluster", "total", F.explode(F.sequence(F.lit(0), F.lit(q - 1))).alias("bin"))
    return grid.join(counts, ["cluster", "bin"], "left").select(
        F.col("cluster").cast("int"),
        F.col("bin").cast("int"),
        F.bround(100.0 * F.coalesce(F.col("n"), F.lit(0)) / F.col("total"), 1).alias("pct"),
    )
