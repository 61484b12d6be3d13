"""Correlation and association statistics between feature columns.

All row passes are Spark aggregates.  Pair statistics for many column pairs
are computed together: each row emits one record per pair, and one grouped
aggregate (partial before the shuffle) produces every contingency cell, so
the cost is one scan whatever the number of pairs.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ["col_a", "col_b"]


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``.

    Each pair uses only rows where both values are present; a constant
    column or fewer than two rows gives null.  One aggregate computes all
    pairs; the matrix is mirrored, and the defined diagonal is exactly 1.
    """
    aggs = []
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    for i, j in pairs:
        a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        both = a.isNotNull() & b.isNotNull()
        ax, bx = F.when(both, a), F.when(both, b)
        aggs += [
            F.covar_pop(ax, bx).alias(f"c_{i}_{j}"),
            F.stddev_pop(ax).alias(f"sa_{i}_{j}"),
            F.stddev_pop(bx).alias(f"sb_{i}_{j}"),
            F.count(ax).alias(f"n_{i}_{j}"),
        ]
    wide = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        denom = F.col(f"sa_{i}_{j}") * F.col(f"sb_{i}_{j}")
        value = F.when(
            (F.col(f"n_{i}_{j}") >= 2) & (denom > 0),
            F.lit(1.0) if i == j else F.col(f"c_{i}_{j}") / denom,
        )
        entries.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), value.alias("corr")))
        if i != j:
            entries.append(
                F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"), value.alias("corr"))
            )
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.col_a", "e.col_b", "e.corr")


def as_text(c) -> F.Column:
    """Category value as text: booleans as true/false, numbers in plain decimal."""
    return F.col(c).cast("string")


def contingency_table(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts per observed pair of values of ``a`` and ``b`` (nulls dropped)."""
    return (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(as_text(a).alias("value_a"), as_text(b).alias("value_b"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def _pair_cells(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Contingency cells (col_a, col_b, value_a, value_b, O) for many pairs at once."""
    recs = [
        F.struct(
            F.lit(a).alias("col_a"),
            F.lit(b).alias("col_b"),
            as_text(a).alias("value_a"),
            as_text(b).alias("value_b"),
        )
        for a, b in pairs
    ]
    long = df.select(F.explode(F.array(*recs)).alias("r")).select("r.*")
    return (
        long.where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
        .groupBy(*PAIR_KEYS, "value_a", "value_b")
        .agg(F.count(F.lit(1)).alias("O"))
    )


def chi_square_pairs(df: DataFrame, pairs: list[tuple[str, str]], yates: bool = True) -> DataFrame:
    """Pearson chi-square per column pair: (col_a, col_b, n, r, k, chi2).

    Over the full r x k grid, empty cells count as 0.  Since the expected
    counts of all cells add up to n, the empty cells' share is
    ``n - sum(E over observed cells)``, so the grid is never built.  With one
    degree of freedom (2 x 2) Yates' correction applies; all four cells then
    share the same ``|O - E|``, giving the closed form
    ``max(0, |O - E| - 0.5)^2 * n * (1/R1 + 1/R2) * (1/C1 + 1/C2)``.
    """
    cells = _pair_cells(df, pairs)
    rowm = cells.groupBy(*PAIR_KEYS, "value_a").agg(F.sum("O").alias("row_total"))
    colm = cells.groupBy(*PAIR_KEYS, "value_b").agg(F.sum("O").alias("col_total"))
    rstats = rowm.groupBy(*PAIR_KEYS).agg(
        F.sum("row_total").alias("n_total"),
        F.count(F.lit(1)).alias("n_row_levels"),
        F.sum(1.0 / F.col("row_total")).alias("inv_rows"),
    )
    cstats = colm.groupBy(*PAIR_KEYS).agg(
        F.count(F.lit(1)).alias("n_col_levels"), F.sum(1.0 / F.col("col_total")).alias("inv_cols")
    )
    stats = rstats.join(cstats, PAIR_KEYS)
    full = (
        cells.join(rowm, PAIR_KEYS + ["value_a"])
        .join(colm, PAIR_KEYS + ["value_b"])
        .join(stats, PAIR_KEYS)
        .withColumn("E", F.col("row_total") * F.col("col_total") / F.col("n_total"))
    )
    per_pair = full.groupBy(
        *PAIR_KEYS, "n_total", "n_row_levels", "n_col_levels", "inv_rows", "inv_cols"
    ).agg(
        F.sum((F.col("O") - F.col("E")) ** 2 / F.col("E") - F.col("E")).alias("partial"),
        F.first(F.abs(F.col("O") - F.col("E"))).alias("dev"),
    )
    # Observed cells contribute (O - E)^2 / E; every empty cell contributes
    # its E, and all E add up to n, so adding n to sum((O - E)^2 / E - E)
    # over observed cells gives the full-grid statistic.
    pearson = F.col("partial") + F.col("n_total")
    corrected = (
        F.greatest(F.col("dev") - 0.5, F.lit(0.0)) ** 2
        * F.col("n_total")
        * F.col("inv_rows")
        * F.col("inv_cols")
    )
    n_rows, n_cols = F.col("n_row_levels"), F.col("n_col_levels")
    one_df = (n_rows - 1) * (n_cols - 1) == 1
    chi2 = (
        F.when((n_rows <= 1) | (n_cols <= 1) | (F.col("n_total") == 0), F.lit(None))
        .when(one_df & F.lit(yates), corrected)
        .otherwise(pearson)
    )
    # A pair without any complete row still gets its row, with n = 0.
    listed = df.sparkSession.createDataFrame(pairs, ", ".join(f"{c} string" for c in PAIR_KEYS))
    return F.broadcast(listed).join(per_pair, PAIR_KEYS, "left").select(
        *PAIR_KEYS,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for c, n in ((F.col("n_total"), "n"), (n_rows, "r"), (n_cols, "k"))],
        chi2.cast("double").alias("chi2"),
    )


def cramers_v_expr() -> F.Column:
    """Bias-corrected Cramér's V from columns n, r, k and chi2."""
    n, r, k, chi2 = (F.col(c).cast("double") for c in ("n", "r", "k", "chi2"))
    phi2 = F.greatest(chi2 / n - (k - 1) * (r - 1) / (n - 1), F.lit(0.0))
    r2 = r - (r - 1) ** 2 / (n - 1)
    k2 = k - (k - 1) ** 2 / (n - 1)
    denom = F.least(k2 - 1, r2 - 1)
    return F.when(chi2.isNotNull() & (n >= 2) & (denom > 0), F.sqrt(phi2 / denom))


def chi_square(df: DataFrame, a: str, b: str, yates: bool = True) -> DataFrame:
    return chi_square_pairs(df, [(a, b)], yates).select("n", "r", "k", "chi2")


def cramers_v(df: DataFrame, a: str, b: str) -> DataFrame:
    return chi_square_pairs(df, [(a, b)]).select("n", cramers_v_expr().alias("v"))


def association_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cramér's V for every ordered pair of ``cols``; symmetric, diagonal 1.

    Each pair uses only rows where both values are present.  The diagonal
    is 1 wherever V is defined for the column with itself.
    """
    pairs = list(combinations_with_replacement(cols, 2))
    v = chi_square_pairs(df, pairs).select(*PAIR_KEYS, cramers_v_expr().alias("v"))
    v = v.withColumn(
        "v", F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("v").isNotNull(), F.lit(1.0))).otherwise(
            F.col("v")
        )
    )
    mirrored = v.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "v"
    )
    found = v.unionByName(mirrored)
    # Pairs with no row (a column that is null everywhere) still get a row.
    grid = df.sparkSession.createDataFrame(
        [(a, b) for a in cols for b in cols], "col_a string, col_b string"
    )
    return grid.join(found, PAIR_KEYS, "left")


def prune_features(
    corr: list[tuple[str, str, float | None]],
    assoc: list[tuple[str, str, float | None]],
    numeric: list[str],
    categorical: list[str],
    priority: list[str],
    high: float = 0.9,
    low: float = 0.05,
) -> list[tuple[str, str, bool, str | None]]:
    """Greedy keep/drop decision over a features x features table.

    Walk features in priority order (then alphabetically); drop one whose
    |corr| (numeric) or V (categorical) with an already kept feature is at
    least ``high``.  Then drop kept numeric features whose |corr| with every
    other kept numeric feature is below ``low`` (null counts as 0).

    Inputs are the small pair tables that Spark computed; the walk is
    sequential by nature and touches at most features^2 values.
    """
    score: dict[tuple[str, str], float] = {}
    for a, b, v in list(corr) + list(assoc):
        score[(a, b)] = abs(v) if v is not None else 0.0
    considered = numeric + categorical
    ordered = [f for f in priority if f in considered] + sorted(f for f in considered if f not in priority)
    kept: list[str] = []
    reason: dict[str, str | None] = {}
    for f in ordered:
        if any(score.get((f, g), 0.0) >= high for g in kept if g != f):
            reason[f] = "duplicate"
        else:
            kept.append(f)
            reason[f] = None
    kept_numeric = [f for f in kept if f in numeric]
    for f in kept_numeric:
        others = [g for g in kept_numeric if g != f]
        if others and all(score.get((f, g), 0.0) < low for g in others):
            reason[f] = "unrelated"
    return [
        (f, "numeric" if f in numeric else "categorical", reason[f] is None, reason[f]) for f in ordered
    ]
