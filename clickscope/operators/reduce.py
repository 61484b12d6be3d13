"""Principal components and correspondence analyses of the feature table.

The pattern is the same for PCA, MCA and FAMD: one Spark aggregate reduces
the rows to a small symmetric matrix (features x features, or levels x
levels for categorical data), the matrix is decomposed with numpy on the
driver, and scores are applied back to the rows as a plain projection.
Only those matrices (a few dozen rows and columns, bounded by the number of
features and category levels, never by the number of accounts) leave Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.stats import as_text, correlation_matrix


@dataclass
class PcaModel:
    """Correlation-matrix PCA: eigenvalues (desc) and signed unit eigenvectors."""

    columns: list[str]
    means: list[float]
    stds: list[float]
    eigenvalues: np.ndarray
    vectors: np.ndarray  # vectors[:, c] is component c
    n_rows: int


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its entry of largest absolute value is positive."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, c])))
        if out[i, c] < 0:
            out[:, c] = -out[:, c]
    return out


def _sorted_eigh(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def fit_pca(df: DataFrame, cols: list[str]) -> PcaModel:
    """PCA of the Pearson correlation matrix of ``cols`` over complete rows."""
    rows = complete_rows(df, cols)
    corr = correlation_matrix(rows, cols).collect()
    index = {c: i for i, c in enumerate(cols)}
    matrix = np.eye(len(cols))
    for r in corr:
        value = r["corr"]
        if r["col_a"] != r["col_b"]:
            matrix[index[r["col_a"]], index[r["col_b"]]] = 0.0 if value is None else value
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    values, vectors = _sorted_eigh(matrix)
    return PcaModel(
        columns=list(cols),
        means=[stats[f"m_{i}"] for i in range(len(cols))],
        stds=[stats[f"s_{i}"] for i in range(len(cols))],
        eigenvalues=values,
        vectors=_sign_fixed(vectors),
        n_rows=int(stats["n"]),
    )


def eigen_summary(values: np.ndarray, total: float, k: int | None = None) -> list[tuple[int, float, float, float]]:
    """(component, eigenvalue, pct of ``total``, cumulative pct) for the leading k."""
    k = len(values) if k is None else min(k, len(values))
    rows, cum = [], 0.0
    for c in range(k):
        pct = 100.0 * float(values[c]) / total if total else None
        cum = cum + (pct or 0.0)
        rows.append((c, float(values[c]), pct, cum if total else None))
    return rows


def scree(summary: list[tuple[int, float, float, float]], threshold: float = 90.0) -> tuple[int, float] | None:
    """Smallest number of leading components whose cumulative share reaches ``threshold``."""
    for c, _, _, cum in summary:
        if cum is not None and cum >= threshold - 1e-12:
            return c + 1, cum
    return None


def loadings(model: PcaModel) -> list[tuple[str, int, float]]:
    """(variable, component, v_i * sqrt(eigenvalue)) for every variable and component."""
    out = []
    for i, name in enumerate(model.columns):
        for c in range(len(model.columns)):
            lam = max(float(model.eigenvalues[c]), 0.0)
            out.append((name, c, float(model.vectors[i, c]) * float(np.sqrt(lam))))
    return out


def communalities(model: PcaModel, n_components: int = 3) -> list[tuple[str, float, int]]:
    per_var: dict[str, float] = {}
    for name, c, loading in loadings(model):
        if c < n_components:
            per_var[name] = per_var.get(name, 0.0) + loading * loading
    ranked = sorted(per_var.items(), key=lambda kv: (-kv[1], kv[0]))
    return [(name, value, rank + 1) for rank, (name, value) in enumerate(ranked)]


def pca_scores(df: DataFrame, model: PcaModel, names: list[str], key: str = "user_id") -> DataFrame:
    """Component scores z . v_c for each complete row, as a projection (no shuffle)."""
    rows = complete_rows(df, model.columns)
    zs = []
    for i, c in enumerate(model.columns):
        sd = model.stds[i]
        if sd is None or sd == 0:
            zs.append(F.lit(0.0))
        else:
            zs.append((F.col(c).cast("double") - F.lit(model.means[i])) / F.lit(sd))
    scores = []
    for c, name in enumerate(names):
        expr = F.lit(0.0)
        for i in range(len(model.columns)):
            expr = expr + zs[i] * F.lit(float(model.vectors[i, c]))
        scores.append(expr.alias(name))
    return rows.select(key, *scores)


def _levels(cols: list[str]) -> F.Column:
    """Array of (column, value-as-text) level keys of a row, one per column."""
    return F.array(*[F.struct(F.lit(c).alias("col"), as_text(c).alias("val")) for c in cols])


def _level_shares(rows: DataFrame, cols: list[str]) -> tuple[list[tuple[str, str]], dict, int]:
    """Level list (sorted), per-level row counts and the row count."""
    counts = (
        rows.select(F.explode(_levels(cols)).alias("l"))
        .groupBy("l.col", "l.val")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    levels = sorted((r["col"], r["val"]) for r in counts)
    per = {(r["col"], r["val"]): r["n"] for r in counts}
    n = rows.count()
    return levels, per, n


def mca_eigenvalues(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, float]:
    """Eigenvalues of the standardised Burt matrix and the total inertia J/Q - 1.

    The Burt matrix (co-occurrence counts of every pair of levels) is one
    grouped count over the Q x Q level pairs of each row; it has J x J cells
    for J levels in total, independent of the number of rows.
    """
    rows = complete_rows(df, cols)
    levels, per, n = _level_shares(rows, cols)
    q = len(cols)
    index = {lv: i for i, lv in enumerate(levels)}
    pairs = (
        rows.select(_levels(cols).alias("ls"))
        .select(F.explode("ls").alias("a"), "ls")
        .select("a", F.explode("ls").alias("b"))
        .groupBy("a.col", "a.val", F.col("b.col").alias("bcol"), F.col("b.val").alias("bval"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    j = len(levels)
    p = np.array([per[lv] / n for lv in levels])
    joint = np.zeros((j, j))
    for r in pairs:
        joint[index[(r["col"], r["val"])], index[(r["bcol"], r["bval"])]] = r["n"] / n
    matrix = (joint - np.outer(p, p)) / (q * np.sqrt(np.outer(p, p)))
    values, _ = _sorted_eigh(matrix)
    return values, j / q - 1.0


def famd_eigenvalues(df: DataFrame, numeric: list[str], categorical: list[str]) -> tuple[np.ndarray, float]:
    """Eigenvalues of the covariance of z-scored numerics and scaled level indicators.

    With z population z-scores and indicator columns (I_i - p_i)/sqrt(p_i):
    cov(z_a, z_b) is the Pearson correlation, cov(z_a, level i) is
    sum(z_a over rows at i) / (n sqrt(p_i)), and cov(level i, level j) is
    (p_ij - p_i p_j) / sqrt(p_i p_j).  Each block is a Spark aggregate.
    """
    rows = complete_rows(df, numeric + categorical)
    stats = rows.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(numeric)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(numeric)],
    ).first()
    zcols = []
    for i, c in enumerate(numeric):
        sd = stats[f"s_{i}"]
        z = (F.col(c).cast("double") - F.lit(stats[f"m_{i}"])) / F.lit(sd) if sd else F.lit(0.0)
        zcols.append(z.alias(f"z_{i}"))
    zrows = rows.select(*zcols, *categorical)
    levels, per, n = _level_shares(rows, categorical)
    m, j = len(numeric), len(levels)
    index = {lv: i for i, lv in enumerate(levels)}
    p = np.array([per[lv] / n for lv in levels])

    num = np.eye(m)
    corr = correlation_matrix(zrows, [f"z_{i}" for i in range(m)]).collect()
    for r in corr:
        a, b = int(r["col_a"][2:]), int(r["col_b"][2:])
        if a != b:
            num[a, b] = 0.0 if r["corr"] is None else r["corr"]

    sums = (
        zrows.select(F.explode(_levels(categorical)).alias("l"), *[f"z_{i}" for i in range(m)])
        .groupBy("l.col", "l.val")
        .agg(*[F.sum(f"z_{i}").alias(f"z_{i}") for i in range(m)])
        .collect()
    )
    cross = np.zeros((m, j))
    for r in sums:
        li = index[(r["col"], r["val"])]
        for i in range(m):
            cross[i, li] = r[f"z_{i}"] / (n * np.sqrt(p[li]))

    pairs = (
        zrows.select(_levels(categorical).alias("ls"))
        .select(F.explode("ls").alias("a"), "ls")
        .select("a", F.explode("ls").alias("b"))
        .groupBy("a.col", "a.val", F.col("b.col").alias("bcol"), F.col("b.val").alias("bval"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    joint = np.zeros((j, j))
    for r in pairs:
        joint[index[(r["col"], r["val"])], index[(r["bcol"], r["bval"])]] = r["n"] / n
    lev = (joint - np.outer(p, p)) / np.sqrt(np.outer(p, p))

    full = np.block([[num, cross], [cross.T, lev]])
    values, _ = _sorted_eigh(full)
    return values, float(m + j - len(categorical))
