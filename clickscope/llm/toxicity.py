"""Toxicity scores from class-conditional Kneser-Ney word models.

Toxic and ordinary labelled texts each give a word distribution, smoothed as
Kneser and Ney do: a word counts by the number of distinct documents it occurs
in, a fixed discount is taken from every count, and the mass so freed is dealt
out by counts that both classes share.  A rare word therefore weighs about the
same in both models.  A text is described by two means over all its words, so
that neither grows with its length: that of the log-likelihood ratio, which is
the difference of the two length-normalised log-likelihoods, and that of the
likelihood ratio itself, which is about 1 in ordinary texts and is raised by a
few telling words.  A logistic curve, fitted on labelled texts that the word
models haven't seen, turns them into a score.

Learning reads at most about ``MAX_LABELLED`` labelled texts, chosen by a hash;
scoring reads every whole text.  Null texts count as empty.  When one of the
classes has no labelled text, every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import settle, text_or_empty

MAX_LABELLED = 50_000
DISCOUNT = 0.75
MIN_DOCUMENTS = 2
FIT_FOLDS = 5

WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass
class ToxicityModel:
    """Log-likelihood ratio of each word, that of an unknown word, and the curve's weights."""

    ratios: dict[str, float]
    unknown: float
    weights: list[float]


def _count_words(labelled: DataFrame) -> DataFrame:
    """word and the number of ordinary and toxic documents with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update(set(words(text)))
            found = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([s[w] for w in found], pa.int64()) for s in seen)],
                ["word", "ordinary", "toxic"],
            )

    rows = labelled.mapInArrow(count, "word string, ordinary long, toxic long")
    return rows.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _word_ratios(counts: DataFrame) -> tuple[dict[str, float], float] | None:
    total = counts.agg(
        F.sum("ordinary"), F.sum("toxic"), F.count_if(F.col("ordinary") > 0), F.count_if(F.col("toxic") > 0), F.count("*")
    ).first()
    uses, kinds, distinct = total[0:2], total[2:4], total[4]
    if not uses[0] or not uses[1]:
        return None

    def ratio(ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        both = ordinary + toxic
        shared = (np.maximum(both - DISCOUNT, 0) + DISCOUNT * distinct / (distinct + 1)) / sum(uses)
        logs = [
            np.log((np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds[c] * shared) / uses[c])
            for c, n in enumerate((ordinary, toxic))
        ]
        return logs[1] - logs[0]

    table = counts.where(f"ordinary + toxic >= {MIN_DOCUMENTS}").toPandas()
    ratios = ratio(table["ordinary"].to_numpy(float), table["toxic"].to_numpy(float))
    return dict(zip(table["word"], ratios.tolist(), strict=True)), float(ratio(np.zeros(1), np.zeros(1))[0])


def _evidence(text: str | Column, ratios, unknown: float) -> Column:
    """The mean log ratio of a text's words and the logarithm of their mean ratio; ``ratios`` is a broadcast table."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ratios.value
        for batch in batches:
            out = []
            for text in batch:
                found = np.array([table.get(w, unknown) for w in words(text.as_py())] or [unknown])
                out.append([found.mean(), np.log(np.exp(found).mean())])
            yield pa.array(out, pa.list_(pa.float64()))

    return measure(text_or_empty(text))


def _logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Weights of a slightly damped logistic regression, the constant first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, damping = np.zeros(x.shape[1]), np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - damping @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damping, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights.tolist()


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel | None:
    """Learn from the ``docs`` (doc_id, text) that have a label in ``labels`` (doc_id, toxic 0 or 1).

    Null labels are left out.  Returns None if a class is missing.  The labels are
    drawn before the join: so few can be sent to every task, and no text moves.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, known.count()))
    drawn = known.withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(2**30))).where(F.col("draw") < math.ceil(share * 2**30))
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    drawn = settle(texts.join(F.broadcast(drawn), "doc_id"), "labelled")
    seen, unseen = drawn.where(f"draw % {FIT_FOLDS} <> 0"), drawn.where(f"draw % {FIT_FOLDS} = 0")
    learned = _word_ratios(settle(_count_words(seen.select("text", "toxic")), "words"))
    if learned is None:
        return None
    table = drawn.sparkSession.sparkContext.broadcast(learned[0])
    points = unseen.select(_evidence("text", table, learned[1]).alias("x"), "toxic").toPandas()
    if points["toxic"].nunique() < 2:
        points = drawn.select(_evidence("text", table, learned[1]).alias("x"), "toxic").toPandas()
    return ToxicityModel(*learned, _logistic(np.array(points["x"].tolist()), points["toxic"].to_numpy(float)))


def toxicity_score(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> Column:
    """The probability, 0 to 1, that each whole text is toxic."""
    if model is None:
        return F.lit(0.0)
    table = docs.sparkSession.sparkContext.broadcast(model.ratios)
    evidence = _evidence(text_col, table, model.unknown)
    first, *others = model.weights
    total = F.aggregate(
        F.zip_with(evidence, F.array(*map(F.lit, others)), lambda x, w: x * w), F.lit(first), lambda a, b: a + b
    )
    return 1 / (1 + F.exp(-total))
