"""Secret scanning with a random forest that tells real secrets from look-alikes.

Candidates are runs of at least ``MIN_LENGTH`` key characters that hold a digit, and
quoted values without spaces after ``=`` or ``:``, of two characters or more.
The forest is trained on labelled findings, and judges a candidate by its length
and mix of characters, by how unlike a word its character transitions are, by
how much of it dictionary words cover, and by its path and neighbouring words.

Training reads at most about ``MAX_FINDINGS`` findings, chosen by a hash.  The
dictionary holds the ``DICTIONARY`` most frequent longer words of all texts.
Null texts and paths count as empty.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.class_lm import count_tokens
from clickscope.llm.common import most_frequent, settle, text_or_empty

MIN_LENGTH = 12
CONTEXT = 48
MAX_FINDINGS = 50_000
DICTIONARY = 20_000
WORD_LENGTHS = range(4, 13)
NEIGHBOUR_SLOTS, PATH_SLOTS = 32, 16
TREES, DEPTH = 40, 8

CANDIDATE = re.compile(rf"[A-Za-z0-9_+/=\-]{{{MIN_LENGTH},}}")
ASSIGNED = re.compile(r"""[=:] ?(["'])([^\s"']{2,})\1""")
DIGIT = re.compile(r"\d")
WORD = re.compile(r"[^\W\d_]+")
FINDING = "doc_id long, path string, start long, candidate string, before string, after string"


def places(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order; a run inside a quoted value isn't listed again."""
    quoted = [m.span(2) for m in ASSIGNED.finditer(text)]
    if not DIGIT.search(text):
        return quoted
    ends = [0, *(end for _, end in quoted)]
    runs = [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])]
    if quoted:
        starts = [at for at, _ in quoted]
        runs = [r for r in runs if ends[bisect_right(starts, r[0])] <= r[0]]
    return sorted(quoted + runs)


def candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Each candidate of each whole text with its place (in characters), path and surroundings."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "path", "start", "candidate", "before", "after"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            rows = []
            for doc_id, path, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for a, b in places(text):
                    rows.append((doc_id, path, a, text[a:b], text[max(0, a - CONTEXT) : a], text[b : b + CONTEXT]))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty(path_col), text_or_empty("text")).mapInArrow(find, FINDING)


def dictionary(docs: DataFrame) -> dict[str, int]:
    """The most frequent words of letters only, with their counts."""
    counts = count_tokens(docs.select(text_or_empty("text").cast("binary").alias("text")))
    words = counts.select(F.regexp_replace(F.decode("token", "UTF-8"), r"[\p{P}\p{S}]+$", "").alias("word"), "uses")
    words = words.where(rf"length(word) BETWEEN {WORD_LENGTHS[0]} AND {WORD_LENGTHS[-1]} AND word RLIKE '^\\p{{L}}+$'")
    words = words.groupBy("word").agg(F.sum("uses").alias("uses"))
    return {r.word: r.uses for r in most_frequent(settle(words, "dictionary"), DICTIONARY).collect()}


def transition_costs(words: dict[str, int]) -> np.ndarray:
    """Cost, -log2 of the probability, of each step between two characters (by code modulo 128) in dictionary words."""
    steps = np.full((128, 128), 0.1)
    for word, uses in words.items():
        codes = [ord(c) % 128 for c in word]
        np.add.at(steps, (codes[:-1], codes[1:]), math.log1p(uses))
    return -np.log2(steps / steps.sum(axis=1, keepdims=True))


def covered(candidate: str, words: dict[str, int]) -> float:
    """The share of characters that lie in dictionary words, longest words first."""
    at = found = 0
    while at < len(candidate):
        size = next((n for n in reversed(WORD_LENGTHS) if candidate[at : at + n] in words and at + n <= len(candidate)), 0)
        found += size
        at += size or 1
    return found / len(candidate)


def describe(path: str, candidate: str, before: str, after: str, words: dict[str, int], costs: np.ndarray) -> list[float]:
    codes = np.frombuffer(candidate.encode("ascii", "replace"), "uint8")
    lower = np.frombuffer(candidate.lower().encode("ascii", "replace"), "uint8")
    digit, upper = (codes >= 48) & (codes < 58), (codes >= 65) & (codes < 91)
    kind = digit + 2 * upper
    share = np.bincount(codes) / len(codes)
    out = [
        len(codes), digit.mean(), upper.mean(), float((kind[1:] != kind[:-1]).mean()), float(costs[lower[:-1], lower[1:]].mean()),
        float(-(share[share > 0] * np.log2(share[share > 0])).sum()), covered(candidate.lower(), words),
        float(before.rstrip("\"' ").endswith(("=", ":"))), float(before[-1:] in ("'", '"') and before != ""),
    ]
    near = [0.0] * (NEIGHBOUR_SLOTS + PATH_SLOTS)
    for word in WORD.findall(before.lower())[-2:] + WORD.findall(after.lower())[:1]:
        near[zlib.crc32(word.encode()) % NEIGHBOUR_SLOTS] = 1.0
    near[NEIGHBOUR_SLOTS + zlib.crc32(path.encode()) % PATH_SLOTS] = 1.0
    return [*map(float, out), *near]


def described(findings: DataFrame, words: dict[str, int]) -> DataFrame:
    """``findings`` with the vector ``features``."""
    table = findings.sparkSession.sparkContext.broadcast((words, transition_costs(words)))

    @F.arrow_udf("array<double>")
    def measure(path: pa.Array, candidate: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (path, candidate, before, after)), strict=True)
        return pa.array([describe(*r, *table.value) for r in rows], pa.list_(pa.float64()))

    texts = [text_or_empty(c) for c in ("path", "candidate", "before", "after")]
    return findings.withColumn("features", array_to_vector(measure(*texts)))


def fit(findings: DataFrame, words: dict[str, int], max_findings: int = MAX_FINDINGS) -> RandomForestClassificationModel | None:
    """A forest trained on ``findings`` with is_secret; None unless both kinds occur."""
    known = findings.where("is_secret IS NOT NULL AND length(candidate) > 1")
    share = min(1.0, max_findings / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", "start", "candidate", "before"), F.lit(2**30)) < math.ceil(share * 2**30))
    rows = settle(described(drawn, words).select(F.col("is_secret").cast("double").alias("label"), vector_to_array("features").alias("x")), "findings")
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, maxMemoryInMB=64)
    return forest.fit(rows.select("label", array_to_vector("x").alias("features")))


def scan(docs: DataFrame, findings: DataFrame, path_col: str = "source") -> DataFrame:
    """One row per candidate in ``docs``: doc_id, start, length, candidate, score, is_secret.

    ``findings`` are labelled candidates to learn from.  If they hold only one
    kind, or none, every candidate counts as a secret, for nothing is known to be false.
    """
    words = dictionary(docs)
    model = fit(findings, words)
    found = candidates(docs, path_col)
    if model is None:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        scored = model.transform(described(found, words)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "doc_id", "start", F.length("candidate").cast("long").alias("length"), "candidate", "score", (F.col("score") >= 0.5).alias("is_secret")
    )
