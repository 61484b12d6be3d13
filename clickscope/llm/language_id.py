r"""Language identification in two steps: first the language family, then the language within it.

Both steps are decided by linear support vector machines that each tell two
classes apart (families, or languages of one family); the class with most votes
wins, and equal votes are settled by the margins.  Closely related languages are
thus only compared with each other.  A text is described by its letter trigrams:
all of its lower-cased text counts, digits and punctuation count as gaps.

Each machine is a Spark task of its own.  It learns from at most
``MAX_EXAMPLES`` different texts of each class, drawn by a hash of the text.
Languages outside ``FAMILIES`` are families of their own.  The number of machines
grows with the square of the number of languages in a family, which is meant to
stay in the hundreds.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.common import settle, text_or_empty

UNDETERMINED = "und"
MAX_EXAMPLES = 1000
DIMENSIONS = 8192
SLICE_BYTES = 1 << 20
BATCH_TEXTS = 256
COST, ROUNDS = 10.0, 30

# Language codes of each family.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca co es fr gl it la lmo oc pt rm ro sc scn",
    "Slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Indo-Aryan": "bn gu hi mr ne or pa sd si ur",
    "Iranian": "ckb fa ku ps tg",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tk tr tt ug uz",
    "Semitic": "am ar he mt",
    "Dravidian": "kn ml ta te",
    "Austronesian": "id jv mg ms su tl",
    "Sinitic": "wuu yue zh",
}

# ASCII bytes other than letters count as gaps; a trigram's place follows from its three bytes.
LETTERS = bytes(b if b > 0x7F or chr(b).isalpha() else 32 for b in range(256))
MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def family_of(lang: Column) -> Column:
    names = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
    return F.coalesce(F.create_map(*map(F.lit, itertools.chain(*names.items())))[lang], lang)


def trigrams(text: str) -> np.ndarray:
    """The damped trigram counts of a whole text, scaled to length 1."""
    letters = b" ".join([b"", *text.lower().encode("utf-8", "replace").translate(LETTERS).split(), b""])
    counts = np.zeros(DIMENSIONS)
    for start in range(0, len(letters) - 2, SLICE_BYTES):
        part = np.frombuffer(letters, "uint8", min(SLICE_BYTES + 2, len(letters) - start), start).astype("uint32")
        mixed = part[:-2] * np.uint32(MIX[0]) + part[1:-1] * np.uint32(MIX[1]) + part[2:] * np.uint32(MIX[2])
        counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) % np.uint32(DIMENSIONS), minlength=DIMENSIONS)
    damped = np.sqrt(counts)
    return (damped / (np.linalg.norm(damped) or 1)).astype("float32")


def separate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the constant last, of the linear support vector machine for classes ``y`` of 1 and -1.

    Solves the dual problem one example at a time, on the examples' inner products.
    """
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    inner = (x @ x.T).astype(float)
    support, margins = np.zeros(len(x)), np.zeros(len(x))
    for _ in range(ROUNDS):
        moved = 0.0
        for i in range(len(x)):
            new = min(max(support[i] + (1 - y[i] * margins[i]) / inner[i, i], 0.0), COST)
            if step := new - support[i]:
                margins += step * y[i] * inner[i]
                support[i], moved = new, max(moved, abs(step))
        if moved < 1e-3:
            break
    return (support * y) @ x


@dataclass
class Choice:
    """Chooses among classes by the votes of machines that each compare two of them."""

    classes: list[str]
    pairs: np.ndarray
    weights: np.ndarray

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class number of each row and how sure the choice is, from 0 to 1."""
        if len(self.classes) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        sure = 1 / (1 + np.exp(-2 * (x @ self.weights[:, :-1].T + self.weights[:, -1])))
        votes, shares = np.zeros((len(x), len(self.classes))), np.zeros((len(x), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += sure[:, k] >= 0.5
            votes[:, b] += sure[:, k] < 0.5
            shares[:, a] += sure[:, k]
            shares[:, b] += 1 - sure[:, k]
        shares /= len(self.classes) - 1
        chosen = np.argmax(votes + shares / 2, axis=1)
        return chosen, shares[np.arange(len(x)), chosen]


@dataclass
class LanguageModel:
    families: Choice
    languages: dict[str, Choice]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        x = np.array([trigrams(t) for t in texts])
        family, sure = self.families.choose(x)
        names = np.empty(len(texts), object)
        for k in np.unique(family):
            rows, own = np.flatnonzero(family == k), self.languages[self.families.classes[k]]
            chosen, within = own.choose(x[rows])
            names[rows] = np.array(own.classes, object)[chosen]
            sure[rows] *= within
        return names.tolist(), sure


def _examples(docs: DataFrame) -> DataFrame:
    """family, lang, number (from 1, within the language) and text of at most ``MAX_EXAMPLES`` different texts a language."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("draw"))
    # Only hashes up to a bound compete, about four times as many as are drawn, so that a language's rows needn't meet in one task.
    share = F.least(F.lit(1.0), 4.0 * MAX_EXAMPLES / F.approx_count_distinct("draw"))
    bounds = known.groupBy("lang").agg(((share - 0.5) * 2.0**64).cast("long").alias("bound"))
    order = Window.partitionBy("lang").orderBy("draw")
    low = known.join(F.broadcast(bounds), "lang").where("draw <= bound")
    drawn = low.select("lang", "draw").distinct().withColumn("number", F.row_number().over(order)).where(F.col("number") <= MAX_EXAMPLES)
    texts = known.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "number").agg(F.min("text").alias("text"))
    return settle(texts.select(family_of(F.col("lang")).alias("family"), "lang", "number", "text"), "examples")


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    first, second = rows["first"].iloc[0], rows["second"].iloc[0]
    rows = rows.sort_values(["own", "lang", "number"])
    weights = separate(np.array([trigrams(t) for t in rows["text"]]), np.where(rows["own"] == first, 1.0, -1.0))
    return pd.DataFrame({"within": [rows["within"].iloc[0]], "first": [first], "second": [second], "weights": [weights]})


def fit(docs: DataFrame) -> LanguageModel | None:
    """Learn from the documents (text, lang) with a language and a letter; None if there are none."""
    examples = _examples(docs)
    members: dict[str, list[str]] = {}
    for family, lang in sorted(tuple(r) for r in examples.select("family", "lang").distinct().collect()):
        members.setdefault(family, []).append(lang)
    if not members:
        return None
    # Within "" the classes are the families, each with an equal share of examples from its languages.
    choices = {"": list(members)} | members
    pairs = [(w, a, b) for w, classes in choices.items() for a, b in itertools.combinations(classes, 2)]
    trained: dict[tuple[str, str, str], np.ndarray] = {}
    if pairs:
        sizes = F.create_map(*itertools.chain(*((F.lit(f), F.lit(len(own))) for f, own in members.items())))
        shares = examples.where(F.col("number") * sizes[F.col("family")] <= MAX_EXAMPLES + sizes[F.col("family")] - 1)
        rows = shares.withColumns({"within": F.lit(""), "own": F.col("family")}).unionByName(
            examples.withColumns({"within": F.col("family"), "own": F.col("lang")})
        )
        table = docs.sparkSession.createDataFrame(pairs, "within string, first string, second string")
        both = table.select("*", F.explode(F.array("first", "second")).alias("own"))
        found = rows.join(F.broadcast(both), ["within", "own"]).groupBy("within", "first", "second").applyInPandas(
            _train, "within string, first string, second string, weights array<double>"
        )
        trained = {(r.within, r.first, r.second): np.array(r.weights, "float32") for r in found.collect()}

    def choice(within: str) -> Choice:
        own = choices[within]
        weights = [trained[within, a, b] for a, b in itertools.combinations(own, 2)]
        return Choice(own, np.array(list(itertools.combinations(range(len(own)), 2))), np.array(weights))

    return LanguageModel(choice(""), {family: choice(family) for family in members})


def language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> Column:
    """struct<lang, score>: the language of each whole text and how sure the choice is, from 0 to 1.

    Texts that are null or have no letter, and all texts if the model is None, are
    ``und`` with a score of 0.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], [np.empty(0)]
            for start in range(0, len(batch), BATCH_TEXTS):
                found, sure = shared.value.predict(batch.slice(start, BATCH_TEXTS).to_pylist())
                names += found
                scores.append(sure)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    return F.when(F.col(text_col).rlike(r"\p{L}"), predict(text_or_empty(text_col))).otherwise(unknown)
