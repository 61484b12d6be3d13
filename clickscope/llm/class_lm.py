r"""Log-probabilities of texts under a class-based bigram model.

Words fall into classes; a text's probability is the product of class transitions
and of each word's probability within its class.  The classes come from exchange
clustering: a word moves to the class that raises the likelihood of the class
bigrams most.  The ``CORE`` most frequent words are exchanged against each other;
then, with those classes fixed, every other unit makes its own best exchange,
in parallel.

The ``HEAD`` most frequent words are units of their own.  Rarer words share a
unit with words of the same ending, and are told apart inside it by their counts,
which are joined rather than held in memory: the vocabulary grows with the corpus.

Tokens are runs of bytes other than ``[ \t-\r]``, with A-Z in lower case, and one
end token for each text.  Null texts count as empty.  All counts come from every
row that isn't held out.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import most_frequent, settle, text_or_empty

END = b"\n"
CORE = 1000
HEAD = 100_000
ENDINGS = 1024
CLASSES = 48
SWEEPS = 6
MAX_COUNTED = 250_000
STEP = 2**18
BLOCK_UNITS = 2048


def tokens(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, then the end token; bytes methods change and split on ASCII only."""
    return [*text.lower().split(), END]


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def count_tokens(docs: DataFrame) -> DataFrame:
    """token and its count over ``docs`` (text as binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["token", "uses"]
            )

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(tokens(text))
                if len(seen) > MAX_COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "token binary, uses long").groupBy("token").agg(F.sum("uses").alias("uses"))


def to_units(docs: DataFrame, head: dict[bytes, int]) -> DataFrame:
    """doc_id, held_out, units (one number a token) and rare (the tokens outside ``head``)."""
    known = docs.sparkSession.sparkContext.broadcast(head)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in batches:
            units, rare = [], []
            for text in batch.column(2).to_pylist():
                words = tokens(text)
                own = list(map(table.get, words))
                others = [w for w, u in zip(words, own, strict=True) if u is None] if None in own else []
                if others:
                    ends = iter([HEAD + ending(w) for w in others])
                    own = [next(ends) if u is None else u for u in own]
                units.append(np.array(own, "int32"))
                rare.append(others)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(units, pa.list_(pa.int32())), pa.array(rare, pa.list_(pa.binary()))],
                ["doc_id", "held_out", "units", "rare"],
            )

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        number, "doc_id long, held_out boolean, units array<int>, rare array<binary>"
    )


def _sum_grids(texts: DataFrame, shape: tuple[int, int], add) -> DataFrame:
    """block and grid: the sum over tasks of a table of counts, cut into blocks of ``BLOCK_UNITS`` rows.

    ``add(grid, before, after)`` adds the counts of one batch's neighbouring
    units to a task's own grid, so a task sends each block once.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = np.zeros(shape, "int32")
        for batch in batches:
            column = batch.column(0)
            if len(column):
                flat, ends = column.values.to_numpy(), column.offsets.to_numpy()
                units = flat[ends[0] : ends[-1]]
                before = np.empty_like(units)
                before[1:] = units[:-1]
                before[ends[:-1] - ends[0]] = 0  # each text starts after an end token, which is unit 0
                for at in range(0, len(units), STEP):
                    add(grid, before[at : at + STEP], units[at : at + STEP])
        starts = range(0, shape[0], BLOCK_UNITS)
        packed = [zlib.compress(grid[at : at + BLOCK_UNITS].tobytes(), 1) for at in starts]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(packed, pa.binary())], ["block", "grid"])

    return texts.select("units").mapInArrow(gather, "block long, grid binary")


def _grid(packed: pd.Series, columns: int) -> np.ndarray:
    return sum(np.frombuffer(zlib.decompress(p), "int32").reshape(-1, columns).astype("int64") for p in packed)


def _total(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The whole summed grid, of a size that doesn't depend on the corpus."""
    columns = shape[1]

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": pdf["block"][:1], "grid": [zlib.compress(_grid(pdf["grid"], columns).tobytes(), 1)]})

    rows = parts.groupBy("block").applyInPandas(add, "block long, grid binary").collect()
    total = np.zeros(shape, "int64")
    for block, packed in rows:
        total[block : block + BLOCK_UNITS] = np.frombuffer(zlib.decompress(packed), "int64").reshape(-1, columns)
    return total


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit after exchange clustering on the bigram counts ``pairs``.

    The likelihood depends on the classes through sum n log n over class bigrams
    minus that over the classes' totals to the left and right.
    """
    size = len(pairs)
    own = np.arange(size) % classes
    member = np.eye(classes)[own]
    to, since = pairs @ member, pairs.T @ member  # counts of each unit with each class after and before it
    joint = member.T @ to
    for _ in range(sweeps):
        moved = 0
        for u in np.argsort(-pairs.sum(axis=1), kind="stable"):
            old, loop = own[u], pairs[u, u]
            right, left = to[u].copy(), since[u].copy()
            right[old] -= loop
            left[old] -= loop
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= loop
            new = int(np.argmax(_gain(joint, right, left, loop)))
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += loop
            if new != old:
                own[u] = new
                to[:, old] -= pairs[:, u]
                to[:, new] += pairs[:, u]
                since[:, old] -= pairs[u]
                since[:, new] += pairs[u]
                moved += 1
        if not moved:
            break
    return own


def _gain(joint: np.ndarray, right: np.ndarray, left: np.ndarray, loop: float = 0.0) -> np.ndarray:
    """For each class, what the likelihood gains if a unit with these neighbour counts joins it.

    Right up to a constant: the unit's neighbours count towards their own classes'
    totals whichever class it joins.
    """
    rows = (_xlogx(joint + right) - _xlogx(joint)).sum(axis=1)
    columns = (_xlogx(joint + left[:, None]) - _xlogx(joint)).sum(axis=0)
    own = joint.diagonal()
    both = _xlogx(own + right + left + loop) - _xlogx(own + right) - _xlogx(own + left) + _xlogx(own)
    after, before = joint.sum(axis=1) + left, joint.sum(axis=0) + right
    totals = _xlogx(after + right.sum() + loop) - _xlogx(after) + _xlogx(before + left.sum() + loop) - _xlogx(before)
    return rows + columns + both - totals


def classify(texts: DataFrame, size: int) -> np.ndarray:
    """The class of each of ``size`` units, learned from the units of ``texts``."""
    core = min(CORE, size)

    def add_pairs(grid: np.ndarray, before: np.ndarray, after: np.ndarray) -> None:
        on = (before < core) & (after < core)
        grid += np.bincount(before[on].astype("int64") * core + after[on], minlength=core * core).reshape(core, core).astype("int32")

    pairs = _total(_sum_grids(texts, (core, core), add_pairs), (core, core)).astype(float)
    fixed = exchange(pairs)
    member = np.eye(CLASSES)[fixed]
    joint = member.T @ pairs @ member

    def add_neighbours(grid: np.ndarray, before: np.ndarray, after: np.ndarray) -> None:
        flat = grid.reshape(-1)
        on = after < core
        np.add.at(flat, before[on].astype("int64") * 2 * CLASSES + fixed[after[on]], 1)
        on = before < core
        np.add.at(flat, after[on].astype("int64") * 2 * CLASSES + CLASSES + fixed[before[on]], 1)

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        grid = _grid(pdf["grid"], 2 * CLASSES)
        best = [int(np.argmax(_gain(joint, row[:CLASSES], row[CLASSES:]))) for row in grid.astype(float)]
        return pd.DataFrame({"unit": pdf["block"].iloc[0] + np.arange(len(best)), "class": best})

    parts = _sum_grids(texts, (size, 2 * CLASSES), add_neighbours)
    chosen = parts.groupBy("block").applyInPandas(choose, "unit long, class int").toPandas()
    own = np.zeros(size, "int64")
    own[chosen["unit"]] = chosen["class"]
    own[:core] = fixed
    return own


def score(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, held_out), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the training texts
    have), train_tokens, base_score (log10 probability under add-one word
    frequencies) and score (log10 probability under the class model).
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), text_or_empty("text").cast("binary").alias("text")
    )
    counts = settle(count_tokens(texts.where("NOT held_out")), "counts")
    total, kinds = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    words = counts.where(F.col("token") != END)
    top = most_frequent(words, HEAD - 1)
    frequent = sorted(top.collect(), key=lambda r: (-r.uses, r.token))
    ends = counts.where(F.col("token") == END).first()
    head = {END: 0} | {bytes(r.token): i for i, r in enumerate(frequent, 1)}
    uses = np.zeros(HEAD + ENDINGS)
    uses[: len(head)] = [ends.uses if ends else 0, *(r.uses for r in frequent)]

    # Tokens outside the head, by ending: their count and the number of distinct ones.
    tail = words.where(F.col("uses") < (frequent[-1].uses if frequent else 2**62))
    last = F.expr("substring(token, greatest(length(token) - 2, 1), 3)")
    groups = tail.groupBy((F.crc32(last) % ENDINGS).cast("int").alias("ending")).agg(F.sum("uses").alias("uses"), F.count("*").alias("kinds")).collect()
    room = np.ones(ENDINGS)  # of each ending: uses + kinds + 1, the denominator of add-one counts
    for ending_, n, k in groups:
        uses[HEAD + ending_], room[ending_] = n, n + k + 1

    # Rows are told apart by a number of their own, as ids may come twice.
    numbered = settle(to_units(texts, head).withColumn("row", F.monotonically_increasing_id()), "units")
    training = numbered.where("NOT held_out")
    own = classify(training, len(uses))

    def add_steps(grid: np.ndarray, before: np.ndarray, after: np.ndarray) -> None:
        grid += np.bincount(own[before] * CLASSES + own[after], minlength=CLASSES**2).reshape(CLASSES, CLASSES).astype("int32")

    steps = _total(_sum_grids(training, (CLASSES, CLASSES), add_steps), (CLASSES, CLASSES))
    # Class bigrams are interpolated with class frequencies; every unit in use has a little mass in its class.
    arrivals = (steps.sum(axis=0) + 1) / (steps.sum() + CLASSES)
    move = np.log10((steps + CLASSES * arrivals) / (steps.sum(axis=1, keepdims=True) + CLASSES))
    held = uses + 0.5
    held[len(head) : HEAD] = 0  # places that no word takes in a small vocabulary
    mass = np.bincount(own, held, CLASSES)
    emit = np.log10(np.maximum(held, 0.5) / np.maximum(mass, 0.5)[own])
    emit[HEAD:] -= np.log10(room)
    base = np.log10((uses + 1) / (total + kinds + 1))
    base[HEAD:] = -np.log10(total + kinds + 1)
    seen = uses > 0
    seen[HEAD:] = False
    model = spark.sparkContext.broadcast((own, move, emit, base, seen))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, move, emit, base, seen = model.value
        for batch in batches:
            rows = []
            for units in batch.column(2):
                u = units.values.to_numpy()
                c = own[u]
                before = np.concatenate([own[:1], c[:-1]])
                rows.append((len(u), int(seen[u].sum()), float(base[u].sum()), float(move[before, c].sum() + emit[u].sum())))
            kinds_ = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows, strict=True)) or [[]] * 4, kinds_, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), *columns],
                ["doc_id", "held_out", "row", "n_tokens", "n_known", "base", "model"],
            )

    rated = numbered.select("doc_id", "held_out", "units", "row").mapInArrow(
        rate, "doc_id long, held_out boolean, row long, n_tokens long, n_known long, base double, model double"
    )
    # What the rare tokens' own counts add, the same to both models.
    rare = numbered.select("row", F.explode("rare").alias("token")).join(tail, "token")
    added = rare.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("uses") + 1.0)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return rated.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("model") + more).alias("score"),
    )
