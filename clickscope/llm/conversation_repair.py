r"""Repair of damaged conversations with the cheapest edits.

Well-formed roles are an optional system turn and then user and assistant in
turn, ending with the assistant.  Each row may be kept (K), given the role of user
or assistant (R) or deleted (D), and empty turns of both roles may be inserted
anywhere (I).  Blank rows and rows that repeat a role and text from earlier in the
conversation must be deleted; rows whose text breaks off cost extra if they stay.
Of the cheapest lists of edits, the one whose letters come first in ASCII is taken.

That is a shortest path through the roles.  A backward pass gives, before each row,
the cost of the rest for each role that may stand before it.  Only about the square
root of these cost vectors is stored, as checkpoints; the walk forward computes those
between two checkpoints again and takes at each step the first edit on a cheapest path.

The same idea splits long conversations: the sorted table is cut into fragments, and
a fragment needs to know no more of the others than the cost vector after its end and
the role before its start.  A cut of the table splits one conversation at most, so
these facts are few.  Rows enter the search as two letters, never as texts.

Rows are ordered by turn (null first), then role and text.  A null role or text counts
as one space.  Conversations without well-formed rows come out empty.  Other columns
are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.llm.common import settle

KEEP_COST, TRUNCATED_COST, ROLE_COST, DELETE_COST, INSERT_COST = 0, 3, 3, 4, 3
# What stands before a row: nothing, or a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": (SYSTEM, [NOTHING]), "u": (USER, [NOTHING, SYSTEM, ASSISTANT]), "a": (ASSISTANT, [USER])}
INSERTED = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Cost of ending after each of them: the turns still to insert.
END_COSTS = (0.0, 2.0 * INSERT_COST, 1.0 * INSERT_COST, 0.0)
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."

TURNS = T.ArrayType(T.StructType().add("at", "integer").add("row", "integer").add("role", "string"))
EDITS = T.StructType().add("audit", "string").add("cost", "long").add("turns", TURNS)
FRAGMENT_FACTS = "first long, start int, ends array<double>, is_last boolean, before string"

Costs = tuple[float, ...]


@functools.cache
def choices(role: str, fault: str) -> list[list[tuple[str, int, int]]]:
    """For each role that may stand before a row: letter, cost and next role of the edits of that row, by letter."""
    out = [[("D", DELETE_COST, before)] for before in range(4)]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for before in range(4):
            if role in FOLLOWS and before in FOLLOWS[role][1]:
                out[before].append(("K", KEEP_COST + extra, FOLLOWS[role][0]))
            out[before].append(("R", ROLE_COST + extra, INSERTED[before]))
    return out


@functools.lru_cache(maxsize=1 << 16)
def _costs_before(role: str, fault: str, after: Costs) -> Costs:
    costs = [min(cost + after[then] for _, cost, then in own) for own in choices(role, fault)]
    for _ in range(3):
        costs = [min(c, INSERT_COST + costs[INSERTED[k]]) for k, c in enumerate(costs)]
    return tuple(costs)


def costs_before(role: str, fault: str, after: Costs) -> Costs:
    """The cost vector before a row from the one after it.  Vectors recur but for a constant, so most are looked up."""
    least = min(after)
    return tuple(least + c for c in _costs_before(role, fault, tuple(a - least for a in after)))


@dataclass
class Walk:
    audit: list[str] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    cost: int = 0
    last: int = NOTHING

    def take(self, letter: str, cost: int, then: int, row: int | None) -> None:
        if letter != "D":
            self.turns.append({"at": len(self.audit), "row": row, "role": None if letter == "K" else NAMES[then]})
        self.audit.append(letter)
        self.cost, self.last = self.cost + cost, then


def walk(roles: str, faults: str, start: int = NOTHING, ends: Costs = END_COSTS, is_last: bool = True) -> Walk:
    """The cheapest edits of a fragment, given the role before it and the costs after it."""
    n, out = len(roles), Walk(last=start)
    size = math.isqrt(n) + 1
    stored, costs = {-(-n // size): ends}, ends
    for row in range(n - 1, -1, -1):
        costs = costs_before(roles[row], faults[row], costs)
        if row % size == 0:
            stored[row // size] = costs
    for block in range(-(-n // size)):
        rows = range(block * size, min(n, (block + 1) * size))
        vectors = [stored[block + 1]]
        for row in reversed(rows):
            vectors.append(costs_before(roles[row], faults[row], vectors[-1]))
        for row in rows:
            here, after = vectors.pop(), vectors[-1]
            while True:
                edits = [(letter, cost, then, after) for letter, cost, then in choices(roles[row], faults[row])[out.last]]
                edits.append(("I", INSERT_COST, INSERTED[out.last], here))
                letter, cost, then, _ = min(e for e in edits if e[1] + e[3][e[2]] == here[out.last])
                out.take(letter, cost, then, None if letter == "I" else row)
                if letter != "I":
                    break
    while is_last and END_COSTS[out.last]:
        out.take("I", INSERT_COST, INSERTED[out.last], None)
    return out


def crossing_costs(roles: str, faults: str) -> list[float]:
    """Cheapest cost through a fragment from each role before it to each role after it, 4 times 4 numbers."""
    ends = []
    for end in range(4):
        costs: Costs = tuple(0.0 if k == end else math.inf for k in range(4))
        for role, fault in zip(reversed(roles), reversed(faults), strict=True):
            costs = costs_before(role, fault, costs)
        ends.append(costs)
    return [ends[end][start] for start in range(4) for end in range(4)]


def ordered_rows(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """All rows sorted, with their ``place`` in the order; ``parts`` sets the number of partitions.

    The range partitions cut long conversations, and copies of one row, too.
    """
    known = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    known = known.withColumn("_arrival", F.monotonically_increasing_id())
    keys = ["conv_id", "turn", "role", F.substring("text", 1, 32), "_arrival"]
    dealt = known.repartitionByRange(parts, *keys) if parts else known.repartitionByRange(*keys)
    dealt = dealt.sortWithinPartitions("conv_id", "turn", "role", "text").drop("_arrival")
    return settle(dealt.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _fragments(ordered: DataFrame) -> DataFrame:
    """conv_id, first place, and the roles and faults of each conversation's rows within one partition, a letter each."""
    space = r"[\x20\x09-\x0D]"
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    letters = ordered.select(
        "conv_id", "place", said.alias("said"), F.substring("role", 1, 1).alias("role"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(~F.col("text").rlike(rf"[.!?]{space}*\z"), TRUNCATED).otherwise(SOUND).alias("fault"),
    )
    new = letters.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("new").isNull() & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    role = F.when(F.col("role").isin(*FOLLOWS), F.col("role")).otherwise("?")
    row = F.struct("place", role.alias("role"), fault.alias("fault"))
    grouped = letters.join(new, "place", "left").groupBy("conv_id", F.shiftright("place", 33).alias("part")).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    return settle(grouped.select(
        "conv_id", F.col("rows")[0]["place"].alias("first"),
        F.array_join("rows.role", "").alias("roles"), F.array_join("rows.fault", "").alias("faults"),
    ), "fragments")


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _crossing(roles: pa.Array, faults: pa.Array) -> pa.Array:
    return pa.array([crossing_costs(*r) for r in zip(roles.to_pylist(), faults.to_pylist(), strict=True)], pa.list_(pa.float64()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _last_roles(roles: pa.Array, faults: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(roles.to_pylist(), faults.to_pylist(), ends.to_pylist(), strict=True)
    return pa.array([[walk(r, f, start, tuple(e), False).last for start in range(4)] for r, f, e in rows], pa.list_(pa.int32()))


@F.arrow_udf(EDITS)
def _edits(roles: pa.Array, faults: pa.Array, start: pa.Array, ends: pa.Array, is_last: pa.Array) -> pa.Array:
    rows = zip(*(c.to_pylist() for c in (roles, faults, start, ends, is_last)), strict=True)
    found = [walk(r, f, s, tuple(e), last) for r, f, s, e, last in rows]
    turns = pa.list_(pa.struct([("at", pa.int32()), ("row", pa.int32()), ("role", pa.string())]))
    return pa.StructArray.from_arrays(
        [
            pa.array(["".join(w.audit) for w in found], pa.string()), pa.array([w.cost for w in found], pa.int64()),
            pa.array([w.turns for w in found], turns),
        ],
        ["audit", "cost", "turns"],
    )


def _split_facts(fragments: DataFrame) -> DataFrame:
    """For each fragment of a split conversation, what it must know of the others.

    There are at most two such fragments a partition, so their facts are gathered.
    """
    spark = fragments.sparkSession
    keys = fragments.groupBy("conv_id").agg(F.collect_list("first").alias("first")).where(F.size("first") > 1)
    split = settle(fragments.join(F.broadcast(keys.select(F.explode("first").alias("first"))), "first"), "split")
    chains: dict = {}
    for r in split.select("conv_id", "first", F.right("roles", F.lit(1)).alias("last"), _crossing("roles", "faults").alias("costs")).collect():
        chains.setdefault(r.conv_id, []).append(r)
    facts = []
    for chain in chains.values():
        chain.sort(key=lambda r: r.first)
        ends, is_last = END_COSTS, True
        for k in range(len(chain) - 1, -1, -1):
            facts.append([chain[k].first, NOTHING, list(ends), is_last, chain[k - 1].last if k else ""])
            ends = tuple(min(chain[k].costs[4 * start + end] + ends[end] for end in range(4)) for start in range(4))
            is_last = False
    table = spark.createDataFrame(facts, FRAGMENT_FACTS)
    leads = {r.first: r.last for r in split.join(F.broadcast(table), "first").select("first", _last_roles("roles", "faults", "ends").alias("last")).collect()}
    start = NOTHING
    for fact in reversed(facts):
        start = fact[1] = NOTHING if not fact[4] else start
        start = leads[fact[0]][start]
    return spark.createDataFrame(facts, FRAGMENT_FACTS)


def repair(rows: DataFrame, parts: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired turns of conversations given as one row per turn (conv_id, turn, role, text).

    Reports, one row per conversation: gaps (missing turn numbers), blank, duplicate and
    truncated (rows by their first fault), illegal (neighbouring rows whose roles can't
    follow each other), cost and audit (the letters of the edits in order).

    Repaired turns: conv_id, first and at (their order), role and text.
    """
    ordered = ordered_rows(rows, parts)
    fragments = _fragments(ordered)
    known = fragments.join(F.broadcast(_split_facts(fragments)), "first", "left").select(
        "conv_id", "first", "roles", "faults", F.coalesce("start", F.lit(NOTHING)).alias("start"),
        F.coalesce("ends", F.array(*map(F.lit, END_COSTS))).alias("ends"), F.coalesce("is_last", F.lit(True)).alias("is_last"),
        F.concat(F.coalesce("before", F.lit("")), "roles").alias("context"),
    )
    edited = settle(known.withColumn("edits", _edits("roles", "faults", "start", "ends", "is_last")), "edits")

    pairs = F.length("context") - 1 - F.size(F.regexp_extract_all("context", F.lit("(s(?=u)|u(?=a)|a(?=u))"), F.lit(1)))
    found = edited.groupBy("conv_id").agg(
        *[F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(letter), F.lit("")))).alias(name)
          for letter, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))],
        F.sum(pairs).alias("illegal"), F.sum("edits.cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("first", "edits.audit")))["audit"], "").alias("audit"),
    )
    turn = F.col("turn").cast("long")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"))
    reports = found.join(gaps, found.conv_id.eqNullSafe(gaps.conv_id)).select(
        found.conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    turns = edited.select("conv_id", "first", F.explode("edits.turns").alias("turn")).select(
        "conv_id", "first", "turn.at", (F.col("first") + F.col("turn.row")).alias("place"), F.col("turn.role").alias("new_role")
    )
    stayed = turns.where("place IS NOT NULL").join(ordered.select("place", "role", "text"), "place")
    repaired = stayed.select("conv_id", "first", "at", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
        turns.where("place IS NULL").select("conv_id", "first", "at", F.col("new_role").alias("role"), F.lit("").alias("text"))
    )
    return reports, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 (lower-case hex) of each repaired conversation's ``role:text`` lines.

    Lines pass in order through one running hash, so that no conversation is held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, running = None, None

        def finished(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"]
            )

        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if running is not None and conv_id == own:
                    running.update(b"\n")
                else:
                    if running is not None:
                        done.append((own, running.hexdigest()))
                    own, running = conv_id, hashlib.sha256()
                running.update(line.as_buffer())
            yield finished(done)
        if running is not None:
            yield finished([(own, running.hexdigest())])

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "first", "at")
    return lines.select(F.col("conv_id").cast("long"), F.concat("role", F.lit(":"), "text").cast("binary")).mapInArrow(
        digest, "conv_id long, sha256 string"
    )
