r"""Chat formatting: records of several layouts become canonical turns and one training text each.

Data sets name their fields differently.  A record's schema fingerprint is a
hash of the nested field paths that hold a value; it selects a declarative
mapping that says which field gives which turn.  A record with an unknown
fingerprint keeps null turns, so nothing is guessed.

The template marks each turn as ``<|turn|>role<|text|>text<|end|>``.  Control
strings of this and other common templates inside roles or texts get a backslash
after their first character, and backslashes are doubled, so the formatted text
can be read back exactly and no text can pose as a turn.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# First character of a control string that models may know: <|...|>, <s>, </s>, <<SYS>>, [INST] and their like.
CONTROL = (
    r"<(?=\||/?s>|/?<?/?SYS>|unk>|pad>|bos>|eos>|start_of_turn>|end_of_turn>)"
    r"|\[(?=/?(?:INST|SYSTEM_PROMPT|AVAILABLE_TOOLS|TOOL_CALLS|TOOL_RESULTS)\])"
)

# Field paths of each known layout, and its turns in order: a role and the field with its text,
# or a list of messages with the fields for role and text.
LAYOUTS: dict[tuple[str, ...], list[tuple[str, ...]]] = {
    ("messages.content", "messages.role"): [("messages", "role", "content")],
    ("conversations.from", "conversations.value"): [("conversations", "from", "value")],
    ("completion", "prompt"): [("user", "prompt"), ("assistant", "completion")],
    ("prompt", "response"): [("user", "prompt"), ("assistant", "response")],
    ("prompt", "response", "system"): [("system", "system"), ("user", "prompt"), ("assistant", "response")],
    ("instruction", "output"): [("user", "instruction"), ("assistant", "output")],
    ("input", "instruction", "output"): [("user", "instruction+input"), ("assistant", "output")],
    ("answer", "question"): [("user", "question"), ("assistant", "answer")],
    ("messages.content", "messages.role", "prompt"): [("messages", "role", "content")],
    ("messages.content", "messages.role", "system"): [("system", "system"), ("messages", "role", "content")],
    ("conversations.from", "conversations.value", "system"): [("system", "system"), ("conversations", "from", "value")],
    ("completion", "prompt", "system"): [("system", "system"), ("user", "prompt"), ("assistant", "completion")],
    ("instruction", "output", "system"): [("system", "system"), ("user", "instruction"), ("assistant", "output")],
    ("input", "instruction", "output", "system"): [("system", "system"), ("user", "instruction+input"), ("assistant", "output")],
    ("answer", "context", "question"): [("user", "context+question"), ("assistant", "answer")],
}
# What conversations in from/value form call the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

Layouts = Mapping[tuple[str, ...], list[tuple[str, ...]]]


def _present(record: Column, schema: T.StructType, layouts: Layouts) -> dict[str, Column]:
    """For each known field path of the schema, whether the record holds a value there."""
    def held(messages: Column, name: str) -> Column:
        return F.exists(messages, lambda m: m[name].isNotNull())

    out = {}
    for field in schema:
        value = record[field.name]
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            for inner in field.dataType.elementType:
                out[f"{field.name}.{inner.name}"] = held(value, inner.name)
        else:
            out[field.name] = value.isNotNull()
    known = {path for paths in layouts for path in paths}
    return {path: out[path] for path in sorted(out) if path in known}


def fingerprint(record: Column, schema: T.StructType, layouts: Layouts = LAYOUTS) -> Column:
    """Hash of the known field paths that hold a value."""
    paths = [F.when(present, F.lit(path)) for path, present in _present(record, schema, layouts).items()]
    return F.xxhash64(F.concat_ws(",", *paths)) if paths else F.xxhash64(F.lit(""))


def _turns(record: Column, rules: list[tuple[str, ...]]) -> Column:
    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.cast("string").alias("text"))

    def said(messages: str, role: str, text: str) -> Column:
        def named(value: Column) -> Column:
            out = F.coalesce(value, F.lit(""))
            for other, name in ROLES.items() if role == "from" else ():
                out = F.when(value == other, name).otherwise(out)
            return out

        return F.transform(record[messages], lambda m: turn(named(m[role]), F.coalesce(m[text], F.lit(""))))

    return F.concat(*[
        said(*rule) if len(rule) == 3
        else F.array(turn(F.lit(rule[0]), F.concat_ws("\n\n", *[record[f].cast("string") for f in rule[1].split("+")])))
        for rule in rules
    ])


def canonical_turns(records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS) -> Column:
    """array<struct<role, text>> of each record (a struct column); null for unknown layouts.

    Pass ``LAYOUTS | {...}`` as ``layouts`` to read further ones.
    """
    schema = records.schema[column].dataType
    record, known = F.col(column), set(_present(F.col(column), schema, layouts))
    mark, out = fingerprint(record, schema, layouts), F.lit(None)
    for paths, rules in layouts.items():
        if known.issuperset(paths):
            out = F.when(mark == F.xxhash64(F.lit(",".join(sorted(paths)))), _turns(record, rules)).otherwise(out)
    return out.cast("array<struct<role:string,text:string>>")


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted_chat(turns: Column) -> Column:
    """struct<text, loss>: the training text and the (start, length) spans, in characters, that count for the loss.

    The loss covers what assistants say, without the marks around it.
    """
    parts = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"), escaped(t["text"]).alias("text"),
        (t["role"] == "assistant").alias("loss")))
    spans = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["text"]) + len(END)).alias("at"),
            F.when(p["loss"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["head"])).alias("start"), F.length(p["text"]).alias("length")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"],
    )
    text = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return F.struct(text.alias("text"), spans.alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    pattern = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"
    roles, texts = (F.regexp_extract_all(text, F.lit(pattern), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescaped(r).alias("role"), unescaped(t).alias("text")))


def read_loss(text: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(text, s["start"] + 1, s["length"]))), "")


def turn_records(rows: DataFrame) -> DataFrame:
    """conv_id and record, from a table with one row per turn (conv_id, turn, role, text).

    Turns are ordered by number, a missing number first, equal numbers by role and
    text.  Repeated rows stay; null roles and texts count as empty.
    """
    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(n) for c, n in (("role", "role"), ("text", "content"))])
    grouped = rows.select("conv_id", said.alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("messages"))
    return grouped.select("conv_id", F.struct("messages").alias("record"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id, text and loss of each conversation in a table with one row per turn."""
    records = turn_records(rows)
    turns = records.select("conv_id", canonical_turns(records).alias("turns"))
    return turns.select("conv_id", formatted_chat(F.col("turns")).alias("chat")).select("conv_id", "chat.*")
