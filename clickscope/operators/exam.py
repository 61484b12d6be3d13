"""Best final score of exam-score puzzles, one instance per row.

An instance is an initial score ``S`` and a list of marks.  Taking mark
``p`` at score ``S`` makes the score ``p`` and shifts every remaining mark by
``S - p``; all marks are taken once.  Working through the shifts shows the
final score is a signed sum of the marks, and the best order gives

    sorted ascending, n marks, h = n div 2:
    best = sum(top n - h) - sum(lowest h) + (S if n is even else 0)

so each instance costs one sort of its own marks; no search over orders.
Everything is a column expression over the row's array, evaluated in the
task that reads the row: no shuffle, and an instance with thousands of marks
costs no more than its sort.

Marks may also come as rows of their own, so that an instance can be larger than
a row, or a task, may hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.runtime import written

# One optionally signed integer token.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"
# Lines end with \r\n or \n.
LINE_BREAK = r"\r?\n"
# Leading and trailing white space of a line.
OUTER_SPACE = r"^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE, "")


def parse_statement(statement: Column) -> Column:
    """Struct of (first line, mark tokens) of a two-line statement.

    A missing or blank second line gives an empty token list; tokens are
    split on runs of white space after trimming.
    """
    lines = F.split(statement, LINE_BREAK, -1)
    first = _strip(F.get(lines, 0))
    second = _strip(F.coalesce(F.get(lines, 1), F.lit("")))
    tokens = F.when(second == "", F.array().cast("array<string>")).otherwise(
        F.split(second, r"\s+", -1)
    )
    return F.struct(first.alias("first"), tokens.alias("tokens"))


def signed_mark_sum(sorted_marks: Column) -> Column:
    """``sum(top n - h) - sum(lowest h)`` of an ascending array, as a decimal, which holds what a bigint can't."""
    h = F.floor(F.size(sorted_marks) / 2)
    signed = F.transform(sorted_marks.cast("array<decimal(20,0)>"), lambda x, i: F.when(i < h, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("decimal(38,0)"), lambda acc, x: (acc + x).cast("decimal(38,0)"))


def best_exam_scores(cases: DataFrame, id_col: str = "case_id", text_col: str = "statement") -> DataFrame:
    """(id, initial_score, n_marks, best_score, valid) per statement.

    A statement is valid when line 1 is one integer, every mark token is an
    integer, and these and the best score fit a bigint; otherwise n_marks and best_score are null, and
    initial_score is kept only when line 1 is one integer.
    """
    parsed = cases.select(F.col(id_col), F.col(text_col), parse_statement(F.col(text_col)).alias("p"))
    first_ok = F.col("p.first").rlike(INTEGER_TOKEN)
    initial = F.when(first_ok, F.col("p.first").try_cast("bigint"))
    marks = F.transform("p.tokens", lambda t: F.when(t.rlike(INTEGER_TOKEN), t.try_cast("bigint")))
    typed = parsed.select(
        id_col,
        text_col,
        initial.alias("initial_score"),
        F.array_sort(marks).alias("marks"),
    )
    marks_ok = F.forall("marks", lambda m: m.isNotNull())
    n = F.size("marks")
    best = signed_mark_sum(F.col("marks")) + F.when(n % 2 == 0, F.col("initial_score")).otherwise(F.lit(0))
    typed = typed.withColumn("best", best.try_cast("bigint"))
    valid = F.col("initial_score").isNotNull() & marks_ok & F.col("best").isNotNull()
    return typed.select(
        F.col(id_col),
        F.col(text_col),
        F.col("initial_score"),
        F.when(valid, n).cast("int").alias("n_marks"),
        F.when(valid, F.col("best")).alias("best_score"),
        valid.alias("valid"),
    )


def best_scores_from_rows(exams: DataFrame, marks: DataFrame, parts: int | None = None) -> DataFrame:
    """(initial_score, n_marks, best_score) of exams whose marks are rows (initial_score, mark).

    Equal marks are counted first.  The rest is sorted over all partitions, so an
    exam may span many of them; how many of its marks stand in earlier partitions tells
    each partition which of its own belong to the lower half.  ``parts`` sets their
    number.  Null marks are left out.
    """
    counted = marks.where("mark IS NOT NULL").groupBy("initial_score", "mark").agg(F.count("*").alias("n"))
    keys = ["initial_score", "mark"]
    dealt = counted.repartitionByRange(parts, *keys) if parts else counted.repartitionByRange(*keys)
    dealt = written(dealt.withColumn("part", F.spark_partition_id()), "exam-marks")
    whole, earlier = Window.partitionBy("initial_score"), Window.partitionBy("initial_score").orderBy("part")
    sizes = dealt.groupBy("initial_score", "part").agg(F.sum("n").alias("here")).select(
        "initial_score", "part", F.sum("here").over(whole).alias("n_marks"), (F.sum("here").over(earlier) - F.col("here")).alias("before")
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("initial_score", "part").orderBy("mark"))
    placed = dealt.join(sizes, ["initial_score", "part"]).withColumn("upto", upto)
    # Of the n copies of a mark, those up to half of all marks count against the score.
    lower = F.least("n", F.greatest(F.lit(0), F.floor(F.col("n_marks") / 2) - F.col("upto") + F.col("n")))
    part = F.col("mark").cast("decimal(20,0)") * (F.col("n") - 2 * lower).cast("decimal(18,0)")
    summed = placed.groupBy("initial_score").agg(F.max("n_marks").alias("n_marks"), F.sum(part).alias("signed"))
    n = F.coalesce("n_marks", F.lit(0))
    start = F.when(n % 2 == 0, F.col("initial_score")).otherwise(0).cast("decimal(38,0)")
    return exams.select("initial_score").distinct().join(summed, "initial_score", "left").select(
        "initial_score", n.cast("bigint").alias("n_marks"), (F.coalesce("signed", F.lit(0)) + start).cast("decimal(38,0)").alias("best_score")
    )
