r"""Exact duplicates through recipes of content-defined chunks.

A normalised text is cut where its own content says so: at the first sentence
end after ``MIN_CHUNK`` characters, at ``MAX_CHUNK`` at the latest.  Each chunk
is replaced by its SHA-256, an identifier that every copy of the chunk gets
without looking at any other row.  A text is then known by its recipe, the
ordered list of chunk identifiers; texts are equal when their recipes are.
Only recipes (a few percent of the text) are shuffled, never the documents.

Texts count as equal when they are identical after each run of ``[ \t-\r]`` is
replaced by one space.  Null counts as empty, and empty texts equal each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import join_hot, settle, text_or_empty

MIN_CHUNK = 512
MAX_CHUNK = 4096
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK - 1}}}?[.!?。！？]|.{{1,{MAX_CHUNK}}}"


def normalised(text: str | Column) -> Column:
    return F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]+", " ")


def chunks(text: Column) -> Column:
    """The text's content-defined chunks in order; joined, they give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, recipe (chunk identifiers in order) and text_sha256 of each row's normalised text."""
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("text"))
    return texts.select(
        "doc_id",
        F.transform(chunks(F.col("text")), lambda c: F.unhex(F.sha2(c, 256))).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def chunk_store(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every distinct chunk once: chunk_id, chunk and the number of times it occurs.

    With the recipes this stores a corpus without its repeated passages; each
    normalised text is its recipe's chunks put together.
    """
    parts = docs.select(F.explode(chunks(normalised(text_col))).alias("chunk"))
    return parts.groupBy(F.unhex(F.sha2("chunk", 256)).alias("chunk_id"), "chunk").agg(
        F.count("*").alias("n_uses")
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the smallest id stays.  Rows without an id never replace
    others; a group of only such rows keeps them all.
    """
    known = settle(recipes(docs, id_col, text_col), "recipes")
    groups = known.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return join_hot(known, groups, "recipe", "doc_id").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no smaller id has; of rows equal in id and text, one stays."""
    stay = exact_groups(docs, id_col, text_col).where("kept").groupBy(F.col("doc_id").alias("_stay")).agg(
        F.count("*").alias("_rows")
    )
    kept = docs.join(stay.hint("merge"), docs[id_col].eqNullSafe(F.col("_stay")))
    once = kept.where("_rows = 1").drop("_stay", "_rows")
    again = kept.where("_rows > 1").drop("_stay", "_rows")
    return once.unionByName(again.dropDuplicates([id_col, text_col]))
