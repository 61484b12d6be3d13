"""Jobs over the tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import secrets
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from clickscope.llm import (
    bpe, chat, class_lm, conversation_repair, embedding_dup, exact_dedup, language_id, lexical_search, near_dup, packing, privacy, toxicity
)
from clickscope.llm.common import read_table
from clickscope.llm.lexical_search import BEST_DOCUMENTS_SQL as BEST_DOCUMENTS_SQL


def _doc_hash() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


@F.arrow_udf(ArrayType(LongType()))
def _piece_checksums(ids: pa.Array, lengths: pa.Array) -> pa.Array:
    """CRC-32 of each piece's ids as little-endian 32-bit numbers; the pieces fill the sequence in order."""
    values, ends = ids.flatten().to_numpy().astype("<i4", copy=False), np.cumsum([0, *lengths.flatten().to_numpy()])
    sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *pa.compute.list_value_length(lengths).to_numpy()]), pa.int32()), sums)


def surrogate_key(spark: SparkSession) -> str:
    """The secret key from the setting ``clickscope.surrogate.key``.

    Without it, a new random key: surrogates then hold for this run only.
    """
    return spark.conf.get("clickscope.surrogate.key", None) or secrets.token_hex(32)


def replace_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates: doc_id, n_replaced, text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return privacy.with_surrogates(docs, surrogate_key(spark)).select("doc_id", "n_replaced", "text")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors within each label at a cosine of 0.98."""
    return embedding_dup.similar_vectors(read_table(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; returns digests of both."""
    path = bpe.tokenizer_path()
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), path)
    return bpe.decode_texts(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return near_dup.similar_documents(read_table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a class-based bigram model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return class_lm.score(docs.withColumn("held_out", _doc_hash() % 7 == 2))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids packed into sequences of 1024: the place of each piece and a checksum of its ids."""
    packed = packing.pack_texts(read_table(spark, data_dir, "documents"), bpe.tokenizer_path())
    return packed.select("sequence_id", F.explode(F.arrays_zip("pieces", _piece_checksums("ids", "pieces.length").alias("crc32")))).select(
        "col.pieces.doc_id", "col.pieces.start", "col.pieces.length", F.col("col.crc32").alias("ids_crc32"),
        "col.pieces.doc_tokens", "sequence_id", "col.pieces.offset",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stands for its text, equal but for white space."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_doc_hash() % 5 == 0).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.where("NOT held_out"), labels)
    scored = docs.select("doc_id", "held_out", toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_doc_hash() % 5 == 0).alias("held_out"))
    found = language_id.language(docs, language_id.fit(docs.where("NOT held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Repair conversations (one row per turn); returns faults, edits and a digest for each of ``conv_ids``.

    Conversations without any rows have no faults, no edits and the digest of an empty text.
    """
    reports, repaired = conversation_repair.repair(conversations)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = conv_ids.select(F.col("conv_id").cast("long")).unionByName(reports, allowMissingColumns=True).unionByName(
        conversation_repair.conversation_digests(repaired), allowMissingColumns=True
    )
    return every.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (one row per turn) and read the result back, as counts and digests."""
    chats = chat.format_conversations(conversations)
    read = chats.select(
        "conv_id", chat.read_turns(F.col("text")).alias("turns"), chat.read_loss(F.col("text"), F.col("loss")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
