r"""Ranked lexical search: the best documents for each of a set of items, by dense blocked multiplication.

Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are
lower-cased.  A term in few documents weighs more, and an occurrence has the
less impact the more often the term occurs already and the longer the document
is.  Weights and impacts are whole numbers.

One pass over the documents counts the items' terms in each.  A second one
multiplies tiles: the impacts of the terms of a tile of items on a tile of
documents, times the weights of those terms in the items.  The product is
computed in doubles by the linear algebra library, yet exactly: an impact is
below 10^6 and a weight below 10^5, so the sum over the ``TILE_TERMS`` terms of
a tile stays below 2^53.  Each task keeps the best documents of every item,
equal scores by the smaller id, so ties can't push out a document that belongs
there.

Rows of items with the same id form one item; null texts have no terms.  An item
none of whose terms occurs has no rows in the result.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.common import settle, text_or_empty

TOP = 50
TILE_TERMS, TILE_ITEMS, TILE_DOCS = 4096, 256, 1024
# Items are searched in portions of about this many bytes of text, as every task gets the whole portion.
PORTION_BYTES = 16 << 20
SLICE_BYTES = 1 << 20

# A-Z to a-z, characters outside terms to a space, others to themselves.
TERM_BYTES = bytes(
    b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 0x7F or chr(b).isalnum() else 32 for b in range(256)
)

COUNTS = "doc_id long, n_terms long, terms array<int>, uses array<int>"
FOUND = "item_id long, doc_id long, score long"


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    clean, at = text.translate(TERM_BYTES), 0
    while at < len(clean):
        end = clean.find(b" ", at + SLICE_BYTES)
        end = len(clean) if end < 0 else end
        yield clean[at:end].split()
        at = end


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Of each document the number of its terms, and which terms of the vocabulary it uses how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                uses: Counter = Counter()
                n = 0
                for part in terms(text.as_py()):
                    n += len(part)
                    uses.update(map(known.get, part))
                uses.pop(None, None)
                lengths.append(n)
                found.append(uses)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(lengths, pa.int64()),
                    pa.array([list(u.keys()) for u in found], pa.list_(pa.int32())),
                    pa.array([list(u.values()) for u in found], pa.list_(pa.int32())),
                ],
                ["doc_id", "n_terms", "terms", "uses"],
            )

    return docs.select(F.col("doc_id").cast("long"), text_or_empty("text").cast("binary")).mapInArrow(count, COUNTS)


def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Where the ``top`` highest scores of each item stand, equal ones by the smaller document id."""
    order = np.lexsort((doc, -score, item))
    first = np.flatnonzero(np.diff(item[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[place < top]


def tile_scores(rows: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, items: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Scores, documents by items, from the documents' impacts in sparse form and each item's terms."""
    scores = np.zeros((n_docs, len(items)), "int64")
    used = np.unique(np.concatenate(items)) if items else np.empty(0, "int64")
    for start in range(0, len(used), TILE_TERMS):
        tile = used[start : start + TILE_TERMS]
        column = np.full(len(weights), -1)
        column[tile] = np.arange(len(tile))
        by_item = np.zeros((len(tile), len(items)))
        for k, own in enumerate(items):
            own = own[column[own] >= 0]
            by_item[column[own], k] = weights[own]
        by_doc, held = np.zeros((n_docs, len(tile))), column[term] >= 0
        by_doc[rows[held], column[term[held]]] = impact[held]
        scores += (by_doc @ by_item).astype("int64")
    return scores


def _search(counts: DataFrame, ids: list[int | None], items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    shared = counts.sparkSession.sparkContext.broadcast((ids, items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items, weights = shared.value
        item, doc, score = (np.empty(0, "int64") for _ in range(3))
        for batch in (b.slice(i, TILE_DOCS) for b in batches for i in range(0, b.num_rows, TILE_DOCS)):
            own, lengths = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            sizes = pa.compute.list_value_length(batch.column(2)).to_numpy()
            rows = np.repeat(np.arange(len(own)), sizes)
            term, uses = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype("int64")
            length = np.array([50 + 50 * n * n_docs // max(1, n_terms) for n in lengths], "int64")
            impact = 10**9 * uses // (1000 * uses + 20 * length[rows])
            for start in range(0, len(items), TILE_ITEMS):
                scores = tile_scores(rows, term, impact, len(own), items[start : start + TILE_ITEMS], weights)
                least = np.partition(scores, -top, axis=0)[-top] if len(scores) > top else 0
                at, of = np.nonzero(scores >= np.maximum(least, 1))
                item, doc = np.concatenate([item, of + start]), np.concatenate([doc, own[at]])
                score = np.concatenate([score, scores[at, of]])
            kept = best(item, doc, score, top)
            item, doc, score = item[kept], doc[kept], score[kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in item], pa.int64()), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"]
        )

    return counts.mapInArrow(search, FOUND)


def _search_portion(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], top: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(own for _, own in items))))}
    counts = settle(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], "int64")
    found = [np.array(sorted(vocabulary[t] for t in own if vocabulary[t] in holding), "int64") for _, own in items]
    return _search(counts, [i for i, _ in items], found, weights, n_docs, n_terms, top)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents (doc_id, text) for each item (item_id, text).

    Only scores above 0 count.  Ranks start at 1; equal scores rank by the
    smaller document id.
    """
    wanted = items.select(F.col("item_id").cast("long"), text_or_empty("text").cast("binary").alias("text"))
    portions = -(-(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PORTION_BYTES)
    found = docs.sparkSession.createDataFrame([], FOUND)
    for portion in range(portions):
        own: dict[int | None, set[bytes]] = {}
        for row in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).toLocalIterator():
            own.setdefault(row.item_id, set()).update(t for part in terms(bytes(row.text)) for t in part)
        if any(own.values()):
            found = found.unionByName(_search_portion(docs, list(own.items()), top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


# The same ranking in plain integer arithmetic, over the tables documents and benchmark.
BEST_DOCUMENTS_SQL = r"""
WITH said AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), uses AS (SELECT doc_id, term, count(*) AS tf FROM said GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM uses GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM uses, totals GROUP BY term
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN uses USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank FROM scores WHERE score > 0)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 50
"""
