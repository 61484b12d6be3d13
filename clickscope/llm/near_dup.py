"""Jaccard similarity join of documents over shingles of five words, by a MinHash LSH forest.

Each tree of the forest is a prefix trie: the documents' signatures, strings of
minhashes, in sorted order over the whole cluster.  Texts that share a prefix lie
beside each other and are candidates.  Starting from whole signatures, prefixes
are shortened level by level until a pair exactly at the threshold shares one in
at least one tree with the target probability; more similar pairs are found more
surely, so no measure of the data could ask for shorter ones.  The same signatures
serve any threshold.  Candidates form clusters, and inside each cluster every pair
is verified exactly on its shingle sets.

Texts with equal shingle sets are joined first and compared once.  Clusters of
any size are compared in blocks: a task holds two blocks and returns only counts
and group roots, never pairs, so a group of thousands of near copies costs no
more memory than a small one.

Words are runs of letters and digits in lower case.  A text of fewer than five
words is one shingle; a text without words, or a null one, links with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickscope.llm.common import join_hot, settle, text_or_empty
from clickscope.llm.components import LocalGroups, connected_components

SHINGLE = 5
THRESHOLD = 0.8
TREES = 20
MAX_DEPTH = 8
RECALL = 0.995
BLOCK_ROWS = 2000
BLOCK_WORDS = 400_000


def prefix_depth(threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix that a pair at the threshold shares in some tree with probability ``recall``."""
    depth = MAX_DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def word_hashes(text: str | Column) -> Column:
    """A 64-bit hash of each word of the lower-cased text, in order."""
    words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, sorted; of the whole text if it is shorter."""
    if not len(words):
        return words.astype("uint64")
    words = words.view("uint64")
    count = max(1, len(words) - size + 1)
    out = np.zeros(count, "uint64")
    for k in range(min(size, len(words))):
        out = (out ^ words[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The rows of a list column of longs as NumPy arrays, without copying."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, same (equal for equal shingle sets; null without words), n_words and trees.

    ``trees`` has a string for each tree: its number in one byte, then two bytes of each minhash.
    """
    draw = np.random.default_rng(7)
    factors = draw.integers(1, 2**32, TREES * MAX_DEPTH, "uint32") | np.uint32(1)
    shifts = draw.integers(0, 2**32, TREES * MAX_DEPTH, "uint32")

    def strings(own: np.ndarray) -> list[bytes]:
        short = (own >> np.uint64(32)).astype("uint32") ^ own.astype("uint32")
        least = np.full(len(factors), 2**32 - 1, "uint32")
        for at in range(0, len(short), 4096):  # long texts in steps, for bounded memory
            mixed = short[at : at + 4096] * factors[:, None]
            mixed ^= mixed >> np.uint32(15)
            mixed += shifts[:, None]
            mixed *= np.uint32(0x85EBCA6B)
            np.minimum(least, mixed.min(axis=1), out=least)
        least ^= least >> np.uint32(16)
        levels = least.astype(">u2").reshape(TREES, MAX_DEPTH)
        return [bytes([tree]) + own.tobytes() for tree, own in enumerate(levels)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, trees, sizes = [], [], []
            for words in _lists(batch.column(1)):
                own = shingles(words)
                sizes.append(len(words))
                same.append(hashlib.blake2b(own, digest_size=16).digest() if len(own) else None)
                trees.append(strings(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(same, pa.binary()), pa.array(sizes, pa.int64()), pa.array(trees, pa.list_(pa.binary()))],
                ["doc_id", "same", "n_words", "trees"],
            )

    return docs.mapInArrow(sign, "doc_id long, same binary, n_words long, trees array<binary>")


def candidate_edges(signed: DataFrame, depth: int) -> DataFrame:
    """Links between documents that share a prefix of ``depth`` minhashes in some tree, as few as connect them.

    The tries are sorted over all tasks, ids included, so a prefix of very many
    documents spans several tasks.  Each task links its documents to the first one
    with their prefix; its first and last rows then tell which prefixes go on in the next.
    """
    width = 1 + 2 * depth

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, head = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, ids = batch.column(0), batch.column(1).to_numpy()
            prefixes = np.array([k[:width] for k in keys.to_pylist()], object)
            starts = np.append(prefixes[0] != last, prefixes[1:] != prefixes[:-1])
            heads = ids[np.maximum.accumulate(np.where(starts, np.arange(len(ids)), 0))]
            if not starts[0]:
                until = starts.argmax() if starts.any() else len(ids)
                heads[:until] = head
            on = heads != ids
            if last is None:
                yield ends(prefixes[0], ids[0], keys[0].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(ids[on]), pa.array(heads[on]), pa.nulls(on.sum(), pa.binary()), pa.nulls(on.sum(), pa.binary())], names)
            last, head, end = prefixes[-1], heads[-1], (prefixes[-1], ids[-1], keys[-1].as_py())
        if last is not None:
            yield ends(*end)

    def ends(prefix: bytes, doc_id: int, key: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([doc_id]), pa.nulls(1, pa.int64()), pa.array([prefix]), pa.array([key])], names)

    names = ["doc_id", "low", "prefix", "key"]
    trie = signed.select(F.explode("trees").alias("key"), "doc_id").repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    found = settle(trie.mapInArrow(link, "doc_id long, low long, prefix binary, key binary"), "tries")
    # Two rows of each task.
    before = F.lag("doc_id").over(Window.partitionBy("prefix").orderBy("key", "doc_id"))
    across = found.where("prefix IS NOT NULL").select("doc_id", before.alias("low")).where("doc_id <> low")
    return found.where("prefix IS NULL").select("doc_id", "low").union(across).distinct()


def compare(
    sets: list[np.ndarray], copies: np.ndarray, second: np.ndarray, across: bool, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each set the number of documents it links with, and the root of its group.

    ``second`` marks the sets of the second block; if ``across``, only pairs of
    one set from each block count, so an empty block gives none.  Shingles that occur in one set
    only can't be shared, so they are left out of the bit rows.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    _, column, uses = np.unique(flat, return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1
    keep = uses[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[keep], shared[column[keep]]
    bits = np.zeros((len(sets), max(1, -(-int((uses > 1).sum()) // 64))), "uint64")
    np.bitwise_or.at(bits, (row, column >> 6), np.uint64(1) << (column & 63).astype("uint64"))
    links, groups = np.zeros(len(sets), "int64"), LocalGroups(len(sets))
    order = np.argsort(second, kind="stable")
    first = len(sets) - int(second.sum())
    for k in range(first if across else len(sets) - 1):
        i, rest = order[k], order[first if across else k + 1 :]
        both = np.bitwise_count(bits[rest] & bits[i]).sum(axis=1, dtype="int64")
        near = rest[both >= threshold * (sizes[rest] + sizes[i] - both) - 1e-9]
        if len(near):
            links[i] += copies[near].sum()
            links[near] += copies[i]
            groups.link(i, near)
    return links, groups.root


def verify(docs: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """doc_id, links and root for each document and pair of blocks in which it has links.

    ``placed`` has doc_id, copies, cluster, block and the cluster's n_blocks.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(unit: tuple[int, int] | None, rows: list[tuple]) -> list[tuple[int, int, int]]:
            if len(rows) < 2:
                return []
            low, high = divmod(unit[1], 2**31)
            ids, copies, block, sets = zip(*rows, strict=True)
            across = low != high
            if across and len(set(block)) < 2:
                return []
            links, root = compare(list(sets), np.array(copies), across & (np.array(block) == high), across, threshold)
            return [(ids[i], int(links[i]), ids[root[i]]) for i in np.flatnonzero(links)]

        unit, rows = None, []
        for batch in batches:
            out = []
            keys = zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True)
            for (key, pair, doc_id, copies, block), words in zip(keys, _lists(batch.column(5)), strict=True):
                if (key, pair) != unit:
                    out += result(unit, rows)
                    unit, rows = (key, pair), []
                rows.append((doc_id, copies, block, shingles(words)))
            yield _links(out)
        yield _links(result(unit, rows))

    partner = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    # The ids grow with the corpus, so they are never broadcast.
    units = docs.join(placed.hint("merge"), "doc_id").withColumn("partner", partner).select(
        "cluster",
        (F.least("block", "partner") * F.lit(2**31) + F.greatest("block", "partner")).alias("pair"),
        "doc_id", "copies", "block", "text",
    )
    units = units.repartition("cluster", "pair").sortWithinPartitions("cluster", "pair")
    return units.withColumn("text", word_hashes("text")).mapInArrow(check, "doc_id long, links long, root long")


def _links(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "links", "root"])


def similar_documents(
    docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, kept.

    n_links counts the other documents with a Jaccard similarity of at least
    ``threshold``; class_id is the smallest doc_id reachable over such links, and
    the document with that id is the one that is kept.  ``doc_id`` must be unique
    and not null; rows without one are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    signed = settle(signatures(texts.select("doc_id", word_hashes("text"))), "signatures")
    worded = signed.where("same IS NOT NULL")
    sets = worded.groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    members = settle(join_hot(worded, sets, "same", "doc_id"), "members")
    firsts = members.where("doc_id = first")

    clusters = settle(connected_components(candidate_edges(firsts, prefix_depth(threshold))), "clusters")
    rows = clusters.withColumnRenamed("node", "doc_id").join(firsts.select("doc_id", "copies", "n_words"), "doc_id")
    rows = settle(rows, "rows")
    blocks = rows.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_words") / BLOCK_WORDS)).alias("n_blocks")
    )
    placed = join_hot(rows, blocks, "component", "doc_id").select(
        "doc_id", "copies", F.col("component").alias("cluster"), "n_blocks",
        F.pmod(F.xxhash64(F.lit("block"), F.col("doc_id")), "n_blocks").alias("block"),
    )
    links = settle(verify(texts, placed, threshold), "links")
    counted = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = connected_components(links.select("doc_id", "root")).toDF("doc_id", "class_id")
    facts = firsts.select("doc_id", "copies").join(counted, "doc_id", "left").join(classes, "doc_id", "left").select(
        F.col("doc_id").alias("first"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked = join_hot(members.select("doc_id", "first"), facts, "first", "doc_id").select("doc_id", "class_id", "n_links")
    alone = signed.where("same IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.union(alone).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def keep_one(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without those that go because a similar document stays."""
    gone = similar_documents(docs, threshold).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone.hint("merge"), docs["doc_id"] == F.col("_gone"), "left_anti")
