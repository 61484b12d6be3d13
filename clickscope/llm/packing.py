"""Packing of tokenised documents into training sequences with little padding.

Documents are cut into pieces of at most one sequence.  Pieces are dealt at
random into groups of bounded size, and each group is packed on its own by
first-fit decreasing: the longest piece first, each into the first sequence
with room.  A tournament tree over the sequences' free room finds that sequence
in logarithmic time.  The result is the filled sequences: their token ids, and
which piece of which document stands where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.bpe import encoder
from clickscope.llm.common import text_or_empty

SEQUENCE = 1024
END_ID = 0
GROUP_PIECES = 4096
BATCH_PIECES = 512

PIECES = "doc_id long, start long, doc_tokens long, ids binary"
PLACES = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")])
SEQUENCES = (
    "sequence_id long, ids array<int>, "
    "pieces array<struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>>"
)


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, taken in the order given (longest first for first-fit decreasing).

    Node i of the tree has the children 2i and 2i+1 and holds the larger of
    their free rooms, so the way down to the leftmost bin with enough room needs
    one comparison a level.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), "int64"), np.empty(len(lengths), "int64")
    for k, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins[k], offsets[k] = node - leaves, room - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def cut_pieces(docs: DataFrame, path: str, size: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise each text, add the end id, and cut the ids into pieces of at most ``size``.

    Returns doc_id, start, doc_tokens and ids (little-endian unsigned 32-bit
    numbers).  Null counts as empty: one piece with the end id.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            ["doc_id", "start", "doc_tokens", "ids"],
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(path), np.array([END_ID], "<u4")
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.concatenate([own.encode(text.as_py()), end])
                for start in range(0, len(ids), size):
                    rows.append((doc_id.as_py(), start, len(ids), ids[start : start + size].tobytes()))
                    if len(rows) == BATCH_PIECES:  # few at a time, for bounded memory
                        yield batch_of(rows)
                        rows = []
        yield batch_of(rows)

    texts = docs.select(F.col(id_col).cast("long"), text_or_empty(text_col).cast("binary"))
    return texts.mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, groups: int, size: int = SEQUENCE) -> DataFrame:
    """Sequences of at most ``size`` ids: sequence_id, ids, and the pieces in their order with the offset of each."""

    def fill(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lengths = np.array([len(ids) // 4 for ids in table["ids"].to_pylist()])
        table = table.append_column("length", pa.array(lengths, pa.int64()))
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit(table["length"].to_numpy(), size)
        order = np.lexsort((offsets, bins))
        table = table.append_column("offset", pa.array(offsets)).take(order).combine_chunks()
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), "<i4")
        ends = np.append(np.cumsum(table["length"].to_numpy()) - table["length"].to_numpy(), len(ids))
        starts = np.append(first, len(order))
        places = pa.StructArray.from_arrays([table[f.name].combine_chunks() for f in PLACES], fields=list(PLACES))
        return pa.table({
            "sequence_id": table["_group"][0].as_py() * 2**32 + bins[order][first],
            "ids": pa.ListArray.from_arrays(pa.array(ends[starts], pa.int32()), pa.array(ids)),
            "pieces": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), places),
        })

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(fill, SEQUENCES)


def pack_texts(docs: DataFrame, path: str, size: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The documents' token ids as sequences of at most ``size``; see ``pack``.

    ``docs`` is read twice: the number of groups follows from the bytes of the
    texts, as no token is shorter than a byte.
    """
    most = docs.agg(F.sum(1 + F.floor(F.octet_length(text_or_empty("text")) / size))).first()[0] or 0
    return pack(cut_pieces(docs, path, size), -(-most // group_pieces) or 1, size)
