"""Byte-pair encoding and decoding with forced boundaries.

Two bytes that stand side by side in no vocabulary token can't end up in one
token, so every text may be cut between them.  Texts are cut where such a pair
is also a certain boundary of the tokenizer's own pre-splitting: before white
space.  The fragments are encoded independently and their ids concatenated, which
gives exactly the ids of the whole text, in memory that doesn't grow with it.

Fragments go to the faster of two encoders with the same vocabulary and the same
result; its time grows with the square of a word's length, so fragments with a very
long word go to the other.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import text_or_empty

TOKENIZER_FILE = "byte_bpe_50k.json"
SPACE = b" \t\n\x0b\x0c\r"
# The least distance of two cuts, and the word length from which on the slower encoder is the better one.
FRAGMENT_BYTES = 16_384
LONG_WORD_BYTES = 500
# How byte-level tokenizers split a text before merging: contractions, letters, numbers, other signs, white space.
PRE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself or, in order, U+0100 onwards."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(path: str) -> list[bytes]:
    """The bytes of each id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    alphabet = byte_alphabet()
    out = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    out |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [out.get(i, b"") for i in range(max(out) + 1)]


def forced_boundary(tokens: list[bytes]) -> re.Pattern[bytes]:
    """Matches before white space, but not after white space or a byte that some token has directly before it."""
    joined = {t[i] for t in tokens for i in range(len(t) - 1) if t[i + 1] in SPACE}
    return re.compile(b"(?<=[^%s])(?=[%s])" % (re.escape(SPACE + bytes(sorted(joined.difference(SPACE)))), re.escape(SPACE)))


class FragmentEncoder:
    """Encodes whole texts; one per worker process."""

    def __init__(self, path: str, fragment_bytes: int = FRAGMENT_BYTES, long_word_bytes: int = LONG_WORD_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.thorough = Tokenizer.from_file(path)
        self.thorough.no_truncation()
        self.thorough.no_padding()
        tokens = token_bytes(path)
        special = {t.content: i for i, t in self.thorough.get_added_tokens_decoder().items()}
        ranks = {t: i for i, t in enumerate(tokens) if t and i not in special.values()}
        self.fast = Encoding(os.path.basename(path), pat_str=PRE_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.boundary = forced_boundary(tokens)
        self.long_word = re.compile(b"[^%s]{%d}" % (re.escape(SPACE), long_word_bytes))
        self.fragment_bytes = fragment_bytes

    def fragments(self, text: bytes) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            cut = self.boundary.search(text, start + self.fragment_bytes)
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end

    def _encode(self, fragment: bytes) -> np.ndarray:
        text = fragment.decode()
        if self.long_word.search(fragment):
            return np.array(self.thorough.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        return self.fast.encode_to_numpy(text, allowed_special="all")

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a UTF-8 text as unsigned 32-bit integers."""
        return np.concatenate([np.empty(0, "<u4"), *map(self._encode, self.fragments(text))])


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> FragmentEncoder:
    return FragmentEncoder(path)


@functools.lru_cache(maxsize=1)
def decoder(path: str) -> Callable[[np.ndarray], str]:
    token = token_bytes(path).__getitem__
    return lambda ids: b"".join(map(token, ids.tolist())).decode("utf-8", errors="replace")


def token_ids(text: str | Column, path: str) -> Column:
    """The token ids of each text, array<int>; null counts as empty and gives no ids."""

    def encoded(texts: pa.Array) -> pa.Array:
        own = encoder(path)
        ids = [own.encode(t.as_py()) for t in texts.cast(pa.binary())]
        ends = np.cumsum([0, *map(len, ids)], dtype="int32")
        values = np.concatenate([np.empty(0, "<u4"), *ids]).view("int32")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(encoded, batches)

    return encode(text_or_empty(text))


def decoded_text(ids: str | Column, path: str) -> Column:
    """The text of each array of token ids, special tokens included; null gives null."""

    def decoded(lists: pa.Array) -> pa.Array:
        own, values, ends = decoder(path), lists.values.to_numpy(), lists.offsets.to_numpy()
        texts = (own(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True))
        return pa.array((t if held else None for t, held in zip(texts, lists.is_valid().to_pylist(), strict=True)), pa.string())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(decoded, batches)

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids, the token ids of each whole text."""
    return docs.select(F.col(id_col).alias("doc_id"), token_ids(text_col, path).alias("ids"))


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the text that its ids stand for."""
    return encoded.withColumn("text", decoded_text("ids", path))
