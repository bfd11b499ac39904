"""Byte-pair encoding, decoding and token counts of whole texts."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame

from tillcraft.llm.automaton import tokenizer
from tillcraft.llm.batches import texts_of, with_columns


def read_vocabulary(path: str | None = None) -> str:
    """A word tokenizer's JSON description; by default ``word_bpe_49k.json`` in
    the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of every whole text, packed as little-endian
    unsigned 32-bit integers.

    Null and empty texts have no ids.  Long texts are encoded whole.  A column
    that is already named ``ids`` is replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        words = tokenizer(vocabulary)
        return [pa.array([words.encode(t) for t in texts_of(texts)], pa.binary())]

    return with_columns(df, f"`{ids}` binary", [text], compute)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that packed token ids stand for: the label of each id,
    separated by spaces, special tokens included.  Null ids give the empty text."""
    def compute(packed: pa.Array) -> list[pa.Array]:
        words = tokenizer(vocabulary)
        return [pa.array([words.decode(value.as_py() or b"") for value in packed], pa.string())]

    return with_columns(df, f"`{text}` string", [ids], compute)


def prefix_token_counts(df: DataFrame, vocabulary: str, text: str = "text",
                        counts: str = "prefix_tokens") -> DataFrame:
    """``df`` with the exact token count of every prefix of each text.

    Element i counts the tokens of the first i + 1 characters of the text in
    composed form (NFC), encoded on their own.  Null and empty texts have no
    prefixes.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        words = tokenizer(vocabulary)
        return [pa.array([words.prefix_counts(t) for t in texts_of(texts)], pa.list_(pa.int64()))]

    return with_columns(df, f"`{counts}` array<bigint>", [text], compute)


def token_budget(df: DataFrame, vocabulary: str, limit: int, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, and with ``n_chars_within``: how many characters of
    the composed text can stay if it may have ``limit`` tokens at most.

    Every word has a table with the exact count at each of its prefixes.  Their last
    entries give the counts at the ends of words, and the table of the word that
    crosses the limit says where the text has to stop; nothing is encoded.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        words = tokenizer(vocabulary)
        found = [words.budget(t, limit) for t in texts_of(texts)]
        return [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)]

    return with_columns(df, "n_tokens bigint, n_chars_within bigint", [text], compute)
