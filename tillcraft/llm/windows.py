"""Finding repeated windows of symbols without shuffling every window.

The anchor of a window is the smallest hash among the short grams inside it.  Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a text
falls into stretches of consecutive windows with one anchor each.  Only stretches
whose anchor occurs more than once need a closer look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.batches import document_order

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)

# Symbols that are handled at once: few enough for a processor's cache.
AT_ONCE = 1 << 16
# The longest stretch, in windows.
LONGEST = 64


class Chunk(NamedTuple):
    """Symbols of several texts, or of part of a long one, side by side.

    ``text``, ``offset`` and ``begin`` say for each piece which text it is from,
    where in the text it starts, and where in the chunk.
    """

    symbols: np.ndarray
    text: np.ndarray
    offset: np.ndarray
    begin: np.ndarray


class Stretches(NamedTuple):
    """Consecutive windows with one anchor: the anchor, the place in the chunk, the number of windows."""

    anchor: np.ndarray
    place: np.ndarray
    size: np.ndarray


def power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(BASE), exponent, 1 << 64))


def rolling(symbols: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every run of ``length`` symbols (random 64-bit numbers)."""
    result, done, block, size = None, 0, symbols, 1
    while True:
        if length & size:
            if result is None:
                result = block
            else:
                count = len(block) - done
                result = result[:count] * power(size) + block[done:done + count]
            done += size
        if done == length:
            return result[:max(0, len(symbols) - length + 1)]
        block = block[:-size] * power(size) + block[size:] if len(block) > size else block[:0]
        size *= 2


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[:size - width], values[width - size:]) if size < width else values


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def chunks(texts: Iterable[np.ndarray], window: int) -> Iterator[Chunk]:
    """All texts with a window; every window lies in exactly one piece of one chunk."""
    held, marks, total = [], [], 0
    for number, symbols in enumerate(texts):
        for offset in range(0, len(symbols) - window + 1, AT_ONCE):
            piece = symbols[offset:offset + AT_ONCE + window - 1]
            if held and total + len(piece) > AT_ONCE:
                yield Chunk(np.concatenate(held), *np.array(marks).T)
                held, marks, total = [], [], 0
            held.append(piece)
            marks.append((number, offset, total))
            total += len(piece)
    if held:
        yield Chunk(np.concatenate(held), *np.array(marks).T)


def crossing(chunk: Chunk, window: int) -> np.ndarray:
    """The windows of a chunk that run from one piece into the next."""
    return spread(chunk.begin[1:] - window + 1, np.full(len(chunk.begin) - 1, window - 1))


def anchors(chunk: Chunk, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram hashes, anchor of each window, places that are an anchor).

    Two equal windows have their anchor at two different places.
    """
    width = window - gram + 1
    grams = mixed(rolling(chunk.symbols, gram))
    least = sliding(grams, width, np.minimum)
    least[crossing(chunk, window)] = 0
    edge = np.zeros(width - 1, np.uint64)
    reach = sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    return grams, least, np.flatnonzero(grams == reach)


def stretches(chunk: Chunk, least: np.ndarray, window: int) -> Stretches:
    """The windows of a chunk as stretches with one anchor."""
    begins = np.concatenate([[True], least[1:] != least[:-1]])
    begins[chunk.begin] = True
    begins[chunk.begin[1:] - window + 1] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(least)))
    inside = np.ones(len(least), bool)
    inside[crossing(chunk, window)] = False
    starts, sizes = starts[inside[starts]], sizes[inside[starts]]
    if sizes.max() > LONGEST:
        parts = -(-sizes // LONGEST)
        nth = spread(np.zeros_like(parts), parts)
        starts = np.repeat(starts, parts) + nth * LONGEST
        sizes = np.minimum(np.repeat(sizes, parts) - nth * LONGEST, LONGEST)
    return Stretches(least[starts], starts, sizes)


def origin(chunk: Chunk, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, position in it) of places in a chunk."""
    piece = np.searchsorted(chunk.begin, places, "right") - 1
    return chunk.text[piece], places - chunk.begin[piece] + chunk.offset[piece]


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow list column whose rows take ``sizes`` values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(values))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each stretch, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)


def repeated_windows(single: DataFrame, place: Callable[[], Column]) -> DataFrame:
    """Windows that also occur at a smaller place: ``place``, ``text``, ``start`` and ``size`` (1).

    ``single`` has one row for each window: where it is, and its ``anchor`` and
    ``window`` hash.  ``place`` orders the occurrences of a window.  The smallest one
    is summed up before it is shuffled, and a join that adaptive execution can split
    brings it back, so a window that very many texts share does not end in one task.
    """
    first = (single.groupBy("anchor", "window").agg(F.min(place()).alias("first"), F.max(place()).alias("last"))
             .where("first < last").drop("last"))
    return (single.join(first, ["anchor", "window"]).where(place() > F.col("first"))
            .select("place", "text", "start", F.lit(1).cast("bigint").alias("size")))


def covered(length: int, window: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of ``length`` symbols the windows starting in the given stretches cover."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def with_place(df: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``df`` with ``place``, the order of its documents, and ``text_sum``, which tells texts with one id apart."""
    return df.withColumns({"place": document_order(doc_id), "text_sum": F.hash(text)})


def attach_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with the array ``spans`` of the stretches to remove: start * 128 + size."""
    gathered = (spans.groupBy("place", "text")
                .agg(F.collect_list(F.shiftleft("start", 7) + F.col("size")).alias("spans"))
                .withColumnsRenamed({"place": "span_place", "text": "span_text"}))
    return documents.join(gathered, (documents["place"] == gathered["span_place"])
                          & (documents["text_sum"] == gathered["span_text"]), "left").drop("span_place", "span_text")


def span_arrays(spans: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """(starts, sizes) of one document's spans."""
    packed = spans.values.to_numpy(zero_copy_only=False)
    return packed >> 7, packed & 127
