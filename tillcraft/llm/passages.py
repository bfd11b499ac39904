"""Removal of word passages that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm import sketch, windows
from tillcraft.llm.automaton import WordMemory
from tillcraft.llm.batches import apart, texts_of, with_columns, written

# A window's anchor is one of its runs of this share of its words.
GRAM_SHARE = 0.4

# The sketch: two rows of 2**27 cells, 32 MB once merged.  When the corpus has far
# more anchors than cells, more windows are estimated repeated; results stay exact.
SKETCH_ROWS, SKETCH_BITS = 2, 27

_HASHES = WordMemory(xxhash.xxh64_intdigest)


def word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def _place():
    return F.struct("place", "start", "text")


def remove_repeats(df: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = 20) -> DataFrame:
    """``df`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` consecutive words covers it whose words
    also start earlier: in a document with a smaller id, or before it in the same
    one.  Windows are judged on the input.  Kept words are joined by one space.

    First all batches sketch how often anchors occur; the merged sketch can only
    overestimate.  Then windows whose anchor is estimated to repeat are grouped
    exactly; the others occur once.  Null texts have no words.  Null ids come last;
    rows with the same id count as one place, so equal rows are treated alike.
    """
    return apart(df, [text, doc_id], lambda documents: _cut(documents, text, doc_id, window))


def _cut(df: DataFrame, text: str, doc_id: str, window: int) -> DataFrame:
    gram = max(1, int(window * GRAM_SHARE))
    documents = windows.with_place(df, doc_id, text)

    def chunks(texts: pa.Array) -> Iterator[windows.Chunk]:
        return windows.chunks(map(word_hashes, texts_of(texts)), window)

    def sketched(texts: pa.Array) -> np.ndarray:
        found = [np.empty(0, np.uint64)]
        for chunk in chunks(texts):
            grams, _, places = windows.anchors(chunk, window, gram)
            found.append(grams[places])
        return np.concatenate(found)

    flags = df.sparkSession.sparkContext.broadcast(
        sketch.repeated_cells(df, text, sketched, SKETCH_ROWS, SKETCH_BITS))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(text)):
                _, least, _ = windows.anchors(chunk, window, gram)
                found = windows.stretches(chunk, least, window)
                again = sketch.may_repeat(found.anchor, flags.value, SKETCH_BITS)
                if not again.any():
                    continue
                anchor, place, size = (column[again] for column in found)
                hashes = windows.mixed(windows.rolling(chunk.symbols, window))[windows.spread(place, size)]
                nth = windows.spread(np.zeros_like(size), size).astype(np.uint64)
                content = np.add.reduceat(hashes * (2 * nth + np.uint64(1)), np.cumsum(size) - size)
                number, start = windows.origin(chunk, place)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("place").take(pa.array(number)), batch.column("text_sum").take(pa.array(number)),
                     pa.array(anchor.view(np.int64)), pa.array(start), pa.array(size), pa.array(content.view(np.int64)),
                     windows.lists(hashes.view(np.int64), size)],
                    names=["place", "text", "anchor", "start", "size", "content", "windows"])

    found = written(documents.select("place", "text_sum", text).mapInArrow(
        stretches, "place bigint, text int, anchor bigint, start bigint, size bigint, "
                   "content bigint, windows array<bigint>"), "stretches")

    # A stretch whose windows all occur in the same order at an earlier place goes whole.
    firsts = written(found.groupBy("anchor", "content")
                     .agg(F.min(_place()).alias("first"), F.count("*").alias("n"),
                          F.max(F.size(F.array_distinct("windows")) < F.col("size")).alias("loops")), "firsts")
    copies = (found.select("place", "text", "anchor", "content", "start", "size")
              .join(firsts.where("n > 1").select("anchor", "content", "first"), ["anchor", "content"])
              .where(_place() > F.col("first")).select("place", "text", "start", "size"))

    # Of the first ones, those that share an anchor may still share single windows.
    shared = firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).where("n > 1 or loops")
    undecided = (found.join(firsts.select("anchor", "content", "first"), ["anchor", "content"])
                 .where(_place() == F.col("first")).join(shared.select("anchor"), "anchor", "left_semi")
                 .select("place", "text", "anchor", "start", F.posexplode("windows").alias("nth", "window"))
                 .select("place", "text", "anchor", (F.col("start") + F.col("nth")).alias("start"), "window"))
    spans = copies.unionAll(windows.repeated_windows(written(undecided, "windows"), _place))

    def compute(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        kept, counts, removed = [], [], []
        for value, gone in zip(texts_of(texts), spans):
            words = value.encode().split()
            if gone.is_valid:
                gone = windows.covered(len(words), window, *windows.span_arrays(gone))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]))
                removed.append(int(gone.sum()))
            else:
                kept.append(b" ".join(words))
                removed.append(0)
            counts.append(len(words))
        return [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]

    return with_columns(windows.attach_spans(documents, spans), "kept_text string, n_words bigint, n_removed bigint",
                        [text, "spans"], compute).drop("place", "text_sum", "spans")
