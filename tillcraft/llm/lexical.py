"""Ranked lexical search: the documents that best match the words of each item.

Every document gets a sketch: its terms are hashed to cells, and a cell keeps the
largest impact among the terms that fall into it.  Looking up an item's terms in the
sketch can therefore only overestimate the document's score.  The documents with the
highest such bounds are scored exactly; the score that the k-th of them reaches is a
threshold, and only documents whose bound reaches it are scored after that.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.llm.automaton import WordMemory
from tillcraft.llm.batches import AT_ONCE, document_order, texts_of, written
from tillcraft.llm.windows import spread

# Bytes of item texts that are searched for at once; more are taken in blocks.
BLOCK_BYTES = 1 << 20

# Cells of a sketch; with fewer, more terms share one and bounds are looser.
CELLS = 1 << 18
# Documents that are scored first, for each one asked for; some of them may turn out to score little.
HEAD = 1.5
# An impact grows with the number of occurrences; a sketch keeps that number, up to this one.
MOST = 255
# No impact is larger.
TOP_IMPACT = 1_000_000
# Bounds that are summed up at once.
SUMMED = 1 << 21

# Terms are runs of digits, Latin letters and characters beyond ASCII; A-Z are lower-cased.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_HASHES = WordMemory(xxhash.xxh64_intdigest)


class Question(NamedTuple):
    """The items of one block by cell: cell ``c`` is asked for by the items at
    ``begin[c]`` to ``begin[c + 1]``, each with a weight."""

    begin: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    items: int


def cells_of(terms: Collection[bytes], cells: int) -> np.ndarray:
    """The cell that each term falls into."""
    return (np.fromiter(map(_HASHES.__getitem__, terms), np.uint64, len(terms)) % np.uint64(cells)).astype(np.int64)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return (text or "").encode().translate(FOLD).split()


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def norm(length: np.ndarray | int, documents: int, total: int):
    """A document's length relative to the mean, as a percentage of which half counts."""
    return 50 + (50 * length * documents) // max(total, 1)


def impact(times, norm):
    """What a term adds to a document's score for each unit of its weight."""
    return (1_000_000_000 * times) // (1000 * times + 20 * norm)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(start, AT_ONCE) for b in batches for start in range(0, len(b), AT_ONCE))


def _sketch(asked: dict[bytes, int], width: int):
    """One row for each document: its number of terms, the cells in use and their largest
    occurrences; one more for each task: how many documents hold each term asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(asked), np.int64)
        for batch in _slices(batches):
            lengths, cells, peaks = [], [], []
            for text in texts_of(batch.column(1)):
                words = terms_of(text)
                counts = Counter(words)
                lengths.append(len(words))
                held[[asked[term] for term in counts.keys() & asked.keys()]] += 1
                cell = cells_of(counts, width)
                times = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), MOST)
                order = np.lexsort((-times, cell))
                cell, times = cell[order], times[order]
                largest = np.diff(cell, prepend=-1) > 0
                cells.append(cell[largest].astype(np.uint32).tobytes())
                peaks.append(times[largest].astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(cells, pa.binary()), pa.array(peaks, pa.binary()),
                 pa.nulls(len(batch), pa.list_(pa.int64()))], names=["doc", "length", "cells", "peaks", "held"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.array([0]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()),
             pa.array([held.tolist()], pa.list_(pa.int64()))], names=["doc", "length", "cells", "peaks", "held"])
    return run


def _bounds(batch: pa.RecordBatch, question: Question, documents: int, total: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first document, upper bounds: documents x items) for a few documents at a time."""
    cells = [np.frombuffer(c.as_buffer(), np.uint32) for c in batch.column("cells")]
    owner = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    cell = np.concatenate([*cells, np.empty(0, np.uint32)]).astype(np.int64)
    times = np.frombuffer(b"".join(p.as_py() for p in batch.column("peaks")), np.uint8).astype(np.int64)
    asking = question.begin[cell + 1] - question.begin[cell]
    owner, cell, times, asking = (x[asking > 0] for x in (owner, cell, times, asking))
    norms = norm(batch.column("length").to_numpy(), documents, total)
    impacts = np.where(times < MOST, impact(times, norms[owner]), TOP_IMPACT).astype(np.float64)
    work = np.cumsum(np.bincount(owner, asking, len(cells)))
    first = 0
    while first < len(cells):
        done = work[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(work, done + SUMMED, "right")))
        mine = slice(*np.searchsorted(owner, [first, last]))
        at = spread(question.begin[cell[mine]], asking[mine])
        place = np.repeat(owner[mine] - first, asking[mine]) * question.items + question.item[at]
        sums = np.bincount(place, np.repeat(impacts[mine], asking[mine]) * question.weight[at], (last - first) * question.items)
        # Sums stay far below 2**53, where doubles hold integers exactly.
        yield first, sums.astype(np.int64).reshape(last - first, question.items)
        first = last


def _found(item: np.ndarray, doc: pa.Array, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), doc, pa.array(bound)], names=["item", "doc", "bound"])


FOUND = "item int, doc bigint, bound bigint"


def _best_bounds(question: Question, documents: int, total: int, k: int):
    """For each item the ``k`` documents of a task with the highest bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.ones(question.items, np.int64)
        held = [np.empty(0, np.int64) for _ in range(3)]
        no_id = -(1 << 63)

        def shorten() -> None:
            item, bound, doc = held
            order = np.lexsort((np.where(doc == no_id, (1 << 63) - 1, doc), -bound, item))
            item = item[order]
            begins = np.flatnonzero(np.diff(item, prepend=-1))
            nth = np.arange(len(item)) - np.repeat(begins, np.diff(np.append(begins, len(item))))
            kept = order[nth < k]
            full = order[nth == k - 1]
            floor[held[0][full]] = held[1][full]
            held[:] = [column[kept] for column in held]

        for batch in _slices(batches):
            docs = batch.column("doc").fill_null(no_id).to_numpy()
            for first, bounds in _bounds(batch, question, documents, total):
                row, item = np.nonzero(bounds >= floor)
                held[:] = [np.concatenate(pair) for pair in zip(held, (item, bounds[row, item], docs[first + row]))]
                if len(held[0]) > 4 * k * question.items:
                    shorten()
        shorten()
        item, bound, doc = held
        yield _found(item, pa.array(doc, mask=doc == no_id), bound)
    return run


def _reaching(question: Question, documents: int, total: int, threshold: np.ndarray, last: np.ndarray):
    """Documents whose bound exceeds an item's threshold, or equals it while their id is not behind ``last``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            order = batch.column("doc").fill_null((1 << 63) - 1).to_numpy()
            for first, bounds in _bounds(batch, question, documents, total):
                row, item = np.nonzero(bounds >= threshold)
                bound = bounds[row, item]
                near = (bound > threshold[item]) | (order[first + row] <= last[item])
                yield _found(item[near], batch.column("doc").take(pa.array(first + row[near])), bound[near])
    return run


def _score(asked: dict[bytes, int], weights: np.ndarray, wanted: list[list[int]], documents: int, total: int):
    """Exact scores of the documents of each row for the items in its list."""
    numbers = [frozenset(terms) for terms in wanted]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            items, rows, scores = [], [], []
            for row, (text, candidates) in enumerate(zip(texts_of(batch.column("text")), batch.column("items"))):
                words = terms_of(text)
                own = norm(len(words), documents, total)
                counts = Counter(words)
                parts = {asked[t]: int(weights[asked[t]]) * impact(counts[t], own) for t in counts.keys() & asked.keys()}
                for item in candidates.as_py():
                    items.append(item)
                    rows.append(row)
                    scores.append(sum(parts[t] for t in numbers[item] & parts.keys()))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), batch.column("doc").take(pa.array(rows, pa.int64())),
                                              pa.array(scores, pa.int64())], names=["item", "doc", "score"])
    return run


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), document_order("doc"))
    return (scored.where("score > 0").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))


def _search(docs: DataFrame, items: list[list[bytes]], k: int, cells: int) -> DataFrame:
    """(item, rank, doc, score) for items that are given as lists of terms."""
    spark = docs.sparkSession
    asked = {term: number for number, term in enumerate(sorted({t for terms in items for t in terms}))}
    wanted = [[asked[t] for t in terms] for terms in items]
    sketches = written(docs.mapInArrow(_sketch(asked, cells), "doc bigint, length bigint, cells binary, peaks binary, held array<bigint>"),
                       "sketches")
    documents, total = sketches.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(sketches.where("held is not null").select(F.posexplode("held").alias("term", "n"))
                   .groupBy("term").agg(F.sum("n")).collect())
    weights = np.array([weight(documents, holding.get(t, 0)) for t in range(len(asked))], np.int64)

    cell_of = cells_of(asked, cells)
    item = np.repeat(np.arange(len(wanted)), [len(w) for w in wanted])
    term = np.array([t for w in wanted for t in w], np.int64)
    by_cell = np.argsort(cell_of[term], kind="stable")
    question = Question(np.searchsorted(cell_of[term][by_cell], np.arange(cells + 1)), item[by_cell],
                        weights[term][by_cell].astype(np.float64), len(wanted))
    sketches = sketches.where("held is null").drop("held")

    def exactly(found: DataFrame) -> DataFrame:
        # Written, so that the join knows how small the candidates are and leaves the texts where they lie.
        candidates = written(found.groupBy("doc").agg(F.collect_set("item").alias("items")).withColumnRenamed("doc", "found"), "candidates")
        texts = docs.join(candidates, F.col("doc").eqNullSafe(F.col("found"))).select("doc", "text", "items")
        return texts.mapInArrow(_score(asked, weights, wanted, documents, total), "item int, doc bigint, score bigint")

    head = math.ceil(k * HEAD)
    highest = Window.partitionBy("item").orderBy(F.desc("bound"), document_order("doc"))
    heads = (sketches.mapInArrow(_best_bounds(question, documents, total, head), FOUND)
             .withColumn("nth", F.row_number().over(highest)).where(F.col("nth") <= head))
    threshold, last = np.ones(len(items), np.int64), np.full(len(items), (1 << 63) - 1)
    for row in _ranked(exactly(heads), k).where(F.col("rank") == k).select("item", "score", document_order("doc").alias("place")).collect():
        threshold[row["item"]], last[row["item"]] = row["score"], row["place"]
    return _ranked(exactly(sketches.mapInArrow(_reaching(question, documents, total, threshold, last), FOUND)), k)


def rank(documents: DataFrame, items: DataFrame, k: int = 50, text: str = "text", doc_id: str = "doc_id",
         item_id: str = "item_id", cells: int = CELLS) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Only documents with a score above zero count; of equal scores the smaller id comes
    first, null ids last.  Null and empty texts have no terms.  Documents that occur
    twice are ranked twice.  Items with one id are one item with all their terms, also
    those without an id.

    The items are searched for in blocks of about a megabyte of text, whatever their
    number; a block is what the driver and the tasks hold at once.
    """
    docs = documents.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    given = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    results = []
    for block in range(blocks):
        terms: dict = {}
        for row in given.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            terms.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        ids = list(terms)
        found = _search(docs, [sorted(terms[i]) for i in ids], k, cells)
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {given.schema['item_id'].dataType.simpleString()}")
        results.append(found.join(names, "item").select(F.col("item_id").alias(item_id), "rank", F.col("doc").alias(doc_id), "score"))
    whole = results[0]
    for result in results[1:]:
        whole = whole.unionAll(result)
    return whole
