"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in most of their bytes.  An inverted
index over byte positions therefore finds every pair that can be near: two
fingerprints meet under a key of three positional bytes, their shared positional
bytes are counted, pairs below the guaranteed minimum go, and the bit distance
decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.batches import apart, document_order, texts_of, with_columns, written
from tillcraft.llm.components import connected_components

SEED = 42
POSITIONS = 8

# Fingerprints of one key that are compared in one piece; larger keys are dealt out
# as pairs of blocks of about this size.
BLOCK = 2048


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as a-z.  A text with fewer words has one shingle of all its words; a
    text without words has the fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[start:start + 8192].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(df: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``df`` with the text's SimHash in ``fingerprint``, as a signed 64-bit number."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t, shingle_words) for t in texts_of(texts)], np.uint64)
        return [pa.array(found.view(np.int64))]

    return with_columns(df, "fingerprint bigint", [text], compute)


def key_positions() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four positions hold one of them.

    The positions form three groups; a triple lies within one group, or has two
    positions in one group and the third in the next (Turan's construction).
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def chosen(triple: tuple[int, ...]) -> bool:
        groups = sorted(group[p] for p in triple)
        return len(set(groups)) == 1 or any(groups.count(g) == 2 and groups.count((g + 1) % 3) == 1 for g in range(3))

    return [t for t in combinations(range(POSITIONS), 3) if chosen(t)]


def index_keys(column: str = "fingerprint"):
    """Array of the index keys of a fingerprint: three positional bytes and which three."""
    keys = []
    for number, triple in enumerate(key_positions()):
        mask = sum(0xFF << (8 * p) for p in triple)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col(column).bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def links(unit: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near fingerprints that connect what is connected within each unit.

    ``unit`` is sorted.  Every pair in a unit is compared, but a pair is returned
    only if the pairs before it have not connected its ends.
    """
    n, root, distance = len(unit), np.arange(len(unit)), 1
    active, ends = np.arange(n), ([], [])
    while True:
        active = active[active + distance < n]
        active = active[unit[active] == unit[active + distance]]
        if not len(active):
            return prints[np.array(ends[0], int)], prints[np.array(ends[1], int)]
        differing = prints[active] ^ prints[active + distance]
        shared = (differing.view(np.uint8).reshape(-1, POSITIONS) == 0).sum(1)
        near = active[(shared >= POSITIONS - max_bits) & (np.bitwise_count(differing) <= max_bits)]
        near = near[root[near] != root[near + distance]]
        if len(near):
            for a in near.tolist():
                x, y = a, a + distance
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    ends[0].append(a)
                    ends[1].append(a + distance)
            while (root != root[root]).any():
                root = root[root]
        distance += 1


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all those within ``max_bits``.

    ``prints`` has one row for each distinct ``fingerprint``.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    index = prints.select("fingerprint", F.explode(index_keys()).alias("key"))
    sizes = index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(F.col("fingerprint")), blocks).cast("int")
    units = (index.join(sizes, "key")
             .select("fingerprint", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("unit")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(unit, print_):
            a, b = links(unit, print_, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        unit, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            unit = np.concatenate([unit, batch.column("unit").to_numpy()])
            held = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(unit, unit[-1])) if len(unit) else 0
            if whole:
                yield result(unit[:whole], held[:whole])
                unit, held = unit[whole:], held[whole:]
        yield result(unit, held)

    return (units.repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def near_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row for each document: its id, ``fingerprint``, ``component_id`` and more.

    Two documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; a component is all that links reach, and its id is the smallest document
    id in it, null if no document in it has an id.  Texts without words share the
    fingerprint zero and so one component.  Repeated rows are returned as often as
    they occur.  ``component_print``, the smallest fingerprint, tells components
    without ids apart; ``text_sum``, a hash of the text, does so for rows with one id.
    """
    documents = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = written(fingerprints(documents, "text", shingle_words)
                     .select("doc_id", "fingerprint", F.xxhash64("text").alias("text_sum")), "fingerprints")
    firsts = written(prints.groupBy("fingerprint").agg(F.min(document_order()).alias("first")), "fingerprint-firsts")
    linked = connected_components(near_pairs(firsts.select("fingerprint"), max_bits), "a", "b")
    labelled = (firsts.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
                .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component_print")))
    smallest = labelled.groupBy("component_print").agg(F.min("first").alias("smallest"))
    component = F.when(F.col("smallest") < (1 << 63) - 1, F.col("smallest"))
    return (prints.join(labelled.join(smallest, "component_print"), "fingerprint")
            .select("doc_id", "fingerprint", component.alias("component_id"), "component_print", "text_sum"))


def first_of_each_component(df: DataFrame, text: str = "text", doc_id: str = "doc_id",
                            shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``df`` for each component of near-duplicates: the one with the smallest id.

    A row without an id stays only if its component has no other; of repeated rows one
    stays, and of different texts with one id the one with the smaller hash.
    """
    groups = near_duplicates(df, text, doc_id, shingle_words, max_bits)
    chosen = (groups.groupBy("component_print")
              .agg(F.min(F.struct(document_order().alias("place"), "text_sum")).alias("first")).select("first.*"))

    def choose(documents: DataFrame) -> DataFrame:
        keyed = documents.withColumns({"place": document_order(doc_id), "text_sum": F.xxhash64(text)})
        return keyed.join(chosen, ["place", "text_sum"], "left_semi").dropDuplicates(["place", "text_sum"]).drop("place", "text_sum")

    return apart(df, [text, doc_id], choose)
