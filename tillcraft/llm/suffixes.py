"""Removal of byte strings that occur in earlier documents, by sorting suffixes.

Suffixes start at anchors, so there are far fewer than bytes.  A suffix carries the
bytes in front of it that its windows reach back to.  Sampled splitters deal the
suffixes out by their leading bytes, each bucket sorts its own, and suffixes that
belong together end up side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.llm import sketch, windows
from tillcraft.llm.batches import apart, texts_of, with_columns, written

# A window's anchor is one of its runs of this share of its bytes.
GRAM_SHARE = 0.4

# The sketch that leaves out anchors that occur once: two rows of 2**27 cells, 32 MB
# once merged.  When the corpus has far more anchors than cells, more suffixes are
# sorted; results stay exact.
SKETCH_ROWS, SKETCH_BITS = 2, 27

# Documents whose suffixes the splitters between buckets are chosen from, and the
# leading bytes of a suffix that a splitter compares.
SPLITTER_DOCUMENTS = 2_000
LEADING = 32

# Bytes of text whose suffixes one bucket sorts.  They are sorted in memory and take many
# times as much there, so a longer corpus gets more buckets, not larger ones.
BUCKET_BYTES = 4 << 20

DECIDED = ["place", "text", "start", "size", "anchor", "window"]

# A random number for each byte value (splitmix64 of 1 to 256).
_SEQUENCE = np.arange(1, 257, dtype=np.uint64) * windows.BASE
_SEQUENCE = (_SEQUENCE ^ (_SEQUENCE >> np.uint64(30))) * windows.MIX
BYTE_HASHES = _SEQUENCE ^ (_SEQUENCE >> np.uint64(27))


def byte_hashes(text: str) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(text.encode(), np.uint8)]


def eight_byte_characters(strings: pa.Array) -> np.ndarray:
    """Byte strings as rows of big-endian 64-bit numbers, filled up with zeros."""
    strings = strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings
    ends = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    sizes, data = np.diff(ends), np.frombuffer(strings.buffers()[2], np.uint8)
    width = -(-max(int(sizes.max(initial=0)), 1) // 8) * 8
    table = np.zeros((len(sizes), width), np.uint8)
    table[np.repeat(np.arange(len(sizes)), sizes), windows.spread(np.zeros_like(sizes), sizes)] = data[ends[0]:ends[-1]]
    return table.view(">u8").astype(np.uint64)


def multikey_quicksort(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order of the rows, number of the group of equal rows at each place of it).

    Rows are sorted by their first character; only runs of equal ones are sorted on
    by the next.
    """
    n = len(characters)
    order, begins = np.arange(n), np.zeros(n, bool)
    begins[:1] = True
    for column in range(characters.shape[1]):
        group = np.cumsum(begins)
        tied = np.flatnonzero(~(begins & np.append(begins[1:], True))) if n else order
        if not len(tied):
            break
        keys = characters[order[tied], column]
        inner = np.argsort(keys) if not column else np.lexsort((keys, group[tied]))
        order[tied], keys = order[tied][inner], keys[inner]
        begins[tied[1:]] |= (keys[1:] != keys[:-1]) & (tied[1:] == tied[:-1] + 1)
    return order, np.cumsum(begins)


def gram_hashes(strings: pa.Array, gram: int) -> np.ndarray:
    """Hash of the first ``gram`` bytes of each string."""
    begins = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings)]
    data, result = np.frombuffer(strings.buffers()[2], np.uint8), np.zeros(len(strings), np.uint64)
    for shift in range(gram):
        result = result * windows.BASE + BYTE_HASHES[data[begins + shift]]
    return result


def as_spans(table: pa.Table, stretch: np.ndarray, nth: np.ndarray) -> pa.RecordBatch:
    """Windows of stretches as rows without hashes; windows side by side make one row."""
    begins = np.ones(len(stretch), bool)
    begins[1:] = (stretch[1:] != stretch[:-1]) | (nth[1:] != nth[:-1] + 1)
    first = np.flatnonzero(begins)
    rows = table.select(["place", "text", "start"]).take(pa.array(stretch[first])).combine_chunks()
    n = len(first)
    return pa.RecordBatch.from_arrays(
        [rows.column("place").combine_chunks(), rows.column("text").combine_chunks(),
         pa.array(rows.column("start").to_numpy() + nth[first]), pa.array(np.diff(np.append(first, len(stretch)))),
         pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names=DECIDED)


def sort_bucket(table: pa.Table, window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Sort one bucket of suffixes and find the windows that a smaller document in it has too.

    Suffixes with one anchor are side by side.  Of equal ones, those outside the
    smallest document go whole; the windows of the others are compared if there are
    different suffixes with their anchor.  The first and the last anchor may go on in
    the next bucket: what is left of their windows is returned with hashes, to be
    compared across buckets.
    """
    suffix, before = (table.column(name).combine_chunks() for name in ("suffix", "before"))
    lengths = np.column_stack([pc.binary_length(x).to_numpy().astype(np.uint64) for x in (suffix, before)])
    order, group = multikey_quicksort(np.column_stack([eight_byte_characters(suffix), eight_byte_characters(before),
                                                       lengths]))
    place, anchor = table.column("place").to_numpy()[order], gram_hashes(suffix, gram)[order]
    size = table.column("size").to_numpy()[order]
    begins = np.flatnonzero(np.diff(group, prepend=0))
    whole = place > np.repeat(np.minimum.reduceat(place, begins), np.diff(np.append(begins, len(place))))
    yield as_spans(table, np.repeat(order[whole], size[whole]), windows.spread(np.zeros_like(size[whole]), size[whole]))

    families = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    members = np.diff(np.append(families, len(anchor)))
    edge = np.zeros(len(families), bool)
    edge[[0, -1]] = True
    compared = np.repeat(edge | (group[families] != group[families + members - 1]), members) & ~whole
    edge, place, anchor, size, order = (x[compared] for x in (np.repeat(edge, members), place, anchor, size, order))
    if not len(order):
        return
    chosen = pa.array(order)
    hashes = window_hashes(before.take(chosen).to_pylist(), suffix.take(chosen).to_pylist(), window)
    stretch, nth = np.repeat(np.arange(len(order)), size), windows.spread(np.zeros_like(size), size)
    keys = hashes ^ anchor[stretch]
    by_key = np.argsort(keys)
    same = np.flatnonzero(np.concatenate([[True], keys[by_key][1:] != keys[by_key][:-1]]))
    first = np.repeat(np.minimum.reduceat(place[stretch][by_key], same), np.diff(np.append(same, len(keys))))
    smallest = np.empty(len(keys), np.int64)
    smallest[by_key] = first
    repeated = place[stretch] > smallest
    yield as_spans(table, order[stretch[repeated]], nth[repeated])

    left = edge[stretch] & ~repeated
    rows = table.select(["place", "text", "start"]).take(pa.array(order[stretch[left]]))
    yield pa.RecordBatch.from_arrays(
        [rows.column("place").combine_chunks(), rows.column("text").combine_chunks(),
         pa.array(rows.column("start").to_numpy() + nth[left]), pa.array(np.ones(left.sum(), np.int64)),
         pa.array(anchor[stretch[left]].view(np.int64)), pa.array(hashes[left].view(np.int64))], names=DECIDED)


def window_hashes(before: list[bytes], suffix: list[bytes], window: int) -> np.ndarray:
    """Hashes of all windows of each stretch of bytes, one after the other."""
    sizes = np.array([len(b) + len(s) for b, s in zip(before, suffix)], np.int64)
    data = np.frombuffer(b"".join(x for pair in zip(before, suffix) for x in pair), np.uint8)
    inside = windows.spread(np.cumsum(sizes) - sizes, sizes - window + 1)
    return windows.mixed(windows.rolling(BYTE_HASHES[data], window))[inside]


def _as_bytes(places: np.ndarray) -> list[bytes]:
    return [p.to_bytes(8, "big") for p in (places.astype(np.uint64) ^ np.uint64(1 << 63)).tolist()]


def remove_repeats(df: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = 50) -> DataFrame:
    """``df`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes (null: none).  A byte goes if a string of ``window`` bytes
    covers it that also starts in a document with a smaller id; strings are judged
    on the input and never cross documents.  ``n_spans`` counts the removed runs.
    Null ids come last; rows with the same id count as one document.
    """
    return apart(df, [text, doc_id], lambda documents: _cut(documents, text, doc_id, window))


def bucket_count(df: DataFrame, text: str, bucket_bytes: int = BUCKET_BYTES) -> int:
    """How many buckets the suffixes of ``text`` are dealt to."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // bucket_bytes))


def _cut(df: DataFrame, text: str, doc_id: str, window: int) -> DataFrame:
    gram = max(1, int(window * GRAM_SHARE))
    documents = windows.with_place(df, doc_id, text).withColumn("text_", F.col(text))
    spark = df.sparkSession
    buckets = bucket_count(df, text)

    def chunks(texts: pa.Array) -> Iterator[windows.Chunk]:
        return windows.chunks(map(byte_hashes, texts_of(texts)), window)

    def sketched(texts: pa.Array) -> np.ndarray:
        found = [np.empty(0, np.uint64)]
        for chunk in chunks(texts):
            grams, _, places = windows.anchors(chunk, window, gram)
            found.append(grams[places])
        return np.concatenate(found)

    flags = spark.sparkContext.broadcast(sketch.repeated_cells(df, text, sketched, SKETCH_ROWS, SKETCH_BITS))

    def suffixes(splitters: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from batch_suffixes(batch, splitters)
        return run

    def batch_suffixes(batch: pa.RecordBatch, splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
        place, text_sum = (batch.column(name).to_numpy() for name in ("place", "text_sum"))
        encoded = [t.encode() for t in texts_of(batch.column("text_"))]
        for chunk in windows.chunks((BYTE_HASHES[np.frombuffer(t, np.uint8)] for t in encoded), window):
            grams, least, anchors = windows.anchors(chunk, window, gram)
            found = windows.stretches(chunk, least, window)
            again = sketch.may_repeat(found.anchor, flags.value, SKETCH_BITS)
            if not again.any():
                continue
            anchor, begin, size = (column[again] for column in found)
            number, start = windows.origin(chunk, begin)
            # The anchor's first place in the stretch's first window.
            nth = np.searchsorted(anchors, begin)
            while (other := np.flatnonzero(grams[anchors[nth]] != anchor)).size:
                nth[other] += 1
            at = (anchors[nth] - begin + start).tolist()
            before, suffix = [], []
            for n, s, a, e in zip(number.tolist(), start.tolist(), at, (start + size + window - 1).tolist()):
                before.append(encoded[n][s:a])
                suffix.append(encoded[n][a:e])
            order = place[number]
            keys = np.array([s[:LEADING].ljust(LEADING, b"\0") + p for s, p in zip(suffix, _as_bytes(order))],
                            f"S{LEADING + 8}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(splitters, keys, "right").astype(np.int32)), pa.array(order),
                 pa.array(text_sum[number]), pa.array(start), pa.array(size), pa.array(suffix, pa.binary()),
                 pa.array(before, pa.binary())], names=["bucket", *DECIDED[:4], "suffix", "before"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            yield from sort_bucket(pa.Table.from_batches(held), window, gram)

    columns = "place bigint, text int, start bigint, size bigint"
    keyed = f"bucket int, {columns}, suffix binary, before binary"
    rows = documents.select("place", "text_sum", "text_")
    sample = (rows.orderBy(F.xxhash64("place"), "place").limit(SPLITTER_DOCUMENTS)
              .mapInArrow(suffixes(np.empty(0, f"S{LEADING + 8}")), keyed)
              .select("place", F.substring("suffix", 1, LEADING).alias("leading")).toArrow())
    leading = sample.column("leading").to_pylist()
    keys = np.sort(np.array([s.ljust(LEADING, b"\0") + p for s, p in zip(leading, _as_bytes(sample.column("place").to_numpy()))],
                            f"S{LEADING + 8}"))
    splitters = keys[np.arange(1, buckets) * len(keys) // buckets] if len(keys) else keys
    decided = written(rows.mapInArrow(suffixes(splitters), keyed).repartitionById(buckets, F.col("bucket"))
                      .mapInArrow(sort, f"{columns}, anchor bigint, window bigint"), "suffixes", release=True)
    flags.destroy()
    across = decided.where("window is not null").drop("size")
    spans = decided.where("window is null").select(DECIDED[:4]).unionAll(
        windows.repeated_windows(across, lambda: F.col("place")))

    def compute(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        kept, counts = [], []
        for value, cut in zip(texts_of(texts), spans):
            data, removed, runs = value.encode(), 0, 0
            length = len(data)
            if cut.is_valid:
                gone = windows.covered(length, window, *windows.span_arrays(cut))
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                removed, runs = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            kept.append(data)
            counts.append((length, removed, runs))
        return [pa.array(kept, pa.binary()), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3))]

    return with_columns(windows.attach_spans(documents, spans),
                        "kept_bytes binary, n_bytes bigint, n_removed bigint, n_spans bigint",
                        [text, "spans"], compute).drop("place", "text_sum", "text_", "spans")
