"""A count-min sketch of hashes, built from the sketches of all batches.

Its size is a fixed parameter.  Estimates are never too low, so a hash estimated to
occur once does occur once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The sketch is cut into slices of this many cells; a slice is merged in one task.
SLICE_BITS = 22


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each hash in one row of the sketch."""
    factor = np.uint64((0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)[row])
    return (hashes * factor) >> np.uint64(64 - bits)


def _pack(inside: np.ndarray) -> bytes:
    """Sorted cells of a slice in two bytes each, after the number of cells in each run of 65,536."""
    blocks = np.bincount(inside >> 16, minlength=1 << (SLICE_BITS - 16)).astype(np.uint32)
    return blocks.tobytes() + inside.astype(np.uint16).tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    runs = 1 << (SLICE_BITS - 16)
    blocks = np.frombuffer(packed.as_buffer(), np.uint32, runs)
    low = np.frombuffer(packed.as_buffer(), np.uint16, offset=4 * runs)
    return np.repeat(np.arange(runs) << 16, blocks) + low


def _partial(hashes: np.ndarray, rows: int, bits: int) -> pa.RecordBatch:
    """The sketch of one batch: for each slice the cells in use, and those used twice or more."""
    places, used, repeated = [], [], []
    for row in range(rows):
        found = np.sort(cells(hashes, row, bits))
        new = np.concatenate([[True], found[1:] != found[:-1]]) if len(found) else np.empty(0, bool)
        single = found[new]
        counts = np.diff(np.append(np.flatnonzero(new), len(found)))
        slices = single >> np.uint64(SLICE_BITS)
        for number in np.unique(slices):
            mine = slice(*np.searchsorted(slices, [number, number + 1]))
            inside = (single[mine] & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint32)
            places.append((row << (bits - SLICE_BITS)) + int(number))
            used.append(_pack(inside))
            repeated.append(_pack(inside[counts[mine] > 1]))
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(used, pa.binary()),
                                       pa.array(repeated, pa.binary())], names=["place", "used", "repeated"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partial sketches of each slice; what remains is one bit a cell: used more than once."""
    place, counts = None, np.zeros(1 << SLICE_BITS, np.uint8)

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])],
                                          names=["place", "repeated"])

    for batch in batches:
        for number, used, repeated in zip(batch.column("place").to_pylist(), batch.column("used"), batch.column("repeated")):
            if number != place:
                if place is not None:
                    yield result()
                place, counts = number, np.zeros(1 << SLICE_BITS, np.uint8)
            for column in (used, repeated):
                inside = _unpack(column)
                counts[inside] = np.minimum(counts[inside] + 1, 2)
    if place is not None:
        yield result()


def repeated_cells(df: DataFrame, column: str, hashes: Callable[[pa.Array], np.ndarray],
                   rows: int, bits: int) -> list[bytes]:
    """For each row of the sketch, a bit for each cell that two hashes or more fall in.

    ``hashes`` turns a batch of ``column`` into hashes.  The result has
    ``rows * 2 ** bits / 8`` bytes, whatever the input.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _partial(hashes(batch.column(column)), rows, bits)

    slices = 1 << (bits - SLICE_BITS)
    merged = (df.select(column).mapInArrow(run, "place int, used binary, repeated binary")
              .repartition("place").sortWithinPartitions("place")
              .mapInArrow(_merge, "place int, repeated binary"))
    whole = [bytearray(slices << (SLICE_BITS - 3)) for _ in range(rows)]
    for place, part in merged.toLocalIterator():
        row, number = divmod(place, slices)
        start = number << (SLICE_BITS - 3)
        whole[row][start:start + len(part)] = part
    return [bytes(row) for row in whole]


def may_repeat(hashes: np.ndarray, sketch: list[bytes], bits: int) -> np.ndarray:
    """Whether each hash is estimated to occur more than once."""
    result = np.ones(len(hashes), bool)
    for row, flags in enumerate(sketch):
        cell = cells(hashes, row, bits)
        byte = np.frombuffer(flags, np.uint8)[cell >> np.uint64(3)]
        result &= (byte >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
    return result
