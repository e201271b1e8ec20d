"""A fixed-size bitmap of hashes, built on the cluster and sent to every task.

The bitmap only rules hashes out: a set bit may stand for another hash, so
whatever passes is checked again by an exact join.  Its size is a parameter
that does not grow with the data; more data only lets more hashes through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BITS = 10  # the leading bits of a hash name its slice of the bitmap
FLUSH = 1 << 20  # hashes gathered before they are sent

_SCHEMA = pa.schema([("slice", pa.int32()), ("content", pa.binary())])


class HashFilter:
    def __init__(self, bits: int):
        self.bits = bits
        self.map = np.zeros(1 << (bits - 3), np.uint8)

    def __contains__(self, value: int) -> bool:
        return bool(self.passes(np.array([value], np.uint64))[0])

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.bits)
        return (self.map[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _sliced(hashes: np.ndarray) -> pa.RecordBatch:
    """Sorted hashes as one row per slice."""
    slices = (hashes >> np.uint64(64 - SLICE_BITS)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(slices)) + 1
    parts = np.split(hashes, cuts)
    return pa.record_batch([pa.array(slices[np.r_[0, cuts]], pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], schema=_SCHEMA)


def _gather(found: Callable[[pa.RecordBatch], Iterator[np.ndarray]]):
    """Send each task's distinct hashes, twice if the task met them more than once."""

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        return _sliced(np.repeat(values, np.minimum(counts, 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes in found(batch):
                if len(hashes):
                    held.append(hashes)
                    size += len(hashes)
                if size >= FLUSH:
                    yield send(held)
                    held, size = [], 0
        if size:
            yield send(held)

    return run


def _to_bits(bits: int, repeated: bool):
    width = bits - SLICE_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(number, []).append(np.frombuffer(content.as_buffer(), np.uint64))
        for number, parts in held.items():
            hashes = np.sort(np.concatenate(parts))
            if repeated:
                hashes = hashes[1:][hashes[1:] == hashes[:-1]]
            flags = np.zeros(1 << width, np.uint8)
            flags[(hashes >> np.uint64(64 - bits)) & np.uint64((1 << width) - 1)] = 1
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())], schema=_SCHEMA)

    return run


def build_filter(rows: DataFrame, found: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, repeated: bool = False) -> HashFilter:
    """Bitmap of the hashes that ``found`` yields for each Arrow batch of ``rows``.

    With ``repeated`` only hashes that come up at least twice are kept.  At
    most ``2 ** bits / 8`` bytes reach the driver, however many rows there are.
    """
    schema = "slice int, content binary"
    slices = rows.mapInArrow(_gather(found), schema).repartition("slice").mapInArrow(_to_bits(bits, repeated), schema)
    out = HashFilter(bits)
    size = len(out.map) >> SLICE_BITS
    for row in slices.toLocalIterator():
        out.map[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["content"], np.uint8)
    return out
