"""Word and word-window hashes of many texts at once, with numpy.

A batch of texts is one byte array.  One 256-entry table folds each byte and
another tells the separators, so finding and hashing all words of a batch takes a
few array operations instead of a Python loop over words.  Hashes are 64-bit
polynomials over random byte values; equal words always hash alike, and two
different words share a hash with a probability near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, and 5 modulo 8, so powers keep their low bits apart
HASH_BLOCK = 1 << 20  # bytes hashed at a time
PIECE_BYTES = 4 << 20  # text handled at a time

BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64)

_WHITE = b" \t\n\x0b\x0c\r"


class Alphabet(NamedTuple):
    """What each byte is folded to, and whether it is part of a word."""

    folded: np.ndarray
    in_word: np.ndarray


def alphabet(separators: bytes, lower: bool = False) -> Alphabet:
    folded, in_word = np.arange(256, dtype=np.uint8), np.ones(256, bool)
    if lower:
        folded[ord("A"):ord("Z") + 1] += 32
    in_word[list(separators)] = False
    return Alphabet(folded, in_word)


#: Words are runs of anything but ASCII white space.
EXACT = alphabet(_WHITE)
FOLDED = alphabet(_WHITE, lower=True)
#: Words are runs of ASCII letters, digits and non-ASCII characters, lower-cased.
ALPHANUMERIC = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


class Words(NamedTuple):
    hashes: np.ndarray  # one per word, in text order
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words last
    data: np.ndarray  # folded bytes
    inside: np.ndarray  # whether each byte is part of a word

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, HASH_BLOCK + 1)
            steps = np.full(size, MULTIPLIER, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps)
            steps[1:] = pow(MULTIPLIER, -1, 1 << 64)
            self.down = np.cumprod(steps)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the offset of each text; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, letters: Alphabet) -> Words:
    """Every word of every text, with its hash."""
    raw, offsets = text_bytes(texts)
    data, inside = letters.folded[raw], letters.in_word[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data, inside)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + HASH_BLOCK, "right")))
        part = BYTE_VALUES[data[base:ends[j - 1]]]
        up, down = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:-1], out=sums[1:])
        s = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[s]) * down[s]
        i = j
    return mix(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` hashes; runs may cross texts, which the caller masks."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` words, whether it lies in one text."""
    total = int(first[-1])
    n = total - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    left = np.repeat(first[1:], np.diff(first))[:n]  # where the run's text ends
    return np.arange(n) + size <= left


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:len(out) - step], out[step:])
        have += step
    return out


def covered(starts: np.ndarray, size: int | np.ndarray, total: int) -> np.ndarray:
    """Mask of the positions below ``total`` that lie in [start, start + size) of any start."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, total), -1)
    return np.cumsum(change[:-1]) > 0


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``limit`` bytes (one row at least)."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end
