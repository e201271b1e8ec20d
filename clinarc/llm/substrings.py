"""Removal of word passages that occurred earlier in the corpus.

Every window of words whose hash is found at an earlier place is a duplicate,
and the words that duplicate windows cover are removed.  Which passage a
window repeats does not matter, so each is looked up on its own.

Only windows that can have a twin are indexed.  Equal windows share their
smallest k-gram hash, so a first pass over the corpus finds the k-grams that
come up more than once, and the second pass sends only windows whose smallest
k-gram is among them.  The index is split by window hash over the shuffle
partitions.  A task sends one occurrence of a window, its earliest, because
later ones in the same task are known duplicates; a passage that a third of
all documents share so reaches the index once a task, not once a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinarc.llm.hash_filter import build_filter
from clinarc.llm.words import EXACT, covered, find_words, pieces, sliding_minimum, text_bytes, whole_windows, window_hashes
from clinarc.session import prepare

GRAM = 8
FILTER_BITS = 28  # a bitmap of 32 MB
FLUSH = 1 << 19  # windows gathered before they are sent

_FOUND = pa.schema([("part", pa.int32()), ("hashes", pa.binary()), ("doc_ids", pa.binary()), ("keys", pa.binary()),
                    ("counts", pa.binary()), ("starts", pa.binary())])
_FOUND_DDL = "part int, hashes binary, doc_ids binary, keys binary, counts binary, starts binary"
_LATER = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("starts", pa.binary())])
_SPANS = pa.schema([("key", pa.int64()), ("starts", pa.binary())])


def _smallest_grams(texts: pa.Array, window: int, gram: int):
    """Words of the texts; for each whole window its position, its smallest k-gram hash and its first one."""
    words = find_words(texts, EXACT)
    at = np.flatnonzero(whole_windows(words.first, window))
    if not len(at):
        return words, at, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = window_hashes(words.hashes, gram)
    return words, at, sliding_minimum(grams, window - gram + 1)[at], grams[at]


def _anchors(window: int, gram: int):
    def found(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in pieces(batch, "text"):
            words, at, least, first = _smallest_grams(piece.column("text"), window, gram)
            if len(at):
                text = words.text_of()[at]
                # the next window has the same k-gram unless its text or the hash changes, or the k-gram
                # was the first of this window: then an equal one follows it
                same = (least[1:] == least[:-1]) & (text[1:] == text[:-1]) & (first[:-1] != least[:-1])
                yield least[np.r_[True, ~same]]

    return found


def _groups(values: np.ndarray) -> list[np.ndarray]:
    """Positions of each distinct value, in order."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1) if len(order) else []


class _Occurrences:
    """Windows held by a task: for each its hash, its document and its start there."""

    def __init__(self, held: list[tuple]):
        """held: (doc_ids, keys) of documents, then (document, start, hash) of windows in text order."""
        shift = np.cumsum([0, *(len(h[0]) for h in held)])
        self.ids, self.keys, _, self.starts, self.hashes = (np.concatenate(column) for column in zip(*held))
        self.owner = np.concatenate([h[2] + s for h, s in zip(held, shift)])

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """Masks of the earliest window of each hash and of those that come later."""
        order = np.lexsort((self.keys, self.ids))
        new = (self.ids[order[1:]] != self.ids[order[:-1]]) | (self.keys[order[1:]] != self.keys[order[:-1]])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.r_[False, new])  # rows that repeat id and text share a rank
        place = (rank[self.owner] << 32) | self.starts
        order = np.lexsort((place, self.hashes))
        begins = np.r_[True, self.hashes[order[1:]] != self.hashes[order[:-1]]]
        earliest = place[order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]]
        first, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
        first[order] = begins
        later[order] = place[order] != earliest
        return first, later


def _send_windows(window: int, gram: int, parts: int, passing):
    """Windows that may have a twin, split by hash.

    Of a task's equal windows only the earliest is sent for comparison; the
    later ones are known duplicates and travel along without a hash.
    """

    def row(part: int, take: np.ndarray, known: bool, found: _Occurrences) -> list:
        docs, counts = np.unique(found.owner[take], return_counts=True)
        return [part, b"" if known else found.hashes[take].tobytes(), found.ids[docs].tobytes(), found.keys[docs].tobytes(),
                counts.astype(np.int32).tobytes(), found.starts[take].astype(np.int32).tobytes()]

    def send(held: list) -> pa.RecordBatch:
        found = _Occurrences(held)
        first, later = found.split()
        take = np.flatnonzero(first)
        part = (found.hashes[take] % np.uint64(parts)).astype(np.int32)
        out = [row(int(part[group[0]]), take[group], False, found) for group in _groups(part)]
        if later.any():
            out.append(row(int(found.hashes[0] % np.uint64(parts)), np.flatnonzero(later), True, found))
        return pa.record_batch([pa.array(column, kind.type) for column, kind in zip(zip(*out), _FOUND)], schema=_FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, test = [], 0, passing.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, at, least, _ = _smallest_grams(piece.column("text"), window, gram)
                at = at[test.passes(least)]
                if len(at):
                    owner = words.text_of()[at]
                    docs, inside = np.unique(owner, return_inverse=True)
                    ids, keys = (piece.column(c).to_numpy(zero_copy_only=False)[docs] for c in ("place", "key"))
                    held.append((ids, keys, inside, at - words.first[owner], window_hashes(words.hashes, window)[at]))
                    size += len(at)
                if size >= FLUSH:
                    yield send(held)
                    held, size = [], 0
        if size:
            yield send(held)

    return run


def _find_later(parts: int):
    """Of equal windows, all but the earliest, with the windows already known as duplicates; split by document."""

    def send(keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        part = (keys % parts).astype(np.int32)
        groups = _groups(part)
        return pa.record_batch([pa.array([part[g[0]] for g in groups], pa.int32()), pa.array([keys[g].tobytes() for g in groups], pa.binary()),
                                pa.array([starts[g].tobytes() for g in groups], pa.binary())], schema=_LATER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in zip(*batch.columns[1:]):
                hashes, ids, keys, counts, starts = (np.frombuffer(v.as_buffer(), t) for v, t in zip(row, (np.uint64, np.int64, np.int64, np.int32, np.int32)))
                if len(hashes):
                    held.append((ids, keys, np.repeat(np.arange(len(ids)), counts), starts, hashes))
                else:
                    yield send(np.repeat(keys, counts), starts)
        if held:
            found = _Occurrences(held)
            later = np.flatnonzero(found.split()[1])
            if len(later):
                yield send(found.keys[found.owner[later]], found.starts[later])

    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Duplicate windows as one row per document."""
    held = [[np.frombuffer(v.as_buffer(), t) for v, t in zip(row, (np.int64, np.int32))] for batch in batches for row in zip(*batch.columns[1:])]
    if held:
        keys, starts = (np.concatenate(c) for c in zip(*held))
        groups = _groups(keys)
        yield pa.record_batch([pa.array([keys[g[0]] for g in groups], pa.int64()), pa.array([starts[g].tobytes() for g in groups], pa.binary())], schema=_SPANS)


def _cut(window: int):
    """Drop the words that duplicate windows cover, each with the white space after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), EXACT)
                raw, offsets = text_bytes(piece.column("text"))
                n_words = np.diff(words.first)
                removed, texts = np.zeros(piece.num_rows, np.int64), []
                for i, starts in enumerate(piece.column("_repeat_starts")):
                    text = raw[offsets[i]:offsets[i + 1]]
                    if starts.is_valid and n_words[i]:
                        gone = covered(np.frombuffer(starts.as_buffer(), np.int32), window, int(n_words[i]))
                        removed[i] = gone.sum()
                        begin = words.starts[words.first[i]:words.first[i + 1]] - offsets[i]
                        until = np.r_[begin[1:], len(text)]
                        keep = np.ones(len(text), bool)
                        keep[begin[0]:] = np.repeat(~gone, until - begin)
                        text = text[keep]
                    texts.append(text.tobytes().decode())
                columns = {n: piece.column(n) for n in names if n not in ("_repeat_starts", "text")}
                yield pa.RecordBatch.from_pydict({**columns, "text": pa.array(texts, pa.string()), "n_words": n_words, "n_removed": removed})

    return run


def remove_repeats(docs: DataFrame, window: int = 20, gram: int = GRAM) -> DataFrame:
    """Remove every word of ``text`` inside a window of ``window`` words that occurred earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier
    start.  Windows are judged on the input.  Returns the rows of ``docs``
    with ``text`` shortened, and ``n_words`` and ``n_removed``.

    A NULL text has no words and comes back empty.  A document without id
    counts as earlier than any other.  Rows that share an id are ordered by a
    hash of id and text; rows that share both are one document and get the
    same result.  Other columns pass through; any named ``n_words`` or
    ``n_removed`` are replaced.
    """
    spark = prepare(docs.sparkSession)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("n_words", "n_removed")
    keyed = docs.select("text", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("place"), F.xxhash64("doc_id", "text").alias("key"))
    passing = spark.sparkContext.broadcast(build_filter(keyed.select("text"), _anchors(window, gram), FILTER_BITS, repeated=True))
    spans = (
        keyed.mapInArrow(_send_windows(window, gram, parts, passing), _FOUND_DDL)
        .repartitionById(parts, "part")
        .mapInArrow(_find_later(parts), "part int, keys binary, starts binary")
        .repartitionById(parts, "part")
        .mapInArrow(_by_document, "key long, starts binary")
    )
    joined = docs.withColumn("_repeat_key", F.xxhash64("doc_id", "text")).join(spans.toDF("_repeat_key", "_repeat_starts"), "_repeat_key", "left").drop("_repeat_key")
    kept = [f for f in joined.schema if f.name not in ("_repeat_starts", "text")]
    schema = T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cut(window), schema).select(*docs.columns, "n_words", "n_removed")
