"""Benchmark passages in training documents, found by winnowing.

Of every run of ``window`` words, the k-gram with the smallest hash is the
run's fingerprint.  Two equal runs choose the same k-gram, so joining the
fingerprints of documents and benchmark items meets every shared run.  Each
hit is then extended word by word to both sides, and counts if at least a
whole window agrees.  Items shorter than a window are one fingerprint, their
whole text.

A bitmap of the benchmark's fingerprints goes to the tasks that read the
documents, so a document sends only fingerprints some item may have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clinarc.llm.hash_filter import build_filter
from clinarc.llm.words import ALPHANUMERIC, Words, find_words, pieces, sliding_minimum, whole_windows, window_hashes

GRAM = 6
FILTER_BITS = 25  # a bitmap of 4 MB

_MARKS = "print long, size int, at int, around binary"


def _fingerprints(words: Words, window: int, gram: int, short: list[int], only_short_texts: bool):
    """(size, word positions, hashes) of the winnowed k-grams, and with a negative size of every run of a short item's length."""
    total = len(words.hashes)
    at = np.flatnonzero(whole_windows(words.first, window))
    if len(at):
        grams = window_hashes(words.hashes, gram)
        least = sliding_minimum(grams, window - gram + 1)[at]
        chosen = np.zeros(len(grams), bool)
        for step in range(window - gram + 1):  # every k-gram that is the smallest of a window around it
            chosen[at[grams[at + step] == least] + step] = True
        found = np.flatnonzero(chosen)
        yield gram, found, grams[found]
    lengths = np.diff(words.first)
    for size in short:
        if size > total:
            continue
        at = words.first[:-1][lengths == size] if only_short_texts else np.flatnonzero(whole_windows(words.first, size))
        # the size is part of the hash: an item of k words is no k-gram of a longer one
        yield -size, at, window_hashes(words.hashes, size)[at] ^ np.uint64(size << 56)


def _around(words: Words, owner: np.ndarray, at: np.ndarray, gram: int, window: int) -> list[bytes]:
    """Hashes of the words of every window that holds the k-gram, 0 beyond the text."""
    where = at[:, None] + np.arange(gram - window, window)
    inside = (where >= words.first[owner][:, None]) & (where < words.first[owner + 1][:, None])
    hashes = np.where(inside, words.hashes[np.clip(where, 0, len(words.hashes) - 1)], np.uint64(0))
    return [h.tobytes() for h in hashes]


def _marks(window: int, gram: int, short: list[int], passing, items: bool):
    """A row for each text (size 0) and one for each of its fingerprints that passes the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), ALPHANUMERIC)
                n_words, n = np.diff(words.first), piece.num_rows
                owners, rows = [np.arange(n)], [(np.random.default_rng(n).integers(0, 1 << 62, n), 0, np.zeros(n, np.int64), [b""] * n)]
                for size, at, prints in _fingerprints(words, window, gram, short, items):
                    if passing is not None:
                        keep = passing.value.passes(prints)
                        at, prints = at[keep], prints[keep]
                    if len(at):
                        owner = words.text_of()[at]
                        owners.append(owner)
                        rows.append((prints.view(np.int64), size, at - words.first[owner], _around(words, owner, at, size, window) if size > 0 else [b""] * len(at)))
                every = np.concatenate(owners)
                yield pa.RecordBatch.from_pydict({
                    "id": piece.column("id").take(pa.array(every)), "key": piece.column("key").take(pa.array(every)), "n_words": n_words[every],
                    "print": np.concatenate([r[0] for r in rows]).astype(np.int64), "size": np.repeat([r[1] for r in rows], [len(r[0]) for r in rows]).astype(np.int32),
                    "at": np.concatenate([r[2] for r in rows]).astype(np.int32), "around": pa.array([a for r in rows for a in r[3]], pa.binary()),
                })

    return run


def _extend(window: int, gram: int):
    """Grow each joined hit to the run of words on which document and item agree; keep runs of a window or a whole short item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            begin = batch.column("at").to_numpy().astype(np.int64)
            until = begin + np.abs(size)
            hit = batch.column("item").is_valid().to_numpy(zero_copy_only=False)
            long = np.flatnonzero(hit & (size == gram))
            if len(long):
                width = 2 * window - gram
                pick = pa.array(long)
                ours, theirs = (np.frombuffer(b"".join(batch.column(c).take(pick).to_pylist()), np.uint64).reshape(-1, width) for c in ("around", "item_around"))
                same = (ours == theirs) & (ours != 0)
                reach = window - gram
                left = np.cumprod(same[:, reach - 1::-1] if reach else same[:, :0], axis=1).sum(axis=1)
                right = np.cumprod(same[:, reach + gram:], axis=1).sum(axis=1)
                agree = same[:, reach:reach + gram].all(axis=1)
                begin, until = begin.copy(), until.copy()
                begin[long] -= left
                until[long] += right
                hit = hit.copy()
                hit[long] = agree & (left + gram + right >= window)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "key": batch.column("key"), "n_words": batch.column("n_words"),
                "begin": pa.array(begin, pa.int64(), mask=~hit), "until": pa.array(until, pa.int64(), mask=~hit),
                "item": pc.if_else(pa.array(hit, pa.bool_()), batch.column("item"), pa.scalar(None, pa.string())),
            })

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = GRAM, one_in: int = 20) -> DataFrame:
    """Which documents share passages with which benchmark items.

    Words are lower-cased runs of letters, digits and non-ASCII characters.
    A document word is hit if it lies in a run of ``window`` words that also
    stands in an item, or in a whole item of fewer words.  Returns
    ``doc_id, n_words, n_hit, item_ids`` (sorted as text) and
    ``contaminated``: at least one word in ``one_in`` is hit.

    NULL and empty texts have no words and are clean; items without words
    match nothing, and an item without id counts under an empty id.  Rows that
    repeat both id and text of a document give one row, as do repeated items.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    if not 1 <= gram < window:
        raise ValueError("gram must be shorter than the window")
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("key"), "text")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.lit(0).cast("long").alias("key"), "text")
    short = _short_lengths(items, window)

    def prints(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in pieces(batch, "text"):
            for _, _, hashes in _fingerprints(find_words(piece.column("text"), ALPHANUMERIC), window, gram, short, True):
                yield hashes

    passing = spark.sparkContext.broadcast(build_filter(items, prints, FILTER_BITS))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_marks(window, gram, short, passing, False), f"id {id_type}, key long, n_words long, {_MARKS}")
    marks = (
        items.mapInArrow(_marks(window, gram, short, None, True), f"id string, key long, n_words long, {_MARKS}").where("size != 0")
        .select("print", "size", F.col("id").alias("item"), F.col("around").alias("item_around")).distinct()
    )
    hits = found.join(marks, ["print", "size"], "left").mapInArrow(
        _extend(window, gram), f"id {id_type}, key long, n_words long, begin long, until long, item string")
    spans = hits.groupBy("id", "key", "begin", "until").agg(F.max("n_words").alias("n_words"), F.collect_set("item").alias("items"))
    before = F.max("until").over(W.partitionBy("id", "key").orderBy("begin", "until").rowsBetween(W.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("until") - F.greatest("begin", F.coalesce(before, F.lit(0))))
    out = (
        spans.withColumn("fresh", F.when(F.col("until").isNotNull(), fresh).otherwise(0)).groupBy("id", "key")
        .agg(F.max("n_words").alias("n_words"), F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
    )
    return out.select(F.col("id").alias("doc_id"), "key", "n_words", "n_hit", "item_ids",
                      ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"))


def _short_lengths(items: DataFrame, window: int) -> list[int]:
    """Word counts below the window that occur among the items: fewer values than the window has words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(find_words(batch.column("text"), ALPHANUMERIC).first)
            yield pa.RecordBatch.from_pydict({"n": np.unique(lengths[(lengths > 0) & (lengths < window)]).astype(np.int32)})

    return sorted(r["n"] for r in items.select("text").mapInArrow(count, "n int").distinct().collect())
