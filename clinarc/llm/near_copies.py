"""Near-copies by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint has 64 bits, cut into three blocks.  If two fingerprints differ
in at most ``max_bits`` bits, some block differs in at most a third of them.
In each block a Hamming code on 15 of its bits is a set of anchors that every
value lies within one bit of.  A fingerprint is at home at its nearest anchor
and is also sent to every anchor within that covering radius plus the block's
threshold.  So two similar fingerprints always meet at the home of either one,
and only there are they compared in full.

Copies share a fingerprint and are compared once.  Of the pairs met in a task
only a spanning forest leaves it, so a large group of near-copies gives as
many links as it has fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.llm.components import connected_components, spanning_forest
from clinarc.llm.words import FOLDED, find_words, pieces
from clinarc.session import new_run_folder

SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and width
HAMMING = 15
VOTES = 1 << 16  # shingles counted at a time
PAIRS = 1 << 22  # pairs compared at a time
LINKS = 1 << 20  # links held before they are reduced to a forest


def _simhash(shingles: np.ndarray) -> int:
    """Each bit that more than half of the shingle hashes have set."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), VOTES):
        part = shingles[i:i + VOTES]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.uint64)[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), FOLDED)
                first, n = words.first, np.diff(words.first)
                spaced = np.ones(len(words.starts), np.int64)  # words that another one of the text follows
                spaced[first[1:][n > 0] - 1] = 0
                keep, data = words.inside, words.data
                gaps = words.ends[spaced == 1]
                keep[gaps], data[gaps] = True, ord(" ")
                joined = data[keep].tobytes()
                until = np.cumsum(words.ends - words.starts + spaced) - spaced
                begin = until - (words.ends - words.starts)
                prints = np.zeros(piece.num_rows, np.uint64)
                for i in np.flatnonzero(n):
                    a, k = first[i], min(size, n[i])
                    ends = until[a + k - 1:first[i + 1]].tolist()
                    hashes = [digest(joined[s:e], SEED) for s, e in zip(begin[a:first[i + 1]].tolist(), ends)]
                    prints[i] = _simhash(np.array(hashes, np.uint64))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("key"), pa.array(prints.view(np.int64))], names=["doc_id", "key", "print"])

    return run


@cache
def _patterns(width: int, reach: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each syndrome, the changes of at most ``reach`` bits that lead to an anchor; and the syndrome's own single change."""
    by: list[list[int]] = [[] for _ in range(HAMMING + 1)]
    for weight in range(reach + 1):
        for bits in combinations(range(width), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= b + 1 if b < HAMMING else 0
            by[syndrome].append(sum(1 << b for b in bits))
    home = np.array([0, *(1 << b for b in range(HAMMING))], np.uint64)
    return [np.array(p, np.uint64) for p in by], home


def _syndromes(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.int64)
    for b in range(HAMMING):
        out ^= ((values >> np.uint64(b)) & np.uint64(1)).astype(np.int64) * (b + 1)
    return out


def _to_anchors(max_bits: int):
    """Rows (anchor, print, home) for every anchor a fingerprint is sent to."""
    reach = 1 + max_bits // len(BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy().view(np.uint64)
            for number, (shift, width) in enumerate(BLOCKS):
                block = (prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)
                changes, home = _patterns(width, reach)
                syndromes = _syndromes(block)
                for s in np.unique(syndromes).tolist():
                    mine = np.flatnonzero(syndromes == s)
                    anchors = (block[mine][:, None] ^ changes[s]).astype(np.int64) + (number << 24)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchors.ravel().astype(np.int32)), pa.array(np.repeat(prints[mine].view(np.int64), len(changes[s]))),
                        pa.array(np.tile(changes[s] == home[s], len(mine)))], names=["anchor", "print", "home"])

    return run


def _compare(max_bits: int):
    """At each anchor, compare the fingerprints at home there with all others sent to it."""

    def forest(held: list) -> pa.RecordBatch:
        a, b = spanning_forest(*(np.concatenate(side) for side in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        if not columns:
            return
        anchor, prints, home = (np.concatenate(c) for c in zip(*columns))
        order = np.lexsort((~home, anchor))  # those at home first
        anchor, prints, home = anchor[order], prints[order], home[order]
        cuts = np.r_[0, np.flatnonzero(np.diff(anchor)) + 1, len(anchor)]
        at_home = np.add.reduceat(home.astype(np.int64), cuts[:-1])
        held, size = [], 0
        for begin, until, n in zip(cuts[:-1].tolist(), cuts[1:].tolist(), at_home.tolist()):
            if not n or until - begin < 2:
                continue
            every = prints[begin:until]
            step = max(1, PAIRS // len(every))
            for i in range(0, n, step):
                ours = every[i:min(n, i + step)]
                left, right = np.nonzero(np.bitwise_count((ours[:, None] ^ every).view(np.uint64)) <= max_bits)
                other = ours[left] != every[right]
                if other.any():
                    held.append((ours[left[other]], every[right[other]]))
                    size += len(held[-1][0])
                if size >= LINKS:
                    yield forest(held)
                    held, size = [], 0
        if size:
            yield forest(held)

    return run


def group_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """SimHash fingerprint of every document and the group it links into.

    Shingles are runs of ``shingle`` words of the text with A-Z in lower case.
    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and linked documents are one group.  Returns ``doc_id``, ``key``
    (a hash of id and text), ``print`` (long), ``component_id`` (the group's
    smallest id) and ``first`` (true for one document of each group, that with
    the smallest id).

    Texts without words, NULL ones among them, have fingerprint 0 and are
    linked like any other.  Shorter texts than a shingle are one shingle.
    Documents without id come last when a group's first is chosen.  Rows that
    repeat id and text give equal rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    path = new_run_folder(spark, "fingerprints")
    docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(
        _fingerprints(shingle), f"doc_id {id_type}, key long, print long").write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("print").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("least"))
    met = distinct.select("print").mapInArrow(_to_anchors(max_bits), "anchor int, print long, home boolean").repartition("anchor")
    groups = connected_components(met.mapInArrow(_compare(max_bits), "a long, b long"))
    labels = distinct.join(groups, distinct["print"] == groups["node"], "left").select("print", "least", F.coalesce("component", "print").alias("component"))
    leaders = labels.groupBy("component").agg(F.min("least").alias("leader"))
    named = labels.join(leaders, "component").select("print", "leader")
    return prints.join(named, "print").select("doc_id", "key", "print", F.col("leader.doc_id").alias("component_id"), (F.col("key") == F.col("leader.key")).alias("first"))
