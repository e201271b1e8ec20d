"""Quality filter: rules for repeated and tiny texts, then a likelihood ratio.

Two multinomials over hashed byte n-grams are counted, one on documents
labelled as good and one on the whole corpus.  A document's score is the mean
over its n-grams of how much likelier the trusted model finds them, so length
does not matter.  Every document is kept or dropped by the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.llm.words import EXACT, MULTIPLIER, covered, find_words, hash_spans, mix, pieces, text_bytes, whole_windows, window_hashes

GRAM = 3
BITS = 16
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _grams(raw: np.ndarray) -> np.ndarray:
    """Table entry of the n-gram that begins at each byte."""
    n = max(0, len(raw) - GRAM + 1)
    code = np.zeros(n, np.uint32)
    for i in range(GRAM):
        code = (code << np.uint32(8)) | raw[i:i + n]
    return (code * np.uint32(MULTIPLIER & 0xFFFFFFFF)) >> np.uint32(32 - BITS)


def _between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    sums = np.concatenate([np.zeros(1, np.int64 if values.dtype == bool else np.float64), np.cumsum(values, dtype=np.int64 if values.dtype == bool else np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _gram_ends(offsets: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last n-gram of each text."""
    return np.minimum(offsets[:-1], total), np.minimum(np.maximum(offsets[:-1], offsets[1:] - GRAM + 1), total)


def gram_weights(docs: DataFrame, labels: DataFrame, trusted: int = 20_000) -> np.ndarray:
    """Log ratio of each n-gram's frequency in trusted documents and in the corpus.

    The corpus model counts every document.  The trusted one counts at most
    ``trusted`` documents labelled as good, chosen by a hash of their id.
    """
    good = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted).withColumn("good", F.lit(True)))
    texts = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, best = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                raw, offsets = text_bytes(piece.column("text"))
                grams = _grams(raw)
                begin, end = _gram_ends(offsets, len(grams))
                change = np.zeros(len(grams) + 1, np.int8)
                np.add.at(change, begin, 1)
                np.add.at(change, end, -1)
                inside = np.cumsum(change[:-1], dtype=np.int8) > 0
                every += np.bincount(grams[inside], minlength=1 << BITS)
                chosen = np.repeat(piece.column("good").to_numpy(zero_copy_only=False), np.diff(offsets))[:len(grams)]
                best += np.bincount(grams[inside & chosen], minlength=1 << BITS)
        met = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(every[met]), pa.array(best[met])], names=["gram", "corpus", "trusted"])

    sums = texts.mapInArrow(count, "gram long, corpus long, trusted long").groupBy("gram").agg(F.sum("corpus"), F.sum("trusted")).toArrow()
    counts = np.zeros((2, 1 << BITS))
    for side in (0, 1):
        counts[side, sums.column(0).to_numpy()] = sums.column(side + 1).to_numpy()
    if not counts[1].any():  # nothing is labelled as good
        return np.zeros(1 << BITS)
    counts += [[1], [counts[1].sum() / counts[0].sum()]]  # an n-gram never met tells nothing
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def _repeated_words(words, text: np.ndarray) -> np.ndarray:
    """Mask of the words inside a window that occurs more than once in its text."""
    at = np.flatnonzero(whole_windows(words.first, WINDOW))
    if not len(at):
        return np.zeros(len(text), bool)
    keys = mix(window_hashes(words.hashes, WINDOW)[at] ^ mix(text[at].astype(np.uint64)))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(text), bool)
    found = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
    return covered(at[found], WINDOW, len(text))


def _repeated_lines(raw: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Number of each text's lines that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(raw == ord("\n"))
    starts = np.union1d(breaks + 1, offsets[:-1])
    starts = starts[starts < len(raw)]
    ends = np.minimum(np.append(starts[1:], len(raw)), np.append(breaks, len(raw))[np.searchsorted(breaks, starts)])
    full = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(offsets, starts, "right") - 1
    keys = mix(hash_spans(raw, starts, ends) ^ mix(text.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    repeated = np.ones(len(keys), bool)
    repeated[first] = False
    return np.bincount(text[repeated], minlength=len(offsets) - 1)


def judge_quality(docs: DataFrame, weights: np.ndarray, threshold: float = -0.5) -> DataFrame:
    """Counts, rule verdict, score and final verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or
    over 30 % of them in repeated windows of 8), ``score`` (mean log ratio of
    the text's n-grams by ``weights``) and ``kept``: the rules are met and the
    score reaches ``threshold``.

    A NULL text has no words and is dropped.  Each row is judged on its own,
    repeated rows and rows without id too; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                raw, offsets = text_bytes(piece.column("text"))
                words = find_words(piece.column("text"), EXACT)
                n_words = np.diff(words.first)
                repeats = _between(_repeated_words(words, words.text_of()), words.first)
                scores = shared.value[_grams(raw)]
                begin, end = _gram_ends(offsets, len(scores))
                sums = np.concatenate([[0.0], np.cumsum(scores)])
                score = (sums[end] - sums[begin]) / np.maximum(1, end - begin)
                failed = (n_words < MIN_WORDS) | (100 * repeats > 30 * n_words)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece.column("doc_id"), "n_words": n_words, "word_chars": _between(words.inside & (raw & 0xC0 != 0x80), offsets),
                    "n_symbols": _between(_IS_SYMBOL[raw], offsets), "n_dup_lines": _repeated_lines(raw, offsets, words.starts),
                    "n_repeat_words": repeats, "base_failed": failed, "score": score, "kept": ~failed & (score >= threshold),
                })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean")
