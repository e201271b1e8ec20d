"""Toxicity scores from subword embeddings.

Every word is the mean of the vectors of its character n-grams and of the
word itself; a text is the mean of its words, and a linear softmax turns it
into a probability.  Vectors and softmax are trained together, so a
misspelling that was never seen still lies near the words it shares n-grams
with.  As the softmax is linear, a trained model comes down to one weight per
n-gram, and scoring a text is a sum over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinarc.llm.words import ALPHANUMERIC, pieces, text_bytes

BITS = 19  # of the n-gram table
LENGTHS = (4, 5)  # bytes in an n-gram, word edges included
DIMENSIONS = 8
GAIN = 100.0  # a few words in a hundred decide, so the mean is scaled up before the softmax
STEPS = 800  # batches trained on, whatever the sample's size
BATCH = 64
RATE = 0.1
PIECE_BYTES = 1 << 20  # text scored at a time
DAMPING = 1e-5  # keeps the first steps of rare n-grams small


class _Subwords(NamedTuple):
    """Bytes of texts with a separator before the first and after every word, and where the words are."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words last


def _split(texts: pa.Array) -> _Subwords:
    raw, offsets = text_bytes(texts)
    edges = np.concatenate([offsets, np.full(max(LENGTHS), len(raw))])  # so that no n-gram reaches beyond the data
    spaced = np.insert(raw, edges, ord(" "))
    data = np.where(ALPHANUMERIC.in_word[spaced], ALPHANUMERIC.folded[spaced], 0).astype(np.uint8)  # separators are all alike
    inside = np.diff(ALPHANUMERIC.in_word[spaced].astype(np.int8))
    starts, ends = np.flatnonzero(inside == 1) + 1, np.flatnonzero(inside == -1) + 1
    return _Subwords(data, starts, ends, np.searchsorted(starts, offsets + np.arange(len(offsets))))


def _buckets(words: _Subwords) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n: the table entry at every byte, and the first and last such n-gram of each word."""
    code = np.zeros(len(words.data), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        code = code[:len(words.data) - n + 1] * np.uint32(0x01000193) + words.data[n - 1:]
        if n in LENGTHS:
            begin = words.starts - 1
            yield (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), begin, np.maximum(begin, words.ends + 2 - n)


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # one per n-gram
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        words = _split(texts)
        total, parts = np.zeros(len(words.starts)), np.zeros(len(words.starts), np.int64)
        for bucket, begin, end in _buckets(words):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[bucket], dtype=np.float64)])
            total += sums[end] - sums[begin]
            parts += end - begin
        sums = np.concatenate([[0.0], np.cumsum(total / np.maximum(parts, 1))])
        mean = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(1, np.diff(words.first))
        return 1 / (1 + np.exp(-np.clip(GAIN * mean + self.bias, -60, 60)))


class _Bag(NamedTuple):
    """A batch of texts as (text, n-gram, share of the text's mean)."""

    text: np.ndarray
    slot: np.ndarray  # position in grams
    share: np.ndarray
    grams: np.ndarray
    labels: np.ndarray


def _bag(texts: pa.Array, labels: np.ndarray) -> _Bag:
    words = _split(texts)
    text = np.repeat(np.arange(len(labels)), np.diff(words.first))
    found, counts = [], np.zeros(len(words.starts), np.int64)
    for bucket, begin, end in _buckets(words):
        n = end - begin
        at = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        found.append((bucket[at], np.repeat(np.arange(len(n)), n)))
        counts += n
    gram, word = (np.concatenate(c) for c in zip(*found))
    share = 1 / (counts[word] * np.maximum(1, np.diff(words.first))[text[word]])
    keys, where = np.unique(text[word] * (1 << BITS) + gram.astype(np.int64), return_inverse=True)
    share = np.bincount(where, share, len(keys)) * GAIN
    grams, slot = np.unique(keys & ((1 << BITS) - 1), return_inverse=True)
    return _Bag((keys >> BITS).astype(np.uint8), slot.astype(np.int32), share.astype(np.float32), grams.astype(np.int32), labels)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax together by AdaGrad over small batches."""
    rng = np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 60.0 if len(labels) and labels[0] else -60.0)
    vectors = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    seen, seen_layer, seen_bias = np.full(1 << BITS, DAMPING, np.float32), np.full((DIMENSIONS, 2), 1e-6), np.full(2, 1e-6)
    order = rng.permutation(len(labels))
    bags = [_bag(texts.take(pa.array(order[i:i + BATCH])), labels[order[i:i + BATCH]]) for i in range(0, len(order), BATCH)]
    for _ in range(-(-STEPS // len(bags))):
        for b in rng.permutation(len(bags)):
            bag, n = bags[b], len(bags[b].labels)
            mine = vectors[bag.grams]
            mean = np.stack([np.bincount(bag.text, bag.share * mine[bag.slot, d], n) for d in range(DIMENSIONS)], axis=1)
            logits = mean @ layer + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(n), bag.labels] -= 1
            error = chance / n
            back = error @ layer.T
            step = np.stack([np.bincount(bag.slot, bag.share * back[bag.text, d], len(bag.grams)) for d in range(DIMENSIONS)], axis=1)
            seen[bag.grams] += (step ** 2).mean(axis=1)
            vectors[bag.grams] -= RATE * step / np.sqrt(seen[bag.grams])[:, None]
            for value, change, past in ((layer, mean.T @ error, seen_layer), (bias, error.sum(axis=0), seen_bias)):
                past += change ** 2
                value -= RATE * change / np.sqrt(past)
    return ToxicityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, clean: int = 5000, toxic: int = 1500) -> ToxicityModel:
    """Train on at most so many clean and toxic documents, chosen by a hash of their id."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for c, n in ((0, clean), (1, toxic))]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    texts = sample.column("text").combine_chunks()
    return train(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, sample.column("label").to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: list[str] | None = None) -> DataFrame:
    """The named columns of ``docs`` (``doc_id`` if none are named), with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored; NULL and empty ones get the model's score for no
    words at all.  Columns of ``docs`` named ``score`` or ``predicted`` are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in columns or ["doc_id"] if c not in ("score", "predicted")]
    rows = docs.select(*names, *([] if "text" in names else ["text"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                score = shared.value.score(piece.column("text"))
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in names), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=[*names, "score", "predicted"])

    schema = T.StructType([*(rows.schema[c] for c in names), T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return rows.mapInArrow(run, schema)
