"""Alignment of two tokenizers over a corpus, and how often their tokens meet.

Both tokenizers spell the same bytes, so the byte offsets where a token of
each ends cut a text into groups.  No token of either crosses from a word to
the white space after it, so all groups of a word can be worked out once, when
the word is first met, and are looked up afterwards.

Most groups hold one token of each side with the same bytes.  Which token that
is on the other side is known from the vocabularies alone, so these groups are
counted in one vector as long as the first vocabulary.  Only the tokens that
end together in the other groups are counted as pairs and shuffled.  Of such a
pair one token's bytes end with the other's, so there are at most as many
different pairs as all tokens have bytes (about 600,000 for vocabularies of
50,000 and 32,000), however large the corpus is.  Their counts can therefore be
sent to every task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.llm.piece_table import AT_ONCE, PieceTable, gather
from clinarc.llm.words import hash_spans, pieces, text_bytes
from clinarc.session import new_run_folder

BLOCK_BYTES = 1 << 20
SLICE = 512  # tokens whose counts travel in one row
HEAD = 3  # numbers before the links in a word's record: tokens of each side, bytes of the group text
KEPT_WORDS = 400_000
PAIRS_HELD = 1 << 20  # pairs gathered before equal ones are added up
SPACE_MARK = "▁"
#: How byte-level tokenizers of this kind part a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level tokenizer and a sentence-piece model, with the bytes of their tokens.

    The first is read from its JSON file and run by ranks, which is several
    times faster; its ids must be in the order of its merges.
    """

    def __init__(self, byte_level: bytes, sentence_piece: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters = _byte_letters()
        model = json.loads(byte_level)["model"]
        special = {token["content"] for token in json.loads(byte_level)["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merged = [ranks.get(bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))) for m in model["merges"]]
        if merged != list(range(256, 256 + len(merged))):
            raise ValueError("the byte-level tokenizer's ids are not in the order of its merges")
        self.first = Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        first_bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in ranks.items():
            first_bytes[i] = token
        self.second = pieces_of = SentencePieceProcessor(model_proto=sentence_piece)
        second_bytes = [bytes([int(pieces_of.id_to_piece(i)[3:-1], 16)]) if pieces_of.is_byte(i) else pieces_of.id_to_piece(i).replace(SPACE_MARK, " ").encode()
                        for i in range(pieces_of.vocab_size())]
        by_bytes = {b: i for i, b in enumerate(second_bytes) if pieces_of.is_byte(i)}
        by_bytes |= {b: i for i, b in enumerate(second_bytes) if not (pieces_of.is_byte(i) or pieces_of.is_control(i) or pieces_of.is_unknown(i))}
        self.bytes = first_bytes, second_bytes
        #: For each token of the first side the one of the second with the same bytes, or -1.
        self.same = np.array([by_bytes.get(b, -1) for b in first_bytes], np.int64)
        self.space = [pieces_of.piece_to_id(SPACE_MARK)]
        self.spelled = [_Strings(b) for b in self.bytes]
        self.shown = _Strings([b",%d" % i for i in range(max(map(len, self.bytes)))])
        self.words = _Groups(self)

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides for words that begin with a space."""
        first = [self.first.encode_ordinary(w) for w in words]
        return first, [ids or self.space for ids in self.second.encode([w[1:] for w in words], num_threads=1)]


class _Strings:
    """Byte strings by number, one after the other."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.size = np.fromiter(map(len, strings), np.int64, len(strings))
        self.begin = np.cumsum(self.size) - self.size

    def join(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.data, self.begin[ids], self.size[ids])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def _places(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of every run."""
    return np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))


class _Groups(PieceTable):
    """Records of words met before: tokens of each side, bytes of the group text, links and text.

    A word that one side does not spell byte for byte has an empty record.
    """

    def __init__(self, both: Tokenizers):
        super().__init__(encode=None, limit=KEPT_WORDS)
        self.both = both

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.limit:
            self._clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, ~distinct[-1:])[at] != distinct
        if new.any():
            spans = np.stack([starts[sample[new]], ends[sample[new]]], axis=1)
            begin, count = [], []
            for i in range(0, len(spans), AT_ONCE):
                records, sizes = self._records([data[s:e].tobytes() for s, e in spans[i:i + AT_ONCE].tolist()])
                begin.append(self.used + np.cumsum(sizes) - sizes)
                count.append(sizes)
                self._keep(records)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.begin = np.insert(self.begin, at[new], np.concatenate(begin))
            self.count = np.insert(self.count, at[new], np.concatenate(count))
        at = np.searchsorted(self.hashes, distinct)[inverse]
        return self.begin[at], self.count[at]

    def _records(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Records of new words, one after the other, and their sizes."""
        sides = [_flat(lists) for lists in self.both.encode([w.decode() for w in words])]
        length = np.fromiter(map(len, words), np.int64, len(words))
        good = np.ones(len(words), bool)
        for (ids, n), spelled in zip(sides, self.both.spelled):
            sums = np.concatenate([[0], np.cumsum(spelled.size[ids])])
            until = np.cumsum(n)
            good &= sums[until] - sums[until - n] == length
        for (ids, n), spelled in zip(sides, self.both.spelled):
            same = spelled.join(ids[np.repeat(good, n)]) == np.frombuffer(b"".join(w for w, g in zip(words, good) if g), np.uint8)
            good[np.repeat(np.flatnonzero(good), length[good])[~same]] = False
        # from here on only good words, whose bytes both sides count alike
        (a, n_a), (b, n_b) = [(ids[np.repeat(good, n)], n[good]) for ids, n in sides]
        end_a, end_b = (np.cumsum(spelled.size[ids]) for ids, spelled in zip((a, b), self.both.spelled))
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        words_end = np.cumsum(length[good])
        links = np.bincount(np.searchsorted(words_end, cuts), minlength=len(words_end))
        side = np.concatenate([2 * np.searchsorted(cuts, end_a), 2 * np.searchsorted(cuts, end_b) + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a, b])[order]
        text, size = self.both.shown.join(ids), self.both.shown.size[ids]
        leads = np.diff(side, prepend=-1) > 0
        text[(np.cumsum(size) - size)[leads]] = np.where(side[leads] % 2, ord("|"), ord(";"))
        sums = np.concatenate([[0], np.cumsum(size)])
        until = np.cumsum(n_a + n_b)
        shown = sums[until] - sums[until - n_a - n_b]
        sizes = HEAD + 2 * links - (-shown // 4)
        begin = np.cumsum(sizes) - sizes
        out = np.zeros(int(sizes.sum()), np.uint32)
        out[begin], out[begin + 1], out[begin + 2] = n_a, n_b, shown
        at = _places(begin + HEAD, 2 * links)
        out[at[::2]], out[at[1::2]] = a[np.searchsorted(end_a, cuts)], b[np.searchsorted(end_b, cuts)]
        out.view(np.uint8)[_places(4 * (begin + HEAD + 2 * links), shown)] = text
        every = np.zeros(len(words), np.int64)
        every[good] = sizes
        return out, every


@lru_cache(maxsize=1)
def _tokenizers(byte_level: bytes, sentence_piece: bytes) -> Tokenizers:
    return Tokenizers(byte_level, sentence_piece)


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, each after a space, where their words begin and end, and each text's first word.

    A word begins at a space after anything but white space.
    """
    texts = texts.fill_null("")
    filled = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = text_bytes(filled)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    last, before, third = padded[2:-1], padded[1:-2], padded[:-3]
    # white space beyond ASCII is C2 85, C2 A0, E1 9A 80, E2 80 .., E2 81 9F or E3 80 80; a cut less does no harm
    wide = ((before == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((third == 0xE1) & (before == 0x9A)) | (
        (third == 0xE2) & ((before == 0x80) | (before == 0x81))) | ((third == 0xE3) & (before == 0x80))
    begins = (data == 0x20) & (last > 0x20) & (last != 0x7F) & ~((last >= 0x80) & wide)
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


class _Block(NamedTuple):
    """Words of a block of texts: where each distinct word's record lies, and which one each word is."""

    begin: np.ndarray
    size: np.ndarray
    which: np.ndarray
    first: np.ndarray
    sound: np.ndarray  # texts that both tokenizers spell exactly


def _look_up(texts: pa.Array, table: PieceTable) -> _Block:
    data, starts, ends, first = _cut(texts)
    begin, size = table.find(data, starts, ends, hash_spans(data, starts, ends))
    broken = np.concatenate([[0], np.cumsum(size == 0)])
    codes, sample, which = np.unique(np.where(size == 0, -1, begin), return_index=True, return_inverse=True)
    return _Block(begin[sample], size[sample], which, first, broken[first[1:]] == broken[first[:-1]])


def _links(block: _Block, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both tokens of every link of the distinct words, and how many links each word has."""
    text = np.where(block.size > 0, -(-ids[np.minimum(block.begin + 2, len(ids) - 1)].astype(np.int64) // 4), 0)
    count = np.where(block.size > 0, block.size - HEAD - text, 0)
    flat = gather(ids, block.begin + HEAD, count).astype(np.int64)
    return flat[::2], flat[1::2], count // 2


def _count(files):
    """Rows of the vector of one-to-one groups (``b`` NULL) and rows of other pairs."""
    schema = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        vector = np.zeros(len(both.same), np.int64)
        width = len(both.bytes[1])
        held, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            codes, where = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            sums = np.zeros(len(codes), np.int64)
            np.add.at(sums, where, np.concatenate([h[1] for h in held]))
            return codes, sums

        for batch in batches:
            for piece in pieces(batch, "text", BLOCK_BYTES):
                block = _look_up(piece.column("text"), both.words)
                in_sound = np.repeat(block.sound, np.diff(block.first))
                times = np.bincount(block.which[in_sound], minlength=len(block.begin))
                a, b, n = _links(block, both.words.ids)
                times = np.repeat(times, n)
                plain = both.same[a] == b
                np.add.at(vector, a[plain], times[plain])
                other = ~plain & (times > 0)
                held.append((a[other] * width + b[other], times[other]))
                waiting += int(other.sum())
                if waiting > PAIRS_HELD:
                    held, waiting = [merged()], 0
        codes, sums = merged()
        if len(codes):
            yield pa.record_batch([pa.array(codes // width, pa.int32()), pa.array(codes % width, pa.int32()), pa.array(sums), pa.nulls(len(codes), pa.binary())], schema=schema)
        if vector.any():
            slices = range(0, len(vector), SLICE)
            yield pa.record_batch([pa.array([i // SLICE for i in slices], pa.int32()), pa.nulls(len(slices), pa.int32()), pa.nulls(len(slices), pa.int64()),
                                   pa.array([vector[i:i + SLICE].tobytes() for i in slices], pa.binary())], schema=schema)

    return run


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(content.as_buffer(), np.int64)
            sums[number] = sums[number] + part if number in sums else part
    if sums:
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["a", "counts"])


class PairCounts(NamedTuple):
    """How often each pair of tokens ended together in the corpus."""

    same: np.ndarray  # one-to-one groups by token of the first side
    codes: np.ndarray  # other pairs, sorted
    sums: np.ndarray
    best: np.ndarray  # highest count of each token of the second side

    def of(self, a: np.ndarray, b: np.ndarray, same: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return self.same[a]
        at = np.minimum(np.searchsorted(self.codes, a * len(self.best) + b), len(self.codes) - 1)
        return np.where(same[a] == b, self.same[a], self.sums[at])


def _files(byte_level_file: str, sentence_piece_file: str) -> tuple[bytes, bytes]:
    with open(byte_level_file, "rb") as one, open(sentence_piece_file, "rb") as two:
        return one.read(), two.read()


def count_pairs(docs: DataFrame, byte_level_file: str, sentence_piece_file: str) -> PairCounts:
    """Count over all documents how often each token of one side ends where one of the other does."""
    spark = docs.sparkSession
    contents = _files(byte_level_file, sentence_piece_file)
    both = _tokenizers(*contents)
    path = new_run_folder(spark, "token-pairs")
    docs.select("text").mapInArrow(_count(spark.sparkContext.broadcast(contents)), "a int, b int, n long, counts binary").write.parquet(path)
    found = spark.read.schema("a int, b int, n long, counts binary").parquet(path)
    vector = np.zeros(len(both.same), np.int64)
    for row in found.where("b IS NULL").select("a", "counts").repartition("a").mapInArrow(_add_slices, "a int, counts binary").collect():
        vector[row["a"] * SLICE:(row["a"] + 1) * SLICE] = np.frombuffer(row["counts"], np.int64)
    pairs = found.where("b IS NOT NULL").groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
    a, b, n = (pairs.column(i).to_numpy().astype(np.int64) for i in range(3))
    width = len(both.bytes[1])
    best = np.zeros(width, np.int64)
    np.maximum.at(best, b, n)
    known = both.same >= 0
    np.maximum.at(best, both.same[known], vector[known])
    order = np.argsort(a * width + b)
    return PairCounts(vector, (a * width + b)[order], n[order], best)


def _measure(files, counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, corpus = _tokenizers(*files.value), counts.value
        for batch in batches:
            for piece in pieces(batch, "text", BLOCK_BYTES):
                block = _look_up(piece.column("text"), both.words)
                ids, known = both.words.ids, block.size > 0
                a, b, n_links = _links(block, ids)
                met = corpus.of(a, b, both.same)
                until = np.cumsum(n_links)
                by_word = [np.where(known, ids[np.minimum(block.begin + i, len(ids) - 1)], 0).astype(np.int64) for i in range(HEAD)]
                n_a, n_b, shown = by_word
                sums = [np.concatenate([[0], np.cumsum(values)]) for values in (met == corpus.best[b], met)]
                best, total = (s[until] - s[until - n_links] for s in sums)
                columns = []
                for values in (n_a, n_b, n_links, n_links, best, total):
                    running = np.concatenate([[0], np.cumsum(values[block.which])])
                    columns.append(pa.array(np.where(block.sound, running[block.first[1:]] - running[block.first[:-1]], 0), pa.int64()))
                # the text of a word's groups begins with a semicolon, which the first one of a document loses
                length = np.where(np.repeat(block.sound, np.diff(block.first)), shown[block.which], 0)
                begin = 4 * (block.begin + HEAD + 2 * n_links)[block.which]
                leads = block.first[:-1][block.sound & (np.diff(block.first) > 0)]
                begin[leads] += 1
                length[leads] -= 1
                text = gather(ids.view(np.uint8), begin, length)
                offsets = np.concatenate([[0], np.cumsum(length)])[block.first].astype(np.int64)
                groups = pa.Array.from_buffers(pa.large_string(), piece.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns, groups.cast(pa.string())],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return run


def align_tokens(docs: DataFrame, byte_level_file: str, sentence_piece_file: str) -> DataFrame:
    """Groups in which a byte-level tokenizer (A) and a sentence-piece model (B) cut every document.

    Both see the text after one space.  Per row of ``docs``: ``doc_id``, tokens
    ``n_a`` and ``n_b``, ``n_groups``, and ``groups``, their ids in the form
    ``a1,a2|b1;a3|b2,b3``.  The last tokens of a group end together and are a
    link; ``count_sum`` adds up how often the corpus links the same two ids, and
    ``n_best`` counts the links whose B id is linked with no other id more often.

    A NULL or empty text has no tokens.  Nor has one that a tokenizer does
    not spell byte for byte; it does not count for the corpus either.  Strings
    that look like special tokens are ordinary text.  Rows without id and repeated
    rows are counted one by one, very long texts as a whole; other columns
    are ignored.
    """
    spark = docs.sparkSession
    counts = count_pairs(docs, byte_level_file, sentence_piece_file)
    files = spark.sparkContext.broadcast(_files(byte_level_file, sentence_piece_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _measure(files, spark.sparkContext.broadcast(counts)),
        f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
