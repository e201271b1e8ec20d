"""Documents packed into training sequences of a fixed number of tokens.

Documents longer than a sequence fill whole sequences; what is left over, and
every shorter document, is placed by the sum-of-squares rule: a level array
counts the open sequences at each fill level, and a document goes where the
sum of the squared counts comes out smallest, which keeps the levels varied
so that later documents find a sequence they complete.  Each task packs its
own documents.  At its end the sequences still open are joined and cut anew
into full ones and a last few whose lengths are powers of two, so none needs
padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clinarc.llm.piece_table import PieceTable, gather
from clinarc.llm.words import EXACT, FOLDED, find_words, pieces, text_bytes

BLOCK_BYTES = 1 << 20  # text encoded at a time; the arrays over its words and ids take many times that
END_ID = 1


@lru_cache(maxsize=1)
def _table(definition: str) -> PieceTable:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return PieceTable(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def _can_fold(raw: np.ndarray) -> bool:
    """Whether A-Z may be lower-cased before the tokenizer does it.

    Not where a special token's string may stand, which is matched before the
    text is changed, nor beside combining marks, which join some small letters
    but not their capitals.
    """
    return b"<|" not in raw.tobytes() and not ((raw == 0xCC) | (raw == 0xCD)).any()


class Packer:
    """Sum-of-squares packing of pieces into sequences of ``size`` tokens."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.levels = np.zeros(size + 1, np.int64)  # open sequences by fill level
        self.open: list[list[list]] = [[] for _ in range(size + 1)]
        self.rows: list[tuple] = []

    def _close(self, parts: list[tuple]) -> None:
        """Give a finished sequence its number and write its pieces."""
        offset = 0
        for doc_id, start, ids, total in parts:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.next, offset))
            offset += len(ids)
        self.next += 1

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self._close([(doc_id, start, ids[start:start + self.size], len(ids))])
        n = len(ids) - whole
        if n:
            self._place((doc_id, whole, ids[whole:].copy(), len(ids)), n)

    def _place(self, part: tuple, n: int) -> None:
        levels, size = self.levels, self.size
        # change of the sum of squares if a sequence at level h moves to h + n; a full one no longer counts
        change = 2 * (levels[n:] - levels[:size + 1 - n]) + 2
        change[-1] = 1 - 2 * levels[size - n]
        change[0] = 2 * levels[n] + 1  # level 0: a new sequence
        change[1:][levels[1:size + 1 - n] == 0] = np.iinfo(np.int64).max
        best = len(change) - 1 - int(np.argmin(change[::-1]))  # of equal choices the fullest
        parts = self.open[best].pop() if best else []
        levels[best] -= best > 0
        parts.append(part)
        if best + n == size:
            self._close(parts)
        else:
            self.open[best + n].append(parts)
            levels[best + n] += 1

    def finish(self) -> None:
        """Cut what the open sequences hold into full ones, then into powers of two."""
        rest = [part for level in reversed(self.open) for parts in level for part in parts]
        left, room, parts = sum(len(p[2]) for p in rest), 0, []
        for doc_id, start, ids, total in rest:
            while len(ids):
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    parts = []
                cut = min(room, len(ids))
                parts.append((doc_id, start, ids[:cut], total))
                ids, start, room, left = ids[cut:], start + cut, room - cut, left - cut
                if not room:
                    self._close(parts)
        self.levels[:] = 0
        self.open = [[] for _ in self.open]

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_sequences(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = END_ID) -> DataFrame:
    """Pack the tokens of every document into sequences of at most ``size`` tokens.

    ``tokenizer_file`` is a tokenizer definition (JSON) whose pre-tokens never
    span white space.  A document is its text's ids without added special
    tokens, then ``end_id``; a NULL or empty text is ``end_id`` alone.
    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    Each row of ``docs`` is packed on its own, rows without id or with a
    repeated one too; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, id_type = _table(definition.value), None
        packer = Packer(size, TaskContext.get().partitionId() << 40)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.take())) or [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

        for batch in batches:
            id_type = batch.column("doc_id").type
            for piece in pieces(batch, "text", BLOCK_BYTES):
                raw, _ = text_bytes(piece.column("text"))
                words = find_words(piece.column("text"), FOLDED if _can_fold(raw) else EXACT)
                begin, count = table.find(words.data, words.starts, words.ends, words.hashes)
                ids = gather(table.ids, begin, count)
                ends = np.concatenate([[0], np.cumsum(count)])[words.first].tolist()
                for doc_id, a, b in zip(piece.column("doc_id").to_pylist(), ends, ends[1:]):
                    packer.add(doc_id, np.append(ids[a:b], np.uint32(end_id)))
                yield rows()
        if id_type is not None:
            packer.finish()
            yield rows()

    id_name = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_name}, " + ", ".join(f"{n} long" for n in names[1:]))
