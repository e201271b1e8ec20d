"""Tokens per document, counted by distinct pre-token.

The tokenizer's pieces never cross from a character to a following space, so
a text falls into pre-tokens, each a run of spaces with the word after it,
that are encoded independently.  For each block of documents the distinct
pre-tokens are found, the pieces of each are counted once, and the counts are
joined to the documents' pre-tokens and summed.  No document's ids are built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clinarc.llm.piece_table import PieceTable
from clinarc.llm.words import alphabet, find_words, hash_spans, pieces, text_bytes

BLOCK_BYTES = 8 << 20
SPACE_MARK = "▁"  # how the tokenizer spells a space; in a text it means the same

#: Only spaces part pre-tokens.
SPACES = alphabet(b" ")


@lru_cache(maxsize=1)
def _table(model: bytes) -> PieceTable:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return PieceTable(lambda words: processor.encode(words, num_threads=1), keep_ids=False)


def _count(texts: pa.Array, table: PieceTable) -> np.ndarray:
    """Pieces of each text."""
    raw, offsets = text_bytes(texts)
    if SPACE_MARK.encode() in raw.tobytes():
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        raw, offsets = text_bytes(texts)
    words = find_words(texts, SPACES)
    first, n = words.first, np.diff(words.first)
    # the tokenizer puts a space before the text and before each word it is given, so a word takes along
    # all but one of the spaces before it, and the first word all of them
    starts = np.concatenate([[0], words.ends[:-1] + 1]) if len(words.ends) else words.ends
    starts[first[:-1][n > 0]] = offsets[:-1][n > 0]
    hashes = words.hashes.copy()
    wide = np.flatnonzero(starts != words.starts)
    if len(wide):
        hashes[wide] = hash_spans(words.data, starts[wide], words.ends[wide])
    totals = np.concatenate([[0], np.cumsum(table.find(words.data, starts, words.ends, hashes)[1])])
    out = totals[first[1:]] - totals[first[:-1]]
    # spaces at the end of a text, or a text of spaces alone, which gets one more in front
    last = np.where(n > 0, words.ends[np.maximum(first[1:] - 1, 0)] if len(words.ends) else 0, offsets[:-1])
    trailing = offsets[1:] - last + ((n == 0) & (offsets[1:] > offsets[:-1]))
    for i in np.flatnonzero(trailing):
        out[i] += 1 if trailing[i] == 1 else len(table.encode([" " * (int(trailing[i]) - 1)])[0])
    return out


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    ``model_file`` is a sentence-piece model that leaves texts unchanged
    before splitting them.  Begin and end tokens are not counted, and strings
    that look like them are ordinary text.  A NULL or empty text has no
    bytes and no tokens.  Rows are counted one by one, repeated ones and rows
    without id too; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model.value)
        for batch in batches:
            for piece in pieces(batch, "text", BLOCK_BYTES):
                texts = piece.column("text")
                n_tokens = _count(texts, table)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(text_bytes(texts)[1])), pa.array(n_tokens, pa.int64()),
                                                  pa.array(n_tokens > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
