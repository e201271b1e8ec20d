"""CSV records of files of any size, read by as many tasks as Spark cuts blocks.

Spark's text source splits large files between lines, but a quoted field may
hold line breaks, so a block can begin inside a record.  Each block is first
read as if it began with a record, and it also tells how it would end had it begun
inside quotes.  Taken in order, these ends say how every block really begins.
Only files with a block that was read wrongly are read again, and a record cut by
a block's edge is put together from its parts.

Rules: a quoted field may hold commas and line breaks, a doubled quote is one
quote, quotes elsewhere are text.  Empty lines are no records.  Values stay as
delivered.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN_ENDED, OPEN_IF_BEGUN_OPEN, NOT_UTF8 = 1, 2, 4  # what a block tells about itself
PARSED = "path string, block long, place long, record array<string>, part string, owner long, state int"
LAST = 2**62  # place of a record that goes on in the next block
ROWS_AT_ONCE = 5_000

_CLOSING = re.compile(r'(?:[^"]+|"")*+"')
_AFTER_BREAK = re.compile(r"(?<=\r)(?!\n)(?!$)")

csv.field_size_limit(2**31 - 1)


def ends_open(line: str, is_open: bool) -> bool:
    """Whether a line ends inside a quoted field, given whether it begins in one."""
    if '"' not in line:
        return is_open
    at = 0
    while True:
        if is_open:
            closed = _CLOSING.match(line, at)
            if not closed:
                return True
            at, is_open = closed.end(), False
        elif line.startswith('"', at):
            at, is_open = at + 1, True
            continue
        comma = line.find(",", at)
        if comma < 0:
            return False
        at = comma + 1


def same_file(path: str) -> str:
    """A path in one spelling: Spark gives it plain or as an encoded URI."""
    return re.sub(r"^file:/+", "/", unquote(path))


class OpenQuote(ValueError):
    """A text that ends inside a quoted field."""


def text_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Records of one text, given by lines that keep their breaks."""
    is_open = False

    def watched() -> Iterator[str]:
        nonlocal is_open
        for line in lines:
            is_open = ends_open(line, is_open)
            yield line

    yield from filter(None, csv.reader(watched()))
    if is_open:
        raise OpenQuote("the file ends inside a quoted field")


class _Block:
    """One block of a file while its lines arrive."""

    def __init__(self, path: str, start: int, begun_open: bool):
        self.path, self.start = path, start
        self.now, self.other, self.not_utf8 = begun_open, True, False
        self.head = begun_open  # whether the lines still belong to a record of an earlier block
        self.whole: list[str] = []  # lines of complete records
        self.cut: list[str] = []  # lines of the record that is not complete
        self.place = 0

    def add(self, value: bytes) -> Iterator[tuple]:
        try:
            text = value.decode()
        except UnicodeDecodeError:
            text, self.not_utf8 = value.decode(errors="replace"), True
        if not self.start and not self.place and not self.whole and not self.cut:
            text = text.removeprefix("\ufeff")
        text += "\n"
        for line in _AFTER_BREAK.split(text) if "\r" in text else (text,):
            self.now, self.other = ends_open(line, self.now), ends_open(line, self.other)
            self.cut.append(line)
            if not self.now:
                if self.head:
                    yield self._part()
                    self.head = False
                else:
                    self.whole += self.cut
                self.cut = []
        if len(self.whole) >= ROWS_AT_ONCE:
            yield from self.records()

    def _part(self) -> tuple:
        return self.path, self.start, None, None, "".join(self.cut), None if self.head else self.start, None

    def records(self) -> Iterator[tuple]:
        for record in csv.reader(self.whole):
            if record:
                yield self.path, self.start, self.place, record, None, None, None
                self.place += 1
        self.whole = []

    def end(self) -> Iterator[tuple]:
        yield from self.records()
        if self.cut:
            yield self._part()
        yield self.path, self.start, None, None, None, None, OPEN_ENDED * self.now + OPEN_IF_BEGUN_OPEN * self.other + NOT_UTF8 * self.not_utf8


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[f.split()[0] for f in PARSED.split(", ")])


def _parse(begun_open: set[tuple[str, int]]):
    """Records, parts of cut records and a state for every block; ``begun_open`` names the blocks that begin inside quotes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, at, rows = None, None, []
        for batch in batches:
            for path, start, value in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist(), batch.column("value").to_pylist()):
                if (path, start) != at:
                    if block:
                        rows += block.end()
                    at, name = (path, start), same_file(path)
                    block = _Block(name, start, (name, start) in begun_open)
                rows += block.add(value)
                if len(rows) >= ROWS_AT_ONCE:
                    yield _as_batch(rows)
                    rows = []
        if block:
            rows += block.end()
            yield _as_batch(rows)

    return run


def _in_order(blocks: pd.DataFrame) -> pd.DataFrame:
    """Faults of one file, and its blocks that begin inside quotes."""
    path, out, is_open = blocks["path"].iloc[0], [], False
    for block, state in blocks.sort_values("block")[["block", "state"]].itertuples(index=False):
        if is_open:
            out.append((path, block, None))
        is_open = bool(state & (OPEN_IF_BEGUN_OPEN if is_open else OPEN_ENDED))
    if (blocks["state"].astype(int) & NOT_UTF8).any():
        out = [(path, None, "not valid UTF-8")]
    elif is_open:
        out = [(path, None, "the file ends inside a quoted field")]
    return pd.DataFrame(out, columns=["path", "block", "error"])


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        pdf["record"] = [next(text_records([part])) for part in pdf["part"]]
        yield pdf[["path", "block", "place", "record"]]


def read_records(spark: SparkSession, paths: Iterable[str], folder: str) -> tuple[DataFrame, dict[str, str]]:
    """(path, block, place, record) of every record, and the files that cannot be read, with the reason.

    ``block`` and ``place`` order the records of a file, the header among them.
    What was read is kept below ``folder``.  Paths are in the spelling of
    ``same_file``.  Faulty files may have records too; files of zero bytes have none.
    """
    names = {same_file(p): p for p in paths}

    def parse(files: Iterable[str], begun_open: set[tuple[str, int]], name: str) -> DataFrame:
        lines = spark.read.text(list(files), lineSep="\n").select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))
        lines.mapInArrow(_parse(begun_open), PARSED).write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(PARSED).parquet(f"{folder}/{name}")

    parsed = parse(names.values(), set(), "first")
    told = parsed.where("state != 0 OR block > 0").where("state IS NOT NULL").select("path", "block", "state")
    found = told.groupBy("path").applyInPandas(_in_order, "path string, block long, error string").collect()
    faults = {r["path"]: r["error"] for r in found if r["error"]}
    inside = {(r["path"], r["block"]) for r in found if not r["error"]}
    records = parsed.where("record IS NOT NULL").select("path", "block", "place", "record")
    if inside:
        again = sorted({path for path, _ in inside})
        second = parse([names[p] for p in again], inside, "second")
        in_file = Window.partitionBy("path").orderBy("block", F.col("owner").asc_nulls_first())
        parts = second.where("part IS NOT NULL").withColumn("owner", F.last("owner", ignorenulls=True).over(in_file))
        ordered = F.array_sort(F.collect_list(F.struct("block", "part")))
        cut = parts.groupBy("path", F.col("owner").alias("block")).agg(F.array_join(ordered["part"], "").alias("part")).withColumn("place", F.lit(LAST))
        records = (records.join(F.broadcast(spark.createDataFrame([(p,) for p in again], "path string")), "path", "left_anti")
                   .union(second.where("record IS NOT NULL").select("path", "block", "place", "record"))
                   .union(cut.mapInPandas(_joined, "path string, block long, place long, record array<string>")))
    return records, faults
