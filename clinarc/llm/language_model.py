"""Log probability of texts under a hierarchical Pitman-Yor language model.

Words are seated in restaurants, one for each class of the word before them
(a hash of it), which all share the restaurant of single words as parent; its
own parent is uniform over the vocabulary.  A sweep of Gibbs sampling seats
every customer anew, given the totals of the sweep before: how many tables
each (class, word) has, then how many the word has in the parent.  The
predictive probabilities of several sweeps are averaged.

The counts are split by word, so everything a word needs but the restaurants'
totals lies in one task, and the totals are a fixed number of classes.  A
word has at most one count a class, however common it is.  Texts are scored
where their words' counts are; only the commonest words, whose probabilities
fit a table of fixed size, are scored where the text is read, which leaves no
word that makes up more than a small share of what is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinarc.llm.words import FOLDED, find_words, mix, pieces
from clinarc.session import new_run_folder, prepare

CLASS_BITS = 16
CLASSES = 1 << CLASS_BITS
COMMON = 64  # words scored where the text is read
END = mix(np.array([3], np.uint64))  # the token after the last word, and what stands before the first
FLUSH = 1 << 21  # tokens gathered before they are sent
DISCOUNT, STRENGTH = 0.8, 5.0  # of the classes' restaurants
TOP_DISCOUNT, TOP_STRENGTH = 0.6, 5.0  # of the parent's
SWEEPS, BURN_IN = 3, 1
ONE_BY_ONE = 24  # customers seated singly before the gaps between new tables are drawn

_WORD = np.uint64(~(CLASSES - 1) & (2**64 - 1))
_ROWS = "part int, kind int, words binary, sizes binary, classes binary, values binary, keys binary"
_MODEL, _TEXTS, _DONE = range(3)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word, class of the word before) of every token as one number, and where each text begins."""
    words = find_words(texts, FOLDED)
    hashes = np.insert(words.hashes, words.first[1:], END[0])
    first = words.first + np.arange(len(words.first))
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[first[:-1]] = END[0]
    return (hashes & _WORD) | (before >> np.uint64(64 - CLASS_BITS)), first


class _Block(NamedTuple):
    """Tokens sorted by word and class: the words, how many entries each has, and the entries' classes and values."""

    words: np.ndarray
    sizes: np.ndarray
    classes: np.ndarray
    values: np.ndarray

    def tokens(self) -> np.ndarray:
        return np.repeat(self.words, self.sizes) | self.classes


def _pack(tokens: np.ndarray, values: np.ndarray, kind: int, parts: int, keys: bytes = b"") -> Iterator[list]:
    """Rows of sorted tokens, a row for each part the words belong to."""
    words, begin, sizes = np.unique(tokens & _WORD, return_index=True, return_counts=True)
    part = ((words >> np.uint64(CLASS_BITS)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(group):
            n = sizes[group]
            at = np.repeat(begin[group] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            yield [int(part[group[0]]), kind, words[group].tobytes(), n.astype(np.uint32).tobytes(), (tokens[at] & ~_WORD).astype(np.uint16).tobytes(), values[at].tobytes(), keys]


def _unpack(row: tuple, values: type) -> _Block:
    words, sizes, classes, found = (np.frombuffer(v.as_buffer(), t) for v, t in zip(row, (np.uint64, np.uint32, np.uint16, values)))
    return _Block(words, sizes.astype(np.int64), classes, found)


_NAMES = [c.split()[0] for c in _ROWS.split(", ")]
_TYPES = [pa.int32(), pa.int32(), *[pa.binary()] * 5]


def _batch(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)


def _merge(blocks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal tokens."""
    tokens, counts = (np.concatenate(c) for c in zip(*blocks))
    order = np.argsort(tokens)
    tokens = tokens[order]
    begin = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    return tokens[begin], np.add.reduceat(counts[order].astype(np.int64), begin)


def _count(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                held.append(_tokens(piece.column("text"))[0])
                size += len(held[-1])
                if size >= FLUSH:
                    tokens, counts = np.unique(np.concatenate(held), return_counts=True)
                    yield _batch(list(_pack(tokens, counts.astype(np.uint32), _MODEL, parts)))
                    held, size = [], 0
        if size:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            yield _batch(list(_pack(tokens, counts.astype(np.uint32), _MODEL, parts)))

    return run


def _sum_counts(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for part, row in zip(batch.column("part").to_pylist(), zip(*batch.columns[2:6])):
                block = _unpack(row, np.uint32)
                held.setdefault(part, []).append((block.tokens(), block.values))
        for blocks in held.values():
            tokens, counts = _merge(blocks)
            yield _batch(list(_pack(tokens, counts, _MODEL, parts)))

    return run


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by so many customers of one word, ``weight`` being that of a new table."""
    tables = np.minimum(customers, 1).astype(np.int64)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left) and seated < ONE_BY_ONE:
        known = seated - discount * tables[left]
        tables[left] += rng.random(len(left)) * (known + weight[left]) < weight[left]
        seated += 1
        left = left[customers[left] > seated]
    at = np.full(len(left), float(seated))
    while len(left):  # the next new table comes after a gap whose distribution has a closed form
        known = discount * tables[left]
        with np.errstate(over="ignore"):
            at = known + (at - known) * rng.random(len(left)) ** (-1 / weight[left]) + 1
        more = at <= customers[left]
        left, at = left[more], at[more]
        tables[left] += 1
    return tables


class Totals(NamedTuple):
    """What the restaurants hold in all: tables by class, and the parent's customers and tables."""

    tables: np.ndarray
    top_customers: int
    top_tables: int


class _Seating:
    """The seatings of one part's words in each sweep; the same seed gives the same ones again."""

    def __init__(self, block: _Block, part: int, class_sizes: np.ndarray, vocabulary: int):
        self.block, self.part, self.class_sizes = block, part, class_sizes
        self.word = np.repeat(np.arange(len(block.words)), block.sizes)
        self.base = 1 / (vocabulary + 1)  # any word, or none of those known

    def top(self, tables: np.ndarray, top_tables: np.ndarray, totals: Totals) -> np.ndarray:
        rest = (TOP_STRENGTH + TOP_DISCOUNT * totals.top_tables) * self.base
        return (np.bincount(self.word, tables, len(self.block.words)) - TOP_DISCOUNT * top_tables + rest) / (TOP_STRENGTH + totals.top_customers)

    def sweeps(self, totals: list[Totals]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(tables of each entry, tables of each word in the parent) at the start and after every sweep."""
        tables, top_tables = np.ones(len(self.word), np.int64), np.ones(len(self.block.words), np.int64)
        yield tables, top_tables
        for sweep, total in enumerate(totals):
            rng = np.random.default_rng((self.part, sweep))
            weight = (STRENGTH + DISCOUNT * total.tables[self.block.classes]) * self.top(tables, top_tables, total)[self.word]
            tables = seat(self.block.values, weight, DISCOUNT, rng)
            customers = np.bincount(self.word, tables, len(self.block.words))
            top_tables = seat(customers, np.full(len(customers), (TOP_STRENGTH + TOP_DISCOUNT * total.top_tables) * self.base), TOP_DISCOUNT, rng)
            yield tables, top_tables


class _Predictive:
    """Averaged probabilities of one part's words."""

    def __init__(self, seating: _Seating, totals: list[Totals]):
        block = seating.block
        last = np.uint64(2**64 - 1)  # one more entry that no word has, for those beyond the last
        self.words, self.tokens = np.append(block.words, last), np.append(block.tokens(), last)
        self.counts = np.bincount(seating.word, block.values, len(self.words))
        size = STRENGTH + seating.class_sizes
        self.own, self.parent, self.rest, self.unknown = np.zeros(len(self.tokens)), [], [], []
        for total, (tables, top_tables) in islice(zip(totals, seating.sweeps(totals[:-1])), BURN_IN, None):
            self.own[:-1] += (block.values - DISCOUNT * tables) / size[block.classes] / (len(totals) - BURN_IN)
            self.parent.append(np.append(seating.top(tables, top_tables, total), 0) / (len(totals) - BURN_IN))
            self.rest.append((STRENGTH + DISCOUNT * total.tables) / size)
            self.unknown.append((TOP_STRENGTH + TOP_DISCOUNT * total.top_tables) * seating.base / (TOP_STRENGTH + total.top_customers) / (len(totals) - BURN_IN))

    def look_up(self, words: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability after the class, training count of the word)."""
        at = np.searchsorted(self.words, words)
        known = self.words[at] == words
        out = sum(np.where(known, parent[at], unknown) * rest[classes] for parent, unknown, rest in zip(self.parent, self.unknown, self.rest))
        tokens = words | classes
        entry = np.searchsorted(self.tokens, tokens)
        return out + np.where(self.tokens[entry] == tokens, self.own[entry], 0), np.where(known, self.counts[at], 0)


class LanguageModel:
    """Counts stored in the shared folder, and the totals of every sweep."""

    def __init__(self, docs: DataFrame, parts: int):
        spark, self.parts = docs.sparkSession, parts
        path = new_run_folder(spark, "word-counts")
        (docs.select("text").mapInArrow(_count(parts), _ROWS).repartitionById(parts, "part").mapInArrow(_sum_counts(parts), _ROWS).write.parquet(path))
        self.counts = spark.read.schema(_ROWS).parquet(path)
        sums = self._by_class(lambda part, block: (block.values, np.ones(len(block.classes), np.int64), len(block.words)))
        self.class_sizes, tables, self.vocabulary = sums
        self.tokens = int(self.class_sizes.sum())
        self.totals = [Totals(tables, int(tables.sum()), self.vocabulary)]
        for _ in range(SWEEPS):
            class_sizes, vocabulary, totals = self.class_sizes, self.vocabulary, list(self.totals)

            def sweep(part: int, block: _Block):
                *_, (tables, top_tables) = _Seating(block, part, class_sizes, vocabulary).sweeps(totals)
                return tables, tables, int(top_tables.sum())

            _, tables, top = self._by_class(sweep)
            self.totals.append(Totals(tables, int(tables.sum()), top))

    def _by_class(self, values: Callable) -> tuple[np.ndarray, np.ndarray, int]:
        """Sum two values of the entries by class, and one of each part."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, last = np.zeros((2, CLASSES)), 0
            for batch in batches:
                for part, row in zip(batch.column("part").to_pylist(), zip(*batch.columns[2:6])):
                    block = _unpack(row, np.int64)
                    *each, one = values(part, block)
                    sums += [np.bincount(block.classes, v, CLASSES) for v in each]
                    last += one
            yield pa.RecordBatch.from_pydict({"class": np.arange(CLASSES + 1), "a": np.append(sums[0], last).astype(np.int64), "b": np.append(sums[1], 0).astype(np.int64)})

        found = self.counts.mapInArrow(run, "class long, a long, b long").groupBy("class").agg(F.sum("a"), F.sum("b")).toArrow().sort_by("class")
        if not found.num_rows:
            return np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64), 0
        a, b = (found.column(i).to_numpy() for i in (1, 2))
        return a[:-1], b[:-1], int(a[-1])

    def _common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The commonest words in order of their hash, their counts, and their probability after every class."""

        def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in zip(*batch.columns[2:6]):
                    block = _unpack(row, np.int64)
                    counts = np.add.reduceat(block.values.astype(np.int64), np.cumsum(block.sizes) - block.sizes)
                    top = np.argsort(-counts)[:COMMON]
                    yield pa.RecordBatch.from_pydict({"word": block.words[top].view(np.int64), "n": counts[top]})

        chosen = self.counts.mapInArrow(largest, "word long, n long").orderBy(F.desc("n"), "word").limit(COMMON).collect()
        words = np.sort(np.array([r["word"] for r in chosen], np.int64).view(np.uint64))
        predictive = self._predictive()

        def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, row in zip(batch.column("part").to_pylist(), zip(*batch.columns[2:6])):
                    block = _unpack(row, np.int64)
                    mine = np.intersect1d(words, block.words)
                    if len(mine):
                        chance, counts = predictive(part, block).look_up(np.repeat(mine, CLASSES), np.tile(np.arange(CLASSES, dtype=np.uint64), len(mine)))
                        yield pa.RecordBatch.from_pydict({"word": mine.view(np.int64), "n": counts[::CLASSES].astype(np.int64),
                                                          "chance": pa.array([c.astype(np.float32).tobytes() for c in chance.reshape(-1, CLASSES)], pa.binary())})

        found = {r["word"] & (2**64 - 1): r for r in self.counts.mapInArrow(tables, "word long, n long, chance binary").collect()}
        rows = [found[w] for w in words.tolist()]
        return words, np.array([r["n"] for r in rows], np.int64), np.frombuffer(b"".join(r["chance"] for r in rows), np.float32).reshape(-1, CLASSES)

    def _predictive(self) -> Callable[[int, _Block], _Predictive]:
        class_sizes, vocabulary, totals = self.class_sizes, self.vocabulary, self.totals
        return lambda part, block: _Predictive(_Seating(block, part, class_sizes, vocabulary), totals)

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every document.

        ``base_score`` is the log10 probability under add-one word frequencies.
        Rows that repeat id and text are one document.
        """
        parts, predictive, size = self.parts, self._predictive(), self.tokens + self.vocabulary + 1
        common = docs.sparkSession.sparkContext.broadcast(self._common())
        id_type = docs.schema["doc_id"].dataType.simpleString()
        sums = f"doc_id {id_type}, key long, rows long, n_tokens long, n_known long, base double, score double"
        names = [c.split()[0] for c in sums.split(", ")]

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, counts, chances = common.value
            for batch in batches:
                for piece in pieces(batch, "text", 8 << 20):
                    for at in range(0, piece.num_rows, 1 << 16):
                        yield from score_common(piece.slice(at, 1 << 16), words, counts, chances)

        def score_common(piece: pa.RecordBatch, words: np.ndarray, counts: np.ndarray, chances: np.ndarray) -> Iterator[pa.RecordBatch]:
            tokens, first = _tokens(piece.column("text"))
            text, n = np.repeat(np.arange(piece.num_rows), np.diff(first)), piece.num_rows
            word, after = tokens & _WORD, (tokens & ~_WORD).astype(np.int64)
            at = np.minimum(np.searchsorted(words, word), max(0, len(words) - 1))
            here = words[at] == word if len(words) else np.zeros(len(word), bool)
            mine, at = text[here], at[here]
            keys = piece.column("key").to_numpy()
            done = [piece.column("doc_id"), pa.array(keys), pa.array(np.ones(n, np.int64)), pa.array(np.diff(first)), pa.array(np.bincount(mine, minlength=n)),
                    *(pa.array(np.bincount(mine, v, n), pa.float64()) for v in (np.log10((counts[at] + 1) / size), np.log10(chances[at, after[here]])))]
            rest = np.flatnonzero(~here)
            rest = rest[np.argsort(tokens[rest], kind="stable")]
            rows = list(_pack(tokens[rest], text[rest].astype(np.uint16), _TEXTS, parts, keys.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array((keys % parts).astype(np.int32)), pa.array(np.full(n, _DONE, np.int32)), *[pa.nulls(n, pa.binary())] * 5, *done], names=_NAMES + names)
            if rows:
                asked = _batch(rows)
                yield pa.RecordBatch.from_arrays([*asked.columns, *(pa.nulls(len(rows), c.type) for c in done)], names=_NAMES + names)

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model: dict[int, _Predictive] = {}
            nobody = _Block(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint16), np.zeros(0, np.int64))
            for batch in batches:
                kinds = batch.column("kind").to_numpy()
                done = batch.filter(pa.array(kinds == _DONE))
                yield pa.RecordBatch.from_arrays([done.column("part"), *[pa.nulls(done.num_rows, pa.binary())] * 2, *done.columns[len(_NAMES):]], names=["part", "keys", "sums", *names])
                for i in np.flatnonzero(kinds != _DONE).tolist():
                    part, row = batch.column("part")[i].as_py(), [c[i] for c in batch.columns[2:7]]
                    if kinds[i] == _MODEL:  # comes before the texts
                        model[part] = predictive(part, _unpack(row[:4], np.int64))
                        continue
                    asked, keys = _unpack(row[:4], np.uint16), np.frombuffer(row[4].as_buffer(), np.int64)
                    if part not in model:
                        model[part] = predictive(part, nobody)
                    chance, counts = model[part].look_up(np.repeat(asked.words, asked.sizes), asked.classes.astype(np.uint64))
                    sums = [np.bincount(asked.values, v, len(keys)) for v in (counts > 0, np.log10((counts + 1) / size), np.log10(chance))]
                    yield pa.RecordBatch.from_arrays([pa.array([int(keys[0] % parts)], pa.int32()), pa.array([keys.tobytes()], pa.binary()), pa.array([np.stack(sums).astype(np.float64).tobytes()], pa.binary()),
                                                      *(pa.nulls(1, done.schema.field(n).type) for n in names)], names=["part", "keys", "sums", *names])

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The answers for the texts of one block, which come from every part, as a row for each text."""
            blocks: dict[bytes, np.ndarray] = {}
            for batch in batches:
                asked = batch.column("keys").is_valid()
                yield pa.RecordBatch.from_arrays(batch.filter(pc.invert(asked)).columns[3:], names=names)
                answers = batch.filter(asked)
                for keys, sums in zip(answers.column("keys").to_pylist(), answers.column("sums")):
                    sums = np.frombuffer(sums.as_buffer(), np.float64).reshape(3, -1)
                    blocks[keys] = blocks[keys] + sums if keys in blocks else sums
                types = [batch.schema.field(n).type for n in names]
            for keys, (known, base, score) in blocks.items():
                zero = np.zeros(len(known), np.int64)
                yield pa.RecordBatch.from_arrays([pa.nulls(len(known), types[0]), *(pa.array(v) for v in (np.frombuffer(keys, np.int64), zero, zero, known.astype(np.int64), base, score))], names=names)

        keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
        asked = keyed.mapInArrow(read, f"{_ROWS}, {sums}")
        together = asked.unionByName(self.counts, allowMissingColumns=True).repartitionById(parts, "part").sortWithinPartitions("kind")

        def per_row(column: str) -> Column:  # equal rows were added up
            return F.sum(column) / F.sum("rows")

        answers = together.mapInArrow(answer, f"part int, keys binary, sums binary, {sums}").repartitionById(parts, "part")
        return answers.mapInArrow(add_up, sums).groupBy("key").agg(
            F.max("doc_id").alias("doc_id"), *(per_row(c).cast("long").alias(c) for c in ("n_tokens", "n_known")),
            per_row("base").alias("base_score"), per_row("score").alias("score")).drop("key")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the whole ``text`` of every row; a NULL text is an empty one.

    Words are runs of anything but white space, with A-Z in lower case, and an
    end follows the last.  Repeated rows count again.
    """
    prepare(docs.sparkSession)
    return LanguageModel(docs, max(4, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2))
