"""Documents grouped by the Jaccard similarity of their sets of word n-grams.

The n-grams have one global order, that of their hashes, which is cut into
fragments.  Every set falls into one segment a fragment, the segments of a pair
are compared fragment by fragment, and the common n-grams are summed per pair.

Which pairs are compared:

* A set that misses more n-grams in the first part of the order than it may miss
  in all has no partner and leaves at once; most documents do.
* Equal sets are one set from then on.
* Sets that share a least n-gram (in one of a few orders) are compared with one of
  them, not with each other.  That joins large groups of copies by few pairs.
* Between the components found so far the search is complete.  A set needs
  most of its n-grams in another component to have a partner there, and then one
  of its rarest ones is among the partner's rarest.  Sets that share such an n-gram
  are first compared with a few of them, then again with a few others as long as
  that joins components, and at last all pairs that are still in different
  components.  A pair whose parities already differ in too many places
  is dropped where it meets: large families of texts that are not quite similar
  enough would otherwise be listed pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinarc.llm.components import connected_components, join_components
from clinarc.llm.hash_filter import build_filter
from clinarc.llm.words import FOLDED, find_words, mix, pieces, whole_windows, window_hashes
from clinarc.operators.matching import may_match
from clinarc.session import new_run_folder

FRAGMENT_BITS = 2  # leading bits of an n-gram's hash that name its fragment
FIRST_PART = 5  # sixteenths of all n-grams that decide first whether a document can have a partner
ORDERS = 4  # orders in which a least n-gram is taken
TURNS = 2  # times that sets are compared with a few of those that share a rare n-gram, before all pairs are
PARITIES = 1024  # places into which a set's n-grams are dealt; each keeps whether their number is odd
SEEN = 1 << 20  # sets a task remembers in order to send equal ones once


def _gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``size`` words, ascending, and where each text's begin.

    A text with fewer words has one run.
    """
    words = find_words(texts, FOLDED)
    n = np.diff(words.first)
    whole = whole_windows(words.first, size)
    hashes, text = window_hashes(words.hashes, size)[whole], words.text_of()[:len(whole)][whole]
    short = np.flatnonzero((n > 0) & (n < size))
    for count in np.unique(n[short]):
        of = short[n[short] == count]
        hashes, text = np.append(hashes, window_hashes(words.hashes, int(count))[words.first[of]]), np.append(text, of)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes = hashes[new]
    return hashes, np.searchsorted(text[new], np.arange(len(texts) + 1))


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def _prints(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    return mix(_per_text(mix(hashes), first) + np.diff(first).astype(np.uint64)).view(np.int64)


def _parities(hashes: np.ndarray) -> np.ndarray:
    """Whether each place holds an odd number of n-grams, in words of 64 bits.

    Common n-grams cancel out, so two sets have at least as many n-grams of their
    own as places in which they differ.
    """
    places = (hashes >> np.uint64(20)).astype(np.int64) % PARITIES
    return np.packbits((np.bincount(places, minlength=PARITIES) & 1).astype(np.uint8)).view(np.int64)


def _in_first_part(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(15)) < FIRST_PART


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first = _gram_sets(piece.column("text"), size)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(_prints(hashes, first)), pa.array(np.diff(first).astype(np.int64))], names=["doc_id", "print", "n"])

    return run


def _segments(size: int, percent: int, known):
    """Segments of the sets that may have a partner, with each set's least n-grams in the first of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, seen = known.value, set()
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first = _gram_sets(piece.column("text"), size)
                n = np.diff(first)
                missing = _per_text((_in_first_part(hashes) & ~repeated.passes(hashes)).astype(np.int64), first)
                prints = _prints(hashes, first)
                rows = []
                for i in np.flatnonzero((n > 0) & (missing <= n * (100 - percent) // 100)).tolist():
                    if prints[i] in seen:
                        continue
                    if len(seen) >= SEEN:
                        seen.clear()
                    seen.add(prints[i])
                    mine = hashes[first[i]:first[i + 1]]
                    least = [int(mix(mine ^ np.uint64(k)).min().view(np.int64)) for k in range(ORDERS)]
                    cuts = np.searchsorted(mine >> np.uint64(64 - FRAGMENT_BITS), np.arange((1 << FRAGMENT_BITS) + 1))
                    parities = _parities(mine)
                    for fragment, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        if b > a:
                            rows.append((prints[i], n[i], fragment, mine[a:b].view(np.int64), least, cuts[1], parities))
                            least = parities = None
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64())))],
                                                     names=["print", "n", "fragment", "grams", "least", "first_size", "parities"])

    return run


def _may_be_similar(percent: int):
    """Whether the parities of two sets leave room for enough common n-grams."""
    differ = reduce(Column.__add__, [F.bit_count(F.col("parities_a")[i].bitwiseXOR(F.col("parities_b")[i])) for i in range(PARITIES // 64)])
    return differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are similar enough, by common n-grams counted in each fragment.

    Parities rule most others out, and n-grams of sets without a pair stay where they are read.
    """
    described = sets.where("least IS NOT NULL")
    for side in "ab":
        pairs = pairs.join(described.select(F.col("print").alias(side), F.col("n").alias(f"n_{side}"), F.col("parities").alias(f"parities_{side}")), side)
    pairs = store(pairs.where(_may_be_similar(percent)).select("a", "b", "n_a", "n_b"))
    if pairs.isEmpty():
        return pairs.select("a", "b")
    one, two = (may_match(sets.select(F.col("print").alias(side), "fragment", F.col("grams").alias(f"grams_{side}")), pairs, [side]) for side in "ab")
    partial = pairs.join(one, "a").join(two, ["b", "fragment"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"))
    summed = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return summed.where(F.col("common") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _like_sized(percent: int):
    return F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent


def _star_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Each set with the first of those that have the same least n-gram."""
    keys = sets.where("least IS NOT NULL").select("print", "n", F.posexplode("least").alias("order", "least"))
    hubs = keys.groupBy("order", "least").agg(F.min(F.struct("print", "n")).alias("hub"), F.count(F.lit(1)).alias("met")).where("met > 1")
    pairs = keys.join(hubs, ["order", "least"]).select(F.col("print").alias("a"), F.col("hub.print").alias("b"), F.col("n").alias("n_a"), F.col("hub.n").alias("n_b"))
    return pairs.where((F.col("a") != F.col("b")) & _like_sized(percent)).select("a", "b").distinct()


def _shared_outside(grams: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The n-grams that occur in other components too, and how often each occurs."""
    met = grams.select("gram", "component").groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("times"))
    return grams.join(store(met.where("low < high").select("gram", "times")), "gram")


def _outer_prefix(sets: DataFrame, percent: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(gram, print, n): similar sets of different components (``component``) have one of these n-grams in common."""
    may_miss = F.floor(F.col("n") * (100 - percent) / 100)
    # a set whose first fragment alone misses too much outside its component has no partner there
    first = sets.where("fragment = 0").select("print", "component", F.explode("grams").alias("gram"))
    found = _shared_outside(first, store).groupBy("print").agg(F.count(F.lit(1)).alias("found"))
    open_sets = sets.where("least IS NOT NULL").select("print", "n", "first_size").join(found, "print", "left").where(F.col("first_size") - F.coalesce("found", F.lit(0)) <= may_miss)
    grams = sets.join(store(open_sets.select("print")), "print", "left_semi").select("print", "n", "component", F.explode("grams").alias("gram"))
    by_set = Window.partitionBy("print")
    ranked = _shared_outside(grams, store).select("*", F.count(F.lit(1)).over(by_set).alias("shared"), F.row_number().over(by_set.orderBy("times", "gram")).alias("place"))
    # the n-grams of one component alone come first in the order and take their part of the prefix
    return ranked.where(F.col("place") <= may_miss + 1 - (F.col("n") - F.col("shared"))).select("gram", "print", "n")


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups.select(F.col("node").alias("print"), "component"), "print", "left").withColumn("component", F.coalesce("component", "print"))


def _hub_pairs(prefix: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each set with the first of those that share one of its n-grams, in a few orders of all sets, if their components differ.

    Every ``turn`` has other orders.
    """
    first = [F.min(F.struct(F.xxhash64("print", F.lit(turn * ORDERS + k)), "print", "n", "component")) for k in range(ORDERS)]
    hubs = prefix.groupBy("gram").agg(F.array(*first).alias("hubs"))
    pairs = prefix.join(hubs, "gram").select("print", "n", "component", F.explode("hubs").alias("hub")).where("component != hub.component").select(
        F.col("print").alias("a"), F.col("hub.print").alias("b"), F.col("n").alias("n_a"), F.col("hub.n").alias("n_b"))
    return pairs.where(_like_sized(percent)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _pairs_between(prefix: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of different components that share an n-gram of the prefix and may be similar."""
    prefix = prefix.join(sets.where("least IS NOT NULL").select("print", "parities"), "print")
    a, b = (prefix.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("print", "n", "component", "parities"))) for side in "ab")
    wanted = (F.col("component_a") < F.col("component_b")) & _like_sized(percent) & _may_be_similar(percent)
    return a.join(b, "gram").where(wanted).select(F.col("print_a").alias("a"), F.col("print_b").alias("b")).distinct()


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80, filter_bits: int = 28) -> DataFrame:
    """Size of every document's set of n-grams and the group it is linked into.

    The set holds the distinct runs of ``size`` words of the text with A-Z in lower
    case, or all words as one run if there are fewer.  Documents are linked when
    the common n-grams are at least ``percent`` per cent of those that either
    has, and linked documents are one group.  Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the group's smallest id.

    Texts without words, NULL ones among them, are linked with nothing.  Repeated
    rows are linked like other copies, and rows without id count as members that
    cannot name their group.  Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def store(rows: DataFrame) -> DataFrame:
        path = new_run_folder(spark, "ngram-join")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def first_part(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in pieces(batch, "text"):
            hashes, _ = _gram_sets(piece.column("text"), size)
            yield hashes[_in_first_part(hashes)]

    described = store(docs.select("doc_id", "text").mapInArrow(_describe(size), f"doc_id {id_type}, print long, n long"))
    known = spark.sparkContext.broadcast(build_filter(docs.select("text"), first_part, filter_bits, repeated=True))
    segments = docs.select("text").mapInArrow(_segments(size, percent, known), "print long, n long, fragment int, grams array<long>, least array<long>, first_size long, parities array<long>")
    sets = store(segments.dropDuplicates(["print", "fragment"]))
    known.destroy()

    near = store(_similar(_star_pairs(sets, percent), sets, percent, store))
    stars = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    prefix = store(_outer_prefix(_with_component(sets, stars), percent, store))
    found = _similar(_hub_pairs(_with_component(prefix, stars), percent, 0), sets, percent, store)
    groups = store(connected_components(near.union(found)).where("node != component"))
    for turn in range(1, TURNS + 1):
        apart = _with_component(prefix, groups)
        pairs = _hub_pairs(apart, percent, turn) if turn < TURNS else _pairs_between(apart, sets, percent)
        found = store(_similar(pairs, sets, percent, store))
        if not found.isEmpty():
            groups = store(join_components(groups, found))

    members = _with_component(described.groupBy("print").agg(F.min("doc_id").alias("least")), groups)
    first = members.groupBy("component").agg(F.min("least").alias("component_id"))
    answers = members.join(first, "component").select("print", "component_id")
    return described.join(answers, "print").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
