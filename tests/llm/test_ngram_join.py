"""Groups of similar n-gram sets against a comparison of every pair."""

import random

import numpy as np
import pytest

from clinarc.llm.ngram_join import _hub_pairs, _parities, join_similar
from tests.llm.brute import LOWER, words

SCHEMA = "doc_id long, text string, n int"  # the last column clashes with one used inside


def texts():
    """Made-up texts: copies with more and more changes, a shared passage, tiny, empty and periodic ones."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdé", k=5)) for _ in range(500)]
    out = []
    for length in (12, 60, 200):
        for _ in range(4):
            base = rng.choices(vocabulary, k=length)
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, length // 40))):
                    copy[rng.randrange(length)] = rng.choice(vocabulary)
                out.append(" ".join(copy[rng.randint(0, length // 12):]))
                if rng.random() < 0.3:
                    base = copy
    passage = " ".join(rng.choices(vocabulary, k=60))
    out += [passage + " " + " ".join(rng.choices(vocabulary, k=k)) for k in range(0, 40, 2)]
    return [*out, "a b", "A b", "b a", "a b c d e", "a b c d e a b c d e", "x " * 50, "x " * 9, "", None, " \n", "solo"]


def brute(rows, size=5):
    sets = {}
    for i, text in rows:
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            if group[i] != low or group[j] != low:
                group[i] = group[j] = low
                changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rows = list(enumerate(texts()))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], SCHEMA).repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_similar(docs).collect()}
    assert got == brute(rows)


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(2)
    for size, own in [(1, 1), (40, 3), (500, 100), (5000, 900)]:
        common, a, b = (rng.integers(0, 2**64, k, dtype=np.uint64) for k in (size, own, own // 2))
        differ = sum(int(x).bit_count() for x in (_parities(np.append(common, a)) ^ _parities(np.append(common, b))).view(np.uint64))
        assert (own + own // 2) * 0.3 < differ <= own + own // 2


def test_sets_of_one_component_are_not_compared_again(spark):
    prefix = spark.createDataFrame([(7, i, 50, i % 2) for i in range(40)], "gram long, print long, n long, component long")
    for turn in range(2):
        pairs = _hub_pairs(prefix, 80, turn).collect()
        assert pairs and all(a % 2 != b % 2 for a, b in pairs)


@pytest.mark.parametrize("rows", [[], [(None, "one two", 1), (None, "one two", 1), (4, "one two", 1), (5, None, 1)]])
def test_empty_tables_and_rows_without_id(spark, rows):
    got = join_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["component_id"] for r in got) == ([4, 4, 4, 5] if rows else [])
