"""The prefix tree of conversations against one built in a dictionary."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from clinarc.llm.conversation_tree import end_digests, prefix_tree, subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, node int"  # the last column clashes with one of the result


def conversations(seed=4):
    """Made-up conversations: shared beginnings, copies, gaps in numbers, empty turns and a long one."""
    rng = random.Random(seed)
    out = {}
    for c in range(300):
        shared = out[rng.randrange(c)][:rng.randint(0, 6)] if c and c % 3 else []
        out[c] = shared + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "né", "why?", str(c)])) for _ in range(rng.randint(0, 4))]
    out[300] = [("user", str(i % 7)) for i in range(400)]
    out[301] = out[300][:390] + [("user", "end")]
    return out | {c: out[5] for c in range(400, 440)}


def brute(all_turns):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(all_turns.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        gain = (len(of) - 1) * len(node[-1][1]) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += gain
    return sorted((len(n), m[0], members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("block", [8, 4096])
def test_tree_equals_one_built_in_memory(spark, block):
    given = conversations()
    rows = [(c, 3 * i if i else None, role or None, text or None, 1) for c, turns in given.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id long")
    tree, ends = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, block=block)
    empty = hashlib.sha256(b"").hexdigest()
    got = [(r["depth"], r["conv_id"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
            r["saved_tokens"], r["digest"] or empty) for r in tree.join(end_digests(ends), "node", "left").collect()]
    assert sorted(got) == brute(given)


def test_subtree_totals_of_random_forests():
    rng = np.random.default_rng(2)
    for n in (1, 2, 17, 400):
        parent = np.array([rng.integers(-1, i) if i else -1 for i in range(n)])
        depth = np.zeros(n, np.int64)
        want = values = rng.integers(0, 9, (2, n))
        for i in range(n):
            depth[i] = depth[parent[i]] + 1 if parent[i] >= 0 else 0
        want = values.copy()
        for i in reversed(range(n)):
            if parent[i] >= 0:
                want[:, parent[i]] += want[:, i]
        shuffled = rng.permutation(n)
        place = np.argsort(shuffled)
        moved = np.where(parent[shuffled] >= 0, place[parent[shuffled]], -1)
        assert (subtree_totals(moved, depth[shuffled], values[:, shuffled]) == want[:, shuffled]).all()


def test_odd_rows(spark):
    tree, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert (tree.count(), end_digests(ends).count()) == (0, 0)
    rows = [(None, 1, "user", "a", 1), (None, 1, "user", "a", 1), (3, None, "user", "a", 1)]
    tree, _ = prefix_tree(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in tree.collect() if r["depth"] < 2) == [(0, 3, 2), (1, 3, 2)]
    assert tree.count() == 3
