"""Prefix tree of conversations, with totals of every subtree.

Conversations that begin with the same turns share a path from the root.  A
node is known by its depth and a hash of its turns, so nodes are found by one
aggregate over all turns, however many conversations share them.

Subtree totals are added up by centroid decomposition.  The forest of parent
links is first cut into components that a task can hold: a node's weight, the
turns of its conversations from there on, bounds the nodes below it and is known
beforehand.  In a task every component is split at its centroid, the total of the
part below is added to all nodes from the centroid up to the component's top, and
the parts are split again, so that after a few rounds no part is left.  Totals of
the lighter components then enter the heavier ones above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinarc.session import new_run_folder

BLOCK = 4096  # weight of the lightest components; each class of heavier ones reaches this many times further

_TOTALS = "node long, parent long, depth long, n_children long, n_leaves long, saved_tokens long"


def preorder(parent: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each node when every subtree lies in one run, and the length of its run; tops have parent -1."""
    n = len(parent)
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    size = np.ones(n, np.int64)
    for level in reversed(levels):
        inner = level[parent[level] >= 0]
        np.add.at(size, parent[inner], size[inner])
    siblings = np.argsort(parent, kind="stable")
    before = np.cumsum(size[siblings]) - size[siblings]
    _, leads, which = np.unique(parent[siblings], return_index=True, return_inverse=True)
    place = np.zeros(n, np.int64)
    place[siblings] = before - before[leads][which]
    for level in levels:
        inner = level[parent[level] >= 0]
        place[inner] += place[parent[inner]] + 1
    return place, size


def subtree_totals(parent: np.ndarray, depth: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row per measure) over every node's subtree, by centroid decomposition."""
    place, run = preorder(parent, depth)
    order = np.argsort(place)
    run, values = run[order], values[:, order]
    above = np.where(parent[order] >= 0, place[parent[order]], -1)
    totals = np.zeros_like(values)
    active = np.arange(len(parent))
    top = np.maximum.accumulate(np.where(above < 0, active, 0))  # of each node's component
    size = run.copy()  # nodes of the component below each node
    while len(active):
        mine = top[active]
        central = 2 * size[active] >= size[mine]
        centroid = np.zeros(len(parent), np.int64)
        np.maximum.at(centroid, mine[central], active[central])
        c = centroid[mine]
        below = (active >= c) & (active < c + run[c])
        path = (active <= c) & (c < active + run[active])
        for value, total in zip(values, totals):
            part = np.zeros_like(value)
            np.add.at(part, mine[below], value[active[below]])
            total[active[path]] += part[mine[path]]
        upper = path & (active != c)
        size[active[upper]] -= size[c[upper]]
        inner = np.flatnonzero(below & (active != c))
        inner = inner[np.argsort(mine[inner], kind="stable")]
        child = above[active[inner]] == c[inner]
        top[active[inner]] = active[inner][np.maximum.accumulate(np.where(child, np.arange(len(inner)), 0))]
        active = active[active != c]
    return totals[:, place]


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of whole components, which arrive one after the other; only their tops keep their parent."""

    def done(rows: pa.Table) -> pa.RecordBatch:
        node, parent, depth, top, saved, children, leaves, below = (rows.column(i).to_numpy() for i in range(8))
        by_node = np.argsort(node)
        at = np.minimum(np.searchsorted(node, parent, sorter=by_node), len(node) - 1)
        up = np.where(node == top, -1, by_node[at])
        children = children + np.bincount(up[up >= 0], minlength=len(node))
        totals = subtree_totals(up, depth, np.stack([leaves + (children == 0), saved + below]))
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(parent, mask=up >= 0), *(pa.array(c) for c in (depth, children, *totals))],
                                          names=["node", "parent", "depth", "n_children", "n_leaves", "saved_tokens"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tops = batch.column("top").to_numpy()
        cut = int(np.searchsorted(tops, tops[-1]))  # the last component may go on
        if cut or (held and held[-1].column("top")[-1].as_py() != tops[0]):
            if held or cut:
                yield done(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield done(pa.Table.from_batches(held))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, node, parent, chars, n_turns) of every prefix of every conversation, the empty one included."""
    slim = turns.select("conv_id", "turn", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("turn_hash"),
                        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy(F.col("turn").asc_nulls_first(), "turn_hash", "chars")
    numbered = slim.select("*", F.row_number().over(ordered).cast("long").alias("depth"), F.count(F.lit(1)).over(whole).alias("n_turns"))
    hashed = numbered.withColumn("step", F.xxhash64("depth", "turn_hash"))
    nodes = hashed.withColumn("node", F.bit_xor("step").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    prefix = F.struct("depth", "node", F.col("node").bitwiseXOR(F.col("step")).alias("parent"), "chars")
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("node"), F.lit(None).cast("long").alias("parent"), F.lit(0).cast("long").alias("chars"))
    paths = nodes.select("conv_id", "n_turns", F.explode(F.when(F.col("depth") == 1, F.array(root, prefix)).otherwise(F.array(prefix))).alias("p")).select("conv_id", "n_turns", "p.*")
    if conversations is not None:
        ids, known = conversations.select("conv_id").distinct(), turns.select(F.col("conv_id").alias("known")).distinct()
        silent = ids.join(known, F.col("conv_id").eqNullSafe(F.col("known")), "left_anti")
        paths = paths.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("n_turns"), root.alias("p")).select("conv_id", "n_turns", "p.*"))
    return paths


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where conversations end.

    Each distinct sequence of first turns is a node, from the root without turns
    down.  Per node: ``node`` (a hash), ``depth``, ``conv_id`` and
    ``parent_conv_id`` (smallest conversation through the node and through its
    parent; the node's last turn is that conversation's turn number ``depth``),
    ``n_convs`` through it, ``n_children``, ``n_leaves`` (childless nodes of its
    subtree) and ``saved_tokens``: the characters that need not be read again
    in its subtree if every shared turn is read once.  The second table has
    ``node`` and ``conv_id`` of every conversation's end.

    Turns are ordered by ``turn``, NULL first, and those of the same number by a
    hash of their content; repeated rows are turns of their own.  A NULL role or
    text is an empty one.  Turns without conversation form one.  ``conversations``
    may name (``conv_id``) conversations that have no turns; they end at the
    root.  Without any rows there are no nodes.  Other columns are ignored.
    """
    spark = turns.sparkSession
    path = new_run_folder(spark, "conversation-paths")
    _paths(turns, conversations).write.parquet(path)
    paths = spark.read.parquet(path)

    found = paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("size"), F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"))
    heaviest = found.agg(F.max("weight")).first()[0]
    classes = 1
    while heaviest and heaviest > block ** classes:
        classes += 1
    # every node once, from the path of the smallest conversation through it, which holds all nodes above
    kind = sum((F.col("weight") > block ** i).cast("int") for i in range(1, classes)) if classes > 1 else F.lit(0)
    down = Window.partitionBy("conv_id").orderBy("depth")
    begins = F.lag("kind").over(down).isNull() | (F.lag("kind").over(down) != F.col("kind"))
    placed = (paths.drop("chars", "n_turns").join(found, ["node", "depth"]).withColumn("kind", kind)
              .select("*", F.lag("owner").over(down).alias("parent_conv_id"), F.when(begins, F.struct("depth", "node")).alias("begin"))
              .withColumn("top", F.max("begin").over(down.rowsBetween(Window.unboundedPreceding, 0)))
              .where(F.col("conv_id").eqNullSafe(F.col("owner"))))
    path = new_run_folder(spark, "conversation-nodes")
    placed.select("node", F.coalesce("parent", F.lit(0)).alias("parent"), "depth", "conv_id", "parent_conv_id", "n_convs", F.col("top.node").alias("top"),
                  ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), "kind").write.parquet(path)
    nodes = spark.read.parquet(path)

    totals = None
    path = new_run_folder(spark, "conversation-totals")
    for number in range(classes):
        mine = nodes.where(F.col("kind") == number).select("node", "parent", "depth", "top", "saved")
        if totals is None:
            mine = mine.select("*", *(F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "below")))
        else:  # what hangs below from lighter components
            hanging = totals.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
                F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("below"))
            mine = mine.join(hanging, ["node", "depth"], "left").select(
                "node", "parent", "depth", "top", "saved", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "below")))
        mine.repartition("top").sortWithinPartitions("top").mapInArrow(_roll_up, _TOTALS).write.parquet(f"{path}/kind={number}")
        totals = spark.read.schema(_TOTALS + ", kind int").parquet(path)
    tree = nodes.select("node", "depth", "conv_id", "parent_conv_id", "n_convs").join(totals.drop("parent", "kind"), ["node", "depth"])
    return tree, paths.where("depth = n_turns").select("node", "conv_id")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node = batch.column("node").to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(node)) + 1, len(node)]
        ids = batch.column("conv_id").to_pylist()
        runs = [(int(node[i]), ids[i], ",".join(map(str, ids[i:j]))) for i, j in zip(cuts[:-1], cuts[1:]) if i < j]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*runs) if runs else ((), (), ()), (pa.int64(), batch.schema.field("conv_id").type, pa.string()))],
                                         names=["node", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        out = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                out.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.string())], names=["node", "digest"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["node", "digest"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and SHA-256 ``digest`` of the ascending, comma-joined ids of the conversations that end there.

    Ids are joined in runs, over all tasks, before those of a node meet in one
    task, which hashes run after run and holds none of them.  Conversations
    without id are left out.
    """
    id_type = ends.schema["conv_id"].dataType.simpleString()
    ends = ends.where("conv_id IS NOT NULL")
    runs = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined, f"node long, first {id_type}, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed, "node long, digest string")
