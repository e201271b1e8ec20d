"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.session import new_run_folder
from clinarc.sources.fs import delete_own


def spanning_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same nodes: each node with the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    out = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[out], nodes[label[out]]


@contextmanager
def _planned_once(spark: SparkSession) -> Iterator[None]:
    """Run queries as one job each, without planning them anew after every shuffle.

    Many short queries in a row would otherwise fill the driver with plans, threads
    and generated code.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _all_settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other node, or has only nodes that hang on it."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).union(links.select("b", F.lit(0)))
    loose = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.count(F.lit(1)).alias("met")).where("hangs > 0 AND met > 1")
    return loose.agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (``a``, ``b``: long); the component is its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones,
    on the smallest of them, until all hang on their component's smallest node; the
    number of rounds grows with the logarithm of the graph's size.  The links and
    every round are written to the shared folder, which cuts the lineage and
    survives lost executors.  Links of a hub are combined before the shuffle.
    """
    spark = links.sparkSession

    def store(rows: DataFrame) -> tuple[DataFrame, str]:
        path = new_run_folder(spark, "components")
        rows.write.parquet(path)
        return spark.read.schema("a long, b long").parquet(path), path

    state, folder = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    with _planned_once(spark):
        while not _all_settled(state):
            both = state.union(state.select("b", "a"))
            least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
            large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
            down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            lowest = down.groupBy("a").agg(F.min("b").alias("m"))
            small = (down.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                     .union(lowest.select("a", F.col("m").alias("b"))).distinct())
            previous = folder
            state, folder = store(small)
            delete_own(spark, previous)
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(state.select("b", "b").distinct())


def join_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after ``links`` (``a``, ``b``) between their nodes have joined some of them.

    Only the components that a link touches are worked out anew.  A node without a
    row is a component of its own, and no component's smallest node has a row.
    """
    for side in "ab":
        of = groups.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
        links = links.join(of, side, "left")
    between = links.select(F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b"))
    joined = connected_components(between).where("node != component")
    renamed = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("new")), "component", "left")
    return renamed.select("node", F.coalesce("new", "component").alias("component")).union(joined)
