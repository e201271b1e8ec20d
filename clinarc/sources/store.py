"""Keyed and aggregate tables stored as versioned Parquet folders.

A table ``name`` lives in ``<root>/<name>/v<sequence>/``.  Every write goes
to a new version folder and becomes visible only once Spark's committer has
written ``_SUCCESS`` there, so readers see the old table or the new one,
never half of one, and a job that dies midway leaves the current version
untouched.  Reading a version back also cuts the lineage of the plan that
built it, which keeps later plans short and lets a lost executor be
recovered from the stored files instead of from the whole chain.

One writer per table is assumed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from clinarc.sources import fs


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        names = [v for v in fs.list_children(self.spark, self.folder(name)) if v.startswith("v")]
        return [v for v in names if fs.exists(self.spark, f"{self.folder(name)}/{v}/_SUCCESS")]

    def current_path(self, name: str) -> str | None:
        done = self.versions(name)
        return f"{self.folder(name)}/{done[-1]}" if done else None

    def read(self, name: str) -> DataFrame | None:
        """The newest complete version, or None when the table does not exist yet."""
        path = self.current_path(name)
        return self.spark.read.parquet(path) if path else None

    def release(self, last: str) -> Release:
        """The next release of tables that change together (see Release)."""
        done = self.versions(last)
        return Release(self, done[-1][1:] if done else None)

    def write(self, df: DataFrame, name: str, version: str | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write df as the table's next version and return it read back.

        A caller that may repeat a write (a streaming micro-batch) passes its
        own version label, and the repeat overwrites the same folder.
        """
        label = version or f"{time.time_ns():020d}"
        path = f"{self.folder(name)}/v{label}"
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)


class Release:
    """Tables that change together, all written as one version.

    The table written last completes the release.  What a failed run left
    behind belongs to no release, so the next run starts from the tables as
    they were before it.
    """

    def __init__(self, store: TableStore, before: str | None):
        self.store, self.before, self.label = store, before, f"{time.time_ns():020d}"

    def old(self, name: str) -> DataFrame | None:
        """A table as the release before has it, None if there is none."""
        return self.store.spark.read.parquet(f"{self.store.folder(name)}/v{self.before}") if self.before else None

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return self.store.write(df, name, version=self.label)


def publish(df: DataFrame, name: str, mode: str = "view", store: TableStore | None = None) -> DataFrame:
    """Expose a relation under a name: as a temporary view, or rebuilt as a stored table.

    A view is computed by each reader; a table is written once (a new
    version in the store) and readers scan the files.  Either way the
    relation is also registered as a temporary view under its name.
    """
    if mode == "table":
        if store is None:
            raise ValueError("publishing a table needs a TableStore")
        df = store.write(df, name)
    elif mode != "view":
        raise ValueError(f"mode must be 'view' or 'table', not {mode!r}")
    df.createOrReplaceTempView(name)
    return df
