"""The conversion ledger: which landed batches have been converted, and when.

The ledger is a small two-column text table (``ingested_at``,
``transformed_at``, both batch-stamp texts).  It is stored through
TableStore, so each update is written whole as a new version and a run that
stops midway leaves the previous ledger readable.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.columns import STAMP_FORMAT, is_batch_stamp, stamp_instant, stamp_text
from clinarc.sources.store import TableStore

LEDGER_SCHEMA = "ingested_at string, transformed_at string"
LEDGER_TABLE = "batch_ledger"


def empty_ledger_text(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def read_ledger(ledger_text: DataFrame | None) -> DataFrame | None:
    """Valid ledger rows as instants, one per batch with its latest conversion.

    A row counts only when both stamps are valid; an absent ledger is None.
    """
    if ledger_text is None:
        return None
    valid = ledger_text.where(is_batch_stamp("ingested_at") & is_batch_stamp("transformed_at"))
    return valid.groupBy(stamp_instant("ingested_at").alias("ingested_at")).agg(
        F.max(stamp_instant("transformed_at")).alias("transformed_at")
    )


def run_instant(ledger: DataFrame | None) -> str:
    """Conversion stamp of a run: now, but never earlier than any recorded time.

    Stamps are handled as their text, which sorts in time order, so no
    value passes through the Python process's local time zone.
    """
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    if ledger is None:
        return now
    latest = ledger.agg(stamp_text(F.max("transformed_at")).alias("m")).first()["m"]
    return max(now, latest) if latest is not None else now


def record_batches(ledger: DataFrame | None, done: DataFrame, at: str) -> DataFrame:
    """Ledger with every done batch recorded at stamp `at`; other batches unchanged.

    ledger is a read ledger (instants); done has an ingested_at column.
    """
    fresh = done.select("ingested_at").distinct().withColumn("transformed_at", stamp_instant(F.lit(at)))
    if ledger is None:
        return fresh
    kept = ledger.join(fresh.select("ingested_at"), "ingested_at", "left_anti")
    return kept.unionByName(fresh)


def as_text(ledger: DataFrame) -> DataFrame:
    """A ledger of instants spelled as stamp texts, for storage."""
    return ledger.select(
        stamp_text("ingested_at").alias("ingested_at"), stamp_text("transformed_at").alias("transformed_at")
    )


class Ledger:
    """The ledger kept in a TableStore; seeded from an existing text table if given."""

    def __init__(self, store: TableStore, seed: DataFrame | None = None):
        self.store = store
        self.seed = seed

    def text(self) -> DataFrame | None:
        stored = self.store.read(LEDGER_TABLE)
        return stored if stored is not None else self.seed

    def read(self) -> DataFrame | None:
        return read_ledger(self.text())

    def record(self, done: DataFrame, at: str | None = None) -> DataFrame:
        """Record done batches and write the ledger back as one replacement."""
        current = self.read()
        at = at or run_instant(current)
        updated = record_batches(current, done, at)
        self.store.write(as_text(updated).coalesce(1), LEDGER_TABLE)
        return self.read()


__all__ = ["Ledger", "read_ledger", "record_batches", "run_instant", "as_text", "STAMP_FORMAT"]
