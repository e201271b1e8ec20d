"""Keyed tables kept current by Structured Streaming.

Raw batches arrive as files; each micro-batch is staged, reduced to the
newest version per key, and merged into the stored table by keeping, per
key, the row with the greatest ingested_at among the stored row and the new
ones (merge_newest: only stored rows whose key is in the batch are
compared; the rest of the table is carried over without a shuffle).  That merge is idempotent and order-free: a replayed micro-batch, a
batch delivered twice, or an old batch arriving late can never replace a
newer version, so the table after the stream drains equals a full build.
The stream's checkpoint records which files were applied; a restart
resumes from it.

Each micro-batch writes the merged table as a new version (see TableStore),
so readers always see a complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinarc.operators.incremental import latest_versions, merge_newest
from clinarc.plans.current import enrich_conditions, enrich_encounters, enrich_medications
from clinarc.plans.staging import STAGED_KEYS, stage
from clinarc.sources.raw import raw_schema, with_fingerprint
from clinarc.sources.store import TableStore

ENRICHERS = {"encounters": enrich_encounters, "conditions": enrich_conditions, "medications": enrich_medications}


def raw_file_stream(spark: SparkSession, folder: str, entity: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of an entity arriving as Parquet files anywhere under a folder."""
    reader = spark.readStream.schema(raw_schema(entity)).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


class KeyedMerge:
    """foreachBatch function merging a micro-batch into the stored newest versions of an entity."""

    def __init__(self, store: TableStore, entity: str):
        self.store = store
        self.entity = entity

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keys, table = STAGED_KEYS[self.entity], stored_name(self.entity)
        staged = stage(with_fingerprint(batch, self.entity), self.entity)
        if self.entity == "organizations":
            staged = staged.drop("utilization")
        arrived = self.store.write(latest_versions(staged, keys), f"arrived_{self.entity}")
        stored = self.store.read(table)
        self.store.write(arrived if stored is None else merge_newest(stored, arrived, keys), table)


def stored_name(entity: str) -> str:
    """Facts are stored as delivered, other entities as their current table."""
    return f"latest_{entity}" if entity in ENRICHERS else f"current_{entity}"


def read_current(store: TableStore, entity: str) -> DataFrame | None:
    """The current table of a streamed entity, None before its first batch.

    Facts are enriched against the patients stored at this moment, so it does
    not matter which of the two arrived first, and a corrected birth date
    shows at once.
    """
    latest = store.read(stored_name(entity))
    if latest is None or entity not in ENRICHERS:
        return latest
    patients = store.read("current_patients")
    if patients is None:
        patients = store.spark.createDataFrame([], "patient_id string, birth_date date")
    return ENRICHERS[entity](latest, patients)


def start_upsert_stream(spark: SparkSession, source_folder: str, entity: str, store: TableStore,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep an entity in the store up to date from raw files arriving in a folder (see read_current)."""
    writer = (
        raw_file_stream(spark, source_folder, entity, max_files_per_trigger)
        .writeStream.foreachBatch(KeyedMerge(store, entity))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries."""
    for q in queries:
        q.awaitTermination()
