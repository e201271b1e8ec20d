"""Structured Streaming conversion of landed CSV files to raw Parquet.

New files under the landing root are picked up by a streaming file source
(the checkpoint remembers which files were seen, so it replaces the
ledger), and each micro-batch converts exactly its new files with the same
CSV rules as the batch conversion.  Every batch with a valid stamp is
converted, whatever its age.  A file that cannot be read is set aside in the
table ``_failed_files`` (path, ingested_at, error) beside the raw tables, and
the rest is converted; deliver it again under another name to convert it.
Spark's file source passes over files of zero bytes.

Exactly once: a micro-batch first writes its Parquet files to a staging
folder named by the batch id, then moves them into the raw layout under
names that start with that id, after removing any file a failed earlier
attempt of the same batch left there.  A batch replayed after a crash
therefore replaces its own files instead of adding to them, and files of
other batches in the same partition are never touched.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinarc.functions.columns import stamp_text
from clinarc.sources import csv_files, fs, landing
from clinarc.sources.raw import ENTITIES

FILE_SOURCE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landed_file_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the paths of files arriving anywhere under the landing root."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SOURCE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_root).select("path")


class MicroBatchConverter:
    """foreachBatch function converting the new files of each micro-batch."""

    def __init__(self, dest_root: str, allow=ENTITIES):
        self.dest_root = dest_root.rstrip("/")
        self.allowed = landing.parse_allow_list(allow)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = landing.discover_batches(batch).where(landing.accepted(F.col("entity"), self.allowed))
        files = found.select("path", stamp_text("ingested_at").alias("stamp"), "entity")
        staging = f"{self.dest_root}/_staging/b{batch_id:012d}"
        report = csv_files.convert_csv_files(spark, files, staging)
        for entity in sorted({entity for entity, _ in report.converted()}):
            self._commit(spark, staging, entity, batch_id)
        failed = report.failed()
        if failed:
            spark.createDataFrame(failed, "path string, ingested_at string, error string").coalesce(1).write.mode(
                "overwrite").parquet(f"{self.dest_root}/_failed_files/batch={batch_id}")
        fs.delete_own(spark, staging)

    def _commit(self, spark: SparkSession, staging: str, entity: str, batch_id: int) -> None:
        prefix = f"b{batch_id:012d}-"
        staged = [p for p in fs.list_files(spark, f"{staging}/{entity}") if p.endswith(".parquet")]
        partitions = defaultdict(list)
        for p in staged:
            folder = re.search(r"/(ingested_at=[^/]+)/[^/]+$", p).group(1)
            partitions[folder].append(p)
        for folder, paths in partitions.items():
            target = f"{self.dest_root}/{entity}/{folder}"
            for old in fs.list_files(spark, target):
                if old.rsplit("/", 1)[-1].startswith(prefix):
                    fs.delete_file(spark, old)
            for i, p in enumerate(sorted(paths)):
                fs.move(spark, p, f"{target}/{prefix}{i:05d}.snappy.parquet")


def start_conversion_stream(spark: SparkSession, landing_root: str, dest_root: str, checkpoint: str,
                            allow=ENTITIES, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start converting landed files as they arrive.

    available_now processes every file present and stops (a scheduled
    catch-up run); otherwise the query keeps running.
    """
    writer = (
        landed_file_stream(spark, landing_root, max_files_per_trigger)
        .writeStream.foreachBatch(MicroBatchConverter(dest_root, allow))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
