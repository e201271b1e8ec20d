"""Conversion of landed CSV batches to raw Parquet, tracked by the ledger.

One run: list the landing zone, find the batches still to convert (above
the ledger's mark, or the late ones below it), convert every accepted file
of those batches with one scan and one write per entity, and record the
converted batches in the ledger.

Failure rules.  A file that cannot be read is set aside and reported with
its error; every other file, also of its batch, is converted.  The ledger records only batches older than the
first failed one, so the mark never passes a batch that was not fully
written and the next run retries it.  A run that stops midway leaves
written partitions behind but no ledger entry for them; the rerun converts
those batches again and the dynamic partition overwrite replaces what the
stopped run wrote, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.columns import stamp_text
from clinarc.sources import csv_files, landing
from clinarc.sources.ledger import Ledger
from clinarc.sources.raw import ENTITIES


def plan_files(spark: SparkSession, landing_root: str, ledger: Ledger, allow=ENTITIES,
               late: bool = False) -> tuple[DataFrame, list[str]]:
    """Accepted files of the batches to convert, and the skipped file paths."""
    allowed = landing.parse_allow_list(allow)
    discovered = landing.discover_batches(landing.list_files(spark, landing_root))
    current = ledger.read()
    if late:
        batches = landing.late_batches(discovered, current) if current is not None else None
    else:
        batches = landing.pending_batches(discovered, current)
    if batches is None:
        return discovered.limit(0), []
    todo = discovered.join(batches.select("ingested_at"), "ingested_at", "left_semi")
    ok = landing.accepted(F.col("entity"), allowed)
    skipped = [r["path"] for r in todo.where(~ok).select("path").collect()]
    return todo.where(ok), skipped


def convert_files(spark: SparkSession, todo: DataFrame, dest_root: str) -> csv_files.ConversionReport:
    """Convert the planned files; return what was converted and what failed."""
    result = csv_files.convert_csv_files(spark, todo.select("path", stamp_text("ingested_at").alias("stamp"), "entity"), dest_root)
    report = csv_files.ConversionReport(result.converted(), result.failed(), files=result.files)
    report.recorded = _complete({r["stamp"] for r in result.files.select("stamp").distinct().collect()}, report)
    return report


def _complete(stamps: set[str], report: csv_files.ConversionReport) -> list[str]:
    """The batches before the first one with a failed file."""
    first_failed = min((stamp for _, stamp, _ in report.failed_files), default=None)
    return [s for s in sorted(stamps) if first_failed is None or s < first_failed]


def convert_batches(spark: SparkSession, landing_root: str, dest_root: str, ledger: Ledger, allow=ENTITIES,
                    late: bool = False, record: bool = True) -> csv_files.ConversionReport:
    """One conversion run: plan, convert, and record completed batches.

    A batch is complete without its skipped files, and also if it has no others.
    """
    todo, skipped = plan_files(spark, landing_root, ledger, allow, late)
    report = convert_files(spark, todo, dest_root)
    report.skipped_files = skipped
    report.recorded = _complete({*report.recorded, *(path.split("/")[-2] for path in skipped)}, report)
    if record and report.recorded:
        done = spark.createDataFrame([(s,) for s in report.recorded], "stamp string").select(
            landing.stamp_instant(F.col("stamp")).alias("ingested_at")
        )
        ledger.record(done)
    return report


def file_outcomes(spark: SparkSession, landing_root: str, dest_root: str, ledger: Ledger, allow=ENTITIES) -> DataFrame:
    """Convert what is pending and tell what became of every file in a batch folder.

    One row per CSV file: path below the root, ingested_at, entity, status
    (converted, failed or skipped), rows of a converted file, whether its
    batch is in the ledger now, and the error of a failed file.
    """
    found = landing.discover_batches(landing.list_files(spark, landing_root))
    report = convert_batches(spark, landing_root, dest_root, ledger, allow)
    recorded = ledger.read()
    done = found.select("ingested_at").limit(0) if recorded is None else recorded.select("ingested_at")
    outcome = found.join(report.files.select("path", "error", "rows"), "path", "left").join(done.withColumn("recorded", F.lit(True)), "ingested_at", "left")
    status = F.when(~landing.accepted(F.col("entity"), landing.parse_allow_list(allow)), "skipped").when(F.col("error").isNotNull(), "failed").otherwise("converted")
    below = F.substring_index("path", landing_root.rstrip("/") + "/", -1)
    return outcome.select(below.alias("path"), "ingested_at", "entity", status.alias("status"), "rows", F.coalesce("recorded", F.lit(False)).alias("recorded"), "error")
