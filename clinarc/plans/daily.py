"""The daily entry point: land, convert, refresh, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinarc.plans import conversion, refresh
from clinarc.plans.model import Model, partitioned_reader
from clinarc.sources import archives, fhir
from clinarc.sources.ledger import Ledger
from clinarc.sources.raw import ENTITIES
from clinarc.sources.store import TableStore


def daily_refresh(spark: SparkSession, delivered: DataFrame, landing_root: str, raw_root: str,
                  store: TableStore, ledger: Ledger, stamp: str, allow=ENTITIES) -> DataFrame:
    """One day's run; returns (relation, row_count) of the refreshed star schema.

    1. Land the delivered archives under the batch stamp.
    2. Convert every pending landed batch and record it in the ledger.
    3. Refresh the stored current tables from the raw batches above their
       marks, patients first.
    4. Publish dimensions, facts and the stored marts.
    The landing report and the conversion report are stored beside the tables.
    """
    archives.land_archives(delivered, landing_root, stamp, store, allow)
    report = conversion.convert_batches(spark, landing_root, raw_root, ledger, allow)
    if report.failed_files:
        failed = spark.createDataFrame(report.failed_files, "path string, ingested_at string, error string")
        store.write(failed, "failed_files")
    currents = refresh.refresh_current(spark, partitioned_reader(spark, raw_root), store)
    relations = refresh.publish_marts(spark, currents, store)
    return refresh.relation_counts(spark, relations)


def load_bundles(spark: SparkSession, bundles: DataFrame, raw_root: str, store: TableStore, stamp: str) -> DataFrame:
    """Add FHIR bundles to the raw tables as a batch of their own and build the star schema over all batches.

    Returns (relation, row_count, batch_rows); batch_rows counts the rows
    that the bundles brought and is NULL where rows have no batch.
    """
    fhir.convert_bundles(spark, bundles, raw_root, stamp)
    model = Model(spark, partitioned_reader(spark, raw_root), store=store, materialize=True)
    relations = refresh.publish_marts(spark, {entity: model.current(entity) for entity in ENTITIES}, store)
    return refresh.relation_counts(spark, relations, stamp)
