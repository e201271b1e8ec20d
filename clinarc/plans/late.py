"""Merging late batches into the stored current tables.

An ordinary refresh reads only batches above a table's mark, so a batch that
arrives late never reaches the current tables.  Here the records that late
batches touch are worked out again from all their versions, and so are the facts
of patients whose birth date the late batches brought or changed.  All other rows
stay as they are stored.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.columns import stamp_instant
from clinarc.operators.incremental import latest_per_key
from clinarc.operators.matching import matching, without
from clinarc.plans import current, refresh
from clinarc.plans.model import Model, RawReader
from clinarc.plans.staging import STAGED_KEYS
from clinarc.session import new_run_folder
from clinarc.sources.raw import ENTITIES
from clinarc.sources.store import TableStore

ENRICH = {"encounters": current.enrich_encounters, "conditions": current.enrich_conditions, "medications": current.enrich_medications}


def is_late(stamps: Iterable[str]):
    """Whether a row belongs to one of the batches."""
    return F.coalesce(F.col("ingested_at").isin([stamp_instant(F.lit(s)) for s in stamps]), F.lit(False))


def late_keys(versions: DataFrame, keys: list[str], late) -> DataFrame:
    """Each key that late batches deliver, with its newest late and its newest other stamp."""
    delivered = versions.where(late).select(*keys).distinct()
    return matching(versions, delivered, keys, match_nulls=False).groupBy(*keys).agg(
        F.max(F.when(late, F.col("ingested_at"))).alias("late_at"), F.max(F.when(~late, F.col("ingested_at"))).alias("other_at"))


def changed_patients(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of patients that are new or have another birth date."""
    old = before.select("patient_id", F.col("birth_date").alias("old_date"), F.lit(True).alias("known"))
    both = after.select("patient_id", "birth_date").join(old, "patient_id", "left")
    return both.where(F.col("known").isNull() | ~F.col("birth_date").eqNullSafe(F.col("old_date"))).select("patient_id")


def _summary(entity: str, keys: DataFrame, table: DataFrame) -> DataFrame:
    new, newer = F.col("other_at").isNull(), F.col("late_at") > F.col("other_at")
    counts = keys.agg(F.count_if(new).alias("new_keys"), F.count_if(newer).alias("newer_keys"), F.count_if(F.col("late_at") <= F.col("other_at")).alias("older_keys"))
    return counts.crossJoin(table.agg(F.count(F.lit(1)).alias("row_count"))).select(F.lit(entity).alias("entity"), "*")


def merge_late(spark: SparkSession, raw: RawReader, store: TableStore, stamps: Iterable[str]) -> DataFrame:
    """Merge the batches ``stamps`` of ``raw`` into the stored current tables, then rebuild the marts.

    Afterwards every current table equals a full build over all raw rows.  Per
    entity, the report counts the keys that only late batches deliver (new_keys),
    those whose newest version is late (newer_keys) and those where it is not
    (older_keys), and the rows of the table (row_count).  Merging the same
    batches again changes nothing.
    """
    model, late = Model(spark, raw), is_late(list(stamps))
    folder = new_run_folder(spark, "late-keys")
    tables, reports, moved = {}, [], None
    for entity in sorted(ENTITIES, key=lambda e: e != "patients"):
        keys, versions, stored = STAGED_KEYS[entity], model.versions(entity), store.read(f"current_{entity}")
        late_keys(versions, keys, late).write.parquet(f"{folder}/{entity}")
        delivered = spark.read.parquet(f"{folder}/{entity}")
        touched = delivered.select(*keys)
        if entity in ENRICH:
            touched = touched.union(matching(versions, moved, ["patient_id"], match_nulls=False).select(*keys)).distinct()
            touched.write.parquet(f"{folder}/touched-{entity}")
            touched = spark.read.parquet(f"{folder}/touched-{entity}")
        latest = latest_per_key(matching(versions, touched, keys, match_nulls=False), keys)
        fresh = ENRICH[entity](latest, tables["patients"]) if entity in ENRICH else latest
        tables[entity] = store.write(without(stored, touched, keys, match_nulls=False).select(*stored.columns).unionByName(fresh.select(*stored.columns)), f"current_{entity}")
        if entity == "patients":
            changed_patients(stored, tables[entity]).write.parquet(f"{folder}/changed-patients")
            moved = spark.read.parquet(f"{folder}/changed-patients")
        reports.append(_summary(entity, delivered, tables[entity]))
    refresh.publish_marts(spark, tables, store)
    return reduce(DataFrame.unionByName, reports)
