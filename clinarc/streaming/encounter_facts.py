"""The encounter fact kept up to date while encounters and patients stream in.

One query reads both kinds of batches, so there is one writer and one checkpoint.
Every micro-batch merges its records into the newest versions, then works out again
the encounters it touched and the gaps of the groups they left or joined.  All
other rows of the fact stay as they are.

The tables of a micro-batch are one release, completed by the fact.  A micro-batch
that failed is repeated from the release before it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinarc.operators.encounter_gap import GROUP_KEYS, with_encounter_gap
from clinarc.operators.incremental import latest_per_key, merge_newest
from clinarc.operators.matching import matching, without
from clinarc.plans.current import ENCOUNTER_COLUMNS, enrich_encounters
from clinarc.plans.late import changed_patients
from clinarc.plans.staging import STAGED_KEYS, stage
from clinarc.sources.raw import with_fingerprint
from clinarc.sources.store import TableStore
from clinarc.streaming.upsert import raw_file_stream

FACT = "fact_encounters"
KEYS = STAGED_KEYS["encounters"]


class FactMerge:
    """foreachBatch function that takes raw rows, their kind in ``entity``, into the fact."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        release = self.store.release(FACT)
        given = {}
        for entity in ("patients", "encounters"):
            rows = batch.where(F.col("entity") == entity)
            given[entity] = release.write(latest_per_key(stage(with_fingerprint(rows, entity), entity), STAGED_KEYS[entity]), f"arrived_{entity}")
        old_patients, old_facts = release.old("fact_patients"), release.old(FACT)
        patients = release.write(merge_newest(old_patients, given["patients"], STAGED_KEYS["patients"]), "fact_patients")
        latest = release.write(merge_newest(release.old("latest_encounters"), given["encounters"], KEYS), "latest_encounters")
        if old_facts is None:
            release.write(with_encounter_gap(enrich_encounters(latest, patients)), FACT)
            return
        moved = changed_patients(old_patients, patients)
        touched = release.write(given["encounters"].select(*KEYS).union(matching(latest, moved, ["patient_id"], match_nulls=False).select(*KEYS)).distinct(), "touched_encounters")
        fresh = enrich_encounters(matching(latest, touched, KEYS), patients).select(*ENCOUNTER_COLUMNS)
        groups = [rows.select(*GROUP_KEYS).dropna() for rows in (matching(old_facts, touched, KEYS), fresh)]
        groups = release.write(reduce(DataFrame.union, groups).distinct(), "touched_encounter_groups")
        kept = without(old_facts, touched, KEYS)
        peers = matching(kept, groups, GROUP_KEYS).select(*ENCOUNTER_COLUMNS)
        release.write(without(kept, groups, GROUP_KEYS).unionByName(with_encounter_gap(peers.unionByName(fresh))), FACT)


def start_fact_stream(spark: SparkSession, encounters: str, patients: str, store: TableStore, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``fact_encounters`` in the store up to date from raw files arriving in two folders.

    Once both are drained the table equals the fact over all rows that arrived,
    in whatever order they did.  A batch may be delivered again.
    """
    streams = [raw_file_stream(spark, folder, entity, max_files_per_trigger).withColumn("entity", F.lit(entity)) for entity, folder in (("encounters", encounters), ("patients", patients))]
    both = streams[0].unionByName(streams[1], allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(FactMerge(store)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
