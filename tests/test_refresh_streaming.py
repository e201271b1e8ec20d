"""Incremental refresh, streaming maintenance and plan shapes."""

import os
import re
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clinarc.functions.columns import stamp_instant, stamp_text
from clinarc.operators.incremental import new_rows
from clinarc.plans import jobs, refresh, reports
from clinarc.plans.model import Model, folder_reader, partitioned_reader
from clinarc.sources.raw import RAW_COLUMNS, read_raw_table
from clinarc.sources.store import TableStore
from clinarc.streaming import landed_files, upsert


def same_rows(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


def test_refresh_equals_full_build_and_is_idempotent(spark, sf001):
    raw = folder_reader(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    entities = ["patients", "organizations", "providers"]
    refresh.build_history(spark, raw, store, "2026-03-12T02:00:00Z", entities)
    first = refresh.refresh_current(spark, raw, store, entities)
    full = Model(spark, raw)
    for e in entities:
        assert same_rows(first[e], full.current(e))
    second = refresh.refresh_current(spark, raw, store, entities)
    for e in entities:
        assert same_rows(second[e], first[e])


def test_refreshed_facts_keep_old_rows(spark, sf001):
    refreshed = jobs.refresh_current_encounters(spark, sf001)
    assert refreshed.groupBy("encounter_id").count().where("count > 1").count() == 0
    history = Model(spark, folder_reader(spark, sf001),
                    raw_filter=F.col("ingested_at") <= stamp_instant(F.lit("2026-03-12T02:00:00Z")))
    old_keys = history.current_encounters().select("encounter_id")
    assert old_keys.join(refreshed, "encounter_id", "left_anti").count() == 0


def test_stream_upsert_with_replays_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    raw = read_raw_table(spark, sf001, "patients")
    stamps = [r[0] for r in raw.select("ingested_at").distinct().orderBy(F.col("ingested_at").desc()).collect()]
    store = TableStore(spark, f"{work}/tables")
    waves = [stamps[:5], stamps[5:] + stamps[:3]]
    for n, wave in enumerate(waves):
        for i, stamp in enumerate(wave):
            raw.where(F.col("ingested_at") == F.lit(stamp)).coalesce(1).write.parquet(f"{work}/in/w{n}-{i:03d}")
        upsert.start_upsert_stream(spark, f"{work}/in", "patients", store, f"{work}/ck").awaitTermination()
    assert same_rows(store.read("current_patients"), jobs.build_current_patients(spark, sf001))


def write(root, rel, text):
    target = os.path.join(root, rel)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_stream_landed_files_exactly_once(spark):
    root, dest, ck = (tempfile.mkdtemp(prefix=p) for p in ("land-", "raw-", "ck-"))
    # Made-up deliveries: two batches of patients, one of encounters, one invalid folder.
    write(root, "2023-01-01T00:00:00Z/patients.csv", "Id,FIRST\n1,a\n2,b\n")
    write(root, "bad-folder/patients.csv", "Id,FIRST\n9,z\n")
    landed_files.start_conversion_stream(spark, root, dest, ck).awaitTermination()
    write(root, "2023-01-01T00:00:00Z/Encounters.csv", "Id,START\n7,2020-01-01\n")
    write(root, "2023-01-02T00:00:00Z/Patients.CSV", "FIRST,Id\nc,3\n")
    landed_files.start_conversion_stream(spark, root, dest, ck).awaitTermination()
    landed_files.start_conversion_stream(spark, root, dest, ck).awaitTermination()
    reader = partitioned_reader(spark, dest)
    patients = sorted((r["id"], r["first"]) for r in reader("patients").collect())
    assert patients == [("1", "a"), ("2", "b"), ("3", "c")]
    assert reader("encounters").count() == 1


def test_stream_sets_bad_files_aside(spark):
    root, dest, ck = (tempfile.mkdtemp(prefix=p) for p in ("land-", "raw-", "ck-"))
    # Made-up deliveries: one sound file, one with a record that does not fit, one without a header, one without records.
    write(root, "2023-01-01T00:00:00Z/patients.csv", "Id,FIRST\n1,a\n")
    write(root, "b/2023-01-01T00:00:00Z/patients.csv", "Id,FIRST\n2,b,c\n")
    write(root, "2023-01-01T00:00:00Z/encounters.csv", "\n\n")
    write(root, "2023-01-01T00:00:00Z/providers.csv", "Id,NAME\n")
    landed_files.start_conversion_stream(spark, root, dest, ck).awaitTermination()
    assert [r["id"] for r in partitioned_reader(spark, dest)("patients").collect()] == ["1"]
    assert partitioned_reader(spark, dest)("providers").count() == 0
    failed = spark.read.parquet(f"{dest}/_failed_files").collect()
    assert {(r["path"].split(root)[1], r["error"]) for r in failed} == {
        ("/b/2023-01-01T00:00:00Z/patients.csv", "1 records do not fit the header"),
        ("/2023-01-01T00:00:00Z/encounters.csv", "no header record")}


def test_streamed_encounters_do_not_depend_on_the_order_of_arrival(spark, sf001):
    expected = jobs.build_current_encounters(spark, sf001)
    for first, second in (("patients", "encounters"), ("encounters", "patients")):
        work = tempfile.mkdtemp(prefix="stream-")
        store = TableStore(spark, f"{work}/tables")
        for entity in (first, second):
            read_raw_table(spark, sf001, entity).write.parquet(f"{work}/{entity}/all")
            upsert.start_upsert_stream(spark, f"{work}/{entity}", entity, store, f"{work}/ck-{entity}").awaitTermination()
        assert same_rows(upsert.read_current(store, "encounters"), expected)


def test_landed_stream_replay_replaces_its_own_files(spark):
    root, dest = (tempfile.mkdtemp(prefix=p) for p in ("land-", "raw-"))
    write(root, "2023-01-01T00:00:00Z/patients.csv", "Id,FIRST\n1,a\n")
    batch = spark.createDataFrame([(f"file:{root}/2023-01-01T00:00:00Z/patients.csv",)], "path string")
    convert = landed_files.MicroBatchConverter(dest)
    convert(batch, 4)
    convert(batch, 4)
    assert partitioned_reader(spark, dest)("patients").count() == 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_pair_joins(spark, sf001):
    m = Model(spark, folder_reader(spark, sf001))
    for df in (m.readmissions_daily("first"), m.readmissions_daily("previous"), m.current_medications(),
               m.encounters_by_month(), m.medications_by_age_group()):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_batch_by_batch_equals_full_build(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = folder_reader(spark, folder)
    store = TableStore(spark, tempfile.mkdtemp(prefix="batches-"))
    stamps = [r[0] for r in raw("patients").select(stamp_text("ingested_at")).distinct().orderBy(1).collect()]
    entities = ["patients", "providers"]
    for stamp in stamps:
        def limited(entity, upto=stamp):
            return raw(entity).where(F.col("ingested_at") <= stamp_instant(F.lit(upto)))

        refresh.refresh_current(spark, limited, store, entities)
    full = Model(spark, raw)
    for e in entities:
        assert same_rows(store.read(f"current_{e}"), full.current(e))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in jobs.readmissions_daily_previous_anchor(spark, sf001).collect()))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_failed_write_leaves_the_stored_table_alone(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write(spark.createDataFrame([(1,), (2,)], "k int"), "t")
    bad = spark.createDataFrame([(3,)], "k int").select(
        F.when(F.col("k") == 3, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("k")).alias("k"))
    try:
        store.write(bad, "t")
    except Exception:
        pass
    assert sorted(r["k"] for r in store.read("t").collect()) == [1, 2]
    store.write(spark.createDataFrame([(5,)], "k int"), "t")
    assert [r["k"] for r in store.read("t").collect()] == [5]


def test_gap_jobs_read_stored_encounters(spark, odd):
    def rows(df):
        return sorted(df.collect(), key=repr)

    planned = jobs.model(spark, odd)
    facts = jobs.fact_encounters(spark, odd)
    assert rows(facts) == rows(planned.fact_encounters().select(*facts.columns))
    previous = jobs.fact_encounters_previous_anchor(spark, odd)
    assert rows(previous) == rows(planned.fact_encounters("previous").select(*previous.columns))
    assert rows(jobs.readmissions_daily(spark, odd)) == rows(planned.readmissions_daily())
    assert rows(jobs.encounter_pairs(spark, odd)) == rows(reports.encounter_pairs(planned.current_encounters()))
    # The gap plan scans the stored table and repeats no dedup.
    assert "WindowGroupLimit" not in _plan(facts)


def test_model_stores_only_the_named_relations(spark, odd):
    store = TableStore(spark, tempfile.mkdtemp(prefix="model-store-"))
    m = Model(spark, folder_reader(spark, odd), store=store, materialize={"current_encounters"}, verify_keys=False)
    m.fact_encounters("first").count()
    m.current_conditions().count()
    assert store.versions("current_encounters") and not store.versions("current_patients")
    assert not store.versions("current_conditions")


def test_streamed_records_with_one_version_are_not_shuffled(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    merge = upsert.KeyedMerge(store, "providers")
    columns = [F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS["providers"] if c not in ("id", "name")]
    rows = spark.range(0, 400, 1, 4).select(F.col("id").cast("string"), F.spark_partition_id().cast("string").alias("name"), *columns, F.current_timestamp().alias("ingested_at"))
    merge(rows, 0)
    files = store.read("current_providers").groupBy(F.input_file_name().alias("file")).agg(F.count_distinct("name").alias("parts"), F.count("*").alias("n")).collect()
    assert sum(f["n"] for f in files) == 400
    assert all(f["parts"] == 1 for f in files)
