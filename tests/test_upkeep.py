"""Marts and the encounter fact kept up to date, against a build over all rows."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from clinarc.plans import mart_upkeep
from clinarc.plans.jobs import HISTORY_MARK, data_dictionary
from clinarc.plans.model import Model, folder_reader
from clinarc.sources.raw import ENTITIES, raw_schema
from clinarc.sources.store import TableStore
from clinarc.streaming.encounter_facts import FACT, FactMerge, start_fact_stream
from tests.conftest import data_dir, duck

MARTS = ("readmissions_daily", "encounters_by_month", "medications_by_age_group")
LATER = f"ingested_at > timestamp'{HISTORY_MARK}'"


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tables-"))


# the rows that arrive later: by stamp, and every third record whatever its stamp
@pytest.mark.parametrize("scale, later", [("sf0.01", LATER), ("odd", LATER), ("odd", "coalesce(day(ingested_at) % 3 = 0, false)")])
def test_refreshed_marts_equal_a_build(spark, scale, later):
    raw, store, later = folder_reader(spark, data_dir(scale)), new_store(spark), F.expr(later)
    mart_upkeep.build_marts(spark, lambda entity: raw(entity).where(~later), store)
    before = {name: store.read(name) for name in MARTS}
    changes = mart_upkeep.refresh_marts(spark, raw, store, later)
    full = Model(spark, raw)
    for name in MARTS:
        assert same_rows(store.read(name), getattr(full, name)()), name
    # every figure of the monthly mart that differs is reported, with both values
    key = ["encounter_class", F.col("encounter_month_timestamp").cast("date").alias("period_start")]
    old, new = (t["encounters_by_month"].select(*key, F.col("encounter_count").alias(c)) for t, c in ((before, "old"), ({"encounters_by_month": full.encounters_by_month()}, "new")))
    both = old.unionByName(new, allowMissingColumns=True).groupBy("encounter_class", "period_start").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    wanted = {tuple(r) for r in both.where(~F.col("old").eqNullSafe(F.col("new"))).collect()}
    got = changes.where("mart = 'encounters_by_month' AND measure = 'encounter_count'").selectExpr("encounter_class", "period_start", "cast(old_value as long)", "cast(new_value as long)")
    assert wanted and {tuple(r) for r in got.collect()} == wanted
    assert mart_upkeep.refresh_marts(spark, raw, store, later).isEmpty()


def test_a_refresh_that_failed_leaves_no_trace(spark, monkeypatch):
    raw, store, later = folder_reader(spark, data_dir("sf0.001")), new_store(spark), F.expr(LATER)
    mart_upkeep.build_marts(spark, lambda entity: raw(entity).where(~later), store)
    with monkeypatch.context() as patch:
        patch.setattr(mart_upkeep, "_changes", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            mart_upkeep.refresh_marts(spark, raw, store, later)
    assert not mart_upkeep.refresh_marts(spark, raw, store, later).isEmpty()
    assert same_rows(store.read("readmissions_daily"), Model(spark, raw).readmissions_daily())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_fact_equals_a_build_in_any_order(spark, scale):
    work, store, raw = tempfile.mkdtemp(prefix="arrivals-"), new_store(spark), folder_reader(spark, data_dir(scale))
    for wave in random.Random(3).sample(range(3), 3):
        for entity in ("patients", "encounters"):
            rows = raw(entity).where(F.dayofmonth("ingested_at") % 3 == wave)
            for copy in range(1 + (wave == 1)):
                rows.write.parquet(f"{work}/{entity}/{wave}-{copy}")
        start_fact_stream(spark, f"{work}/encounters", f"{work}/patients", store, f"{work}/checkpoint").awaitTermination()
    assert same_rows(store.read(FACT), Model(spark, raw).fact_encounters())


def test_corrections_move_gaps(spark):
    # Made-up records: an earlier visit arrives late, then moves to another class, then the patient loses the birth date.
    store = new_store(spark)
    merge = FactMerge(store)
    visit = lambda i, day, kind, stamp: ("encounters", i, "p", day, "o", kind, None, stamp)
    person = lambda born, stamp: ("patients", "p", None, None, None, None, born, stamp)
    steps = [([visit("late", "2020-01-11T00:00:00Z", "wellness", 1), person("1980-01-01", 1)], {"late": None}),
             ([visit("early", "2020-01-01T00:00:00Z", "wellness", 2)], {"early": None, "late": 10.0}),
             ([visit("early", "2020-01-01T00:00:00Z", "inpatient", 3)], {"early": None, "late": None}),
             ([person("", 4)], {}), ([person("1980-01-01", 3)], {}), ([person("1981-01-01", 5)], {"early": None, "late": None})]
    empty = spark.createDataFrame([], raw_schema("encounters")).unionByName(spark.createDataFrame([], raw_schema("patients")), allowMissingColumns=True)
    for n, (rows, gaps) in enumerate(steps):
        given = spark.createDataFrame(rows, "entity string, id string, patient string, start string, organization string, encounterclass string, birthdate string, day int")
        merge(given.withColumn("ingested_at", F.make_timestamp(F.lit(2026), F.lit(3), "day", F.lit(2), F.lit(0), F.lit(0))).drop("day").unionByName(empty, allowMissingColumns=True), n)
        assert {r["encounter_id"]: r["days_between_encounters"] for r in store.read(FACT).collect()} == gaps, n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dictionary_describes_every_column(spark, scale):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in data_dictionary(spark, data_dir(scale)).collect()}
    con = duck(data_dir(scale))
    for entity in ENTITIES:
        columns = [r[0] for r in con.sql(f"DESCRIBE raw_{entity}").fetchall() if r[0] != "ingested_at"]
        assert {c for t, c in got if t == entity} == set(columns)
        for c in columns:
            exact = con.sql(f"""SELECT count(*), count(*) FILTER ("{c}" IS NULL), count(*) FILTER ("{c}" = ''), count(DISTINCT nullif("{c}", '')), min(nullif("{c}", '')), max(nullif("{c}", ''))
                                FROM raw_{entity}""").fetchall()[0]
            row = got[entity, c]
            assert row[:3] == exact[:3] and row[4:6] == exact[4:]
            assert abs(row[3] - exact[3]) <= max(1, exact[3] // 20)
            assert (row[6] is None) == (row[7] is None) == (exact[3] == 0)
