"""Late batches merged into the current tables, and FHIR bundles as raw records."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F
from clinarc.plans.late import is_late, merge_late
from clinarc.plans.model import Model, folder_reader
from clinarc.sources.raw import ENTITIES, raw_schema
from clinarc.sources.store import TableStore
from tests.conftest import data_dir

STAMP = "2026-03-25T02:00:00Z"


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tables-"))


@pytest.mark.parametrize("scale, late", [("sf0.001", ["2026-03-01T02:00:00Z", "2026-03-24T02:00:00Z"]), ("odd", ["2026-03-05T02:00:00Z"])])
def test_merged_tables_equal_a_full_build(spark, scale, late):
    reader, store = folder_reader(spark, data_dir(scale)), new_store(spark)
    before = Model(spark, reader, store=store, materialize=True, raw_filter=~is_late(late), verify_keys=False)
    for entity in ENTITIES:
        before.current(entity)
    report = {r["entity"]: r for r in merge_late(spark, reader, store, late).collect()}
    full = Model(spark, reader)
    for entity in ENTITIES:
        merged, built = store.read(f"current_{entity}"), full.current(entity)
        assert merged.count() == report[entity]["row_count"] == built.count(), entity
        assert merged.exceptAll(built.select(*merged.columns)).isEmpty(), entity
    visits = full.staged("encounters").where(F.col("encounter_id").isNotNull())
    other = visits.where(~is_late(late)).select("encounter_id")
    assert report["encounters"]["new_keys"] == visits.where(is_late(late)).join(other, "encounter_id", "left_anti").select("encounter_id").distinct().count()


def test_a_late_patient_changes_only_their_own_facts(spark):
    early, late = "2026-03-02T02:00:00Z", "2026-03-01T02:00:00Z"
    # Made-up records: p2 and a corrected birth date arrive late, with no encounter among the late rows.
    given = {"patients": [("p1", "1980-01-01", early), ("p2", "1990-05-05", late)],
             "encounters": [("e1", "p1", early), ("e2", "p2", early)]}
    raw = {e: spark.createDataFrame([], raw_schema(e)) for e in ENTITIES}
    stamp = F.to_timestamp("stamp").alias("ingested_at")
    patients = spark.createDataFrame(given["patients"], "id string, birthdate string, stamp string").select("id", "birthdate", stamp)
    visits = spark.createDataFrame(given["encounters"], "id string, patient string, stamp string").select("id", "patient", F.lit("2020-06-01T00:00:00Z").alias("start"), stamp)
    raw["patients"] = raw["patients"].unionByName(patients, allowMissingColumns=True)
    raw["encounters"] = raw["encounters"].unionByName(visits, allowMissingColumns=True)
    store = new_store(spark)
    before = Model(spark, raw.get, store=store, materialize=True, raw_filter=~is_late([late]))
    for entity in ENTITIES:
        before.current(entity)
    assert [r[0] for r in store.read("current_encounters").select("encounter_id").collect()] == ["e1"]
    merge_late(spark, raw.get, store, [late])
    ages = store.read("current_encounters").select("encounter_id", F.floor("patient_age_at_encounter_start_years"))
    assert sorted(tuple(r) for r in ages.collect()) == [("e1", 40), ("e2", 30)]


def bundle(*resources):
    return json.dumps({"resourceType": "Bundle", "entry": [{"resource": r} for r in resources]})


# Made-up bundles: every clinical resource, one of another kind, repeats, missing parts, and texts that are no bundles.
PATIENT = {"resourceType": "Patient", "id": "p1", "gender": "female", "birthDate": "1970", "deceasedDateTime": "2020-02-03T01:00:00-05:00", "name": [{"family": "Ås", "given": ["Bo", "Cy"]}]}
VISIT = {"resourceType": "Encounter", "id": "e1", "class": {"code": "AMB"}, "subject": {"reference": "urn:uuid:p1"}, "period": {"start": "2020-01-01T00:00:00Z"},
         "type": [{"coding": [{"code": "1", "display": "one (x)"}, {"code": "2"}]}]}
PROBLEM = {"resourceType": "Condition", "id": "c1", "code": {"text": "no coding"}, "subject": {"reference": "Patient/p1"}, "encounter": {"reference": "Encounter/e1"}, "onsetDateTime": "2020-01-01T05:00:00+02:00"}
DRUG = {"resourceType": "MedicationRequest", "id": "m1", "medicationReference": {"reference": "Medication/9"}, "subject": {"reference": "Patient/p1"}, "authoredOn": "2020-01-02T00:00:00Z"}
BUNDLES = {"all": bundle(PATIENT, VISIT, PROBLEM, DRUG, {"resourceType": "Observation", "id": "o", "type": "text"}), "twice": bundle(PATIENT, PATIENT), "none": '{"resourceType": "Bundle"}',
           "cut": bundle(PATIENT, VISIT)[:-20], "tail": bundle(PATIENT) + " tail", "empty": "", "null": None}
