"""Model jobs against their reference SQL, on the sf0.01 tables and the odd tables."""

from collections import Counter

import pytest

from clinarc.plans import jobs
from clinarc.plans import reference_sql as ref
from clinarc.plans.staging import MEDICATION_IDENTITY
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = {
    "stage_patients": ref.STAGED_PATIENTS,
    "stage_organizations": ref.STAGED_ORGANIZATIONS,
    "stage_providers": ref.STAGED_PROVIDERS,
    "stage_encounters": ref.STAGED_ENCOUNTERS,
    "stage_conditions": ref.STAGED_CONDITIONS,
    "stage_medications": ref.STAGED_MEDICATIONS,
    "build_current_patients": ref.CURRENT_PATIENTS,
    "build_current_organizations": ref.CURRENT_ORGANIZATIONS,
    "build_current_providers": ref.CURRENT_PROVIDERS,
    "build_current_encounters": ref.CURRENT_ENCOUNTERS,
    "build_current_conditions": ref.CURRENT_CONDITIONS,
    "build_current_medications": ref.CURRENT_MEDICATIONS,
    "fact_encounters": ref.FACT_ENCOUNTERS,
    "fact_encounters_previous_anchor": ref.FACT_ENCOUNTERS_PREVIOUS_ANCHOR,
    "readmissions_daily": ref.READMISSIONS_DAILY,
    "readmissions_daily_previous_anchor": ref.READMISSIONS_DAILY_PREVIOUS_ANCHOR,
    "readmissions_by_class": ref.READMISSIONS_BY_CLASS,
    "encounters_by_month": ref.ENCOUNTERS_BY_MONTH,
    "medications_by_age_group": ref.MEDICATIONS_BY_AGE_GROUP,
    "dim_conditions": ref.DIM_CONDITIONS,
    "dim_medications": ref.DIM_MEDICATIONS,
    "fact_conditions": ref.FACT_CONDITIONS,
    "orphan_conditions": ref.ORPHAN_CONDITIONS,
    "encounter_date_range": ref.ENCOUNTER_DATE_RANGE,
    "organization_cities": ref.ORGANIZATION_CITIES,
    "raw_patient_count": ref.RAW_PATIENT_COUNT,
    "encounter_pairs": ref.ENCOUNTER_PAIRS,
    "top_medications": ref.TOP_MEDICATIONS,
    "patient_preview": ref.PATIENT_PREVIEW,
    "refresh_current_encounters": ref.REFRESH_CURRENT_ENCOUNTERS,
    "encounters_by_facility_month": ref.ENCOUNTERS_BY_FACILITY_MONTH,
    "refresh_current_conditions": ref.REFRESH_CURRENT_CONDITIONS,
    "diagnosis_trends": ref.DIAGNOSIS_TRENDS,
    "condition_prevalence": ref.CONDITION_PREVALENCE,
}

# Medication rows are compared without the surrogate key, whose hex value is
# an implementation choice; the six identity fields stand for it.
DROP = {"stage_medications": ["patient_medication_id"], "build_current_medications": ["patient_medication_id"]}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sf001(spark, sf001, duck_sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols = [c for c in df.columns if c not in DROP.get(name, [])]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck_sf001, CASES[name], cols))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_odd(spark, odd, duck_odd, name):
    df = getattr(jobs, name)(spark, odd)
    cols = [c for c in df.columns if c not in DROP.get(name, [])]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck_odd, CASES[name], cols))

MORE = {
    "band_dropped_facts": ref.BAND_DROPPED_FACTS,
    "raw_batch_row_counts": ref.RAW_BATCH_ROW_COUNTS,
    "check_staged_not_null": ref.CHECK_STAGED_NOT_NULL,
    "check_version_uniqueness": ref.CHECK_VERSION_UNIQUENESS,
    "check_date_formats": ref.CHECK_DATE_FORMATS,
}


@pytest.mark.parametrize("name", sorted(MORE))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checks_match_reference(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), MORE[name], df.columns))


# Reports that return any 100 of the rows that their SQL states.
SOME = {
    "duplicate_medications": ref.DUPLICATE_MEDICATIONS,
    "encounter_medications": ref.ENCOUNTER_MEDICATIONS,
    "monthly_preview": ref.ENCOUNTERS_BY_MONTH,
}


@pytest.mark.parametrize("name", sorted(SOME))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_limited_reports_are_part_of_the_reference(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    rows, every = Counter(rows_of_spark(df)), Counter(rows_of_duck(duck(folder), SOME[name], df.columns))
    assert rows <= every and rows.total() == min(100, every.total())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_medication_keys_stand_for_six_fields(spark, scale):
    staged = jobs.stage_medications(spark, data_dir(scale))
    pairs = staged.select("patient_medication_id", *MEDICATION_IDENTITY).distinct()
    assert pairs.count() == pairs.select("patient_medication_id").distinct().count() == pairs.select(*MEDICATION_IDENTITY).distinct().count()
    assert staged.where("patient_medication_id NOT RLIKE '^[0-9a-f]{32}$' OR patient_medication_id IS NULL").count() == 0


def test_current_keys_are_unique(spark, sf001):
    rows = jobs.check_current_key_uniqueness(spark, sf001).collect()
    assert len(rows) == 6
    assert all(r["passed"] for r in rows)
