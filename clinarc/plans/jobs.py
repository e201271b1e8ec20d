"""Jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw tables
(``raw_<entity>.parquet``) and returns its result as a DataFrame.  Jobs
whose result is a stored table write it under the session's shared storage
root (see clinarc.session.storage_root) and return it read back.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.plans import checks, mart_upkeep, population, refresh, reports
from clinarc.plans.model import Model, folder_reader
from clinarc.session import new_run_folder, prepare
from clinarc.sources.raw import ENTITIES
from clinarc.sources.store import TableStore


def model(spark: SparkSession, source_dir: str, materialize: bool | Collection[str] = False,
          verify_keys: bool = True) -> Model:
    """The model over a folder of raw tables; materialize stores the current tables as they are built."""
    prepare(spark)
    store = TableStore(spark, new_run_folder(spark, "model")) if materialize else None
    return Model(spark, folder_reader(spark, source_dir), store=store, materialize=materialize,
                 verify_keys=verify_keys)


def lead_columns(df: DataFrame, first: list[str]) -> DataFrame:
    """df with the given columns first, in that order, and the others after them."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def gap_model(spark: SparkSession, source_dir: str) -> Model:
    """The model for jobs that measure the encounter gap.

    The gap reads the current encounters twice, once for the first start of each
    group and once for the rows it is joined back to.  They are stored first, so the
    newest versions are found once and both sides scan the stored files.  The
    keys are unique by construction, so the stored table is not checked again.
    """
    return model(spark, source_dir, materialize={"current_encounters"}, verify_keys=False)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return TableStore(spark, new_run_folder(spark, "marts")).write(df, name)


# Staging: every delivered version, typed and renamed.
def stage_patients(spark, source_dir):
    return model(spark, source_dir).staged("patients")


def stage_organizations(spark, source_dir):
    return model(spark, source_dir).staged("organizations")


def stage_providers(spark, source_dir):
    return model(spark, source_dir).staged("providers")


def stage_encounters(spark, source_dir):
    return model(spark, source_dir).staged("encounters")


def stage_conditions(spark, source_dir):
    return model(spark, source_dir).staged("conditions")


def stage_medications(spark, source_dir):
    return model(spark, source_dir).staged("medications")


# Current tables, written as keyed tables.
def build_current_patients(spark, source_dir):
    return model(spark, source_dir, materialize=True).current_patients()


def build_current_organizations(spark, source_dir):
    return model(spark, source_dir, materialize=True).current_organizations()


def build_current_providers(spark, source_dir):
    return model(spark, source_dir, materialize=True).current_providers()


def build_current_encounters(spark, source_dir):
    return model(spark, source_dir, materialize=True).current_encounters()


def build_current_conditions(spark, source_dir):
    return model(spark, source_dir, materialize=True).current_conditions()


def build_current_medications(spark, source_dir):
    return model(spark, source_dir, materialize=True).current_medications()


# Dimensions, facts and marts.
def dim_conditions(spark, source_dir):
    return model(spark, source_dir).dim_conditions()


def dim_medications(spark, source_dir):
    return model(spark, source_dir).dim_medications()


FACT_ENCOUNTER_LEAD = [
    "encounter_id", "patient_id", "organization_id", "encounter_class", "start_at", "start_date",
    "total_claim_cost", "age_group_id", "ingested_at", "days_between_encounters", "past_encounter_number",
]
FACT_CONDITION_LEAD = [
    "encounter_id", "condition_code", "patient_id", "condition_description", "condition_description_type",
    "start_date", "age_group_id", "encounter_class",
]


def fact_encounters(spark, source_dir):
    return lead_columns(gap_model(spark, source_dir).fact_encounters("first"), FACT_ENCOUNTER_LEAD)


def fact_encounters_previous_anchor(spark, source_dir):
    return gap_model(spark, source_dir).fact_encounters("previous").select(
        "encounter_id", "patient_id", "organization_id", "encounter_class", "start_at", "start_date",
        "days_between_encounters", "past_encounter_number",
    )


def fact_conditions(spark, source_dir):
    return lead_columns(model(spark, source_dir).fact_conditions(), FACT_CONDITION_LEAD)


def orphan_conditions(spark, source_dir):
    return model(spark, source_dir).orphan_conditions()


def readmissions_daily(spark, source_dir):
    return _stored(spark, gap_model(spark, source_dir).readmissions_daily("first"), "readmissions_daily")


def readmissions_daily_previous_anchor(spark, source_dir):
    return gap_model(spark, source_dir).readmissions_daily("previous")


def encounters_by_month(spark, source_dir):
    return _stored(spark, model(spark, source_dir).encounters_by_month(), "encounters_by_month")


def encounters_by_facility_month(spark, source_dir):
    return model(spark, source_dir).encounters_by_facility_month()


def medications_by_age_group(spark, source_dir):
    return model(spark, source_dir).medications_by_age_group()


# Reports.
def top_medications(spark, source_dir):
    return reports.top_medications(model(spark, source_dir).medications_by_age_group())


def readmissions_by_class(spark, source_dir):
    return reports.readmissions_by_class(gap_model(spark, source_dir).readmissions_daily("first"))


def encounter_pairs(spark, source_dir):
    return reports.encounter_pairs(gap_model(spark, source_dir).current_encounters())


def short_gap_encounters(spark, source_dir):
    return reports.short_gap_encounters(gap_model(spark, source_dir).fact_encounters("first"))


def duplicate_medications(spark, source_dir):
    return reports.duplicate_medications(model(spark, source_dir).staged("medications"))


def encounter_date_range(spark, source_dir):
    return reports.encounter_date_range(model(spark, source_dir).current_encounters())


def organization_cities(spark, source_dir):
    return reports.organization_cities(model(spark, source_dir).current_organizations())


def encounter_medications(spark, source_dir):
    return reports.encounter_medications(model(spark, source_dir).staged("medications"))


def raw_patient_count(spark, source_dir):
    return reports.raw_row_count(model(spark, source_dir).raw("patients"), "patient_rows")


def patient_preview(spark, source_dir):
    return reports.patient_preview(model(spark, source_dir).staged("patients"))


def monthly_preview(spark, source_dir):
    return reports.monthly_preview(model(spark, source_dir).encounters_by_month())


def band_dropped_facts(spark, source_dir):
    m = model(spark, source_dir)
    latest = {e: m.latest(e) for e in ("encounters", "conditions", "medications")}
    return reports.band_dropped_facts(latest, m.current_patients())


def raw_batch_row_counts(spark, source_dir):
    m = model(spark, source_dir)
    return reports.raw_batch_row_counts({e: m.raw(e) for e in ENTITIES})


def diagnosis_trends(spark, source_dir):
    return population.diagnosis_trends(model(spark, source_dir).current_conditions())


def condition_prevalence(spark, source_dir):
    m = model(spark, source_dir)
    return population.condition_prevalence(m.current_patients(), m.current_conditions())


def data_dictionary(spark, source_dir):
    m = model(spark, source_dir)
    return population.data_dictionary({e: m.raw(e) for e in ENTITIES})


# Data checks.
def check_staged_not_null(spark, source_dir):
    return checks.staged_not_null(model(spark, source_dir))


def check_version_uniqueness(spark, source_dir):
    return checks.version_uniqueness(model(spark, source_dir))


def check_date_formats(spark, source_dir):
    return checks.date_formats(model(spark, source_dir))


def check_current_key_uniqueness(spark, source_dir):
    return checks.current_key_uniqueness(model(spark, source_dir))


def quality_report(spark, source_dir):
    # Patients feed every fact table and encounters feed the gap as well as
    # their own checks, so those two are stored and read back; the other
    # current tables are read by one check each and stay in the plan.  The
    # report checks the current tables' keys itself.
    stored = {"current_patients", "current_encounters"}
    return checks.quality_report(model(spark, source_dir, materialize=stored, verify_keys=False))


# Incremental refresh.  The stored tables start as a build over the batches
# up to HISTORY_MARK; the refresh then applies every later batch.
HISTORY_MARK = "2026-03-12T02:00:00Z"


# Columns each refreshed table lists first; all other columns follow.
REFRESH_LEAD = {
    "patients": ["patient_id", "birth_date", "first_name", "last_name", "address", "city", "ingested_at"],
    "organizations": ["organization_id", "name", "city", "revenue", "ingested_at"],
    "providers": ["provider_id", "organization_id", "name", "speciality", "ingested_at"],
    "encounters": ["encounter_id", "patient_id", "start_at", "encounter_class", "total_claim_cost",
                   "patient_age_at_encounter_start_years", "age_group_id", "ingested_at"],
    "conditions": ["encounter_id", "condition_code", "patient_id", "condition_description",
                   "condition_description_type", "start_date", "age_group_id", "ingested_at"],
    "medications": ["patient_medication_id", "patient_id", "encounter_id", "medication_code", "dispenses",
                    "start_at", "age_group_id", "ingested_at"],
}


def refresh_current_table(spark: SparkSession, source_dir: str, entity: str, mark: str = HISTORY_MARK) -> DataFrame:
    prepare(spark)
    raw = folder_reader(spark, source_dir)
    store = TableStore(spark, new_run_folder(spark, "refresh"))
    refresh.build_history(spark, raw, store, mark, [entity])
    return lead_columns(refresh.refresh_current(spark, raw, store, [entity])[entity], REFRESH_LEAD[entity])


def refresh_current_patients(spark, source_dir):
    return refresh_current_table(spark, source_dir, "patients")


def refresh_current_organizations(spark, source_dir):
    return refresh_current_table(spark, source_dir, "organizations")


def refresh_current_providers(spark, source_dir):
    return refresh_current_table(spark, source_dir, "providers")


def refresh_current_encounters(spark, source_dir):
    return refresh_current_table(spark, source_dir, "encounters")


def refresh_current_conditions(spark, source_dir):
    return refresh_current_table(spark, source_dir, "conditions")


def refresh_current_medications(spark, source_dir):
    return refresh_current_table(spark, source_dir, "medications")


def refresh_marts(spark, source_dir):
    """Marts stored over the batches up to HISTORY_MARK take in all later ones; returns the figures that changed."""
    prepare(spark)
    raw, store = folder_reader(spark, source_dir), TableStore(spark, new_run_folder(spark, "marts"))
    later = F.col("ingested_at") > F.to_timestamp(F.lit(HISTORY_MARK))
    mart_upkeep.build_marts(spark, lambda entity: raw(entity).where(~later), store)
    return mart_upkeep.refresh_marts(spark, raw, store, later)


def build_star_schema(spark, source_dir):
    """Full daily model build: current tables, then dimensions, facts and marts, then checks.

    Returns (relation, row_count) for every published relation.  The
    declared data checks run after the build and are stored beside it.
    """
    prepare(spark)
    store = TableStore(spark, new_run_folder(spark, "star"))
    # Key checks of the stored tables are part of the quality report run after the build.
    m = Model(spark, folder_reader(spark, source_dir), store=store, materialize=True, verify_keys=False)
    currents = {e: m.current(e) for e in ENTITIES}
    relations = refresh.publish_marts(spark, currents, store)
    store.write(checks.quality_report(m), "quality_report")
    return refresh.relation_counts(spark, relations)
