"""Current tables: the newest delivered version of every record.

Each builder takes staged rows (all versions) and returns one row per key.
The three fact tables are also enriched with the patient's age at the event,
the event's duration and the age band of the start age; facts whose start
age falls in no band are dropped, as the band lookup is an inner match.

The same builders serve full builds (all staged rows, no target) and
incremental refreshes (rows above the target's mark, merged into it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.functions.bands import with_age_group
from clinarc.functions.columns import (
    age_years,
    description_text,
    description_type,
    duration_days,
    duration_hours,
    title_case,
)
from clinarc.operators.enrich import with_birth_date
from clinarc.operators.incremental import latest_versions, new_rows, upsert
from clinarc.plans.staging import STAGED_KEYS

ENCOUNTER_COLUMNS = [
    "encounter_id", "start_at", "start_date", "stop_at", "stop_date",
    "patient_age_at_encounter_start_years", "patient_age_at_encounter_stop_years",
    "encounter_duration_hours", "encounter_duration_days", "patient_id", "organization_id",
    "provider_id", "payer_id", "encounter_class", "encounter_code", "encounter_description",
    "base_encounter_cost", "total_claim_cost", "payer_coverage", "reason_code",
    "reason_description", "ingested_at", "age_group_id", "age_group_name", "age_group_description",
]

CONDITION_COLUMNS = [
    "patient_id", "encounter_id", "condition_code", "condition_description_type",
    "condition_description", "start_date", "stop_date", "ingested_at",
    "patient_age_at_condition_start_years", "patient_age_at_condition_stop_years",
    "condition_duration_hours", "age_group_id", "age_group_name", "age_group_description",
]


def _refresh(staged: DataFrame, entity: str, target: DataFrame | None) -> DataFrame:
    """Newest version per key among the staged rows above target's mark."""
    return latest_versions(new_rows(staged, target), STAGED_KEYS[entity])


def current_patients(staged: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return upsert(target, _refresh(staged, "patients", target), STAGED_KEYS["patients"])


def current_organizations(staged: DataFrame, target: DataFrame | None = None) -> DataFrame:
    delta = _refresh(staged, "organizations", target).drop("utilization")
    return upsert(target, delta, STAGED_KEYS["organizations"])


def current_providers(staged: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return upsert(target, _refresh(staged, "providers", target), STAGED_KEYS["providers"])


def enrich_encounters(latest: DataFrame, patients: DataFrame, keep_unbanded: bool = False) -> DataFrame:
    """Ages, durations, title-cased class and band of deduplicated encounters."""
    e = with_birth_date(latest, patients)
    e = e.select(
        "encounter_id", "start_at", "start_date", "stop_at", "stop_date",
        age_years("_birth_date", "start_at").alias("patient_age_at_encounter_start_years"),
        age_years("_birth_date", "stop_at").alias("patient_age_at_encounter_stop_years"),
        duration_hours("start_at", "stop_at").alias("encounter_duration_hours"),
        duration_days("start_at", "stop_at").alias("encounter_duration_days"),
        "patient_id", "organization_id", "provider_id", "payer_id",
        title_case("encounter_class").alias("encounter_class"),
        "encounter_code", "encounter_description", "base_encounter_cost", "total_claim_cost",
        "payer_coverage", "reason_code", "reason_description", "ingested_at",
    )
    return with_age_group(e, "patient_age_at_encounter_start_years", keep_unbanded=keep_unbanded)


def current_encounters(staged: DataFrame, patients: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Newest encounter versions, enriched against patients as they are now.

    On a refresh, a key whose new version has no band keeps its old row.
    """
    delta = enrich_encounters(_refresh(staged, "encounters", target), patients)
    return upsert(target, delta, STAGED_KEYS["encounters"])


def enrich_conditions(latest: DataFrame, patients: DataFrame, keep_unbanded: bool = False) -> DataFrame:
    """Split description, ages, duration and band of deduplicated conditions."""
    c = with_birth_date(latest, patients)
    c = c.select(
        "patient_id", "encounter_id", "condition_code",
        description_type("condition_description").alias("condition_description_type"),
        description_text("condition_description").alias("condition_description"),
        "start_date", "stop_date", "ingested_at",
        age_years("_birth_date", "start_date").alias("patient_age_at_condition_start_years"),
        age_years("_birth_date", "stop_date").alias("patient_age_at_condition_stop_years"),
        duration_hours("start_date", "stop_date").alias("condition_duration_hours"),
    )
    return with_age_group(c, "patient_age_at_condition_start_years", keep_unbanded=keep_unbanded)


def current_conditions(staged: DataFrame, patients: DataFrame, target: DataFrame | None = None) -> DataFrame:
    delta = enrich_conditions(_refresh(staged, "conditions", target), patients)
    return upsert(target, delta, STAGED_KEYS["conditions"])


def enrich_medications(latest: DataFrame, patients: DataFrame, keep_unbanded: bool = False) -> DataFrame:
    """Ages, duration and band of deduplicated medications; staged columns kept."""
    m = with_birth_date(latest, patients)
    m = m.select(
        *[F.col(c) for c in latest.columns],
        age_years("_birth_date", "start_at").alias("patient_age_at_medication_start_years"),
        age_years("_birth_date", "stop_at").alias("patient_age_at_medication_stop_years"),
        duration_hours("start_at", "stop_at").alias("medication_duration_hours"),
    )
    return with_age_group(m, "patient_age_at_medication_start_years", keep_unbanded=keep_unbanded)


def current_medications(staged: DataFrame, patients: DataFrame, target: DataFrame | None = None) -> DataFrame:
    delta = enrich_medications(_refresh(staged, "medications", target), patients)
    return upsert(target, delta, STAGED_KEYS["medications"])
