"""Staging: type and rename every delivered version of each entity.

Each function keeps every raw row (repeats and versions included), renames
columns to the model's names, parses numbers, dates and instants by the
strict rules of clinarc.functions, and passes ``ingested_at`` through.  All
six are pure projections, so they fuse with the scan and with whatever
consumes them; filters on staged columns still reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.functions.columns import FINGERPRINT, expand_date, expand_instant, safe_numeric, surrogate_key
from clinarc.sources.raw import text_or_null


def _t(raw: DataFrame, name: str, alias: str | None = None):
    return text_or_null(raw, name).alias(alias or name)


def _n(raw: DataFrame, name: str, alias: str | None = None):
    return safe_numeric(text_or_null(raw, name)).alias(alias or name)


def _carried(raw: DataFrame) -> list:
    """Columns carried through staging unchanged: the row fingerprint, when present."""
    return [F.col(FINGERPRINT)] if FINGERPRINT in raw.columns else []


def _with_text(raw: DataFrame, names: list[str]) -> DataFrame:
    """raw with every listed column present (NULL text where missing)."""
    missing = [n for n in names if n not in raw.columns]
    if not missing:
        return raw
    return raw.withColumns({n: F.lit(None).cast("string") for n in missing})


def stage_patients(raw: DataFrame) -> DataFrame:
    raw = _with_text(raw, ["birthdate", "deathdate"])
    return raw.select(
        _t(raw, "id", "patient_id"),
        *expand_date("birth", "birthdate"),
        *expand_date("death", "deathdate"),
        _t(raw, "ssn", "social_security_number"),
        _t(raw, "drivers", "drivers_license"),
        _t(raw, "passport", "passport_number"),
        _t(raw, "prefix"),
        _t(raw, "first", "first_name"),
        _t(raw, "last", "last_name"),
        _t(raw, "suffix"),
        _t(raw, "maiden", "maiden_name"),
        _t(raw, "marital", "marital_status"),
        _t(raw, "race"),
        _t(raw, "ethnicity"),
        _t(raw, "gender"),
        _t(raw, "birthplace"),
        _t(raw, "address"),
        _t(raw, "city"),
        _t(raw, "state"),
        _t(raw, "county"),
        _t(raw, "zip", "zip_code"),
        _n(raw, "lat"),
        _n(raw, "lon"),
        _n(raw, "healthcare_expenses"),
        _n(raw, "healthcare_coverage"),
        F.col("ingested_at"),
        *_carried(raw),
    )


def stage_organizations(raw: DataFrame) -> DataFrame:
    return raw.select(
        _t(raw, "id", "organization_id"),
        _t(raw, "name"),
        _t(raw, "address"),
        _t(raw, "city"),
        _t(raw, "state"),
        _t(raw, "zip", "zip_code"),
        _n(raw, "lat"),
        _n(raw, "lon"),
        _t(raw, "phone"),
        _n(raw, "revenue"),
        _n(raw, "utilization"),
        F.col("ingested_at"),
        *_carried(raw),
    )


def stage_providers(raw: DataFrame) -> DataFrame:
    return raw.select(
        _t(raw, "id", "provider_id"),
        _t(raw, "organization", "organization_id"),
        _t(raw, "name"),
        _t(raw, "gender"),
        _t(raw, "speciality"),
        _t(raw, "address"),
        _t(raw, "city"),
        _t(raw, "state"),
        _t(raw, "zip", "zip_code"),
        _n(raw, "lat"),
        _n(raw, "lon"),
        F.col("ingested_at"),
        *_carried(raw),
    )


def stage_encounters(raw: DataFrame) -> DataFrame:
    raw = _with_text(raw, ["start", "stop"])
    return raw.select(
        _t(raw, "id", "encounter_id"),
        *expand_instant("start"),
        *expand_instant("stop"),
        _t(raw, "patient", "patient_id"),
        _t(raw, "organization", "organization_id"),
        _t(raw, "provider", "provider_id"),
        _t(raw, "payer", "payer_id"),
        _t(raw, "encounterclass", "encounter_class"),
        _t(raw, "code", "encounter_code"),
        _t(raw, "description", "encounter_description"),
        _n(raw, "base_encounter_cost"),
        _n(raw, "total_claim_cost"),
        _n(raw, "payer_coverage"),
        _t(raw, "reasoncode", "reason_code"),
        _t(raw, "reasondescription", "reason_description"),
        F.col("ingested_at"),
        *_carried(raw),
    )


def stage_conditions(raw: DataFrame) -> DataFrame:
    raw = _with_text(raw, ["start", "stop"])
    return raw.select(
        _t(raw, "patient", "patient_id"),
        _t(raw, "encounter", "encounter_id"),
        _t(raw, "code", "condition_code"),
        _t(raw, "description", "condition_description"),
        *expand_date("start", "start"),
        *expand_date("stop", "stop"),
        F.col("ingested_at"),
        *_carried(raw),
    )


# Fields whose typed values identify a medication record.
MEDICATION_IDENTITY = ["encounter_id", "medication_code", "start_at", "stop_at", "base_cost", "dispenses"]


def medication_key(df: DataFrame):
    """Surrogate key of a staged medication row from its six identity fields."""
    return surrogate_key(
        F.col("encounter_id"),
        F.col("medication_code"),
        F.unix_micros(F.col("start_at")),
        F.unix_micros(F.col("stop_at")),
        F.col("base_cost"),
        F.col("dispenses"),
    )


def stage_medications(raw: DataFrame) -> DataFrame:
    raw = _with_text(raw, ["start", "stop"])
    typed = raw.select(
        _t(raw, "patient", "patient_id"),
        _t(raw, "payer", "payer_id"),
        _t(raw, "encounter", "encounter_id"),
        _t(raw, "code", "medication_code"),
        _t(raw, "description", "medication_description"),
        _n(raw, "base_cost"),
        _n(raw, "payer_coverage"),
        _n(raw, "dispenses"),
        _n(raw, "totalcost", "total_cost"),
        *expand_instant("start"),
        *expand_instant("stop"),
        _t(raw, "reasoncode", "reason_code"),
        _t(raw, "reasondescription", "reason_description"),
        F.col("ingested_at"),
        *_carried(raw),
    )
    return typed.select(medication_key(typed).alias("patient_medication_id"), *typed.columns)


STAGERS = {
    "patients": stage_patients,
    "organizations": stage_organizations,
    "providers": stage_providers,
    "encounters": stage_encounters,
    "conditions": stage_conditions,
    "medications": stage_medications,
}

# Record key of each staged entity: the key the current tables keep one row per.
STAGED_KEYS = {
    "patients": ["patient_id"],
    "organizations": ["organization_id"],
    "providers": ["provider_id"],
    "encounters": ["encounter_id"],
    "conditions": ["encounter_id", "condition_code"],
    "medications": ["patient_medication_id"],
}


def stage(raw: DataFrame, entity: str) -> DataFrame:
    """Stage the raw rows of one entity."""
    return STAGERS[entity](raw)
