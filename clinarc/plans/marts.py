"""Dimensions, facts and aggregate marts of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.functions.columns import month_attributes, month_start
from clinarc.operators.encounter_gap import with_encounter_gap

READMISSION_DAYS = 7


def dim_conditions(conditions: DataFrame) -> DataFrame:
    """Distinct condition codes with their cleaned description and type."""
    return conditions.select("condition_code", "condition_description", "condition_description_type").distinct()


def dim_medications(medications: DataFrame) -> DataFrame:
    """Distinct medication codes with their descriptions."""
    return medications.select("medication_code", "medication_description").distinct()


def fact_encounters(encounters: DataFrame, anchor: str = "first") -> DataFrame:
    """Current encounters with the gap to earlier comparable encounters."""
    return with_encounter_gap(encounters, anchor=anchor)


def fact_conditions(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Current conditions with their encounter's class; orphans are dropped."""
    classes = encounters.select(F.col("encounter_id").alias("_eid"), "encounter_class")
    joined = conditions.join(classes, conditions["encounter_id"] == classes["_eid"], "inner")
    return joined.drop("_eid")


def orphan_conditions(conditions: DataFrame, encounters: DataFrame, raw_encounter_ids: DataFrame) -> DataFrame:
    """Current conditions that fact_conditions drops, and whether the encounter was ever delivered."""
    current_ids = encounters.select(F.col("encounter_id").alias("_eid"))
    orphans = conditions.join(current_ids, conditions["encounter_id"] == current_ids["_eid"], "left_anti")
    known = raw_encounter_ids.select(F.col("id").alias("_kid")).distinct().withColumn("_known", F.lit(True))
    out = orphans.join(known, orphans["encounter_id"] == known["_kid"], "left")
    return out.select(
        "encounter_id", "condition_code", "patient_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("encounter_known"),
    )


def fact_medications(medications: DataFrame) -> DataFrame:
    """Current medications as they are."""
    return medications


def readmissions_daily(facts: DataFrame, days: float = READMISSION_DAYS) -> DataFrame:
    """Per class and start day: encounters, and those within `days` of the anchor."""
    return facts.groupBy("encounter_class", "start_date").agg(
        F.count_if(F.col("days_between_encounters") <= F.lit(float(days))).alias("readmission_encounter_count"),
        F.count(F.lit(1)).alias("encounter_count"),
    )


def encounters_by_month(encounters: DataFrame) -> DataFrame:
    """Monthly encounter count and exact claim-cost sum per class."""
    month = month_start(F.col("start_date").cast("timestamp"))
    agg = encounters.groupBy("encounter_class", month.alias("encounter_month_timestamp")).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("total_claim_cost").cast("decimal(38,9)").alias("total_claim_cost"),
    )
    return agg.select("*", *month_attributes("encounter_month_timestamp", "encounter"))


MEDICATION_GROUP = [
    "medication_code", "medication_description", "age_group_id", "age_group_name",
    "age_group_description", "start_date",
]


def medications_by_age_group(medications: DataFrame) -> DataFrame:
    """Total dispenses per medication, age band and start day."""
    return medications.groupBy(*MEDICATION_GROUP).agg(
        F.sum("dispenses").cast("decimal(38,9)").alias("total_dispenses")
    )


def encounters_by_facility_month(encounters: DataFrame, organizations: DataFrame, providers: DataFrame) -> DataFrame:
    """Monthly encounter count and claim cost per facility, provider speciality and class.

    The facility and speciality grain the monthly mart leaves out.  Both
    dimensions are current tables joined on their keys (left joins, so an
    encounter whose organization or provider is unknown is kept with NULL
    attributes); adaptive execution broadcasts them when they are small.
    """
    orgs = organizations.select(F.col("organization_id").alias("_oid"), F.col("name").alias("organization_name"))
    provs = providers.select(F.col("provider_id").alias("_pid"), "speciality")
    e = encounters.join(orgs, encounters["organization_id"] == orgs["_oid"], "left")
    e = e.join(provs, e["provider_id"] == provs["_pid"], "left")
    month = month_start(F.col("start_date").cast("timestamp"))
    return e.groupBy(
        "organization_id", "organization_name", "speciality", "encounter_class",
        month.alias("encounter_month_timestamp"),
    ).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("total_claim_cost").cast("decimal(38,9)").alias("total_claim_cost"),
    )
