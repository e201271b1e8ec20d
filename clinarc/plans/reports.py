"""Ad-hoc reports over the marts and the staged tables.

Where a report keeps only some rows (top-k, previews, samples), the limit is
the point of the report; the order is decided before the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.functions.bands import band_of
from clinarc.functions.columns import age_years
from clinarc.operators.encounter_gap import GROUP_KEYS, first_peer
from clinarc.sources.raw import RAW_KEYS


def top_medications(by_age_group: DataFrame, n: int = 200) -> DataFrame:
    """The n descriptions with the largest total dispenses, NULL sums last."""
    totals = by_age_group.groupBy("medication_description").agg(
        F.sum("total_dispenses").cast("decimal(38,9)").alias("total_dispenses")
    )
    return totals.orderBy(F.col("total_dispenses").desc_nulls_last(), F.col("medication_description")).limit(n)


def readmissions_by_class(daily: DataFrame) -> DataFrame:
    """Readmission and encounter totals per class."""
    return daily.groupBy("encounter_class").agg(
        F.sum("readmission_encounter_count").cast("bigint").alias("readmission_encounter_count"),
        F.sum("encounter_count").cast("bigint").alias("encounter_count"),
    )


def encounter_pairs(encounters: DataFrame, n: int = 200) -> DataFrame:
    """First n encounters by patient descending then start, with their first earlier peer.

    The n rows are picked first (a top-n, kept per task and merged), so the
    peer search runs only over the encounters of their groups: at most n
    groups, whose keys are broadcast to select those encounters.
    """
    order = [F.col("patient_id").desc_nulls_last(), F.col("start_at").asc_nulls_last(), F.col("encounter_id")]
    top = encounters.select(*GROUP_KEYS, "encounter_id", "start_at", "stop_at").orderBy(*order).limit(n)
    groups = top.select(*GROUP_KEYS).distinct()
    peers = encounters.join(F.broadcast(groups), list(GROUP_KEYS), "left_semi")
    paired = first_peer(top, extra=("stop_at",), peers=peers)
    out = paired.select(
        "encounter_id", "patient_id", "start_at", "stop_at",
        F.col("_peer.id").alias("past_encounter_id"),
        F.col("_peer.t").alias("past_start_at"),
        F.col("_peer.stop_at").alias("past_stop_at"),
    )
    return out.orderBy(*order)


def short_gap_encounters(facts: DataFrame, n: int = 100, below_days: float = 8.0) -> DataFrame:
    """Up to n encounters outside ambulatory and outpatient care with a gap under below_days."""
    picked = facts.where(
        ~F.col("encounter_class").isin("Ambulatory", "Outpatient")
        & (F.col("days_between_encounters") < F.lit(below_days))
    )
    return picked.select(
        "encounter_id", "patient_id", "organization_id", "encounter_class", "start_at", "days_between_encounters"
    ).limit(n)


MEDICATION_REPEAT_GROUP = ["encounter_id", "medication_code", "start_at", "stop_at", "ingested_at"]


def duplicate_medications(staged: DataFrame, n: int = 100) -> DataFrame:
    """Up to n groups of delivered medication rows repeated within one batch."""
    groups = staged.groupBy(*MEDICATION_REPEAT_GROUP).agg(F.count(F.lit(1)).alias("row_count"))
    return groups.where(F.col("row_count") > 1).limit(n)


def encounter_date_range(encounters: DataFrame) -> DataFrame:
    """Earliest and latest start day of current encounters."""
    return encounters.agg(F.min("start_date").alias("min_start_date"), F.max("start_date").alias("max_start_date"))


def organization_cities(organizations: DataFrame) -> DataFrame:
    """Distinct cities of current organizations."""
    return organizations.select("city").distinct()


def encounter_medications(staged: DataFrame, encounter_id: str | None = None, n: int = 100) -> DataFrame:
    """Up to n delivered medication rows of one encounter.

    Without an encounter id, the smallest one (text order) is used; it is a
    single aggregate, not a scan of the whole table on the driver.
    """
    if encounter_id is None:
        encounter_id = staged.agg(F.min("encounter_id").alias("e")).first()["e"]
    rows = staged.where(F.col("encounter_id") == F.lit(encounter_id))
    return rows.select(
        "encounter_id", "patient_id", "medication_code", "medication_description",
        "start_at", "stop_at", "dispenses", "ingested_at",
    ).limit(n)


def raw_row_count(raw: DataFrame, alias: str = "patient_rows") -> DataFrame:
    """Row count over all batches."""
    return raw.agg(F.count(F.lit(1)).alias(alias))


def patient_preview(staged: DataFrame, n: int = 8) -> DataFrame:
    """The first n staged patient rows by patient id."""
    cols = ["patient_id", "first_name", "last_name", "birth_date", "city", "ingested_at"]
    return staged.select(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)


def monthly_preview(by_month: DataFrame, n: int = 100) -> DataFrame:
    """A sample of up to n rows of the monthly mart."""
    return by_month.select("encounter_class", "encounter_month_timestamp", "encounter_count", "total_claim_cost").limit(n)


# Start column of each fact, the instant its band is taken at.
FACT_STARTS = {"encounters": "start_at", "conditions": "start_date", "medications": "start_at"}


def band_dropped_facts(latest_by_entity: dict[str, DataFrame], patients: DataFrame) -> DataFrame:
    """Counts of newest fact versions that get no age band, by entity and reason.

    reason is 'unknown_patient' when no current patient has the fact's
    patient_id, else 'no_age' when the start age is NULL, else
    'out_of_range'.  Facts in a band, including the invalid band, are not
    counted.
    """
    births = patients.select(
        F.col("patient_id").alias("_pid"), F.col("birth_date").alias("_birth"), F.lit(True).alias("_known")
    )
    frames = []
    for entity, latest in latest_by_entity.items():
        start = FACT_STARTS[entity]
        j = latest.select("patient_id", start).join(births, F.col("patient_id") == F.col("_pid"), "left")
        j = j.withColumn("_age", age_years("_birth", start)).where(band_of("_age").isNull())
        reason = (
            F.when(F.col("_known").isNull(), F.lit("unknown_patient"))
            .when(F.col("_age").isNull(), F.lit("no_age"))
            .otherwise(F.lit("out_of_range"))
        )
        frames.append(
            j.groupBy(F.lit(entity).alias("entity"), reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_batch_row_counts(raw_by_entity: dict[str, DataFrame], with_keys: bool = True) -> DataFrame:
    """Rows (and distinct record keys) each batch brought, per entity.

    Keys are compared on the raw text; NULL parts are values of their own.
    """
    frames = []
    for entity, raw in raw_by_entity.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        if with_keys:
            aggs.append(F.count_distinct(F.struct(*RAW_KEYS[entity])).alias("distinct_keys"))
        frames.append(raw.groupBy(F.lit(entity).alias("entity"), "ingested_at").agg(*aggs))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
