"""Reports on the diagnoses of a population, and a dictionary of the delivered columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AREA = ["level", "state", "city"]


def diagnosis_trends(conditions: DataFrame) -> DataFrame:
    """Patients diagnosed per condition code and month, those new to it, and those of the same month a year before."""
    month = F.trunc("start_date", "month")
    months = F.array_sort(F.collect_set(month)).alias("months")
    # one row per patient and code: its months are few, and the first of them is when the patient was new
    seen = conditions.where(F.col("patient_id").isNotNull()).groupBy("condition_code", "patient_id").agg(months)
    monthly = seen.select("condition_code", F.posexplode("months").alias("place", "month_start")).groupBy("condition_code", "month_start").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("place") == 0).alias("new_patients"))
    number = F.year("month_start") * 12 + F.month("month_start")
    year_before = Window.partitionBy("condition_code").orderBy(number).rangeBetween(-12, -12)
    return monthly.withColumn("patients_year_before", F.coalesce(F.sum("patients").over(year_before), F.lit(0)))


def _by_area(people: DataFrame) -> DataFrame:
    """Each row once for the country, once for its state and once for its city."""
    none = F.lit(None).cast("string")
    areas = [("country", none, none), ("state", F.col("state"), none), ("community", F.col("state"), F.col("city"))]
    area = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), s.alias("state"), c.alias("city")) for level, s, c in areas]))
    return people.withColumn("area", area).drop("state", "city").select("area.*", "*").drop("area")


def condition_prevalence(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Living patients with each active condition, and their part of all living patients, by area."""
    living = patients.where(F.col("death_date").isNull()).select("patient_id", "state", "city")
    population = _by_area(living).groupBy(*AREA).agg(F.count(F.lit(1)).alias("population"))
    active = conditions.where(F.col("stop_date").isNull()).select("patient_id", "condition_code").distinct()
    ill = _by_area(living.join(active, "patient_id")).groupBy(*AREA, "condition_code").agg(F.count(F.lit(1)).alias("patients"))
    of = population.select(*[F.col(c).alias(f"_{c}") for c in AREA], "population")
    same_area = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in AREA])
    return ill.join(of, same_area).select(*AREA, "condition_code", "patients", "population", (F.col("patients") / F.col("population")).alias("prevalence"))


def _describe_columns(raw: DataFrame, table: str) -> DataFrame:
    """One pass over a raw table gives a row for each of its columns."""
    found = []
    for name in [c for c in raw.columns if c != "ingested_at"]:
        value = F.when(F.col(name) != "", F.col(name))
        filled_at = F.when(value.isNotNull(), F.col("ingested_at"))
        found.append(F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col(name).isNull()).alias("nulls"), F.count_if(F.col(name) == "").alias("blanks"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(14))).alias("distinct_values"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
            F.min(filled_at).alias("first_filled_at"), F.max(filled_at).alias("last_filled_at")))
    return raw.agg(F.array(*found).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))


def data_dictionary(raw: dict[str, DataFrame]) -> DataFrame:
    """Every column of the raw tables: how full it is, its range, its number of values (about 1 % off) and since when it is delivered."""
    return reduce(DataFrame.unionByName, [_describe_columns(df, table) for table, df in raw.items()])
