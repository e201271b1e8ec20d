"""Age bands and the band lookup.

A fact gets the band whose half-open range (min_age, max_age] holds the
patient's age; a fact whose age falls in no band is dropped by the enrich
steps.  The nine bands are a fixed seed, so the lookup is a CASE expression
evaluated inside the projection: no join, no shuffle, no broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The age-band seed: (age_group_id, age_group_name, min_age, max_age, description).
AGE_BANDS = [
    (1, "infant", -0.001, 1.0, "0-1 (Infant)"),
    (2, "toddler", 1.0, 5.0, "1-4 (Toddler)"),
    (3, "child", 5.0, 13.0, "5-12 (Child)"),
    (4, "adolescent", 13.0, 18.0, "13-17 (Adolescent)"),
    (5, "young_adult", 18.0, 26.0, "18-25 (Young Adult)"),
    (6, "adult", 26.0, 45.0, "26-44 (Adult)"),
    (7, "middle_age", 45.0, 65.0, "45-64 (Middle Age)"),
    (8, "senior", 65.0, 120.0, "65+ (Senior)"),
    (9, "invalid", -999.0, -0.001, "Invalid Age"),
]

BAND_COLUMNS = ["age_group_id", "age_group_name", "age_group_description"]


def age_groups(spark: SparkSession, bands=AGE_BANDS) -> DataFrame:
    """The band seed as a DataFrame."""
    return spark.createDataFrame(
        bands, "age_group_id bigint, age_group_name string, min_age double, max_age double, description string"
    )


def band_of(age, bands=AGE_BANDS) -> Column:
    """Struct of the band holding age, or NULL when no band does."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for band_id, name, low, high, description in bands:
        value = F.struct(
            F.lit(band_id).cast("bigint").alias("age_group_id"),
            F.lit(name).alias("age_group_name"),
            F.lit(description).alias("age_group_description"),
        )
        cond = (age > F.lit(low)) & (age <= F.lit(high))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def with_age_group(df: DataFrame, age_col: str, bands=AGE_BANDS, keep_unbanded: bool = False) -> DataFrame:
    """Add age_group_id, age_group_name and age_group_description.

    Rows whose age has no band are dropped, as an inner join on the band
    table would; keep_unbanded=True keeps them with NULL band columns.
    """
    banded = df.withColumn("_band", band_of(age_col, bands))
    if not keep_unbanded:
        banded = banded.where(F.col("_band").isNotNull())
    return banded.select("*", *[F.col(f"_band.{c}").alias(c) for c in BAND_COLUMNS]).drop("_band")
