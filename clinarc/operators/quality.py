"""Declared data checks.

A check returns the rows that break it, so an empty result passes; the
summaries below count those rows instead of collecting them.  Checks over
one table are evaluated together: all not-null and shape checks of a table
are one aggregate of conditional counts (one scan), and each uniqueness
check is one grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.columns import CHECK_DATE_SHAPE, CHECK_INSTANT_SHAPE

SUMMARY_SCHEMA = "table_name string, column_name string, failures bigint, passed boolean"


# Row-level forms.
def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where col is NULL; a blank text passes."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of col seen more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tuples of cols seen more than once (NULLs group together), with their counts."""
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def shape_failure(col: str, pattern: str, blank_exempt: bool = False, row_condition: Column | None = None) -> Column:
    """True for values that do not match pattern; NULL passes, and blank too when exempt."""
    c = F.col(col)
    bad = c.isNotNull() & ~c.rlike(pattern)
    if blank_exempt:
        bad = bad & (c != F.lit(""))
    if row_condition is not None:
        bad = bad & row_condition
    return bad


def matches_regex(df: DataFrame, col: str, pattern: str, blank_exempt: bool = False,
                  row_condition: Column | None = None) -> DataFrame:
    """Rows whose value does not match pattern among rows meeting row_condition."""
    return df.where(shape_failure(col, pattern, blank_exempt, row_condition))


# Summaries.
def count_failures(spark: SparkSession, table_name: str, df: DataFrame,
                   checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """(table_name, column_name, failures, passed) for named failure conditions, one scan."""
    if not checks:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    stack = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    rows = counts.selectExpr(f"stack({len(checks)}, {stack}) AS (column_name, failures)")
    return rows.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def not_null_summary(spark: SparkSession, table_name: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return count_failures(spark, table_name, df, [(c, F.col(c).isNull()) for c in cols])


def duplicate_summary(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(table_name, violating_groups, violating_rows, passed) for a uniqueness rule.

    NULL key parts group together, as in a GROUP BY.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    agg = groups.agg(F.count(F.lit(1)).alias("g"), F.sum("n").alias("r"))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.col("g").cast("bigint").alias("violating_groups"),
        F.coalesce(F.col("r"), F.lit(0)).cast("bigint").alias("violating_rows"),
        (F.col("g") == 0).alias("passed"),
    )


def key_summary(table_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(table_name, duplicate_keys, null_keys, passed) for a primary key."""
    null_part = None
    for k in keys:
        term = F.col(k).isNull()
        null_part = term if null_part is None else null_part | term
    per_key = (
        df.withColumn("_null", null_part)
        .groupBy(*keys, "_null")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = per_key.agg(
        F.count_if(~F.col("_null") & (F.col("n") > 1)).alias("dup"),
        F.sum(F.when(F.col("_null"), F.col("n")).otherwise(0)).alias("nulls"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.col("dup").cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("null_keys"),
        ((F.col("dup") == 0) & (F.coalesce(F.col("nulls"), F.lit(0)) == 0)).alias("passed"),
    )


DATE = CHECK_DATE_SHAPE
INSTANT = CHECK_INSTANT_SHAPE
