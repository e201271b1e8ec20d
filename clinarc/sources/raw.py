"""Raw tables: the all-text deliveries with their batch stamp.

Two layouts are read.  A folder of single tables (``<folder>/raw_<entity>.parquet``)
and the conversion job's partitioned layout (``<root>/<entity>/ingested_at=<stamp>/``),
where the stamp comes from the folder name.  Either way every source column
is text and ``ingested_at`` is a UTC timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinarc.functions.columns import FINGERPRINT, row_fingerprint

ENTITIES = ["patients", "organizations", "providers", "encounters", "conditions", "medications"]

# Columns of each entity's delivery, lower-cased header names.
RAW_COLUMNS = {
    "patients": [
        "id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first", "last",
        "suffix", "maiden", "marital", "race", "ethnicity", "gender", "birthplace", "address",
        "city", "state", "county", "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage",
    ],
    "organizations": [
        "id", "name", "address", "city", "state", "zip", "lat", "lon", "phone", "revenue", "utilization",
    ],
    "providers": [
        "id", "organization", "name", "gender", "speciality", "address", "city", "state", "zip", "lat", "lon",
    ],
    "encounters": [
        "id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass", "code",
        "description", "base_encounter_cost", "total_claim_cost", "payer_coverage", "reasoncode",
        "reasondescription",
    ],
    "conditions": ["start", "stop", "patient", "encounter", "code", "description"],
    "medications": [
        "start", "stop", "patient", "payer", "encounter", "code", "description", "base_cost",
        "payer_coverage", "dispenses", "totalcost", "reasoncode", "reasondescription",
    ],
}

# Record key of each entity in raw column names.
RAW_KEYS = {
    "patients": ["id"],
    "organizations": ["id"],
    "providers": ["id"],
    "encounters": ["id"],
    "conditions": ["encounter", "code"],
    "medications": ["encounter", "code", "start", "stop", "base_cost", "dispenses"],
}


def raw_schema(entity: str) -> T.StructType:
    """All-text schema of an entity, with ingested_at as a timestamp."""
    fields = [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[entity]]
    return T.StructType(fields + [T.StructField("ingested_at", T.TimestampType())])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_table_path(folder: str, entity: str) -> str:
    """Where a folder of single tables keeps the raw table of an entity."""
    return f"{folder.rstrip('/')}/raw_{entity}.parquet"


def read_raw_table(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The raw table of an entity from a folder of single tables."""
    return spark.read.parquet(raw_table_path(folder, entity))


def read_raw(spark: SparkSession, root: str, entity: str, fingerprint: bool = False) -> DataFrame:
    """The raw table of an entity from the partitioned layout.

    ``ingested_at`` is declared as a timestamp partition column, so both
    spellings of a stamp folder (``2026-03-01T02:00:00Z`` and the escaped
    ``2026-03-01T02%3A00%3A00Z``) load as the same instant, and a filter on
    it prunes folders before any file is opened.  With ``fingerprint`` the rows
    also carry the one that was stored when their batch was written (write_raw);
    in batches written by other tools it is NULL, and any of several versions of a
    record within such a batch may be taken as its newest.
    """
    schema = raw_schema(entity)
    return (
        spark.read.schema(schema.add(FINGERPRINT, T.StringType()) if fingerprint else schema)
        .option("basePath", f"{root.rstrip('/')}/{entity}")
        .parquet(f"{root.rstrip('/')}/{entity}")
    )


def with_fingerprint(raw: DataFrame, entity: str) -> DataFrame:
    """raw with the fingerprint of each row's delivered text (see row_fingerprint).

    Rows that carry a stored one keep it, so a job over them reads only the
    columns it needs.
    """
    if FINGERPRINT in raw.columns:
        return raw
    cols = [text_or_null(raw, c) for c in RAW_COLUMNS[entity]]
    return raw.withColumn(FINGERPRINT, row_fingerprint(cols))


def text_or_null(df: DataFrame, name: str):
    """A column of df, or NULL text when an older delivery lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")
