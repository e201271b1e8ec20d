"""The declared data checks of the staged, current and fact tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.operators import quality
from clinarc.plans.model import Model
from clinarc.plans.staging import STAGED_KEYS

# Staged columns declared not null.
STAGED_NOT_NULL = {
    "patients": ["patient_id", "birth_date", "social_security_number", "first_name", "last_name"],
    "organizations": ["organization_id", "name"],
    "providers": ["provider_id", "name"],
    "encounters": ["encounter_id"],
    "conditions": ["patient_id", "encounter_id", "condition_code", "start_date"],
    "medications": ["patient_id", "encounter_id", "medication_code", "start_date"],
}

# Record key of each staged table; with ingested_at it must be unique.  The
# medication surrogate key is a function of its six identity fields, so
# grouping by those six alone gives the same groups without hashing.
VERSION_KEYS = {
    "patients": ["patient_id"],
    "organizations": ["organization_id"],
    "providers": ["provider_id"],
    "encounters": ["encounter_id"],
    "conditions": ["encounter_id", "condition_code"],
    "medications": ["encounter_id", "medication_code", "start_at", "stop_at", "base_cost", "dispenses"],
}

# Delivered date and instant texts that must have the required shape:
# (table, staged text column, shape, blank exempt).
TEXT_SHAPES = [
    ("patients", "birth_date_string", quality.DATE, False),
    ("patients", "death_date_string", quality.DATE, True),
    ("encounters", "start_at_string", quality.INSTANT, False),
    ("encounters", "stop_at_string", quality.INSTANT, True),
    ("conditions", "start_date_string", quality.DATE, False),
    ("conditions", "stop_date_string", quality.DATE, True),
    ("medications", "start_at_string", quality.INSTANT, False),
    ("medications", "stop_at_string", quality.INSTANT, True),
]

CURRENT_NOT_NULL = {
    "patients": ["patient_id"],
    "organizations": ["organization_id"],
    "providers": ["provider_id"],
    "encounters": ["encounter_id"],
    "conditions": [],
    "medications": ["patient_medication_id", "patient_id", "medication_code"],
}

FACT_ENCOUNTER_NOT_NULL = ["encounter_id", "patient_id", "start_at", "start_date", "ingested_at"]

ENTITIES = list(STAGED_NOT_NULL)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def staged_not_null(model: Model) -> DataFrame:
    return _union([
        quality.not_null_summary(model.spark, e, model.staged(e), cols) for e, cols in STAGED_NOT_NULL.items()
    ])


def version_uniqueness(model: Model) -> DataFrame:
    return _union([
        quality.duplicate_summary(e, model.staged(e), keys + ["ingested_at"]) for e, keys in VERSION_KEYS.items()
    ])


def date_formats(model: Model) -> DataFrame:
    frames = []
    for entity in dict.fromkeys(t for t, *_ in TEXT_SHAPES):
        checks = [
            (col, quality.shape_failure(col, shape, blank_exempt))
            for t, col, shape, blank_exempt in TEXT_SHAPES if t == entity
        ]
        frames.append(quality.count_failures(model.spark, entity, model.staged(entity), checks))
    return _union(frames)


#: The fields that tell one current medication record from another.
MEDICATION_IDENTITY = ["encounter_id", "medication_code", "start_at", "stop_at", "base_cost", "dispenses"]


def current_key_uniqueness(model: Model) -> DataFrame:
    return _union([
        quality.key_summary(f"current_{e}", model.current(e), STAGED_KEYS[e]) for e in ENTITIES
    ])


def table_report(layer: str, table: str, df: DataFrame, group_keys: list[str], unique_check: str,
                 not_null_cols: list[str], shapes: list[tuple[str, str, bool]], nulls_group: bool) -> DataFrame:
    """Every declared check of one table from a single grouped aggregate.

    The table is grouped once by its uniqueness key; the same pass counts
    the rows failing each not-null and shape check, so each table is
    scanned and shuffled once however many checks it declares.  When
    nulls_group is False, keys with a NULL part are counted as failures of
    their own instead of as repeats.
    """
    conds = [("not_null", c, F.col(c).isNull()) for c in not_null_cols]
    conds += [("matches_regex", c, quality.shape_failure(c, shape, exempt)) for c, shape, exempt in shapes]
    null_key = None
    for k in group_keys:
        term = F.col(k).isNull()
        null_key = term if null_key is None else null_key | term
    grouped = df.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(conds)],
    )
    repeat = (F.col("_n") > 1) if nulls_group else ((F.col("_n") > 1) & ~null_key)
    totals = grouped.agg(
        F.count_if(repeat).alias("_dup"),
        F.sum(F.when(null_key, F.col("_n")).otherwise(0)).alias("_nullkey"),
        *[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(len(conds))],
    )
    entries = [(unique_check, ",".join(group_keys), "_dup")]
    if not nulls_group:
        entries.append(("not_null", ",".join(group_keys), "_nullkey"))
    entries += [(check, col, f"_c{i}") for i, (check, col, _) in enumerate(conds)]
    stack = ", ".join(f"'{check}', '{col}', CAST(coalesce({c}, 0) AS BIGINT)" for check, col, c in entries)
    rows = totals.selectExpr(f"stack({len(entries)}, {stack}) AS (check_name, column_name, failures)")
    return rows.select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "check_name", "column_name",
        "failures", (F.col("failures") == 0).alias("passed"),
    )


def quality_report(model: Model) -> DataFrame:
    """Every declared check of staged, current and fact tables, one row per check.

    Columns: layer, table_name, check_name, column_name, failures, passed.
    For uniqueness checks column_name lists the key columns and failures
    counts the repeated key values.  Each table is read once for each of its
    keys: current medications have their surrogate key and the six fields it stands for.
    """
    frames = []
    for e in ENTITIES:
        shapes = [(c, shape, exempt) for t, c, shape, exempt in TEXT_SHAPES if t == e]
        frames.append(table_report("staged", e, model.staged(e), VERSION_KEYS[e] + ["ingested_at"],
                                   "unique_combination", STAGED_NOT_NULL[e], shapes, nulls_group=True))
    for e in ENTITIES:
        extra = [c for c in CURRENT_NOT_NULL[e] if c not in STAGED_KEYS[e]]
        frames.append(table_report("current", f"current_{e}", model.current(e), STAGED_KEYS[e], "unique",
                                   extra, [], nulls_group=False))
    frames.append(table_report("current", "current_medications", model.current("medications"), MEDICATION_IDENTITY,
                               "unique_combination", [], [], nulls_group=True))
    extra = [c for c in FACT_ENCOUNTER_NOT_NULL if c != "encounter_id"]
    frames.append(table_report("fact", "fact_encounters", model.fact_encounters("first"), ["encounter_id"],
                               "unique", extra, [], nulls_group=False))
    return _union(frames)
