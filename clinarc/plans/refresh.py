"""Incremental refresh of the stored current tables, and the daily build.

A refresh reads only raw rows above each stored table's high-water mark,
keeps the newest version per key among them, enriches facts against the
patients as they are after this run's patient refresh, and merges the
result into the stored table, which is then replaced as a whole new
version.  Patients are always refreshed first.

Stored facts are not re-enriched: a corrected birth date changes new
versions only, and a new version without an age band leaves the stored row
in place.  A refresh can therefore differ from a full build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.columns import stamp_instant
from clinarc.plans import current, marts
from clinarc.plans.model import Model, RawReader
from clinarc.sources.raw import ENTITIES
from clinarc.sources.store import TableStore, publish

FACTS = ("encounters", "conditions", "medications")


def refresh_current(spark: SparkSession, raw: RawReader, store: TableStore,
                    entities=ENTITIES) -> dict[str, DataFrame]:
    """Refresh the stored current tables of the given entities; patients first.

    A table not stored yet is built from all rows.  Returns the new tables.
    """
    model = Model(spark, raw)
    out: dict[str, DataFrame] = {}
    wanted = list(entities)
    if any(e in FACTS for e in wanted) and "patients" not in wanted:
        wanted = ["patients"] + wanted
    order = sorted(wanted, key=lambda e: 0 if e == "patients" else 1)
    for entity in order:
        target = store.read(f"current_{entity}")
        staged = model.versions(entity)
        if entity == "patients":
            df = current.current_patients(staged, target)
        elif entity == "organizations":
            df = current.current_organizations(staged, target)
        elif entity == "providers":
            df = current.current_providers(staged, target)
        else:
            builder = getattr(current, f"current_{entity}")
            df = builder(staged, out["patients"], target)
        if target is not None:
            df = df.select(*target.columns)
        out[entity] = store.write(df, f"current_{entity}")
    return out


def build_history(spark: SparkSession, raw: RawReader, store: TableStore, mark_stamp: str,
                  entities=ENTITIES) -> None:
    """Store the current tables as a build over raw rows up to a batch stamp would have left them."""
    limited = Model(spark, raw, store=store, materialize=True,
                    raw_filter=F.col("ingested_at") <= stamp_instant(F.lit(mark_stamp)))
    wanted = list(entities)
    if any(e in FACTS for e in wanted) and "patients" not in wanted:
        wanted = ["patients"] + wanted
    for entity in sorted(wanted, key=lambda e: 0 if e == "patients" else 1):
        limited.current(entity)


# Relations published by the daily build, in dependency order.
STAR_RELATIONS = [
    "current_patients", "current_organizations", "current_providers", "current_encounters",
    "current_conditions", "current_medications", "dim_conditions", "dim_medications", "fact_encounters",
    "fact_conditions", "readmissions_daily", "encounters_by_month", "medications_by_age_group",
]

def publish_marts(spark: SparkSession, currents: dict[str, DataFrame], store: TableStore,
                  view_prefix: str = "") -> dict[str, DataFrame]:
    """Dimensions, facts and marts over stored current tables.

    The two daily aggregates are stored as tables; the other relations are
    registered as temporary views, computed by whoever reads them.
    """
    rel: dict[str, DataFrame] = {f"current_{e}": df for e, df in currents.items()}
    rel["dim_conditions"] = marts.dim_conditions(currents["conditions"])
    rel["dim_medications"] = marts.dim_medications(currents["medications"])
    rel["fact_encounters"] = marts.fact_encounters(currents["encounters"])
    rel["fact_conditions"] = marts.fact_conditions(currents["conditions"], currents["encounters"])
    rel["readmissions_daily"] = publish(marts.readmissions_daily(rel["fact_encounters"]), "readmissions_daily",
                                        "table", store)
    rel["encounters_by_month"] = publish(marts.encounters_by_month(currents["encounters"]), "encounters_by_month",
                                         "table", store)
    rel["medications_by_age_group"] = marts.medications_by_age_group(currents["medications"])
    views = dict(rel)
    # Dimensions that are the current tables themselves, and the medication fact.
    views["dim_patients"] = currents["patients"]
    views["dim_organizations"] = currents["organizations"]
    views["dim_providers"] = currents["providers"]
    views["fact_medications"] = marts.fact_medications(currents["medications"])
    for name, df in views.items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
    return rel


def relation_counts(spark: SparkSession, relations: dict[str, DataFrame], stamp: str | None = None) -> DataFrame:
    """(relation, row_count) for the published relations, as one job.

    With a batch stamp also batch_rows, the rows that came with that batch;
    NULL for relations whose rows have no batch.
    """
    def counted(name: str) -> DataFrame:
        df, counts = relations[name], [F.count(F.lit(1)).alias("row_count")]
        if stamp:
            of_batch = F.count_if(F.col("ingested_at") == stamp_instant(F.lit(stamp))) if "ingested_at" in df.columns else F.lit(None).cast("bigint")
            counts.append(of_batch.alias("batch_rows"))
        return df.agg(*counts).select(F.lit(name).alias("relation"), "*")

    return reduce(DataFrame.unionByName, [counted(name) for name in STAR_RELATIONS if name in relations])
