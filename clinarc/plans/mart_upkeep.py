"""Stored marts kept up to date by what changed in the facts.

New batches change some facts: records get new versions, and facts of patients
with a new birth date get another age band or lose theirs.  What such a fact
added to its group of a mart is taken out again, and what it is now is added.
Facts that did not change are not aggregated again.

A mart's totals are stored beside it with the number of facts and of values
behind each figure, so that a group goes with its last fact and a sum without
values becomes NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.columns import month_attributes, month_start
from clinarc.operators.encounter_gap import GROUP_KEYS, with_encounter_gap
from clinarc.operators.incremental import latest_per_key, latest_versions
from clinarc.operators.matching import matching, without
from clinarc.plans.current import enrich_encounters, enrich_medications
from clinarc.plans.late import changed_patients
from clinarc.plans.marts import MEDICATION_GROUP, READMISSION_DAYS
from clinarc.plans.model import Model, RawReader
from clinarc.plans.staging import STAGED_KEYS
from clinarc.sources.store import Release, TableStore

ENRICH = {"encounters": enrich_encounters, "medications": enrich_medications}
LAST = "mart_changes"  # written last, so it completes a release


class Mart(NamedTuple):
    facts: str  # what it counts
    groups: dict[str, Column]
    measures: dict[str, Column]  # what one fact adds
    period: str  # the group column that holds the day or month


def _marts() -> dict[str, Mart]:
    one = F.lit(1).cast("long")
    soon = F.coalesce((F.col("days_between_encounters") <= float(READMISSION_DAYS)).cast("long"), F.lit(0).cast("long"))
    month = month_start(F.col("start_date").cast("timestamp"))
    return {
        "readmissions_daily": Mart("readmissions", {c: F.col(c) for c in ("encounter_class", "start_date")}, {"readmission_encounter_count": soon, "encounter_count": one}, "start_date"),
        "encounters_by_month": Mart("encounters", {"encounter_class": F.col("encounter_class"), "encounter_month_timestamp": month},
                                    {"encounter_count": one, "total_claim_cost": F.col("total_claim_cost").cast("decimal(38,9)")}, "encounter_month_timestamp"),
        "medications_by_age_group": Mart("medications", {c: F.col(c) for c in MEDICATION_GROUP}, {"total_dispenses": F.col("dispenses").cast("decimal(38,9)")}, "start_date"),
    }


def _shares(facts: DataFrame, mart: Mart, sign: int) -> DataFrame:
    """What each fact adds to its group (sign 1) or takes from it (sign -1)."""
    rows = facts.select(*[c.alias(n) for n, c in mart.groups.items()], *[c.alias(n) for n, c in mart.measures.items()])
    signed = [(F.col(m) if sign > 0 else -F.col(m)).alias(m) for m in mart.measures]
    values = [(F.col(m).isNotNull().cast("long") * sign).alias(f"{m}_values") for m in mart.measures]
    return rows.select(*mart.groups, F.lit(sign).cast("long").alias("facts"), *signed, *values)


def _new_totals(before: DataFrame | None, shares: DataFrame, mart: Mart) -> DataFrame:
    """Totals with the shares added, each figure beside its old value; emptied groups have no facts."""
    sums = ["facts", *mart.measures, *[f"{m}_values" for m in mart.measures]]
    rows = shares.withColumn("stored", F.lit(False))
    if before is not None:
        rows = rows.unionByName(before.where("facts > 0").select(*mart.groups, *sums, F.lit(True).alias("stored")))
    totals = rows.groupBy(*mart.groups).agg(*[F.sum(c).alias(c) for c in sums], *[F.sum(F.when(F.col("stored"), F.col(m))).alias(f"old_{m}") for m in mart.measures])
    return totals.withColumns({m: F.when(F.col(f"{m}_values") > 0, F.col(m)) for m in mart.measures})


def _published(name: str, totals: DataFrame, mart: Mart) -> DataFrame:
    rows = totals.where("facts > 0").select(*mart.groups, *mart.measures)
    return rows.select("*", *month_attributes("encounter_month_timestamp", "encounter")) if name == "encounters_by_month" else rows


def _changes(name: str, totals: DataFrame, mart: Mart) -> DataFrame:
    """One row for each figure that differs from its old value."""
    group = {"encounter_class": "string", "medication_code": "string", "medication_description": "string", "age_group_id": "bigint"}
    columns = [(F.col(c) if c in mart.groups else F.lit(None)).cast(t).alias(c) for c, t in group.items()]
    figures = [F.struct(F.lit(m).alias("measure"), F.col(f"old_{m}").cast("decimal(38,9)").alias("old_value"), F.col(m).cast("decimal(38,9)").alias("new_value")) for m in mart.measures]
    rows = totals.select(F.lit(name).alias("mart"), *columns, F.col(mart.period).cast("date").alias("period_start"), F.explode(F.array(*figures)).alias("figure"))
    return rows.select("*", "figure.*").drop("figure").where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _write_marts(release: Release, shares: Callable[[Mart], DataFrame]) -> DataFrame:
    changes = []
    for name, mart in _marts().items():
        totals = release.write(_new_totals(release.old(f"{name}_totals"), shares(mart), mart), f"{name}_totals")
        release.write(_published(name, totals, mart), name)
        changes.append(_changes(name, totals, mart))
    return release.write(reduce(DataFrame.unionByName, changes), LAST)


def build_marts(spark: SparkSession, raw: RawReader, store: TableStore) -> DataFrame:
    """Store the facts and the three marts over all rows of ``raw``; every figure is a change from NULL."""
    model, release = Model(spark, raw), Release(store, None)
    patients = release.write(latest_versions(model.versions("patients"), STAGED_KEYS["patients"]), "current_patients")
    facts = {e: release.write(enrich(model.latest(e), patients), f"current_{e}") for e, enrich in ENRICH.items()}
    facts["readmissions"] = with_encounter_gap(facts["encounters"])
    return _write_marts(release, lambda mart: _shares(facts[mart.facts], mart, 1))


def refresh_marts(spark: SparkSession, raw: RawReader, store: TableStore, arrived: Column) -> DataFrame:
    """Take the rows of ``raw`` for which ``arrived`` holds into the marts that build_marts stored.

    Afterwards the marts equal a build over all rows, whatever the stamps of the
    new ones.  Returns a row for each published figure that changed: ``mart``,
    its group, ``measure``, ``old_value`` and ``new_value``, NULL where the group is
    absent.  Taking the same rows in again changes nothing.
    """
    model, release = Model(spark, raw), store.release(LAST)
    before = {e: release.old(f"current_{e}") for e in ("patients", *ENRICH)}
    versions, keys = model.versions("patients"), STAGED_KEYS["patients"]
    touched = release.write(versions.where(arrived).select(*keys).distinct(), "touched_patients")
    fresh = latest_per_key(matching(versions, touched, keys), keys)
    patients = release.write(without(before["patients"], touched, keys).unionByName(fresh), "current_patients")
    moved = release.write(changed_patients(matching(before["patients"], touched, keys), matching(patients, touched, keys)), "moved_patients")

    changed = {}
    for entity, enrich in ENRICH.items():
        versions, keys, old = model.versions(entity), STAGED_KEYS[entity], before[entity]
        touched = versions.where(arrived).select(*keys).union(matching(versions, moved, ["patient_id"], match_nulls=False).select(*keys)).distinct()
        touched = release.write(touched, f"touched_{entity}")
        fresh = enrich(latest_per_key(matching(versions, touched, keys), keys), patients)
        now = release.write(without(old, touched, keys).unionByName(fresh.select(*old.columns)), f"current_{entity}")
        changed[entity] = matching(old, touched, keys), matching(now, touched, keys)
        if entity == "encounters":
            # a changed encounter bears on the gaps of its whole group
            groups = release.write(reduce(DataFrame.union, [c.select(*GROUP_KEYS) for c in changed[entity]]).distinct(), "touched_encounter_groups")
            changed["readmissions"] = tuple(with_encounter_gap(matching(t, groups, GROUP_KEYS)) for t in (old, now))

    def shares(mart: Mart) -> DataFrame:
        gone, come = changed[mart.facts]
        return _shares(gone, mart, -1).unionByName(_shares(come, mart, 1))

    return _write_marts(release, shares)
