"""The model build over a set of raw tables.

``Model`` wires staging, current tables, facts and marts together for one
source of raw tables.  Relations are built lazily and memoised, so a job
that asks for one mart plans only what that mart needs, and Catalyst sees
the whole chain from the raw scan to the result (column pruning reaches the
Parquet reader through staging).  ``materialize`` stores the current tables
as they are built, which is what the daily build does: facts are then
enriched against stored, complete patients, and every later plan starts
from those files instead of from the raw versions.  It may also name the
relations to store, so a job stores only what it reads more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from clinarc.functions.columns import FINGERPRINT
from clinarc.plans import current, marts
from clinarc.operators.incremental import latest_versions
from clinarc.operators.quality import key_summary
from clinarc.plans.staging import STAGED_KEYS, stage
from clinarc.sources.raw import read_raw, read_raw_table, with_fingerprint
from clinarc.sources.store import TableStore

RawReader = Callable[[str], DataFrame]


def folder_reader(spark: SparkSession, folder: str) -> RawReader:
    """Raw tables stored as ``<folder>/raw_<entity>.parquet``."""
    return lambda entity: read_raw_table(spark, folder, entity)


def partitioned_reader(spark: SparkSession, root: str) -> RawReader:
    """Raw tables in the conversion layout ``<root>/<entity>/ingested_at=<stamp>/``."""
    return lambda entity: read_raw(spark, root, entity, fingerprint=True)


class KeyViolation(RuntimeError):
    pass


def verify_key(df: DataFrame, name: str, keys: list[str]) -> None:
    """Fail when a stored keyed table has a repeated or NULL key."""
    row = key_summary(name, df, keys).first()
    if not row["passed"]:
        raise KeyViolation(f"{name}: {row['duplicate_keys']} repeated keys, {row['null_keys']} rows with a NULL key")


class Model:
    def __init__(self, spark: SparkSession, raw: RawReader, store: TableStore | None = None,
                 materialize: bool | Collection[str] = False, raw_filter=None, verify_keys: bool = True):
        self.spark = spark
        self.verify_keys = verify_keys
        self._raw = raw
        self.store = store
        self.materialize = materialize if store is not None else False
        self.raw_filter = raw_filter
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            df = build()
            if self._stores(name):
                df = self.store.write(df, name)
                if self.verify_keys:
                    verify_key(df, name, STAGED_KEYS[name[len("current_"):]])
            self._memo[name] = df
        return self._memo[name]

    def _stores(self, name: str) -> bool:
        if self.materialize is True:
            return name.startswith("current_")
        return bool(self.materialize) and name in self.materialize

    def _delivered(self, entity: str) -> DataFrame:
        df = self._raw(entity)
        return df if self.raw_filter is None else df.where(self.raw_filter)

    def raw(self, entity: str) -> DataFrame:
        """The rows as delivered, without the fingerprint that some layouts store."""
        return self._delivered(entity).drop(FINGERPRINT)

    def staged(self, entity: str) -> DataFrame:
        """Every delivered version, typed and renamed."""
        return self._get(f"staged_{entity}", lambda: stage(self.raw(entity), entity))

    def versions(self, entity: str) -> DataFrame:
        """Staged versions carrying their row fingerprint, the input of every dedup."""
        return self._get(f"versions_{entity}", lambda: stage(with_fingerprint(self._delivered(entity), entity), entity))

    def latest(self, entity: str) -> DataFrame:
        """Newest staged version per key, before any enrichment."""
        return self._get(f"latest_{entity}", lambda: latest_versions(self.versions(entity), STAGED_KEYS[entity]))

    # Current tables, in dependency order: patients before any fact.
    def current_patients(self) -> DataFrame:
        return self._get("current_patients", lambda: current.current_patients(self.versions("patients")))

    def current_organizations(self) -> DataFrame:
        return self._get("current_organizations", lambda: current.current_organizations(self.versions("organizations")))

    def current_providers(self) -> DataFrame:
        return self._get("current_providers", lambda: current.current_providers(self.versions("providers")))

    def current_encounters(self) -> DataFrame:
        return self._get(
            "current_encounters",
            lambda: current.current_encounters(self.versions("encounters"), self.current_patients()),
        )

    def current_conditions(self) -> DataFrame:
        return self._get(
            "current_conditions",
            lambda: current.current_conditions(self.versions("conditions"), self.current_patients()),
        )

    def current_medications(self) -> DataFrame:
        return self._get(
            "current_medications",
            lambda: current.current_medications(self.versions("medications"), self.current_patients()),
        )

    # Dimensions, facts and marts.
    def dim_conditions(self) -> DataFrame:
        return self._get("dim_conditions", lambda: marts.dim_conditions(self.current_conditions()))

    def dim_medications(self) -> DataFrame:
        return self._get("dim_medications", lambda: marts.dim_medications(self.current_medications()))

    def fact_encounters(self, anchor: str = "first") -> DataFrame:
        return self._get(f"fact_encounters_{anchor}", lambda: marts.fact_encounters(self.current_encounters(), anchor))

    def fact_conditions(self) -> DataFrame:
        return self._get(
            "fact_conditions", lambda: marts.fact_conditions(self.current_conditions(), self.current_encounters())
        )

    def fact_medications(self) -> DataFrame:
        return self._get("fact_medications", lambda: marts.fact_medications(self.current_medications()))

    def readmissions_daily(self, anchor: str = "first") -> DataFrame:
        return self._get(f"readmissions_daily_{anchor}", lambda: marts.readmissions_daily(self.fact_encounters(anchor)))

    def encounters_by_month(self) -> DataFrame:
        return self._get("encounters_by_month", lambda: marts.encounters_by_month(self.current_encounters()))

    def encounters_by_facility_month(self) -> DataFrame:
        return self._get(
            "encounters_by_facility_month",
            lambda: marts.encounters_by_facility_month(
                self.current_encounters(), self.current_organizations(), self.current_providers()
            ),
        )

    def medications_by_age_group(self) -> DataFrame:
        return self._get(
            "medications_by_age_group", lambda: marts.medications_by_age_group(self.current_medications())
        )

    def orphan_conditions(self) -> DataFrame:
        return self._get(
            "orphan_conditions",
            lambda: marts.orphan_conditions(
                self.current_conditions(), self.current_encounters(), self.raw("encounters").select("id")
            ),
        )

    def current(self, entity: str) -> DataFrame:
        return getattr(self, f"current_{entity}")()
