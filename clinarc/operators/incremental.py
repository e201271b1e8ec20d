"""Incremental maintenance of keyed tables.

A keyed table holds the newest delivered version of every record.  It is
refreshed in three steps: read only the rows above the table's high-water
mark (new_rows), keep the newest version per key among them
(latest_per_key), and merge them into the table (upsert).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinarc.functions.columns import FINGERPRINT
from clinarc.operators.matching import matching, split_repeated, without

EARLIEST_MARK = "1800-01-01 00:00:00"


def high_water_mark(target: DataFrame | None, col: str = "ingested_at"):
    """Greatest value of col in target as epoch microseconds; None when empty or absent.

    The mark is one scalar; reading it is a single aggregate that Parquet
    answers from footers when the column has statistics.
    """
    if target is None:
        return None
    return target.agg(F.unix_micros(F.max(col)).alias("m")).first()["m"]


def mark_literal(micros: int):
    """A mark from high_water_mark as a timestamp literal."""
    return F.timestamp_micros(F.lit(micros))


def new_rows(source: DataFrame, target: DataFrame | None, col: str = "ingested_at") -> DataFrame:
    """Rows of source strictly above the target's mark; all rows on a first build.

    The mark becomes a literal (epoch microseconds, so no time zone is
    involved), and on a partitioned raw table the filter prunes whole batch
    folders.
    """
    mark = high_water_mark(target, col)
    if mark is None:
        return source
    return source.where(F.col(col) > mark_literal(mark))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "ingested_at") -> DataFrame:
    """One row per key: the one with the greatest order value.

    Rows tied on the order value are broken by the row fingerprint when the
    rows carry one (and it is dropped from the result), else by the
    remaining columns; either way the choice is the same on every run and
    every partitioning.  With a fingerprint, columns the consumer does not
    need are pruned before the shuffle.  The filter on row_number = 1 plans
    as a window group limit, which also runs before the shuffle and so trims
    hot keys map-side.
    """
    if FINGERPRINT in df.columns:
        ties = [F.col(FINGERPRINT).asc_nulls_first()]
    else:
        rest = [c for c in df.columns if c not in set(keys) and c != order]
        ties = [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(), *ties)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return ranked.drop("_rn", FINGERPRINT)


def latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """latest_per_key for delivered versions, most of which are their record's only one.

    Those stay where they are read; only records with several versions are
    shuffled and compared.
    """
    several, single = split_repeated(df, keys)
    return single.drop(FINGERPRINT).unionByName(latest_per_key(several, keys))


def upsert(target: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in delta, insert new keys, delete nothing.

    NULL keys never match, so such rows are kept from both sides.  Columns
    are matched by name; the target keeps its own column order.
    """
    if target is None:
        return delta
    return without(target, delta, keys, match_nulls=False).unionByName(delta.select(*target.columns))


def merge_newest(target: DataFrame | None, delta: DataFrame, keys: Sequence[str],
                 order: str = "ingested_at") -> DataFrame:
    """Merge delta into target keeping, per key, the row with the greatest order value.

    Unlike upsert, an older or replayed delta row never replaces a newer
    stored one, so applying the same delta twice, or deltas out of order,
    gives the same table.  Only the stored rows whose key occurs in delta
    take part in the comparison; the rest of the table is not shuffled.  Rows
    with a NULL key are versions of one record, as in latest_per_key.
    """
    if target is None:
        return latest_per_key(delta, keys, order)
    delta = delta.select(*target.columns)
    touched = matching(target, delta, keys)
    return without(target, delta, keys).unionByName(latest_per_key(touched.unionByName(delta), keys, order))
