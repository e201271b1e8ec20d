"""Gap from an encounter to earlier comparable encounters.

Peers of an encounter are the other encounters of the same patient,
organization and class with a strictly earlier start.  The gap is measured
either from the first peer (anchor="first") or from the latest one
(anchor="previous").  Neither form joins encounters with each other, which
would produce every pair of a group: the first peer is a per-group minimum,
and the latest peer is a range-framed window maximum.

Groups can be very unequal (one patient may hold a few percent of all
encounters), so neither form puts a whole group into one task:

* "first": the minimum is a grouped aggregate, combined map-side, then
  joined back on the group keys; adaptive execution splits a hot key's
  partition of the large side.  The gap needs only the first time, a hash
  aggregate; first_peer also names the peer, which needs a sorted one.
* "previous": the window runs per group *and month of start*; the latest
  start of all earlier months comes from a window over the per-month
  maxima, a table with one row per group and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEYS = ("patient_id", "organization_id", "encounter_class")
SECONDS_PER_DAY = 86400.0


def _keys_known(keys: Sequence[str]):
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def _days(later_micros, earlier_micros):
    return (later_micros - earlier_micros) / F.lit(1_000_000.0) / F.lit(SECONDS_PER_DAY)


def first_peer(encounters: DataFrame, keys: Sequence[str] = GROUP_KEYS,
               time_col: str = "start_at", id_col: str = "encounter_id",
               extra: Sequence[str] = ("stop_at",), peers: DataFrame | None = None) -> DataFrame:
    """Add ``_peer``: a struct of the earliest strictly earlier peer, or NULL.

    The struct holds the peer's time, id and the extra columns.  When several
    peers share the earliest time, the smallest id is named.  Peers are taken
    from ``peers`` when given (it must hold every encounter of the groups in
    ``encounters``), else from ``encounters`` itself.
    """
    cols = list(encounters.columns)
    fields = [F.col(time_col).alias("t"), F.col(id_col).alias("id"), *[F.col(c).alias(c) for c in extra]]
    source = encounters if peers is None else peers
    firsts = (
        source.where(_keys_known(keys) & F.col(time_col).isNotNull())
        .groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys])
        .agg(F.min(F.struct(*fields)).alias("_first"))
    )
    cond = None
    for k in keys:
        term = F.col(k) == F.col(f"_g_{k}")
        cond = term if cond is None else cond & term
    joined = encounters.join(firsts, cond, "left")
    peer = F.when(F.col(time_col) > F.col("_first.t"), F.col("_first"))
    return joined.select(*[F.col(c) for c in cols], peer.alias("_peer"))


def with_encounter_gap(encounters: DataFrame, anchor: str = "first",
                       keys: Sequence[str] = GROUP_KEYS, time_col: str = "start_at") -> DataFrame:
    """Add days_between_encounters and past_encounter_number (always 1).

    The gap is NULL when the encounter has no strictly earlier peer, when
    its start is NULL or when any group key is NULL (a NULL key matches
    nothing).  Blank text is an ordinary key value.
    """
    if anchor == "first":
        out = _with_first_gap(encounters, keys, time_col)
    elif anchor == "previous":
        out = _with_previous_gap(encounters, keys, time_col)
    else:
        raise ValueError(f"anchor must be 'first' or 'previous', not {anchor!r}")
    return out.withColumn("past_encounter_number", F.lit(1).cast("bigint"))


def _with_first_gap(encounters: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    # Only the first peer's time is needed here, and a plain minimum of a
    # timestamp aggregates in a hash table without sorting its input (the
    # struct minimum of first_peer needs a sort-based aggregate).
    cols = list(encounters.columns)
    firsts = (
        encounters.where(_keys_known(keys) & F.col(time_col).isNotNull())
        .groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys])
        .agg(F.min(time_col).alias("_first_t"))
    )
    cond = None
    for k in keys:
        term = F.col(k) == F.col(f"_g_{k}")
        cond = term if cond is None else cond & term
    joined = encounters.join(firsts, cond, "left")
    first_t = F.when(F.col(time_col) > F.col("_first_t"), F.col("_first_t"))
    gap = _days(F.unix_micros(F.col(time_col)), F.unix_micros(first_t))
    return joined.select(*[F.col(c) for c in cols], gap.alias("days_between_encounters"))


def _with_previous_gap(encounters: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    cols = list(encounters.columns)
    t = F.unix_micros(F.col(time_col))
    staged = encounters.withColumns({"_t": t, "_b": F.year(time_col) * 12 + F.month(time_col)})
    within = Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_prev_in", F.max("_t").over(within))
    monthly = staged.groupBy(*keys, "_b").agg(F.max("_t").alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.withColumn("_prev_b", F.max("_bmax").over(before)).drop("_bmax")
    renamed = monthly.select(*[F.col(k).alias(f"_m_{k}") for k in keys], F.col("_b").alias("_m_b"), "_prev_b")
    # Plain equality lets the join use the window's partitioning.  Rows with a NULL
    # key or start match nothing, and their gap is NULL anyway.
    cond = F.col("_b") == F.col("_m_b")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_m_{k}"))
    joined = staged.join(renamed, cond, "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_b"))
    valid = _keys_known(keys) & F.col("_t").isNotNull() & prev.isNotNull()
    gap = F.when(valid, _days(F.col("_t"), prev))
    return joined.select(*[F.col(c) for c in cols], gap.alias("days_between_encounters"))
