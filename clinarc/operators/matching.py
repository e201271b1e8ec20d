"""Rows picked by the keys of other rows.

The keys looked for are first marked in a bitmap of fixed size, which every task
gets.  Rows whose key is not marked are settled where they are read, so only
those that may match are shuffled for the exact comparison, however large the
table is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAP_BITS = 25  # a bitmap of 4 MB, in words of 64 bits


def _place(key_hash: Column) -> tuple[Column, Column]:
    """The word of the bitmap that a hash falls into, and its bit there."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(F.lit(63)).cast("int"))
    return F.shiftrightunsigned(key_hash, 64 - (MAP_BITS - 6)), bit


def _bitmap(hashes: DataFrame) -> DataFrame:
    word, bit = _place(F.col("_hash"))
    return hashes.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def _split(df: DataFrame, bitmap: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of df whose key may be marked in the bitmap, and those whose key is not."""
    word, bit = _place(F.xxhash64(*keys))
    placed = df.withColumns({"_at": word, "_bit": bit})
    marked = (F.col("_at") == F.col("_word")) & (F.col("_bits").bitwiseAND(F.col("_bit")) != 0)
    near, far = (placed.join(F.broadcast(bitmap), marked, how).select(*df.columns) for how in ("left_semi", "left_anti"))
    return near, far


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of df whose key may occur in several rows, and those whose key occurs once."""
    hashes = df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_times")).where("_times > 1")
    return _split(df, _bitmap(hashes), keys)


def _split_by(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    # equal values of different types have different hashes
    same_type = [F.col(k).try_cast(df.schema[k].dataType) for k in keys]
    return _split(df, _bitmap(others.select(F.xxhash64(*same_type).alias("_hash"))), keys)


def may_match(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of df whose key may occur in others: all that do and a few more, picked where they are read."""
    return _split_by(df, others, keys)[0]


def _by_key(df: DataFrame, others: DataFrame, keys: Sequence[str], how: str, match_nulls: bool) -> DataFrame:
    wanted = others.select(*[F.col(k).alias(f"_wanted_{i}") for i, k in enumerate(keys)])
    same = [F.col(k).eqNullSafe(F.col(f"_wanted_{i}")) if match_nulls else F.col(k) == F.col(f"_wanted_{i}") for i, k in enumerate(keys)]
    return df.join(wanted, reduce(lambda a, b: a & b, same), how)


def matching(df: DataFrame, others: DataFrame, keys: Sequence[str], match_nulls: bool = True) -> DataFrame:
    """Rows of df whose key occurs in others; a NULL is a key like any other unless ``match_nulls`` is off."""
    return _by_key(may_match(df, others, keys), others, keys, "left_semi", match_nulls)


def without(df: DataFrame, others: DataFrame, keys: Sequence[str], match_nulls: bool = True) -> DataFrame:
    """Rows of df whose key does not occur in others."""
    near, far = _split_by(df, others, keys)
    return far.unionByName(_by_key(near, others, keys, "left_anti", match_nulls))
