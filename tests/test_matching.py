"""Rows without a counterpart stay where they are read; only the others are shuffled."""

import pytest
from pyspark.sql import functions as F

from clinarc.operators.incremental import latest_per_key, latest_versions, merge_newest, upsert
from clinarc.operators.matching import matching, may_match, without


@pytest.fixture
def numbered(spark):
    return spark.range(0, 4000, 1, 4).select("id", F.lit(1).alias("ingested_at"), F.spark_partition_id().alias("part"))


def _moved(df):
    return df.where(F.col("part") != F.spark_partition_id()).count()


def test_only_versions(numbered):
    assert latest_versions(numbered, ["id"]).count() == 4000
    assert _moved(latest_versions(numbered, ["id"])) == 0


@pytest.mark.parametrize("merge", [upsert, merge_newest])
def test_rest_of_a_table_is_not_shuffled(spark, numbered, merge):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        delta = numbered.where("id < 20").withColumns({"ingested_at": F.lit(2), "part": F.lit(-1)})
        merged = merge(numbered, delta, ["id"])
        assert merged.agg(F.count("id"), F.sum("ingested_at")).first()[:] == (4000, 4020)
        assert _moved(merged.where("part >= 0")) < 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_versions_and_nulls(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"), (None, 1, "p"), (None, 3, "q"), ("c", 1, "s"), ("c", 1, "r")]
    df = spark.createDataFrame(rows, "k string, ingested_at int, v string")
    expected = [("a", 2, "y"), ("b", 1, "z"), (None, 3, "q"), ("c", 1, "r")]
    for latest in (latest_versions, latest_per_key):
        assert sorted(map(tuple, latest(df, ["k"]).collect()), key=str) == sorted(expected, key=str)


def test_null_keys_and_other_types(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    others = spark.createDataFrame([(1,), (None,), (1 << 40,)], "k long")
    picked = {(f.__name__, nulls): sorted([r["k"] for r in f(df, others, ["k"], match_nulls=nulls).collect()], key=str)
              for f in (matching, without) for nulls in (True, False)}
    assert picked == {("matching", True): [1, None], ("matching", False): [1], ("without", True): [2], ("without", False): [2, None]}


def test_rows_that_may_match_are_picked_where_they_are(numbered):
    picked = may_match(numbered, numbered.where("id < 20"), ["id"])
    assert picked.where("id < 20").count() == 20
    assert picked.count() < 40
    assert _moved(picked) == 0
