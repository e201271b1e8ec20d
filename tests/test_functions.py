"""Column functions and operators on small hand-made rows, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinarc.functions import bands, columns
from clinarc.operators import encounter_gap, incremental, quality
from clinarc.plans import marts, reports


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_safe_numeric(spark):
    vals = ["", "abc", "12.50", "1e6", "-3", "NaN", "1,234.50", "12.5.1", "-", " 12", "3.0", None]
    got = [r[0] for r in one_col(spark, vals).select(columns.safe_numeric("c")).collect()]
    assert got == [None, None, Decimal("12.5"), Decimal("1000000"), Decimal("-3"), None, None, None, None,
                   None, Decimal("3"), None]


def test_safe_date(spark):
    vals = ["", "2020", "2020-02-30", "2020-02-29", "2021/05/06", " 2021-05-06", "NA", "2021-05-06"]
    got = [r[0] for r in one_col(spark, vals).select(columns.safe_date("c")).collect()]
    assert got == [None, None, None, dt.date(2020, 2, 29), None, None, None, dt.date(2021, 5, 6)]


def test_safe_instant_and_utc_day(spark):
    vals = ["2020-01-02T23:04:05-05:00", "12:30:00", "2020-01-01T24:00:00Z", "2019-02-29T10:00:00Z",
            "2020-01-02", "2020-01-02 10:11:12", "2020-01-02T10:11:12Z", "", "NA"]
    df = one_col(spark, vals).select(*columns.expand_instant("x", "c"))
    rows = df.collect()
    assert rows[0]["x_date"] == dt.date(2020, 1, 3)
    assert rows[0]["x_at_string"] == "2020-01-02T23:04:05-05:00"
    assert [r["x_at"] is None for r in rows] == [False, True, True, True, False, False, False, True, True]
    micros = df.select(F.unix_micros("x_at").alias("m")).collect()
    assert micros[4]["m"] == 1577923200 * 1_000_000
    assert micros[5]["m"] == micros[6]["m"] == (1577923200 + 10 * 3600 + 11 * 60 + 12) * 1_000_000


def test_surrogate_key_equality(spark):
    df = spark.createDataFrame(
        [("e", "c", Decimal("12.5"), None), ("e", "c", Decimal("12.500"), None), ("e", "c", Decimal("12.5"), 1),
         ("e-c", "", Decimal("12.5"), None), (None, "c", Decimal("12.5"), None)],
        "a string, b string, n decimal(38,9), m int",
    )
    keys = [r[0] for r in df.select(columns.surrogate_key("a", "b", "n", "m")).collect()]
    assert keys[0] == keys[1]
    assert len(set(keys)) == 4
    assert all(len(k) == 32 and k == k.lower() for k in keys)


def test_age_uses_month_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 31), dt.datetime(2000, 2, 1, 0, 0))], "b date, t timestamp")
    assert df.select(columns.age_years("b", "t")).first()[0] == pytest.approx(1 / 12)


def test_title_case(spark):
    vals = ["urgent-care", "EMERGENCY", " padded ", "well child", "", None, "o'neil"]
    got = [r[0] for r in one_col(spark, vals).select(columns.title_case("c")).collect()]
    assert got == ["Urgent-Care", "Emergency", " Padded ", "Well Child", "", None, "O'Neil"]


@pytest.mark.parametrize("text,typ,desc", [
    ("Sinusitis (disorder)", "disorder", "Sinusitis"),
    ("A (b) c (d)", "b", "A c"),
    ("A (b) c", "", "A (b) c"),
    ("A ()", None, "A"),
    (None, "", None),
    ("  Padded (x)  ", "", "  Padded (x)  "),
    ("  Padded (x)", "x", "Padded"),
])
def test_description_split(spark, text, typ, desc):
    row = one_col(spark, [text]).select(
        columns.description_type("c").alias("t"), columns.description_text("c").alias("d")).first()
    assert (row["t"], row["d"]) == (typ, desc)


def test_batch_stamps(spark):
    good = ["2026-03-04T02:00:00Z", "1999-12-31T23:59:59Z", "2024-02-29T08:15:30Z"]
    bad = ["2025-02-29T08:15:30Z", "2026-13-04T02:00:00Z", "2026-03-04T02:60:00Z", "2026-03-04T24:00:00Z", "2026-03-04T02:00:00+00:00",
           "2026-03-04T02:00:00", "2026-03-04T02:00Z", "2026-3-4T02:00:00Z", "2026-03-04t02:00:00Z", " 2026-03-04T02:00:00Z", "2026-03-04", "latest", ""]
    got = [r[0] for r in one_col(spark, [*good, *bad, None]).select(columns.is_batch_stamp("c")).collect()]
    assert got == [True] * len(good) + [False] * (len(bad) + 1)
    assert [columns.is_stamp_text(v) for v in [*good, *bad, None]] == got


def test_words_start_after_any_white_space(spark):
    got = one_col(spark, ["urgent\u00a0care unit", "day\u2003CLINIC", "x\ty"]).select(columns.title_case("c")).collect()
    assert [r[0] for r in got] == ["Urgent\u00a0Care Unit", "Day\u2003Clinic", "X\tY"]


def test_bands_are_half_open(spark):
    ages = [0.0, 1.0, 13 / 12, 5.0, 65.0, 120.0, -1 / 12, 120.5, None]
    df = one_col(spark, ages, "double")
    kept = bands.with_age_group(df, "c").select("c", "age_group_id").collect()
    assert [r["age_group_id"] for r in kept] == [1, 1, 2, 2, 7, 8, 9]


def _encounters(spark, rows):
    return spark.createDataFrame(
        rows, "encounter_id string, patient_id string, organization_id string, encounter_class string, start_at timestamp"
    )


def _day(n):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


def test_encounter_gap_first_and_previous(spark):
    rows = [("a", "p", "o", "Emergency", _day(0)), ("b", "p", "o", "Emergency", _day(100)),
            ("c", "p", "o", "Emergency", _day(103)),
            ("d", "q", "o", "Inpatient", _day(5)), ("e", "q", "o", "Inpatient", _day(5)),
            ("f", "q", "o", "Inpatient", _day(9)),
            ("g", "r", None, "Inpatient", _day(1)), ("h", "r", None, "Inpatient", _day(2)),
            ("i", "s", "o", "", _day(40)), ("j", "s", "o", "", _day(41)), ("k", "s", "o", "", None)]
    enc = _encounters(spark, rows)
    first = {r["encounter_id"]: r["days_between_encounters"]
             for r in encounter_gap.with_encounter_gap(enc, "first").collect()}
    prev = {r["encounter_id"]: r["days_between_encounters"]
            for r in encounter_gap.with_encounter_gap(enc, "previous").collect()}
    assert first == {"a": None, "b": 100, "c": 103, "d": None, "e": None, "f": 4, "g": None, "h": None,
                     "i": None, "j": 1, "k": None}
    assert prev == {"a": None, "b": 100, "c": 3, "d": None, "e": None, "f": 4, "g": None, "h": None,
                    "i": None, "j": 1, "k": None}


def test_previous_gap_shuffles_the_encounters_once(spark):
    """The rows that the window sorted are joined where they are, also with NULL keys among them."""
    enc = _encounters(spark, [("e1", "p", "o", "c", _day(0)), ("e2", "p", "o", "c", _day(8)), ("e3", None, "o", "c", _day(8))])
    out = encounter_gap.with_encounter_gap(enc, "previous")
    moved = [line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 4 and not any("coalesce(" in line for line in moved)
    assert {r["encounter_id"]: r["days_between_encounters"] for r in out.collect()} == {"e1": None, "e2": 8.0, "e3": None}


def test_previous_gap_crosses_months(spark):
    rows = [("a", "p", "o", "X", dt.datetime(2020, 1, 30)), ("b", "p", "o", "X", dt.datetime(2020, 3, 2)),
            ("c", "p", "o", "X", dt.datetime(2020, 3, 2)), ("d", "p", "o", "X", dt.datetime(2020, 3, 5))]
    prev = {r["encounter_id"]: r["days_between_encounters"]
            for r in encounter_gap.with_encounter_gap(_encounters(spark, rows), "previous").collect()}
    assert prev == {"a": None, "b": 32, "c": 32, "d": 3}


def test_readmission_threshold_and_short_gap(spark):
    facts = spark.createDataFrame(
        [("1", "p", "o", "Emergency", dt.date(2020, 1, 1), None, _day(0)),
         ("2", "p", "o", "Emergency", dt.date(2020, 1, 1), 7.0, _day(0)),
         ("3", "p", "o", "Emergency", dt.date(2020, 1, 1), 7.5, _day(0)),
         ("4", "p", "o", "Ambulatory", dt.date(2020, 1, 1), 1.0, _day(0))],
        "encounter_id string, patient_id string, organization_id string, encounter_class string, "
        "start_date date, days_between_encounters double, start_at timestamp",
    )
    daily = {r["encounter_class"]: (r["readmission_encounter_count"], r["encounter_count"])
             for r in marts.readmissions_daily(facts).collect()}
    assert daily == {"Emergency": (1, 3), "Ambulatory": (1, 1)}
    short = sorted(r["encounter_id"] for r in reports.short_gap_encounters(facts).collect())
    assert short == ["2", "3"]


def test_latest_per_key_and_upsert(spark):
    t1, t2 = dt.datetime(2026, 3, 1, 2), dt.datetime(2026, 3, 2, 2)
    staged = spark.createDataFrame(
        [("a", "x", t1), ("a", "y", t2), ("a", "y", t2), ("b", "z", t1), ("b", "w", t2), ("b", "v", t2)],
        "k string, v string, ingested_at timestamp",
    )
    latest = {r["k"]: r["v"] for r in incremental.latest_per_key(staged, ["k"]).collect()}
    assert latest == {"a": "y", "b": "v"}
    target = spark.createDataFrame([("a", "old", t1), ("c", "keep", t1), (None, "n", t1)],
                                   "k string, v string, ingested_at timestamp")
    delta = spark.createDataFrame([("a", "new", t2), ("d", "ins", t2), (None, "m", t2)],
                                  "k string, v string, ingested_at timestamp")
    merged = sorted((r["k"] or "", r["v"]) for r in incremental.upsert(target, delta, ["k"]).collect())
    assert merged == [("", "m"), ("", "n"), ("a", "new"), ("c", "keep"), ("d", "ins")]


def test_new_rows_excludes_the_mark(spark):
    t1, t2 = dt.datetime(2026, 3, 1, 2), dt.datetime(2026, 3, 2, 2)
    target = spark.createDataFrame([("a", t1)], "k string, ingested_at timestamp")
    source = spark.createDataFrame([("a", t1), ("b", t2)], "k string, ingested_at timestamp")
    assert [r["k"] for r in incremental.new_rows(source, target).collect()] == ["b"]
    assert incremental.new_rows(source, None).count() == 2


def test_dimension_keeps_two_descriptions(spark):
    cond = spark.createDataFrame([("1", "A", ""), ("1", "B", ""), ("1", "A", "")],
                                 "condition_code string, condition_description string, condition_description_type string")
    assert marts.dim_conditions(cond).count() == 2


def test_fact_conditions_drops_orphans(spark):
    cond = spark.createDataFrame([("e1", "c"), ("e9", "c")], "encounter_id string, condition_code string")
    enc = spark.createDataFrame([("e1", "Emergency")], "encounter_id string, encounter_class string")
    assert [r["encounter_id"] for r in marts.fact_conditions(cond, enc).collect()] == ["e1"]


def test_blank_passes_not_null_but_fails_shape(spark):
    df = one_col(spark, ["", None, "2020-01-01", "2020-13-01"])
    assert quality.not_null(df, "c").count() == 1
    assert quality.matches_regex(df, "c", quality.DATE).count() == 2
    assert quality.matches_regex(df, "c", quality.DATE, blank_exempt=True).count() == 1


def test_top_medications_orders_before_limit(spark):
    rows = [(f"m{i}", Decimal(i)) for i in range(10)] + [("none", None)]
    df = spark.createDataFrame(rows, "medication_description string, total_dispenses decimal(38,9)")
    top = [r["medication_description"] for r in reports.top_medications(df, 3).collect()]
    assert top == ["m9", "m8", "m7"]


def test_merge_newest_ignores_replays_and_old_rows(spark):
    t1, t2, t3 = (dt.datetime(2026, 3, d, 2) for d in (1, 2, 3))
    target = spark.createDataFrame([("a", "v2", t2), ("b", "v1", t1), ("c", "keep", t1)],
                                   "k string, v string, ingested_at timestamp")
    delta = spark.createDataFrame([("a", "old", t1), ("b", "new", t3), ("d", "ins", t1)],
                                  "k string, v string, ingested_at timestamp")
    merged = incremental.merge_newest(target, delta, ["k"])
    got = sorted((r["k"], r["v"]) for r in merged.collect())
    assert got == [("a", "v2"), ("b", "new"), ("c", "keep"), ("d", "ins")]
    again = sorted((r["k"], r["v"]) for r in incremental.merge_newest(merged, delta, ["k"]).collect())
    assert again == got
