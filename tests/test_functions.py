"""Column functions on small hand-written vectors. All rows here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from gridcube.functions import (
    fold_enye,
    hour_from_day_and_hour,
    hub_name,
    match_key,
    measure_key,
    month_label,
    parse_decimal_comma,
    round_half_even,
    row_diff_key,
    safe_percentage,
    sha1_key,
    truncate_to_hour,
    week_label,
)
from gridcube.operators.analytics import lag_difference


def _col(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_decimal_comma_strict(spark):
    assert _col(spark, ["0,125", "-7,5", "48.0", "310", None], lambda c: parse_decimal_comma(c, lenient=False)) \
        == [0.125, -7.5, 48.0, 310.0, None]


def test_decimal_comma_lenient(spark):
    values = ["12,5", "12,", "-0,5", "1.234,5", "", "s/i", None, "1e3", " 7", "12\n"]
    assert _col(spark, values, parse_decimal_comma) == [12.5, 12.0, -0.5, None, None, None, None, None, None, None]


def test_match_key(spark):
    values = ["Bloc 20", "(North) Quay!", "  Isla Sur", "tab\there", "", None, "Côte d'Orvelle"]
    assert _col(spark, values, match_key) == ["bloc20", "northquay", "islasur", "tabhere", "", None, "ctedorvelle"]


def test_hub_name_and_fold(spark):
    values = ["el sol", "MontaÑa", "ca�ada 2", None, "Peña 1"]
    assert _col(spark, values, hub_name) == ["EL_SOL", "MONTANA", "CANADA_2", None, "PEÑA_1"]
    assert _col(spark, values, fold_enye) == ["EL SOL", "MONTANA", "CANADA 2", None, "PENA 1"]


def test_sha1_key_vectors(spark):
    import hashlib
    rows = [("quay", "", "7"), ("quay", None, "7"), (None, None, "é"), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(sha1_key("a", "b", "c")).collect()]
    joined = ["|".join(v for v in row if v is not None) for row in rows]
    assert got == [hashlib.sha1(text.encode()).hexdigest() for text in joined]


def test_measure_and_row_keys_treat_null_as_empty(spark):
    import hashlib
    df = spark.createDataFrame([("A", None, "A", dt.datetime(2025, 1, 2, 3))],
                               "r string, d string, c string, t timestamp_ntz")
    row = df.select(measure_key("r", "d", "c"), row_diff_key(["r", "d", "c"], "t"),
                    row_diff_key(["r", "d", "c"], F.lit(None).cast("timestamp_ntz"))).first()
    assert row[0] == hashlib.sha256(b"AA").hexdigest()
    assert row[1] == hashlib.sha256(b"AA2025-01-02 03:00:00").hexdigest()
    assert row[2] is None


def test_hour_from_day_and_hour_rejects_out_of_range(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 31), h) for h in (0, 23, 24, 25, -1, None)], "d date, h int")
    got = [r[0] for r in df.select(hour_from_day_and_hour("d", "h")).collect()]
    assert got == [dt.datetime(2025, 1, 31, 0), dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1), None, None, None]


def test_hour_24_of_the_last_day_of_a_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31), 24), (dt.date(2024, 2, 28), 24), (None, 24)], "d date, h int")
    got = [r[0] for r in df.select(hour_from_day_and_hour("d", "h")).collect()]
    assert got == [dt.datetime(2025, 1, 1), dt.datetime(2024, 2, 29), None]


def test_truncate_to_hour_keeps_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 30, 2, 45),)], "t timestamp_ntz")
    assert df.select(truncate_to_hour("t")).first()[0] == dt.datetime(2025, 3, 30, 2, 0)


def test_week_labels_calendar_and_iso_year(spark):
    days = [dt.datetime(2024, 12, 30), dt.datetime(2024, 1, 2), dt.datetime(2025, 3, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz")
    got = df.select(week_label("t"), week_label("t", iso_year=True), month_label("t")).collect()
    assert [tuple(r) for r in got] == [("1/2024", "1/2025", "12/2024"), ("1/2024", "1/2024", "1/2024"),
                                       ("9/2025", "9/2025", "3/2025"), ("", "", "")]


def test_rounding_and_safe_percentage(spark):
    df = spark.createDataFrame([(2.675, 0.0), (-5.0, 0.0), (1.0, 3.0), (1.0, None)], "d double, b double")
    got = df.select(round_half_even(F.lit(0.125)), safe_percentage("d", "b")).collect()
    assert got[0][0] == 0.12
    assert [r[1] for r in got] == [0.0, 0.0, 33.33, 0.0]


def test_lag_difference_vectors(spark):
    rows = [("a", 2001, 10), ("a", 2002, 7), ("a", 2004, None), ("a", 2005, 9), ("b", 2002, 4), ("b", 2003, 4)]
    df = spark.createDataFrame(rows, "name string, year long, amount long")
    out = lag_difference(df, ["name"], ["year"], {"change": "amount"})
    got = {(r.name, r.year): r.change for r in out.collect()}
    assert [got[r[:2]] for r in rows] == [None, -3, None, None, None, 0]


def test_lag_difference_ignores_gaps(spark):
    df = spark.createDataFrame([("k", 2000, 1.0), ("k", 2003, 5.0)], "k string, y int, v double")
    out = lag_difference(df, ["k"], ["y"], {"inc": "v"}).orderBy("y").collect()
    assert [r.inc for r in out] == [None, 4.0]
