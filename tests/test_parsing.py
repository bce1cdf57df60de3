"""Scalar edge cases of the export parsers and row measures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shipmart.functions import measures as M
from shipmart.functions import parsing as P


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_dotted_date(spark):
    got = one_column(spark, ["04.07.2025", "4.7.2025", " 4.7.2025 ", "31.02.2025", "00.00.0000",
                             "2025-07-04", "004.07.2025", "4.7.25", "TBD", "1.1.0000", None], P.parse_dotted_date)
    d = dt.date(2025, 7, 4)
    assert got == [d, d, d, None, None, None, None, None, None, None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_dotted_timestamp_is_zone_free(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = one_column(spark, ["09.03.2025 02:30:00", "02.11.2025 01:30:00", "2.11.2025 6:05:09",
                                 "junk", "2025-07-04 10:00:00", "31.02.2025 10:00:00",
                                 "01.01.2024 24:00:00", "01.01.2024 10:00:60", None],
                         P.parse_dotted_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 11, 2, 1, 30),
                   dt.datetime(2025, 11, 2, 6, 5, 9), None, None, None, None, None, None]


def test_number(spark):
    got = one_column(spark, ["12", "12.000", " 12 ", "12.5", "-12.5", "1e3", "1,200", "abc",
                             "99999999999999999999", ".5", None], P.parse_number)
    assert got == [12, 12, 12, 13, -13, 1000, None, None, None, 1, None]


def test_money(spark):
    got = one_column(spark, ["12300", "¥12,300", "12,300", "￥12,300", "12300.0", "-12300", "TBD", None],
                     P.parse_money)
    assert got == [12300, 12300, 12300, None, 12300, -12300, None, None]


def test_shipment_ref(spark):
    got = one_column(spark, ["SH-007", "SH7", "7", "TBD", None], P.normalize_shipment_ref)
    assert got == ["007", "7", "7", "", None]


def test_mixed_date(spark):
    d = dt.date(2025, 7, 4)
    got = one_column(spark, ["07/04/2025", "7/4/2025", "2025/07/04", "2025/7/4", "45842", "45842.4",
                             "7/4/25", "2025-07-04 00:00:00", "20250704", "TBD", "0", None],
                     P.parse_mixed_date)
    assert got == [d, d, d, d, d, d, None, None, None, None, None, None]


def test_hours_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 1, 0, 9)),
                                (dt.datetime(2025, 1, 1, 0, 9), dt.datetime(2025, 1, 1, 0, 0)),
                                (dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 1, 0, 8, 59)),
                                (None, dt.datetime(2025, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(M.hours_between("a", "b")).collect()]
    assert got == [0.2, -0.2, 0.1, None]


def test_flags(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 7, 5), dt.date(2025, 7, 6), 5, 5),
         (dt.date(2025, 7, 7), dt.date(2025, 7, 6), 5, 4),
         (dt.date(2025, 7, 7), None, 5, None),
         (None, dt.date(2025, 7, 6), None, 4)],
        "actual date, requested date, picked long, ordered long")
    rows = df.select(M.on_time_delivery_flag("actual", "requested"),
                     M.order_accuracy_flag("picked", "ordered")).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False), (False, False), (None, None)]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2025, 7, 6),), (dt.date(2025, 7, 9),)], "date_id date")
    rows = [r.asDict() for r in M.calendar_attributes(df).collect()]
    assert rows[0] == {"date_id": dt.date(2025, 7, 6), "year_number": 2025, "quarter_number": 3,
                       "month_number": 7, "month_name": "Jul", "day_of_month": 6, "day_of_week_number": 0,
                       "day_of_week_name": "Sun", "is_weekend": True}
    assert rows[1]["day_of_week_number"] == 3 and rows[1]["is_weekend"] is False


def test_odd_line_ends_and_digits_give_null(spark):
    from pyspark.sql import functions as F

    from shipmart.functions import parsing as P

    times = spark.createDataFrame([(f"01.07.2025 10:00:00{end}",) for end in ("\u0085", " ", "\n")], "v string")
    assert [r[0] is None for r in times.select(P.parse_dotted_timestamp(F.col("v"))).collect()] == [True, True, False]
    numbers = spark.createDataFrame([("１２３",), ("٣",), ("0e0.",), ("12.",)], "v string")
    assert [r[0] for r in numbers.select(P.parse_number(F.col("v"))).collect()] == [None, None, None, 12]


def test_dates_are_read_by_one_cast(spark):
    """A date pattern that is tried again for each check of a value takes most of the time of a job over events."""
    texts = spark.createDataFrame([("4.7.2025 1:2:3",)], "t string")
    for parse in (P.parse_dotted_date, P.parse_dotted_timestamp, P.parse_mixed_date):
        plan = texts.select(parse("t").alias("d"))._jdf.queryExecution().analyzed().toString()
        assert "to_date" not in plan and "gettimestamp" not in plan
