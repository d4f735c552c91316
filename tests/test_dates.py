"""Date parsing against Python's strptime, and the period arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opencatalog.functions import dates
from opencatalog.operators.periods import missing_periods
from opencatalog.plans import permits
from opencatalog.tables import load

CENTURY_FORMATS = {"%d-%b-%y", "%m-%d-%y", "%d-%m-%y"}


def python_guess(value):
    if value is None or value == "":
        return None
    v = value.replace("/", "-")
    for fmt in dates.GUESS_FORMATS:
        try:
            if fmt == "%Y-%m-%d %H:%M %p":
                t = dt.datetime.strptime(v, fmt)
            else:
                t = dt.datetime.strptime(v, fmt)
        except ValueError:
            continue
        return t.replace(microsecond=0)
    return None


def spark_guess(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(dates.guess_timestamp(F.col("v"))).collect()]


def test_guess_matches_strptime_on_permit_dates(spark, small):
    extract = load(spark, small, "permit_extract")
    values = sorted({r[0] for c in ("APPLICATION_DATE", "ISSUED_DATE", "COMPLETED_DATE")
                     for r in extract.select(c).distinct().collect()}, key=str)
    got = spark_guess(spark, values)
    assert got == [python_guess(v) for v in values]


def test_guess_edge_values(spark):
    values = ["2024-01-05T10:20:30.123456", "2024-1-5", "05-Jan-69", "05-Jan-68", "01-05-99",
              "13-05-20", "2024-01-05 13:30 PM", "01-05-2024 01:02:03 PM", "20240105103000",
              "05012024", "5Jan2024", "2024-Jan-05", "Jan 5, 2024", "20240105", "n/a", "",
              None, "2024-02-30", "2024-01-05T10:20:30.5Z"]
    assert spark_guess(spark, values) == [python_guess(v) for v in values]


def test_guess_permit_dates_shape(spark, small):
    out = permits.guess_permit_dates(spark, small)
    assert out.columns == ["source_file", "line_no", "application_ts", "issued_ts", "completed_ts"]
    assert out.count() == load(spark, small, "permit_extract").count()


def test_catalogue_times(spark):
    df = spark.createDataFrame([("2022-05",), ("2024-03-04T05:06:07.123",), ("2024-03-04",),
                                ("2024-03-04 05:06:07",), ("",), (None,), ("2024-03-04T05:06",)],
                               "v string")
    got = [r[0] for r in df.select(dates.parse_catalogue_time(F.col("v"))).collect()]
    assert got == [None, dt.datetime(2024, 3, 4, 5, 6, 7, 123000), dt.datetime(2024, 3, 4),
                   dt.datetime(2024, 3, 4, 5, 6, 7), None, None, None]


def test_epoch_to_local_examples(spark):
    df = spark.createDataFrame([("1704067200000",), ("1720000000000",), ("",), (None,),
                                ("12.5",)], "v string")
    got = [r[0] for r in df.select(dates.epoch_millis_to_local(F.col("v"))).collect()]
    assert got == [dt.datetime(2023, 12, 31, 19, 0), dt.datetime(2024, 7, 3, 5, 46, 40),
                   None, None, None]


def test_declared_format_parsing(spark):
    df = spark.createDataFrame([("12/31/1800",), ("1/5/2024",), ("01-05-2024",), ("2024-01-05",),
                                ("1/5/2024 x",), ("",)], "v string")
    got = [r[0] for r in df.select(dates.parse_date_with_format(F.col("v"), "%m/%d/%Y")).collect()]
    assert got == [dt.date(1800, 12, 31), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None]


def test_first_missing_month(spark):
    p = missing_periods(spark, "month", dt.date(2024, 5, 2), dt.datetime(2024, 7, 15)).collect()
    assert [(r["begin"], r["end"], r["label"]) for r in p] == [
        (dt.date(2024, 6, 1), dt.date(2024, 6, 30), "202406")]


def test_periods_wait_for_the_last_day(spark):
    weeks = missing_periods(spark, "week", dt.date(2024, 1, 7), dt.datetime(2024, 1, 21)).collect()
    assert [r["label"] for r in weeks] == ["20240114", "20240121"][:1] + \
        (["20240121"] if dt.date(2024, 1, 21) + dt.timedelta(days=1) <= dt.date(2024, 1, 21) else [])
    assert missing_periods(spark, "year", dt.date(2024, 12, 31), dt.datetime(2025, 1, 1)).count() == 0
