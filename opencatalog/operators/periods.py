"""Completed reporting periods after the latest loaded one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.dates import wall_clock

LABEL_FORMATS = {"week": "yyyyMMdd", "day": "yyyyMMdd", "month": "yyyyMM", "year": "yyyy"}
STEPS = {"week": "INTERVAL 7 DAYS", "day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH",
         "year": "INTERVAL 1 YEAR"}


def first_begin(kind: str, last_end: dt.date) -> dt.date:
    if kind in ("week", "day"):
        return last_end + dt.timedelta(days=1)
    if kind == "month":
        return (last_end.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    if kind == "year":
        return dt.date(last_end.year + 1, 1, 1)
    raise ValueError(f"unknown period kind {kind!r}")


def missing_periods(spark: SparkSession, kind: str, last_end: dt.date,
                    as_of: dt.datetime) -> DataFrame:
    """(begin, end, label) of every completed period after ``last_end``.

    Weeks are the 7 days after the last loaded end; months and years are
    calendar periods. A period counts once its last day is over at ``as_of``.
    Labels are the end date as yyyyMMdd (weeks, days), yyyyMM or yyyy.
    """
    begin = first_begin(kind, last_end)
    stop = as_of.date()
    base = spark.range(1).select(F.lit(begin).alias("b0"), F.lit(stop).alias("stop"))
    seq = F.when(F.col("b0") <= F.col("stop"),
                 F.sequence(F.col("b0"), F.col("stop"), F.expr(STEPS[kind])))
    rows = base.select(F.explode(seq).alias("begin"), "stop")
    if kind == "week":
        end = F.date_add("begin", 6)
    elif kind == "day":
        end = F.col("begin")
    elif kind == "month":
        end = F.last_day("begin")
    else:
        end = F.make_date(F.year("begin"), F.lit(12), F.lit(31))
    out = rows.select("begin", end.alias("end"))
    done = F.date_add("end", 1) <= wall_clock(as_of)
    return (out.filter(done)
               .select("begin", "end", F.date_format("end", LABEL_FORMATS[kind]).alias("label")))
