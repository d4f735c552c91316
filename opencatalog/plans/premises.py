"""Inspected premises for the public look-up page: one record each, with the history in a JSON column.

The history is stored as a variant, so it can be asked by path without parsing text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.text import address, strip
from opencatalog.operators import publish as pub
from opencatalog.operators.nested import iso_date
from opencatalog.session import run_folder
from opencatalog.tables import load


def _inner(items: Column, name: str) -> Column:
    """The lists ``name`` of all ``items`` in one; missing lists are empty."""
    return F.flatten(F.transform(F.filter(items, lambda x: x[name].isNotNull()), lambda x: x[name]))


def _change(items: Column, name: str, change) -> Column:
    """``items`` with the field ``name`` of each changed."""
    return F.transform(items, lambda x: F.when(x.isNotNull(), x.withField(name, change(x[name]))))


def premises(inspections: DataFrame) -> DataFrame:
    """One record per distinct establishment row; ``history`` is its units as a variant, without NaN."""
    visits = F.coalesce(_inner(F.col("units"), "inspections"), F.array())
    details = _inner(_inner(F.col("visits"), "infractions"), "details")
    dated = F.filter(F.transform("visits", lambda i: F.struct(iso_date(i["insp_date"]).alias("date"), i["status"])),
                     lambda i: i["date"].isNotNull())
    last = F.array_max(dated)
    fined = F.aggregate(F.transform(details, lambda d: F.when(~F.isnan(d["amount_fined"]), d["amount_fined"])),
                        F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))
    clean = _change(F.col("units"), "inspections", lambda visits: _change(
        visits, "infractions", lambda infractions: _change(
            infractions, "details", lambda details: _change(
                details, "amount_fined", lambda x: F.when(~F.isnan(x), x)))))
    return inspections.distinct().withColumn("visits", visits).select(
        "est_id", "program", strip(F.col("est_name")).alias("est_name"),
        address(F.col("address"), F.col("unit"), F.col("postal")).alias("full_address"),
        F.size("visits").cast("bigint").alias("inspections"), last["date"].alias("last_inspected"),
        last["status"].alias("last_status"), F.coalesce(fined, F.lit(0.0)).alias("total_fined"),
        F.to_variant_object(clean).alias("history"))


def premises_records(spark: SparkSession, data_dir: str, *, table: str | None = None) -> DataFrame:
    """Publish the premises table and return its rows, with the history as JSON text."""
    table = table or f"{run_folder(spark, 'premises')}/records"
    pub.replace(spark, table, premises(load(spark, data_dir, "inspections")))
    return pub.read(spark, table).withColumn("history", F.to_json("history"))


def history_values(spark: SparkSession, table: str, path: str, kind: str = "string") -> DataFrame:
    """What each record's stored history holds at ``path``, such as ``$[0].inspections[0].status``."""
    return pub.read(spark, table).select("est_id", F.try_variant_get("history", path, kind).alias("value"))
