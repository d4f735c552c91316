"""Paged services, read from the page files that their downloads leave.

Each file is one answer of the service. An answer says whether more rows follow it, so a
download that stopped early is noticed: such a set of pages fails the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.sources.files import read_geojson, read_json_records


def _answers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("wholetext", True).text(path).select(F.parse_json("value").alias("v"))


def _flag(path: str) -> Column:
    return F.try_variant_get("v", path, "boolean")


def read_feature_pages(spark: SparkSession, path: str, properties: dict[str, str]) -> DataFrame:
    """Features of a paged service: the declared ``properties`` and ``geometry``.

    A page with ``exceededTransferLimit``, at the top or under ``properties``, isn't the last one.
    """
    more = F.coalesce(_flag("$.exceededTransferLimit"), _flag("$.properties.exceededTransferLimit"), F.lit(False))
    if _answers(spark, path).filter(~more).isEmpty():
        raise ValueError(f"the last page of {path} is missing")
    return read_geojson(spark, path, properties)


def read_record_pages(spark: SparkSession, path: str, fields: dict[str, str]) -> DataFrame:
    """Records of a service paged by offset or by token.

    Pages by offset give the ``total`` of records, which must all be there. Of pages by token all
    but the last have a ``next`` token.
    """
    found = _answers(spark, path).agg(
        F.sum(F.size(F.variant_get("v", "$.records", "array<variant>"))).alias("records"),
        F.max(F.try_variant_get("v", "$.total", "bigint")).alias("total"),
        F.count_if(F.try_variant_get("v", "$.next", "string").isNull()).alias("ends")).first()
    if not found["ends"] or (found["total"] is not None and found["records"] < found["total"]):
        raise ValueError(f"pages of {path} are missing: they hold {found['records']} records")
    return read_json_records(spark, path, "$.records", fields)
