"""Catalogue entries drafted from dataset requests in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.text import slug, strip
from opencatalog.session import path_exists, run_folder
from opencatalog.tables import load


def draft_packages(spark: SparkSession, data_dir: str, *, drafts: str | None = None) -> DataFrame:
    """A draft entry for every dataset request in progress, and whether its name is taken.

    A name is taken by a package of that name, whatever its site or state, or by another request of this run.
    Drafts with a free name are added to the Parquet table ``drafts``, except where an earlier run drafted that name.
    """
    asked = (load(spark, data_dir, "tickets")
             .filter((F.col("request_type") == "New dataset") & (F.col("current_status") == "In Progress"))
             .select("ticket_key", slug(F.col("summary")).alias("name"), F.col("summary").alias("title"),
                     strip(F.get("divisions", F.lit(0))).alias("owner_division"), F.col("description").alias("notes")))
    claims = (load(spark, data_dir, "packages").select("name", F.lit(2).alias("n"))
              .unionAll(asked.select("name", F.lit(1).alias("n"))).groupBy("name").agg(F.sum("n").alias("claims")))
    found = asked.join(claims, "name", "left").select(
        "ticket_key", "name", "title", "owner_division", "notes",
        F.coalesce(F.col("claims") > 1, F.lit(False)).alias("name_taken"))
    drafts = drafts or f"{run_folder(spark, 'drafts')}/packages"
    new = found.filter(~F.col("name_taken")).drop("name_taken")
    if path_exists(spark, drafts):
        new = new.join(spark.read.parquet(drafts).select("name"), "name", "left_anti").select(*new.columns)
    new.write.mode("append").parquet(drafts)
    return found
