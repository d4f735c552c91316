"""One schema for the pipeline descriptions that several loading engines keep in their own layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["config_id", "engine", "package_name", "resource_name", "source", "schedule", "config_location",
           "owner"]
# By package name; a pipeline for a whole package has its source beside the details, not under a resource.
AIRFLOW = ("map<string, struct<config_id: bigint, schedule: string, config_file: string, owner: string,"
           " source: string, resources: map<string, struct<source: string>>>>")
NIFI = ("struct<id: bigint, flow_file: string, target: struct<package: string, resource: string,"
        " schedule: string, owner: string>, input: struct<url: string>>")
FLAT = ("struct<id: bigint, dataset: string, table_name: string, read_from: string, runs: string,"
        " location: string, contact: string>")


def unify_pipeline_configs(descriptions: DataFrame) -> DataFrame:
    """One row per ``config_id`` from rows of ``engine`` and ``description``, a JSON text.

    An engine without a layout of its own is read as a flat record. Descriptions
    collected several times count once.
    """
    rows = descriptions.select(F.lower("engine").alias("engine"), "description")
    nested = (rows.filter("engine = 'airflow'")
              .select("engine", F.explode(F.from_json("description", AIRFLOW)).alias("package_name", "p"))
              .select("engine", "package_name", "p", F.explode_outer("p.resources").alias("resource_name", "r"))
              .select("p.config_id", "engine", "package_name", "resource_name",
                      F.coalesce("r.source", "p.source").alias("source"), "p.schedule",
                      F.col("p.config_file").alias("config_location"), "p.owner"))
    split = (rows.filter("engine = 'nifi'").withColumn("d", F.from_json("description", NIFI))
             .select(F.col("d.id").alias("config_id"), "engine", F.col("d.target.package").alias("package_name"),
                     F.col("d.target.resource").alias("resource_name"), F.col("d.input.url").alias("source"),
                     "d.target.schedule", F.col("d.flow_file").alias("config_location"), "d.target.owner"))
    flat = (rows.filter("engine IS NULL OR engine NOT IN ('airflow', 'nifi')")
            .withColumn("d", F.from_json("description", FLAT))
            .select(F.col("d.id").alias("config_id"), "engine", F.col("d.dataset").alias("package_name"),
                    F.col("d.table_name").alias("resource_name"), F.col("d.read_from").alias("source"),
                    F.col("d.runs").alias("schedule"), F.col("d.location").alias("config_location"),
                    F.col("d.contact").alias("owner")))
    return nested.unionByName(split).unionByName(flat).select(*COLUMNS).distinct()
