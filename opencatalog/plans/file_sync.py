"""Keeping the catalogue's file resources in line with a remote file server.

The listing names each file by its package's folder and its own name. A package is planned as a whole:
if the server gave no time for one of its files, or several of its active resources have a
file's name, nothing in that package changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.dates import parse_catalogue_time
from opencatalog.session import run_folder
from opencatalog.tables import load


def plan_sync(files: DataFrame, packages: DataFrame, resources: DataFrame) -> DataFrame:
    """For each listed file of a published package: 'create', 'update', 'skip' or 'error'.

    A file is compared with the active resource of its name by exact time, earlier or later; a
    resource that was never modified counts from its creation.
    """
    listed = files.filter(F.contains("path", F.lit("/"))).select(
        F.substring_index("path", "/", 1).alias("package_name"),
        F.expr("substring(path, instr(path, '/') + 1)").alias("name"), "modified",
        parse_catalogue_time(F.col("modified")).alias("remote_modified"),
        F.round(F.col("size_bytes") / (1 << 20), 3).alias("size_mb"))
    published = packages.filter("site = 'delivery' AND state = 'active'").groupBy(
        F.col("name").alias("package_name")).agg(F.min("package_id").alias("package_id"))
    current = (resources.filter("state = 'active'").groupBy("package_id", "name")
               .agg(F.count(F.lit(1)).alias("n"), F.min("resource_id").alias("resource_id"),
                    F.min(parse_catalogue_time(F.coalesce("last_modified", "created"))).alias("stored_modified")))
    found = listed.join(published, "package_name").join(current, ["package_id", "name"], "left")
    broken = (found.filter("remote_modified IS NULL OR n > 1").select("package_id").distinct()
              .withColumn("broken", F.lit(True)))
    action = (F.when(F.col("broken"), "error").when(F.col("resource_id").isNull(), "create")
              .when(F.col("remote_modified").eqNullSafe(F.col("stored_modified")), "skip").otherwise("update"))
    return found.join(broken, "package_id", "left").select(
        "package_id", "package_name", "name", "resource_id", "modified", "remote_modified",
        "stored_modified", "size_mb", action.alias("action"))


def plan_file_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to do with each remote file."""
    return plan_sync(*(load(spark, data_dir, t) for t in ("remote_files", "packages", "resources"))).drop("modified")


def sync_resources(files: DataFrame, packages: DataFrame, resources: DataFrame) -> DataFrame:
    """``resources`` after the plan is carried out, with ``change``: 'created', 'updated' or NULL."""
    plan = plan_sync(files, packages, resources)
    updates = plan.filter("action = 'update'").select("resource_id", F.col("modified").alias("new_modified"))
    kept = resources.join(updates, "resource_id", "left").withColumns({
        "last_modified": F.coalesce("new_modified", "last_modified"),
        "change": F.when(F.col("new_modified").isNotNull(), "updated")}).drop("new_modified")
    created = plan.filter("action = 'create'").select(
        F.expr("uuid()").alias("resource_id"), "package_id", "package_name", "name",
        F.lit("active").alias("state"), F.lit("upload").alias("url_type"),
        F.col("modified").alias("created"), F.col("modified").alias("last_modified"),
        F.lit("created").alias("change"))
    return kept.unionByName(created, allowMissingColumns=True)


def sync_file_resources(spark: SparkSession, data_dir: str, *, resources: DataFrame | None = None,
                        catalogue_dir: str | None = None) -> DataFrame:
    """Add missing file resources, patch the times of changed ones and write the catalogue back.

    The new catalogue goes to ``catalogue_dir``, which must not be the one ``resources`` is read from.
    """
    resources = load(spark, data_dir, "resources") if resources is None else resources
    folder = catalogue_dir or run_folder(spark, "resource_catalogue")
    sync_resources(load(spark, data_dir, "remote_files"), load(spark, data_dir, "packages"), resources) \
        .write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select(
        "resource_id", "package_id", "package_name", "name",
        parse_catalogue_time(F.col("last_modified")).alias("last_modified"), "change")
