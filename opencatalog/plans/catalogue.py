"""Catalogue jobs: selection, column dictionary and audits of packages and resources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions import dates, text
from opencatalog.operators.cadence import cadence_days

from opencatalog.session import run_folder
from opencatalog.tables import load

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
OWN_PACKAGE = "metadata-catalog"

# Allowed package topics, civic issues and datastore formats.
ALLOWED_TOPICS = [
    "City government", "Locations and mapping", "Community services", "Transportation",
    "Public safety", "Health", "Finance", "Culture and tourism", "Environment", "Business",
    "Parks and recreation", "Permits and licenses", "Water", "Garbage and recycling",
    "Development and infrastructure",
]
ALLOWED_CIVIC_ISSUES = [
    "Climate change", "Fiscal responsibility", "Mobility", "Affordable housing",
    "Poverty reduction",
]
ALLOWED_TABLE_FORMATS = ["csv", "xlsx", "json", "geojson"]

# Package fields compared between the contributor and delivery catalogues.
COMPARED_FIELDS = [
    "title", "dataset_category", "refresh_rate", "owner_division", "owner_email", "notes",
    "information_url", "state", "topics", "civic_issues", "tags", "formats",
]


def _ts(value: dt.datetime) -> F.Column:
    return dates.wall_clock(value)


def active_delivery(packages: DataFrame) -> DataFrame:
    """Published, active packages that are not retired (NULL counts as active)."""
    return packages.filter((F.col("site") == "delivery") & (F.col("state") == "active")
                           & ~F.coalesce(F.col("is_retired"), F.lit(False)))


# ---------------------------------------------------------------- times

def parse_catalogue_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue time text with its parsed value under one shared rule."""
    packages = load(spark, data_dir, "packages")
    resources = load(spark, data_dir, "resources")
    pk = packages.select(F.lit("package").alias("source"), F.col("package_id").alias("id"),
                         F.lit("last_refreshed").alias("field"),
                         F.col("last_refreshed").alias("raw"))
    fields = ["created", "last_modified", "datastore_cache_last_update"]
    rs = resources.select(
        F.lit("resource").alias("source"), F.col("resource_id").alias("id"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"))
                           for f in fields])))
    both = pk.unionByName(rs)
    return both.withColumn("ts", dates.parse_catalogue_time(F.col("raw")))


# ---------------------------------------------------------------- selection

def scoring_selection(packages: DataFrame, resources: DataFrame, *,
                      as_of: dt.datetime = DEFAULT_AS_OF, force: bool = True,
                      own_package: str = OWN_PACKAGE) -> DataFrame:
    """Resources scored on a run, with the package fields scoring needs.

    All active delivery packages run when forced or on a Tuesday, otherwise
    only daily ones. Document and Website packages are scored as files, the
    rest as tables when their datastore is active.
    """
    pk = active_delivery(packages).filter(F.lower("name") != own_package)
    if not force and as_of.weekday() != 1:
        pk = pk.filter(F.lower("refresh_rate") == "daily")
    rs = resources.filter(F.col("state") == "active").select(
        "package_id", "resource_id", F.col("name").alias("resource"), "datastore_active",
        "attributes")
    j = pk.join(rs, "package_id", "inner")
    is_file = F.col("dataset_category").isin("Document", "Website")
    j = j.filter(is_file | F.coalesce(F.col("datastore_active"), F.lit(False)))
    return j.withColumn("store_type", F.when(is_file, "filestore").otherwise("datastore"))


def select_for_scoring(spark: SparkSession, data_dir: str, *,
                       as_of: dt.datetime = DEFAULT_AS_OF, force: bool = True,
                       own_package: str = OWN_PACKAGE) -> DataFrame:
    """Which catalogue resources are scored on a run, as table or as file."""
    sel = scoring_selection(load(spark, data_dir, "packages"), load(spark, data_dir, "resources"),
                            as_of=as_of, force=force, own_package=own_package)
    return sel.select(F.col("name").alias("package"), "resource_id", "resource", "store_type",
                      F.col("owner_division").alias("division"))


# ---------------------------------------------------------------- dictionary

def attribute_rows(resources: DataFrame) -> DataFrame:
    """One row per declared attribute, position from 1 in list order."""
    return resources.select(
        "resource_id", F.col("package_name"), F.col("name").alias("resource"),
        F.posexplode("attributes").alias("_pos", "a")
    ).withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def column_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared column name split into lower-case words."""
    attrs = attribute_rows(load(spark, data_dir, "resources"))
    return attrs.select("resource_id", "position", F.col("a.id").alias("column_name"),
                        text.name_words(F.col("a.id")).alias("words"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's column dictionary table, derived from declared attributes."""
    attrs = attribute_rows(load(spark, data_dir, "resources"))
    notes = F.when(F.trim(F.col("a.notes")) != "", F.col("a.notes"))
    return attrs.select(
        F.col("package_name").alias("package"), "resource_id", "resource", "position",
        F.coalesce("a.target_name", "a.id").alias("name"),
        F.coalesce("a.source_name", "a.id").alias("source"),
        F.col("a.type").alias("type"), F.col("a.format").alias("format"),
        notes.alias("notes"), notes.isNotNull().alias("documented"))


# ---------------------------------------------------------------- staleness

def stale_candidates(packages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active scheduled packages with their age in days and whether they are stale."""
    rate = F.lower("refresh_rate")
    last = dates.parse_catalogue_time(F.col("last_refreshed"))
    base = (active_delivery(packages)
            .withColumn("_T", cadence_days(rate))
            .withColumn("_last", last)
            .filter(F.col("_T").isNotNull() & F.col("_last").isNotNull())
            .withColumn("days", dates.whole_days(F.col("_last"), _ts(as_of))))
    return base.withColumn("is_stale", F.col("days") > F.col("_T"))


def stale_datasets(spark: SparkSession, data_dir: str, *,
                   as_of: dt.datetime = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The scheduled datasets furthest past their cadence, with next due date."""
    c = stale_candidates(load(spark, data_dir, "packages"), as_of).filter("is_stale")
    top = c.orderBy(F.desc("days"), F.asc("name")).limit(k)
    return top.select(
        "name", F.col("owner_email").alias("email"), F.col("owner_division").alias("publisher"),
        F.col("refresh_rate").alias("rate"), F.to_date("_last").alias("last"),
        F.date_add(F.to_date("_last"), F.col("_T")).alias("next_due"), "days")


# ---------------------------------------------------------------- stored tables

def row_counts(resources: DataFrame, extract: DataFrame) -> DataFrame:
    """Rows stored per active table resource; an unreadable table counts as 0.

    Tables loaded from raw extracts are counted from their latest extract:
    rows are counted per (resource, extract date) by a hash aggregate that
    reads only those two columns, and the newest date's count is kept.
    """
    latest = (extract.groupBy("resource_id", "extract_date").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("resource_id").agg(F.max("extract_date").alias("_d"),
                                          F.max_by("_n", "extract_date").alias("_latest_n")))
    counted = latest.select("resource_id", F.col("_latest_n").alias("_n"))
    act = resources.filter((F.col("state") == "active")
                           & F.coalesce(F.col("datastore_active"), F.lit(False)))
    j = act.join(counted, "resource_id", "left")
    readable = F.col("_n").isNotNull() | F.col("datastore_rows").isNotNull()
    n = F.coalesce(F.col("_n"), F.col("datastore_rows"), F.lit(0)).cast("bigint")
    return j.select("resource_id", "package_name", F.col("name").alias("resource"),
                    n.alias("n_rows"), readable.alias("readable"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row count of every active table resource."""
    return row_counts(load(spark, data_dir, "resources"), load(spark, data_dir, "permit_extract"))


def empty_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = table_row_counts(spark, data_dir)
    return counts.filter(F.col("n_rows") == 0).select("package_name", "resource_id",
                                                      "resource", "readable")


def empty_tables(spark: SparkSession, data_dir: str, *, previous: DataFrame | None = None,
                 result_dir: str | None = None) -> DataFrame:
    """Active table resources with no rows; notes when earlier empties have filled.

    The result is written to ``result_dir`` for the next run to compare with.
    When ``previous`` had rows and none remain empty now, a one-line report is
    written beside it (``filled_report``).
    """
    current = empty_table_rows(spark, data_dir)
    result_dir = result_dir or run_folder(spark, "empty_tables")
    current.write.mode("overwrite").parquet(f"{result_dir}/current")
    saved = spark.read.parquet(f"{result_dir}/current")
    if previous is not None:
        prev_n = previous.limit(1).count()
        if prev_n > 0 and saved.limit(1).count() == 0:
            report = spark.createDataFrame(
                [("all earlier empty tables now hold data",)], "message string")
            report.write.mode("overwrite").json(f"{result_dir}/filled_report")
    return saved


# ---------------------------------------------------------------- exports

def outdated_export_packages(resources: DataFrame) -> DataFrame:
    ref = F.when(F.col("last_modified").isNotNull() & (F.col("last_modified") != ""),
                 F.col("last_modified")).otherwise(F.col("created"))

    def read19(c):
        head = F.replace(F.substring(c, 1, 19), F.lit("T"), F.lit(" "))
        return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                      F.try_to_timestamp(head, F.lit("yyyy-MM-dd HH:mm:ss")))

    cache_ts, ref_ts = read19(F.col("datastore_cache_last_update")), read19(ref)
    outdated = F.coalesce(cache_ts < ref_ts, F.lit(True))  # a time that can't be read counts as outdated
    return (resources.filter(F.coalesce(F.col("datastore_active"), F.lit(False)))
            .filter(outdated).select("package_name").distinct())


def outdated_exports(spark: SparkSession, data_dir: str, *,
                     request_dir: str | None = None) -> DataFrame:
    """Packages whose download copies are missing or older than their table.

    For each listed package a CSV, JSON and XML export request is written to
    ``request_dir`` for the export job to pick up.
    """
    out = outdated_export_packages(load(spark, data_dir, "resources"))
    request_dir = request_dir or run_folder(spark, "export_requests")
    requests = out.select("package_name",
                          F.explode(F.array(F.lit("csv"), F.lit("json"), F.lit("xml")))
                          .alias("format"))
    requests.write.mode("overwrite").parquet(request_dir)
    return out


# ---------------------------------------------------------------- two catalogues

def compare_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every difference between the contributor and delivery copies of each package.

    Both sites are grouped by name once (one shuffle), then compared per field
    with a null-safe equality inside one projection.
    """
    packages = load(spark, data_dir, "packages")
    packed = F.struct(*COMPARED_FIELDS)
    per_site = packages.groupBy("name").agg(
        F.count_if(F.col("site") == "contrib").alias("nc"),
        F.count_if(F.col("site") == "delivery").alias("nd"),
        F.max_by(F.when(F.col("site") == "contrib", packed),
                 F.when(F.col("site") == "contrib", F.lit(1))).alias("c"),
        F.max_by(F.when(F.col("site") == "delivery", packed),
                 F.when(F.col("site") == "delivery", F.lit(1))).alias("d"))
    issues = [
        F.when(F.col("nd") == 0, F.struct(F.lit(None).cast("string").alias("field"),
                                         F.lit("missing_in_delivery").alias("issue"))),
        F.when(F.col("nc") == 0, F.struct(F.lit(None).cast("string").alias("field"),
                                         F.lit("missing_in_contrib").alias("issue"))),
        F.when(F.col("nc") > 1, F.struct(F.lit(None).cast("string").alias("field"),
                                        F.lit("duplicate_in_contrib").alias("issue"))),
        F.when((F.col("nd") > 1), F.struct(F.lit(None).cast("string").alias("field"),
                                          F.lit("duplicate_in_delivery").alias("issue"))),
    ]
    comparable = (F.col("nc") == 1) & (F.col("nd") == 1)
    for f in COMPARED_FIELDS:
        issues.append(F.when(comparable & ~F.col(f"c.{f}").eqNullSafe(F.col(f"d.{f}")),
                             F.struct(F.lit(f).alias("field"), F.lit("differs").alias("issue"))))
    rows = F.filter(F.array(*issues), lambda x: x.isNotNull())
    return per_site.select("name", F.inline(rows))


def register_packages(spark: SparkSession, data_dir: str, *,
                      catalogue_dir: str | None = None) -> DataFrame:
    """Delivery catalogue after adding contributor packages it lacks.

    Existing delivery rows are kept unchanged; each missing contributor name
    adds one row with ``is_new`` true. The merged catalogue is written to
    ``catalogue_dir``; merging again against it adds nothing.
    """
    packages = load(spark, data_dir, "packages")
    cols = ["name", "package_id", "title", "refresh_rate"]
    delivery = packages.filter(F.col("site") == "delivery").select(*cols)
    contrib = packages.filter(F.col("site") == "contrib").select(*cols)
    merged = merge_new_entries(delivery, contrib)
    catalogue_dir = catalogue_dir or run_folder(spark, "delivery_catalogue")
    merged.write.mode("overwrite").parquet(catalogue_dir)
    return spark.read.parquet(catalogue_dir)


def merge_new_entries(existing: DataFrame, incoming: DataFrame, key: str = "name") -> DataFrame:
    """Existing rows as they are, plus one incoming row per key they lack."""
    cols = existing.columns
    fresh = (incoming.join(existing.select(key), key, "left_anti")
             .groupBy(key).agg(F.min_by(F.struct(*[c for c in cols if c != key]),
                                        F.col("package_id")).alias("_r"))
             .select(key, "_r.*"))
    return (existing.select(*cols, F.lit(False).alias("is_new"))
            .unionByName(fresh.select(*cols, F.lit(True).alias("is_new"))))


# ---------------------------------------------------------------- validation

def validate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per violation of the allowed topics, civic issues and table formats."""
    packages = load(spark, data_dir, "packages")
    resources = load(spark, data_dir, "resources")
    topics = F.array(*[F.lit(t) for t in ALLOWED_TOPICS])
    issues = F.array(*[F.lit(t) for t in ALLOWED_CIVIC_ISSUES])
    none = F.lit(None).cast("string")

    def rule(name, value):
        return F.struct(F.lit(name).alias("rule"), value.alias("value"))

    pkg_rows = F.concat(
        F.when(F.col("topics").isNull(), F.array(rule("topics_missing", none)))
         .otherwise(F.array().cast("array<struct<rule:string,value:string>>")),
        F.transform(F.filter(F.coalesce("topics", F.array().cast("array<string>")),
                             lambda t: ~F.array_contains(topics, t) | t.isNull()),
                    lambda t: rule("topic_not_allowed", t)),
        F.transform(F.filter(F.coalesce("civic_issues", F.array().cast("array<string>")),
                             lambda t: ~F.array_contains(issues, t) | t.isNull()),
                    lambda t: rule("civic_issue_not_allowed", t)),
    )
    p = packages.select("package_id", none.alias("resource_id"), F.inline(pkg_rows))
    ds = resources.filter(F.col("url_type") == "datastore")
    fmt_bad = F.coalesce(~F.lower("format").isin(*ALLOWED_TABLE_FORMATS), F.lit(True))
    res_rows = F.filter(F.array(
        F.when(fmt_bad, rule("format_not_allowed", F.col("format"))),
        F.when(F.coalesce(F.size("attributes"), F.lit(0)) <= 0, rule("columns_missing", none)),
    ), lambda x: x.isNotNull())
    r = ds.select("package_id", "resource_id", F.inline(res_rows))
    return p.unionByName(r)


# ---------------------------------------------------------------- pipelines

def inventory(packages: DataFrame, resources: DataFrame, configs: DataFrame) -> DataFrame:
    """Resources joined to the pipeline configs that load them.

    Config copies are removed once per config_id. A config naming no resource
    matches every resource of its package; both sides are matched on trimmed,
    lower-cased names. The join key is the package name, so the equi-join
    shuffles on it; configs per package are few, so no key grows hot.
    """
    del packages
    rs = resources.filter((F.col("state") == "active")
                          & ~F.coalesce(F.col("is_datastore_cache_file"), F.lit(False))
                          & (F.col("package_name") != "tags"))
    cfg = (configs.dropDuplicates(["config_id"])
           .select("config_id", F.lower("engine").alias("engine"), "schedule",
                   "config_location", "owner",
                   F.lower(F.trim("package_name")).alias("_pk"),
                   F.lower(F.trim("resource_name")).alias("_rn")))
    r = rs.select("package_name", "resource_id", F.col("name").alias("resource"),
                  F.coalesce("last_modified", "created").alias("last_touched"),
                  F.lower(F.trim("package_name")).alias("_rpk"),
                  F.lower(F.trim("name")).alias("_rrn"))
    cond = (r["_rpk"] == cfg["_pk"]) & (cfg["_rn"].isNull() | (r["_rrn"] == cfg["_rn"]))
    j = r.join(cfg, cond, "left")
    return j.select("package_name", "resource_id", "resource", "config_id", "engine",
                    "schedule", "config_location", "owner", "last_touched")


def etl_inventory(spark: SparkSession, data_dir: str, *,
                  table_dir: str | None = None) -> DataFrame:
    """Which loading pipeline feeds each published resource; unfed ones kept.

    The inventory is published by replacing the table at ``table_dir``.
    """
    inv = inventory(load(spark, data_dir, "packages"), load(spark, data_dir, "resources"),
                    load(spark, data_dir, "etl_configs"))
    table_dir = table_dir or run_folder(spark, "etl_inventory")
    inv.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def package_audit_flags(spark: SparkSession, data_dir: str, *,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per delivery package with one flag column per audit check.

    The checks are computed as long (package, check) findings, unioned and
    pivoted with a fixed list of check names, so the pivot needs no extra pass
    to discover its columns.
    """
    packages = load(spark, data_dir, "packages")
    resources = load(spark, data_dir, "resources")
    extract = load(spark, data_dir, "permit_extract")
    configs = load(spark, data_dir, "etl_configs")
    stale = stale_candidates(packages, as_of).filter("is_stale").select(
        "package_id", F.lit("is_stale").alias("check"))
    empty = (row_counts(resources, extract).filter(F.col("n_rows") == 0)
             .join(resources.select("resource_id", "package_id"), "resource_id")
             .select("package_id", F.lit("has_empty_table").alias("check")))
    outdated = (outdated_export_packages(resources)
                .join(packages.filter(F.col("site") == "delivery")
                      .select(F.col("name").alias("package_name"), "package_id"),
                      "package_name")
                .select("package_id", F.lit("export_outdated").alias("check")))
    inv = inventory(packages, resources, configs)
    fed = (inv.join(resources.select("resource_id", "package_id"), "resource_id")
           .groupBy("package_id")
           .agg(F.count_if(F.col("config_id").isNotNull()).alias("_fed")))
    active_pk = (resources.filter(F.col("state") == "active")
                 .select("package_id").distinct()
                 .join(fed, "package_id", "left")
                 .filter(F.coalesce(F.col("_fed"), F.lit(0)) == 0)
                 .select("package_id", F.lit("no_pipeline").alias("check")))
    checks = ["is_stale", "has_empty_table", "export_outdated", "no_pipeline"]
    findings = stale.unionByName(empty).unionByName(outdated).unionByName(active_pk)
    pivoted = (findings.groupBy("package_id").pivot("check", checks)
               .agg(F.lit(True)))
    delivery = packages.filter(F.col("site") == "delivery").select("package_id", "name")
    j = delivery.join(pivoted, "package_id", "left")
    return j.select("package_id", "name",
                    *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in checks])


# ---------------------------------------------------------------- yearly resources

def newest_yearly_resource(spark: SparkSession, data_dir: str, *,
                           package: str = "rain-gauge-precipitation") -> DataFrame:
    """The newest yearly CSV resource of a package, by the digits in its name."""
    resources = load(spark, data_dir, "resources")
    digits = F.regexp_replace("name", r"[^0-9]", "")
    c = (resources.filter((F.col("package_name") == package) & (F.lower("format") == "csv")
                          & (digits != ""))
         .select("resource_id", "name", digits.cast("decimal(38,0)").alias("_y")))
    top = c.orderBy(F.desc("_y"), F.asc("resource_id")).limit(1)
    return top.select("resource_id", "name", F.col("_y").cast("bigint").alias("year"))
