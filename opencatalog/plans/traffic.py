"""Portal usage reports computed from raw web hits.

Rows sharing a hit_id are resent copies of one hit; every report first keeps
one row per hit_id (a shuffle on the uniformly spread hit id). Reports are
grouped aggregates with partial (map-side) aggregation, so the busy home page
and crawler visitors are reduced before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opencatalog.functions.dates import wall_clock
from opencatalog.operators import sessions as sess
from opencatalog.operators.periods import missing_periods
from opencatalog.session import run_folder
from opencatalog.tables import load

PORTAL = "https://portal.example.org"
DOWNLOAD_HOST = "files.portal.example.org"
DIMENSIONS = ["browser", "os", "device", "screen", "country", "city", "referrer", "hour"]


def unique_hits(hits: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per hit_id, keeping ``columns`` (hit_id always included).

    Rows sharing a hit_id are exact copies of one hit, so a plain ``distinct``
    over the needed columns removes them. Unlike ``dropDuplicates`` on the
    id, which keeps the other columns with ``first`` and so sort-aggregates
    every hit, ``distinct`` makes all kept columns grouping keys and stays a
    hash aggregate, pre-reduced on the map side.
    """
    cols = ["hit_id"] + [c for c in (columns or hits.columns) if c != "hit_id"]
    return hits.select(*cols).distinct()


def month_of(c: str = "ts") -> Column:
    return F.date_format(F.col(c), "yyyyMM")


def normalized_page(c: Column) -> Column:
    """Page URL cut before any '?', with '/' appended when missing; case kept."""
    base = F.split(c, r"\?", 2).getItem(0)
    return F.when(base.endswith("/"), base).otherwise(F.concat(base, F.lit("/")))


def labeled_hits(spark: SparkSession, data_dir: str, **limits) -> DataFrame:
    hits = unique_hits(load(spark, data_dir, "web_hits"),
                       ["hit_id", "visitor_id", "ts", "hit_type", "page_url"])
    return sess.label_sessions(hits, **limits)


def sessionize_hits(spark: SparkSession, data_dir: str, **limits) -> DataFrame:
    """Each visitor's hits grouped into sessions (30 idle minutes, 2 hours, 5,000 hits)."""
    return sess.sessions(labeled_hits(spark, data_dir, **limits))


# ---------------------------------------------------------------- page metrics

def page_metrics_from(labeled: DataFrame) -> DataFrame:
    """Monthly per-page usage from hits labelled with sessions."""
    seconds = (F.unix_micros(F.col("session_end").cast("timestamp"))
               - F.unix_micros(F.col("session_start").cast("timestamp"))) / F.lit(1e6)
    by_session = (labeled.filter(F.col("hit_type") == "view")
                  .groupBy(month_of().alias("month"), normalized_page(F.col("page_url")).alias("page"),
                           "visitor_id", "session_no")
                  .agg(F.count(F.lit(1)).alias("_v"), (F.max("session_views") == 1).alias("bounced"),
                       F.max(seconds).alias("_seconds")))
    agg = by_session.groupBy("month", "page").agg(
        F.sum("_v").alias("views"), F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("visitor_id").alias("users"),
        F.count_if("bounced").alias("_bounced"),
        F.avg(F.when(~F.col("bounced"), F.col("_seconds"))).alias(
            "avg_session_duration_sec"))
    return agg.select(
        "month", "page", "sessions", "users", "views",
        (F.col("views") / F.col("sessions")).alias("views_per_session"),
        (F.lit(100.0) * F.col("_bounced") / F.col("sessions")).alias("bounce_rate"),
        "avg_session_duration_sec")


def page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly per-page sessions, users, views, bounce rate and mean duration."""
    return page_metrics_from(labeled_hits(spark, data_dir))


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page starts and ends a session's viewing, per month."""
    labeled = labeled_hits(spark, data_dir)
    order = F.struct(F.col("ts"), F.col("hit_id"))
    per = (labeled.groupBy("visitor_id", "session_no")
           .agg(F.min("ts").alias("_start"),
                F.min_by(F.when(F.col("hit_type") == "view", F.col("page_url")),
                         F.when(F.col("hit_type") == "view", order)).alias("_entry"),
                F.max_by(F.when(F.col("hit_type") == "view", F.col("page_url")),
                         F.when(F.col("hit_type") == "view", order)).alias("_exit"))
           .filter(F.col("_entry").isNotNull()))
    month = F.date_format("_start", "yyyyMM")
    entries = per.groupBy(month.alias("month"), normalized_page(F.col("_entry")).alias("page")) \
        .agg(F.count(F.lit(1)).alias("entries"))
    exits = per.groupBy(month.alias("month"), normalized_page(F.col("_exit")).alias("page")) \
        .agg(F.count(F.lit(1)).alias("exits"))
    j = entries.join(exits, ["month", "page"], "full_outer")
    return j.select("month", "page", F.coalesce("entries", F.lit(0)).alias("entries"),
                    F.coalesce("exits", F.lit(0)).alias("exits"))


def page_users_approx(spark: SparkSession, data_dir: str, *, lg_config_k: int = 14) -> DataFrame:
    """Distinct users per page and month from mergeable HLL sketches.

    The DataSketches HLL aggregate keeps exact coupon lists for small groups
    and switches to HLL registers (relative standard error about
    ``1.04 / sqrt(2**lg_config_k)``, 0.8 % at the default) for large ones, so
    every row stays well within 5 %. Sketches merge map-side, so no
    per-visitor shuffle happens; repeated rows hash to the same coupon.
    """
    hits = load(spark, data_dir, "web_hits").filter(F.col("hit_type") == "view")
    sketches = (hits.groupBy(month_of().alias("month"),
                             normalized_page(F.col("page_url")).alias("page"))
                .agg(F.hll_sketch_agg("visitor_id", lg_config_k).alias("_sketch")))
    return sketches.select("month", "page", F.greatest(F.hll_sketch_estimate("_sketch"), F.lit(1))
                           .cast("bigint").alias("users_approx"))


# ---------------------------------------------------------------- breakdowns

def dimension_value(dimension: str) -> Column:
    if dimension == "hour":
        return F.hour("ts").cast("string")
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}")
    return F.col(dimension).cast("string")


def ranked_breakdown_rows(hits: DataFrame, dimension: str = "browser",
                          cap: int | None = 250) -> DataFrame:
    """Views per month and dimension value, ranked within the month, up to ``cap``.

    The rank filter stands alone on its window, so Spark applies a partial
    per-month limit before the shuffle (``WindowGroupLimit``) and no month's
    long tail of values reaches a single task; month totals are a separate
    aggregate joined back.
    """
    needed = ["ts", "hit_type"] + ([] if dimension == "hour" else [dimension])
    views = unique_hits(hits, needed).filter(F.col("hit_type") == "view")
    counts = (views.groupBy(month_of().alias("month"), dimension_value(dimension).alias("value"))
              .agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("month").orderBy(F.desc("views"), F.asc_nulls_last("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if cap is not None:
        ranked = ranked.filter(F.col("rank") <= cap)
    totals = counts.groupBy("month").agg(F.sum("views").alias("month_total"))
    return ranked.join(totals, "month").select("month", "value", "views", "rank", "month_total")


def ranked_breakdown(spark: SparkSession, data_dir: str, *, dimension: str = "browser",
                     cap: int = 250, report_dir: str | None = None) -> DataFrame:
    """One traffic dimension ranked per month by views, capped, with the month's total.

    The report is written with one partition per period and report.
    """
    out = ranked_breakdown_rows(load(spark, data_dir, "web_hits"), dimension, cap)
    report_dir = report_dir or run_folder(spark, "web_reports")
    (out.withColumn("period", F.col("month")).withColumn("report", F.lit(dimension))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("period", "report").parquet(report_dir))
    return out


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct visitors by weekday (1 = Monday), hour and hit type."""
    hits = unique_hits(load(spark, data_dir, "web_hits"), ["ts", "hit_type", "visitor_id"])
    return (hits.groupBy((F.weekday("ts") + 1).cast("int").alias("weekday"),
                         F.hour("ts").cast("int").alias("hour"), "hit_type")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("visitor_id").alias("visitors")))


def new_vs_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per month seen for the first time, and those back from an earlier month."""
    hits = load(spark, data_dir, "web_hits")
    pairs = hits.groupBy("visitor_id", month_of().alias("month")).agg(F.lit(1).alias("_x"))
    first = pairs.withColumn("_first", F.min("month").over(Window.partitionBy("visitor_id")))
    return first.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("_first")).alias("new_visitors"),
        F.count_if(F.col("month") > F.col("_first")).alias("returning_visitors"))


# ---------------------------------------------------------------- downloads

def file_clicks(hits: DataFrame, packages: DataFrame,
                download_host: str = DOWNLOAD_HOST) -> DataFrame:
    d = unique_hits(hits, ["ts", "hit_type", "link_url"]).filter(
        (F.col("hit_type") == "download") & F.col("link_url").isNotNull())
    counts = d.groupBy(month_of().alias("month"), F.col("link_url").alias("url")).agg(
        F.count(F.lit(1)).alias("clicks"))
    on_host = F.startswith(F.col("url"), F.lit(download_host + "/"))
    parts = F.split(F.col("url"), "/", -1)
    enriched = counts.select(
        "month", "url", "clicks",
        F.when(on_host, F.try_element_at(parts, F.lit(3))).alias("_pid"),
        F.when(on_host, F.element_at(parts, -1)).alias("file_name"))
    names = packages.select(F.col("package_id").alias("_pid"), F.col("name").alias("package_name"))
    return enriched.join(names, "_pid", "left").select("month", "url", "clicks", "package_name",
                                                      "file_name")


def file_url_clicks(spark: SparkSession, data_dir: str, *,
                    download_host: str = DOWNLOAD_HOST) -> DataFrame:
    """Monthly download clicks per file link, naming package and file on the download host."""
    return file_clicks(load(spark, data_dir, "web_hits"), load(spark, data_dir, "packages"),
                       download_host)


def package_downloads_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly file downloads per catalogue package."""
    c = file_url_clicks(spark, data_dir).filter(F.col("package_name").isNotNull())
    return c.groupBy("month", "package_name").agg(F.sum("clicks").alias("downloads"),
                                                  F.count_distinct("file_name").alias("files"))


# ---------------------------------------------------------------- freshness x popularity

def stale_popular_datasets(spark: SparkSession, data_dir: str, *,
                           as_of: dt.datetime = dt.datetime(2025, 1, 1), window_days: int = 90,
                           k: int = 10, portal: str = PORTAL) -> DataFrame:
    """Stale datasets ranked by recent views of their pages."""
    from opencatalog.plans.catalogue import stale_candidates

    stale = stale_candidates(load(spark, data_dir, "packages"), as_of).filter("is_stale")
    start = as_of - dt.timedelta(days=window_days)
    views = (load(spark, data_dir, "web_hits")
             .filter((F.col("hit_type") == "view")
                     & (F.col("ts") >= wall_clock(start))
                     & (F.col("ts") < wall_clock(as_of)))
             .select(normalized_page(F.col("page_url")).alias("page"), "hit_id")
             .groupBy("page").agg(F.count_distinct("hit_id").alias("recent_views")))
    pages = stale.select("name", F.col("refresh_rate").alias("rate"), "days",
                         F.concat(F.lit(portal + "/dataset/"), F.col("name"), F.lit("/"))
                         .alias("page"))
    j = pages.join(views, "page", "left").withColumn(
        "recent_views", F.coalesce("recent_views", F.lit(0)).cast("bigint"))
    return (j.orderBy(F.desc("recent_views"), F.desc("days"), F.asc("name")).limit(k)
             .select("name", "rate", "days", "recent_views"))


# ---------------------------------------------------------------- incremental load

def portal_usage_load(spark: SparkSession, data_dir: str, *,
                      last_end: dt.date = dt.date(2023, 12, 31),
                      as_of: dt.datetime = dt.datetime(2025, 1, 1),
                      history_dir: str | None = None) -> DataFrame:
    """Compute only missing completed months of page metrics and append them.

    Each month is its own partition of the history (dynamic overwrite, so a
    rerun of a month replaces only that month). The loaded high-water mark
    advances only after the write succeeds, and the file-URL-clicks report
    is loaded for the same months.
    """
    periods = missing_periods(spark, "month", last_end, as_of)
    labels = [r["label"] for r in periods.select("label").collect()]
    history_dir = history_dir or run_folder(spark, "portal_usage")
    if not labels:
        return page_metrics_from(labeled_hits(spark, data_dir)).limit(0)
    metrics = page_metrics_from(labeled_hits(spark, data_dir)).filter(F.col("month").isin(labels))
    (metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("month").parquet(f"{history_dir}/page_metrics"))
    clicks = file_url_clicks(spark, data_dir).filter(F.col("month").isin(labels))
    (clicks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("month").parquet(f"{history_dir}/file_url_clicks"))
    mark = periods.agg(F.max("end").alias("loaded_through"))
    mark.write.mode("overwrite").parquet(f"{history_dir}/high_water_mark")
    stored = (spark.read.parquet(f"{history_dir}/page_metrics")
              .withColumn("month", F.col("month").cast("string"))
              .filter(F.col("month").isin(labels)))
    return stored.select("month", "page", "sessions", "users", "views", "views_per_session",
                         "bounce_rate", "avg_session_duration_sec")
