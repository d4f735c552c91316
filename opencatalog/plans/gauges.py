"""Rain gauge jobs: rainfall channels, high-water mark, incremental yearly loads.

The precipitation table is stored partitioned by year. A load computes the
new readings after the high-water mark and rewrites only the year partitions
from the mark's year to the load time's year, so older years stay byte for
byte intact. The rows of the touched years are materialised in the shared
checkpoint folder before the write, so the job never overwrites a partition
that its own plan is still reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opencatalog.functions.dates import wall_clock
from opencatalog.functions import geometry
from opencatalog.session import cut_lineage, path_exists, run_folder
from opencatalog.tables import load

LOADED_BY = dt.datetime(2024, 7, 1)
DEFAULT_START = dt.datetime(2000, 1, 1)
NOW = dt.datetime(2025, 1, 1)
READING_KEY = ["site_id", "channel_id", "reading_ts", "value"]
STORED_COLUMNS = ["site_id", "name", "latitude", "longitude", "channel_id", "reading_ts",
                  "rainfall", "year"]


def rain_channels(sites: DataFrame) -> DataFrame:
    """Sites with exactly one channel named 'rainfall' (lower-cased, untrimmed)."""
    rain = F.filter("channels", lambda ch: F.lower(ch["name"]) == "rainfall")
    return (sites.withColumn("_rain", rain).filter(F.size("_rain") == 1)
            .select("site_id", "name", "latitude", "longitude",
                    F.col("_rain")[0]["channel_id"].alias("channel_id")))


def rain_channel_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gauge sites whose single rainfall channel is published."""
    return rain_channels(load(spark, data_dir, "gauge_sites"))


def rain_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings on the rainfall channel of a rain-channel site, with site attributes."""
    ch = rain_channels(sites)
    return readings.join(ch, ["site_id", "channel_id"], "inner")


def _stored_rows(df: DataFrame) -> DataFrame:
    return (df.dropDuplicates(READING_KEY)
              .select("site_id", "name", "latitude", "longitude", "channel_id", "reading_ts",
                      F.col("value").alias("rainfall"),
                      F.year("reading_ts").alias("year")))


def loaded_readings(readings: DataFrame, sites: DataFrame,
                    loaded_by: dt.datetime = LOADED_BY) -> DataFrame:
    """Rainfall readings already loaded by ``loaded_by``, counted once."""
    r = rain_readings(readings, sites).filter(
        F.col("received_at") <= wall_clock(loaded_by))
    return _stored_rows(r)


def high_water_mark(stored: DataFrame, default_start: dt.datetime = DEFAULT_START) -> DataFrame:
    latest = F.coalesce(F.max("reading_ts"), wall_clock(default_start))
    return stored.agg(latest.alias("latest")).select(
        "latest", (F.col("latest") + F.expr("INTERVAL 1 SECOND")).alias("next_from"))


def gauge_high_water_mark(spark: SparkSession, data_dir: str, *,
                          loaded_by: dt.datetime = LOADED_BY,
                          default_start: dt.datetime = DEFAULT_START) -> DataFrame:
    """The latest loaded rainfall reading and the start of the next load."""
    stored = loaded_readings(load(spark, data_dir, "gauge_readings"),
                             load(spark, data_dir, "gauge_sites"), loaded_by)
    return high_water_mark(stored, default_start)


def incremental_load(spark: SparkSession, table_dir: str, readings: DataFrame,
                     sites: DataFrame, now: dt.datetime = NOW,
                     default_start: dt.datetime = DEFAULT_START) -> tuple[DataFrame, DataFrame]:
    """Append readings after the stored mark; rewrite only the touched years.

    Returns (new rows, full contents of the rewritten partitions). Nothing is
    written when there are no new rows, so a rerun after success adds nothing.
    """
    stored = spark.read.parquet(table_dir)
    mark = high_water_mark(stored, default_start).collect()[0]
    new = _stored_rows(rain_readings(readings, sites).filter(
        (F.col("reading_ts") >= wall_clock(mark["next_from"]))
        & (F.col("reading_ts") <= wall_clock(now))))
    new = cut_lineage(new)
    if new.limit(1).count() == 0:
        return new, new.limit(0)
    years = list(range(mark["latest"].year, now.year + 1))
    touched = stored.filter(F.col("year").isin(years)).select(*STORED_COLUMNS) \
        .unionByName(new.select(*STORED_COLUMNS))
    touched = cut_lineage(touched)
    (touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("year").parquet(table_dir))
    return new, spark.read.parquet(table_dir).filter(F.col("year").isin(years)) \
        .select(*STORED_COLUMNS)


def _prepared_table(spark: SparkSession, data_dir: str, table_dir: str | None,
                    loaded_by: dt.datetime) -> str:
    table_dir = table_dir or run_folder(spark, "precipitation")
    if not path_exists(spark, table_dir):
        first = loaded_readings(load(spark, data_dir, "gauge_readings"),
                                load(spark, data_dir, "gauge_sites"), loaded_by)
        first.write.partitionBy("year").parquet(table_dir)
    return table_dir


def gauge_rainfall_load(spark: SparkSession, data_dir: str, *,
                        loaded_by: dt.datetime = LOADED_BY, now: dt.datetime = NOW,
                        table_dir: str | None = None) -> DataFrame:
    """New rainfall readings since the high-water mark, appended by year partition."""
    table_dir = _prepared_table(spark, data_dir, table_dir, loaded_by)
    new, _ = incremental_load(spark, table_dir, load(spark, data_dir, "gauge_readings"),
                              load(spark, data_dir, "gauge_sites"), now)
    return new.select(*STORED_COLUMNS)


def rewrite_year_partitions(spark: SparkSession, data_dir: str, *,
                            loaded_by: dt.datetime = LOADED_BY, now: dt.datetime = NOW,
                            table_dir: str | None = None) -> DataFrame:
    """Full contents of the year partitions a load rewrites."""
    table_dir = _prepared_table(spark, data_dir, table_dir, loaded_by)
    _, rewritten = incremental_load(spark, table_dir, load(spark, data_dir, "gauge_readings"),
                                    load(spark, data_dir, "gauge_sites"), now)
    return rewritten


def latest_per_reading(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per site, channel and time: the value received last.

    A partial aggregate (``max_by``), so resent copies are reduced map-side.
    """
    r = rain_readings(readings, sites)
    return (r.groupBy("site_id", "channel_id", "reading_ts")
             .agg(F.max_by("value", "received_at").alias("rainfall"))
             .withColumn("year", F.year("reading_ts")))


def daily_rainfall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall per gauge site and day; negative values are error codes."""
    r = latest_per_reading(load(spark, data_dir, "gauge_readings"),
                           load(spark, data_dir, "gauge_sites"))
    valid = F.col("rainfall").isNotNull() & (F.col("rainfall") >= 0)
    return (r.groupBy("site_id", F.to_date("reading_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("readings"), F.count_if(valid).alias("valid"),
                  F.coalesce(F.sum(F.when(valid, F.col("rainfall"))), F.lit(0.0)).alias("total_mm"),
                  F.max(F.when(valid, F.col("rainfall"))).alias("max_mm")))


EARTH_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere."""
    half = [F.pow(F.sin(F.radians(x - y) / 2), F.lit(2)) for x, y in ((lat_a, lat_b), (lon_a, lon_b))]
    return 2 * EARTH_KM * F.asin(F.sqrt(half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1]))


def gauge_neighbour_check(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Each gauge's monthly mean rainfall beside the median of its ``k`` nearest neighbours', to find faulty gauges.

    Readings are reduced to one row per gauge and month before gauges are compared, so the pairs of a month
    number only as many as the network has gauges, squared.
    """
    sites = load(spark, data_dir, "gauge_sites")
    placed = sites.select("site_id", "latitude", "longitude").dropna()  # NaN counts as missing too
    monthly = (latest_per_reading(load(spark, data_dir, "gauge_readings"), sites)
               .filter((F.col("rainfall") >= 0) & ~F.isnan("rainfall"))
               .groupBy("site_id", F.date_format("reading_ts", "yyyyMM").alias("month"))
               .agg(F.count(F.lit(1)).alias("readings"), F.avg("rainfall").alias("mean_mm"))
               .join(placed, "site_id"))
    a, b = monthly.alias("a"), monthly.alias("b")
    away = distance_km(*(F.col(c) for c in ("a.latitude", "a.longitude", "b.latitude", "b.longitude")))
    order = Window.partitionBy("site_id", "month").orderBy("away", "other")
    near = (a.join(b, "month").filter("a.site_id <> b.site_id")
            .select("a.site_id", "month", F.col("b.site_id").alias("other"), F.col("b.mean_mm").alias("other_mm"),
                    away.alias("away"))
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
            .groupBy("site_id", "month").agg(F.count(F.lit(1)).cast("int").alias("neighbours"),
                                             F.median("other_mm").alias("neighbour_mm")))
    return monthly.join(near, ["site_id", "month"], "left").select(
        "site_id", "month", "readings", "mean_mm", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        "neighbour_mm", (F.col("mean_mm") / F.nullif("neighbour_mm", F.lit(0.0))).alias("ratio"))


def overlay(locations: DataFrame, statuses: DataFrame, on: str) -> DataFrame:
    """Inner join of statuses onto locations; status columns win name clashes."""
    shared = [c for c in locations.columns if c in statuses.columns and c != on]
    left = locations.drop(*shared)
    return left.join(statuses, on, "inner")


def site_status_overlay_rows(sites: DataFrame, statuses: DataFrame) -> DataFrame:
    """Site locations overlaid with live status and a point geometry."""
    loc = sites.select("site_id", "name", "latitude", "longitude")
    j = overlay(loc, statuses, "site_id")
    return j.select("site_id", "name", "latitude", "longitude", "last_seen", "status",
                    geometry.point(F.col("longitude"), F.col("latitude")).alias("geometry"))


def extremes(rain: DataFrame, durations: tuple[int, ...]) -> DataFrame:
    """Heaviest rainfall per site, year and duration in minutes, from one row per site and time.

    Time is cut into blocks, and readings within the longest duration before a block's start are
    copied into it, so a window never spans more than one block of a site.
    """
    minute = 60_000_000
    longest = max(durations) * minute
    length = max(30 * 1440 * minute, longest)
    at = F.unix_micros(F.col("reading_ts").cast("timestamp"))
    block = F.floor(F.col("at") / length)
    spread = (rain.withColumn("at", at).withColumn("own", block)
              .withColumn("block", F.explode(F.array_distinct(F.array(
                  "own", F.floor((F.col("at") + longest) / length))))))
    depths = {f"d{d}": F.sum("rainfall").over(Window.partitionBy("site_id", "block").orderBy("at")
                                             .rangeBetween(1 - d * minute, 0)) for d in durations}
    best = (spread.withColumns(depths).filter("own = block").groupBy("site_id", F.year("reading_ts").alias("year"))
            .agg(*(f(d).alias(f"{name}_{d}") for d in depths
                   for name, f in (("max", F.max), ("at", lambda c: F.max_by("reading_ts", c))))))
    return best.select("site_id", "year", F.inline(F.array(*(
        F.struct(F.lit(d).alias("duration_min"), F.col(f"max_d{d}").alias("max_mm"),
                 F.col(f"at_d{d}").alias("ended_at")) for d in durations))))


def rainfall_extremes(spark: SparkSession, data_dir: str, *,
                      durations: tuple[int, ...] = (5, 15, 60, 360, 1440)) -> DataFrame:
    """Each gauge's heaviest rainfall per year over standard durations, resent readings counted once."""
    readings = rain_readings(load(spark, data_dir, "gauge_readings"), load(spark, data_dir, "gauge_sites"))
    latest = readings.groupBy("site_id", "channel_id", "reading_ts").agg(
        F.max_by("value", "received_at").alias("rainfall"))
    return extremes(latest.filter("rainfall >= 0 AND NOT isnan(rainfall)"), durations)
