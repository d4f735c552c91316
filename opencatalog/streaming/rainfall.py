"""Rainfall table kept current from the readings feed read as a stream.

Each micro-batch is merged by key (site, channel, reading time) into the
year-partitioned table: for the years a batch touches, the stored rows and
the batch are reduced to the row received last per key, materialised in the
shared checkpoint folder, and written back with dynamic partition overwrite.
Late readings are merged, not dropped. Replaying a batch gives the same
table, so the foreachBatch sink is idempotent and a restart from the stream
checkpoint neither loses nor duplicates readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.plans.gauges import rain_channels
from opencatalog.session import cut_lineage, path_exists, run_folder
from opencatalog.streaming.feed import FILES_PER_BATCH, read_feed
from opencatalog.tables import load

KEY = ["site_id", "channel_id", "reading_ts"]
READING_SCHEMA = ("site_id bigint, channel_id bigint, reading_ts timestamp_ntz, value double, "
                  "received_at timestamp_ntz")


def latest_by_key(df: DataFrame) -> DataFrame:
    return (df.groupBy(*KEY)
              .agg(F.max_by(F.struct("value", "received_at"), "received_at").alias("_r"))
              .select(*KEY, F.col("_r.value").alias("value"),
                      F.col("_r.received_at").alias("received_at"))
              .withColumn("year", F.year("reading_ts")))


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame) -> None:
    """Upsert one micro-batch into the yearly partitioned table."""
    incoming = cut_lineage(latest_by_key(batch))
    years = [r["year"] for r in incoming.select("year").distinct().collect()]
    if not years:
        return
    merged = incoming
    if path_exists(spark, table_dir):
        stored = spark.read.parquet(table_dir).filter(F.col("year").isin(years)).select(
            *KEY, "value", "received_at")
        merged = latest_by_key(stored.unionByName(incoming.drop("year")))
    merged = cut_lineage(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("year").parquet(table_dir))


def run_stream(spark: SparkSession, source: str, sites: DataFrame, table_dir: str,
               checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Process every file now in ``source`` and stop (``availableNow``)."""
    rain = rain_channels(sites).select("site_id", "channel_id")
    feed = read_feed(spark, source, READING_SCHEMA, max_files_per_trigger)
    on_rain = feed.join(rain, ["site_id", "channel_id"], "inner")
    query = (on_rain.writeStream
             .foreachBatch(lambda batch, _id: merge_batch(spark, table_dir, batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def published(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(
        *KEY, F.col("value").alias("rainfall"), F.col("year").cast("int").alias("year"))


def gauge_rainfall_stream(spark: SparkSession, data_dir: str, *, source: str | None = None,
                          root: str | None = None) -> DataFrame:
    """The published rainfall table after the whole readings feed has arrived.

    ``source`` is the folder the feed lands in (by default the readings
    table in ``data_dir``); ``root`` holds the table and the checkpoint.
    """
    root = root or run_folder(spark, "rainfall_stream")
    run_stream(spark, source or f"{data_dir.rstrip('/')}/gauge_readings.parquet",
               load(spark, data_dir, "gauge_sites"), f"{root}/table", f"{root}/checkpoint")
    return published(spark, f"{root}/table")
