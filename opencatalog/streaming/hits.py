"""Daily hit counts kept current from the hit feed read as a stream.

Resent copies of a hit share its hit_id and all else, and may come at any time. So the ids already
counted are kept, and of each micro-batch only hits with new ids are added to the counts, however late they are.

The ids lie in runs of files sorted by day, so that a batch reads only the days it holds. A batch adds one run, and runs
are merged while the one before isn't over twice as large: their number grows with the logarithm
of the hits, and an id is rewritten as rarely. The counts, a few rows a day, are rewritten whole.

A small state names the runs and the counts that belong together. There are two places for it, used in turn, so the state that
a batch starts from is still there when the batch is replayed after a stop, and gives the same
result again. Folders that neither state names are left over and may be removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.session import path_exists, run_folder
from opencatalog.streaming.feed import FILES_PER_BATCH, read_feed

HIT_SCHEMA = ("hit_id bigint, visitor_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
              "hit_type string, page_url string, link_url string, referrer string, "
              "browser string, os string, device string, screen string, country string, "
              "city string")
IDS = "hit_id bigint, day date, hit_type string"
DAILY = "day date, hit_type string, hits bigint"
STATE = "batch bigint, runs array<struct<name: string, hits: bigint>>, daily string"


def state_before(spark: SparkSession, root: str, batch_id: int | None = None) -> tuple[list[tuple[str, int]], str | None]:
    """The runs of ids, oldest first, and the counts that a batch starts from; the newest ones without a batch."""
    places = [p for p in (f"{root}/state/0", f"{root}/state/1") if path_exists(spark, f"{p}/_SUCCESS")]
    states = spark.read.schema(STATE).parquet(*places).collect() if places else []
    found = max((s for s in states if batch_id is None or s["batch"] < batch_id), key=lambda s: s["batch"], default=None)
    return ([tuple(r) for r in found["runs"]], found["daily"]) if found else ([], None)


def write_run(hits: DataFrame, root: str) -> tuple[str, int]:
    """Store ids as a run; its name and size."""
    name = uuid.uuid4().hex
    hits.sortWithinPartitions("day").write.parquet(f"{root}/ids/{name}")
    return name, hits.sparkSession.read.schema(IDS).parquet(f"{root}/ids/{name}").count()


def apply_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add the hits of the batch whose ids no earlier batch had."""
    def ids(*names: str) -> DataFrame:
        return spark.read.schema(IDS).parquet(*[f"{root}/ids/{n}" for n in names])

    runs, daily = state_before(spark, root, batch_id)
    run = write_run(batch.select("hit_id", F.to_date("ts").alias("day"), "hit_type").distinct(), root)
    if runs and run[1]:
        days = ids(run[0]).agg(F.min("day"), F.max("day")).first()
        seen = ids(*[name for name, _ in runs]).filter(F.col("day").between(*days) | F.col("day").isNull())
        run = write_run(ids(run[0]).join(seen, "hit_id", "left_anti"), root)
    if run[1]:
        counts = ids(run[0]).groupBy("day", "hit_type").agg(F.count(F.lit(1)).alias("hits"))
        if daily:
            counts = counts.unionAll(spark.read.schema(DAILY).parquet(f"{root}/daily/{daily}")).groupBy(
                "day", "hit_type").agg(F.sum("hits").alias("hits"))
        daily = uuid.uuid4().hex
        counts.coalesce(1).write.parquet(f"{root}/daily/{daily}")
        merged = [run]
        while runs and runs[-1][1] <= 2 * sum(n for _, n in merged):
            merged.append(runs.pop())
        runs.append(run if len(merged) == 1 else write_run(
            ids(*[name for name, _ in merged]).repartition("hit_id"), root))
    spark.createDataFrame([(batch_id, runs, daily)], STATE).coalesce(1).write.mode("overwrite").parquet(
        f"{root}/state/{batch_id % 2}")


def run_stream(spark: SparkSession, source: str, root: str, *,
               max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Process every file now in ``source`` and stop (``availableNow``)."""
    query = (read_feed(spark, source, HIT_SCHEMA, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, batch_id: apply_batch(spark, root, batch, batch_id))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    daily = state_before(spark, root)[1]
    return spark.read.schema(DAILY).parquet(f"{root}/daily/{daily}") if daily else spark.createDataFrame([], DAILY)


def hits_daily_stream(spark: SparkSession, data_dir: str, *, source: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Daily hits per hit type after the whole feed has arrived."""
    root = root or run_folder(spark, "hits_stream")
    run_stream(spark, source or f"{data_dir.rstrip('/')}/web_hits.parquet", root)
    return daily_counts(spark, root)
