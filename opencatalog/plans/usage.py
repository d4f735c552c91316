"""How the published datasets are used: views, downloads and API calls, and what is viewed together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opencatalog.functions.dates import wall_clock
from opencatalog.plans.feeds import usage_counts
from opencatalog.plans.traffic import DOWNLOAD_HOST, PORTAL, labeled_hits, normalized_page, unique_hits
from opencatalog.tables import load


def published(packages: DataFrame, portal: str = PORTAL) -> DataFrame:
    """Published packages with the address of their page."""
    return packages.filter("site = 'delivery' AND state = 'active'").select(
        "package_id", "name", F.concat(F.lit(f"{portal}/dataset/"), "name", F.lit("/")).alias("page"))


def dataset_usage_report(spark: SparkSession, data_dir: str, *, start: dt.datetime = dt.datetime(2024, 1, 1),
                         end: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Views, downloads, visitors and API calls of each published dataset, unused ones included.

    Hits are first summed per dataset and visitor, so visitors are counted without gathering them.
    """
    datasets = published(load(spark, data_dir, "packages"))
    hits = unique_hits(load(spark, data_dir, "web_hits").filter(
        F.col("hit_type").isin("view", "download") & (F.col("ts") >= wall_clock(start))
        & (F.col("ts") < wall_clock(end))), ["visitor_id", "ts", "hit_type", "page_url", "link_url"])
    viewed = hits.filter("hit_type = 'view'").withColumn("page", normalized_page(F.col("page_url"))) \
        .join(datasets, "page")
    fetched = hits.filter((F.col("hit_type") == "download") & F.startswith("link_url", F.lit(f"{DOWNLOAD_HOST}/"))) \
        .withColumn("package_id", F.try_element_at(F.split("link_url", "/"), F.lit(3))) \
        .join(datasets.select("package_id"), "package_id")
    columns = ["package_id", "visitor_id", "hit_type", F.to_date("ts").alias("day")]
    by_hits = (viewed.select(*columns).unionByName(fetched.select(*columns))
               .groupBy("package_id", "visitor_id")
               .agg(F.count_if(F.col("hit_type") == "view").alias("views"),
                    F.count_if(F.col("hit_type") == "download").alias("downloads"), F.max("day").alias("day"))
               .groupBy("package_id")
               .agg(F.sum("views").alias("views"), F.sum("downloads").alias("downloads"),
                    F.count("visitor_id").alias("visitors"), F.max("day").alias("hit_day")))
    day = F.col("log_date").cast("timestamp_ntz")
    calls = (usage_counts(load(spark, data_dir, "api_usage"))
             .filter((F.col("kind") == "pid") & (day >= wall_clock(start)) & (day < wall_clock(end)))
             .groupBy("id").agg(F.sum("count").alias("count"), F.max("log_date").alias("log_date")))
    by_calls = (datasets.select("package_id", F.explode(F.array_distinct(F.array("package_id", "name"))).alias("id"))
                .join(calls, "id").groupBy("package_id")
                .agg(F.sum("count").alias("api_calls"), F.max("log_date").alias("call_day")))
    return (datasets.join(by_hits, "package_id", "left").join(by_calls, "package_id", "left")
            .select("package_id", "name", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                                            for c in ("views", "downloads", "visitors", "api_calls")),
                    F.greatest("hit_day", "call_day").alias("last_used")))


def dead_links(spark: SparkSession, data_dir: str, *, start: dt.datetime = dt.datetime(2024, 1, 1),
               end: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Dataset pages and files that were asked for in a period though they are gone, and who links to them.

    A page is live while a published package has its name, a file while an active resource has its id.
    """
    hits = unique_hits(load(spark, data_dir, "web_hits").filter(
        F.col("hit_type").isin("view", "download") & (F.col("ts") >= wall_clock(start))
        & (F.col("ts") < wall_clock(end))), ["visitor_id", "ts", "hit_type", "page_url", "link_url", "referrer"])
    page, site = normalized_page(F.col("page_url")), f"{PORTAL}/dataset/"
    target = (F.when((F.col("hit_type") == "view") & page.startswith(site),
                     F.split_part(F.substr(page, F.lit(len(site) + 1)), F.lit("/"), F.lit(1)))
              .when((F.col("hit_type") == "download") & F.col("link_url").startswith(f"{DOWNLOAD_HOST}/"),
                    F.split_part("link_url", F.lit("/"), F.lit(5))))
    asked = hits.withColumns({"kind": F.when(F.col("hit_type") == "view", "page").otherwise("file"), "target": target})
    live = published(load(spark, data_dir, "packages")).select(F.lit("page").alias("kind"), F.col("name").alias("target")) \
        .unionAll(load(spark, data_dir, "resources").filter("state = 'active'").select(F.lit("file"), "resource_id"))
    return (asked.filter("target <> ''").join(live, ["kind", "target"], "left_anti").groupBy("kind", "target")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors"),
                 F.max("ts").alias("last_hit"), F.array_sort(F.collect_set("referrer")).alias("referrers")))


def related_datasets(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """The ``k`` datasets most often viewed in the same session as each dataset.

    A session has a limited number of hits, and sessions that view the same datasets are
    counted before their pairs are formed, so a popular pair costs little.
    """
    pages = published(load(spark, data_dir, "packages")).select("name", "page").distinct()
    sets = (labeled_hits(spark, data_dir).filter("hit_type = 'view'")
            .withColumn("page", normalized_page(F.col("page_url"))).join(pages, "page")
            .groupBy("visitor_id", "session_no").agg(F.array_sort(F.collect_set("name")).alias("names"))
            .filter(F.size("names") > 1).groupBy("names").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("names", "n", F.posexplode("names").alias("i", "a"))
             .select("n", "a", F.explode(F.expr("slice(names, i + 2, size(names))")).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("shared")))
    both = pairs.select(F.col("a").alias("name"), F.col("b").alias("related"), "shared").unionByName(
        pairs.select(F.col("b").alias("name"), F.col("a").alias("related"), "shared"))
    order = Window.partitionBy("name").orderBy(F.desc("shared"), "related")
    return both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("name", "rank", "related", "shared")
