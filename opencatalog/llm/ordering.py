"""Gapless positions and running sums per key, without one task per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def add_positions(rows: DataFrame, key: str, order: list[Column], size: str,
                  n_rows: int, position: str = "position", before: str = "before") -> DataFrame:
    """Number the rows of each ``key`` from 0 and sum the ``size`` of the rows before each.

    Rows are dealt into hashed buckets inside each key, numbered there, and
    shifted by the totals of the earlier buckets, so that a key with most of
    the rows is still spread over many tasks. The order is by bucket, then by
    ``order``: reproducible, but not the order of ``order`` alone. ``n_rows``
    is the row count, from which the number of buckets follows. ``order``
    must tell rows apart for the numbering to be reproducible; exact ties are
    numbered in any order, still without gaps.
    """
    buckets = max(1024, n_rows // ROWS_PER_BUCKET)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.partitionBy("_key").orderBy("_tot_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = (rows.groupBy(F.col(key).alias("_key"), F.col("_bucket").alias("_tot_bucket"))
              .agg(F.count(F.lit(1)).alias("_n"), F.sum(size).alias("_s"))
              .select("_key", "_tot_bucket",
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
                      F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s_before")))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    numbered = (rows
                .withColumn("_rank", F.row_number().over(inside) - 1)
                .withColumn("_sum", F.sum(size).over(
                    inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)))
    return (numbered
            .join(totals, numbered[key].eqNullSafe(totals["_key"])
                  & (numbered["_bucket"] == totals["_tot_bucket"]))
            .withColumn(position, F.col("_rank") + F.col("_n_before"))
            .withColumn(before, F.col("_sum") + F.col("_s_before"))
            .drop("_bucket", "_key", "_tot_bucket", "_n_before", "_s_before", "_rank", "_sum"))


def in_written_order(docs: DataFrame) -> DataFrame:
    """``docs`` in the order in which one job wrote them to Parquet files, numbered from 0 in ``place``.

    A reader hands files to tasks by size, so the order is taken from the number in each
    file's name and the row's index in the file.
    """
    rows = docs.drop("place").withColumns({"_file": F.col("_metadata.file_name"),
                                           "_index": F.col("_metadata.row_index")})
    earlier = Window.orderBy(F.regexp_extract("_file", r"part-(\d+)", 1).cast("bigint"), "_file").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).select(
        "_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return (rows.join(starts, "_file").withColumn("place", F.col("_start") + F.col("_index"))
            .drop("_file", "_index", "_start").repartitionByRange("place").sortWithinPartitions("place"))
