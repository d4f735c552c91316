"""Loading the input tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opencatalog.session import configure


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
