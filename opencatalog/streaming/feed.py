"""Tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opencatalog.session import is_folder

FILES_PER_BATCH = 1000


def read_feed(spark: SparkSession, source: str, schema: str,
              max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of ``source``, a folder of part files or a single file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, source):
        return reader.parquet(source)
    # A file stream watches folders; pick the one file in its own.
    folder, _, name = source.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)
