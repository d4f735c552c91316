"""Session settings and the shared folder where jobs write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock timestamps are kept without a zone
# and read in UTC so that no daylight-saving gap shifts a value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write published tables, snapshots and stream checkpoints below it,
    so every executor can reach them and they survive the loss of any
    executor. A session without the setting cannot run the writing jobs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/opencatalog/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where a plan would otherwise grow with every loop iteration; a
    reliable checkpoint survives executor loss, unlike a local one.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/opencatalog/checkpoints")
    return df.checkpoint(eager=True)


def free_shuffles(spark: SparkSession) -> None:
    """Have the session delete a query's shuffle files when the query ends, not when Spark next collects garbage.

    For jobs of many steps, each stored before the next one: their shuffles would otherwise pile up on the
    executors' disks. A query that is run again works its shuffles out anew.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several part files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Modules whose functions run inside tasks (grouped pandas steps, Arrow
    batch readers) call this at import, so executors need not have the
    package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
