"""Publishing tables safely without a table format.

A published table is a folder holding immutable snapshots and a small
version log::

    <table>/snapshots/<version>/   Parquet data of one version
    <table>/_log/                  one row per change: version, path, action,
                                   fingerprint, rows, published_at, data_date

``data_date`` is the date that a version's data are from, by which it can be read
and restored later. The current version is the newest log row. Replacing writes a new snapshot and
appends a log row, so readers of the old snapshot are never disturbed, a
failed write leaves the log untouched (the old table stays current), and
restoring is one more log row pointing at an earlier snapshot. A drop is a
log row without a path. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.operators.fingerprint import fingerprint_table
from opencatalog.session import path_exists
from opencatalog.sources.files import read_geojson

FEATURES_PER_FILE = 10_000
LOG_SCHEMA = ("seq bigint, version string, path string, action string, fingerprint string, "
              "n_rows bigint, published_at timestamp_ntz, data_date string")


def _log_path(table: str) -> str:
    return f"{table}/_log"


def log(spark: SparkSession, table: str) -> DataFrame:
    """The table's version log, empty when the table was never published."""
    if not path_exists(spark, _log_path(table)):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(_log_path(table))


def current_entry(spark: SparkSession, table: str):
    """The newest log row, or None."""
    rows = log(spark, table).orderBy(F.desc("seq")).limit(1).collect()
    return rows[0] if rows else None


def exists(spark: SparkSession, table: str) -> bool:
    entry = current_entry(spark, table)
    return entry is not None and entry["path"] is not None


def entry_as_of(spark: SparkSession, table: str, date: str):
    """The log row of the newest version whose data are from ``date`` or before, or None."""
    rows = (log(spark, table).filter(F.col("path").isNotNull() & (F.col("data_date") <= date))
            .orderBy(F.desc("data_date"), F.desc("seq")).limit(1).collect())
    return rows[0] if rows else None


def read(spark: SparkSession, table: str, as_of: str | None = None) -> DataFrame:
    """The current version of a published table, or the one of a date; fails when there is none."""
    entry = current_entry(spark, table) if as_of is None else entry_as_of(spark, table, as_of)
    if entry is None or entry["path"] is None:
        raise FileNotFoundError(f"table {table} does not exist" + (f" as of {as_of}" if as_of else ""))
    return spark.read.parquet(entry["path"])


def _append_log(spark: SparkSession, table: str, version: str, path: str | None, action: str,
                fingerprint: str | None, n_rows: int | None, data_date: str | None = None) -> None:
    prev = log(spark, table).agg(F.max("seq").alias("s")).collect()[0]["s"]
    seq = 0 if prev is None else prev + 1
    row = [(seq, version, path, action, fingerprint, n_rows,
            dt.datetime.now().replace(microsecond=0), data_date)]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(table))


def nan_to_null(df: DataFrame) -> DataFrame:
    """``df`` with NULL for NaN in its float columns."""
    floats = [f.name for f in df.schema.fields if f.dataType.typeName() in ("float", "double")]
    return df.withColumns({c: F.when(~F.isnan(F.col(f"`{c}`")), F.col(f"`{c}`")) for c in floats}) if floats else df


def write_snapshot(spark: SparkSession, table: str, df: DataFrame) -> tuple[str, str]:
    """Write ``df`` as a new immutable snapshot without NaN; returns (version, path)."""
    version = f"{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{table}/snapshots/{version}"
    nan_to_null(df).write.mode("errorifexists").parquet(path)
    return version, path


def replace(spark: SparkSession, table: str, df: DataFrame, action: str = "replace",
            fingerprint: str | None = None, digest: bool = True,
            expected_rows: int | None = None, data_date: str | None = None) -> dict | None:
    """Publish ``df`` as the table's new current version.

    A caller that already fingerprinted the rows passes the ``fingerprint``, and one
    that never compares versions turns ``digest`` off; the stored row count is then
    read from the Parquet footers only. With ``expected_rows`` a snapshot of another
    size isn't published: the current version stays, and the result is None. ``data_date``
    (yyyy-MM-dd) is the date by which the version can be read and restored later.
    """
    version, path = write_snapshot(spark, table, df)
    stored = spark.read.parquet(path)
    if expected_rows is not None and stored.count() != expected_rows:
        return None
    if fingerprint is None and digest:
        fp = fingerprint_table(stored).collect()[0]
        fingerprint, n_rows = fp["fingerprint"], fp["n_rows"]
    else:
        n_rows = stored.count()
    _append_log(spark, table, version, path, action, fingerprint, n_rows, data_date)
    return {"version": version, "path": path, "fingerprint": fingerprint, "n_rows": n_rows}


def restore_previous(spark: SparkSession, table: str) -> None:
    """Make the version before the current one current again."""
    rows = log(spark, table).orderBy(F.desc("seq")).limit(2).collect()
    if len(rows) < 2:
        raise ValueError(f"table {table} has no earlier version")
    prev = rows[1]
    _append_log(spark, table, prev["version"], prev["path"], "restore",
                prev["fingerprint"], prev["n_rows"], prev["data_date"])


def restore(spark: SparkSession, table: str, as_of: str) -> str | None:
    """Make the version of a date current again; returns the date of its data, None without such a version.

    Later versions stay and can be restored in turn. A snapshot that can't be read in full
    fails before the log changes, so the current version stays.
    """
    entry = entry_as_of(spark, table, as_of)
    if entry is None:
        return None
    found = spark.read.parquet(entry["path"]).count()
    if found != entry["n_rows"]:
        raise ValueError(f"version {entry['version']} of {table} has {found} of its {entry['n_rows']} rows")
    _append_log(spark, table, entry["version"], entry["path"], "restore", entry["fingerprint"], entry["n_rows"],
                entry["data_date"])
    return entry["data_date"]


def clear(spark: SparkSession, table: str, keep_schema: bool = True,
          schema_of: DataFrame | None = None) -> None:
    """Empty the table keeping its schema, or drop it."""
    if keep_schema:
        base = schema_of if schema_of is not None else read(spark, table)
        replace(spark, table, base.limit(0), action="clear")
    else:
        _append_log(spark, table, "dropped", None, "drop", None, None)


def upsert_by_key(spark: SparkSession, table: str, new: DataFrame, key: list[str],
                  order: list[str] | None = None, batch: str | None = None) -> dict:
    """Insert new keys, overwrite existing ones, keep keys absent from ``new``.

    Within ``new`` the row with the largest ``order`` wins per key (a partial
    aggregate). Rows with a NULL key part never match anything and are all
    kept; with a ``batch`` column they replace those of the same batch, so that
    applying it again doesn't repeat them. The merge is an anti join plus a union written as a new snapshot,
    so the snapshot being read is never overwritten.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    cols = new.columns
    if order:
        others = [c for c in cols if c not in key]
        packed = F.struct(*[F.col(f"`{c}`") for c in others])
        ordering = F.struct(*[F.col(c) for c in order])
        last = (new.filter(~null_key).groupBy(*key)
                .agg(F.max_by(packed, ordering).alias("_r")).select(*key, "_r.*"))
        incoming = last.unionByName(new.filter(null_key))
    else:
        incoming = new
    if exists(spark, table):
        current = read(spark, table)
        kept = current.join(incoming.filter(~null_key).select(*key), key, "left_anti")
        if batch:
            again = incoming.select(F.col(batch).alias("_batch")).distinct()
            kept = kept.join(again, null_key & (F.col(batch) == F.col("_batch")), "left_anti")
        merged = kept.unionByName(incoming.select(*current.columns))
    else:
        merged = incoming
    return replace(spark, table, merged, action="upsert", digest=False)


def export_copies(spark: SparkSession, table_df: DataFrame, export_dir: str,
                  formats: tuple[str, ...] = ("csv", "json", "xml")) -> dict[str, str]:
    """Write download copies; publish them only when every format is written.

    Copies go to a fresh staging folder and the pointer table ``current`` is
    replaced only after all writes succeed, so readers never see a partial
    set. XML element names are made valid (see :func:`xml_name`). ``geojson`` gives files of up to
    ``FEATURES_PER_FILE`` features, each a whole FeatureCollection.
    """
    stage = f"{export_dir}/{uuid.uuid4().hex}"
    paths = {f: f"{stage}/{f}" for f in formats}
    if "csv" in paths:
        (table_df.write.option("header", True).option("escape", '"')
                 .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                 .csv(paths["csv"]))
    if "json" in paths:
        table_df.write.option("ignoreNullFields", False).json(paths["json"])
    if "xml" in paths:
        xml_safe = table_df.select(*[F.col(f"`{c}`").alias(xml_name(c)) for c in table_df.columns])
        (xml_safe.write.format("xml").option("rowTag", "row").option("rootTag", "rows")
                 .save(paths["xml"]))
    if "geojson" in paths:
        feature_collections(table_df).write.option("maxRecordsPerFile", 1).text(paths["geojson"])
    pointer = spark.createDataFrame([(stage,)], "stage string")
    pointer.coalesce(1).write.mode("overwrite").parquet(f"{export_dir}/current")
    return paths


def feature_collections(table_df: DataFrame) -> DataFrame:
    """GeoJSON texts that hold all rows as features, ``geometry`` apart from the other columns."""
    others = [F.col(f"`{c}`") for c in table_df.columns if c != "geometry"]
    properties = F.to_json(F.struct(*others), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","properties":'), properties, F.lit(',"geometry":'),
                       F.coalesce("geometry", F.lit("null")), F.lit("}"))
    # numbers rise by one within a task, so a file's features come from one task
    file = F.floor(F.monotonically_increasing_id() / FEATURES_PER_FILE)
    return table_df.select(feature.alias("f"), file.alias("file")).groupBy("file").agg(
        F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join(F.collect_list("f"), ","),
                 F.lit("]}")).alias("value")).select("value")


def current_export(spark: SparkSession, export_dir: str) -> str:
    """The folder of the newest complete set of copies."""
    return spark.read.parquet(f"{export_dir}/current").first()["stage"]


def read_export(spark: SparkSession, fmt: str, path: str, schema) -> DataFrame:
    """Read an export copy back with the table's schema and column names."""
    from pyspark.sql.types import StructField, StructType

    if fmt == "csv":
        # NULL is written as an unquoted empty field and '' as a quoted one;
        # a nullValue no field can hold keeps the two apart on reading.
        return (spark.read.schema(schema).option("nullValue", "\u0001\u0002").option("header", True).option("escape", '"')
                .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(path))
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "xml":
        safe = StructType([StructField(xml_name(f.name), f.dataType, True) for f in schema.fields])
        df = (spark.read.format("xml").option("rowTag", "row")
              .option("ignoreSurroundingSpaces", False).schema(safe).load(path))
        return df.select(*[F.col(f"`{xml_name(f.name)}`").alias(f.name) for f in schema.fields])
    if fmt == "geojson":
        return read_geojson(spark, path, {f.name: f.dataType.simpleString() for f in schema.fields
                                          if f.name != "geometry"}).select(*schema.fieldNames())
    raise ValueError(f"unknown export format {fmt!r}")


def xml_name(name: str) -> str:
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", name)
    if not re.match(r"[A-Za-z_]", safe):
        safe = "_" + safe
    return safe


def diff_tables(old: DataFrame, new: DataFrame) -> dict:
    """Whether two tables differ: row counts, column names, then rows as multisets.

    The cheap checks run first; the row check is ``exceptAll`` both ways, so
    repeated rows count and order does not.
    """
    if old.columns != new.columns:
        return {"changed": True, "reason": "columns"}
    n_old, n_new = old.count(), new.count()
    if n_old != n_new:
        return {"changed": True, "reason": "row_count", "old_rows": n_old, "new_rows": n_new}
    removed = old.exceptAll(new).count()
    added = new.exceptAll(old).count()
    return {"changed": bool(removed or added), "reason": "rows" if removed or added else None,
            "added": added, "removed": removed}
