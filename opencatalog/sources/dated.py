"""Dated file sets: names carry a year (and quarter) that tags their rows."""

from __future__ import annotations

import csv
import io
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.session import ship_with_tasks
from opencatalog.sources.binary import read_workbooks
from opencatalog.sources.files import python_encoding, read_csv_text
from opencatalog.sources.readers import open_file


def pattern_regex(pattern: str) -> str:
    """Regex for a name pattern: ``yyyy`` is 2000-2099, ``qq`` q1-q4 in either case.

    It finds the name at the end of a path, or as the folder of a file written in parts.
    """
    parts = re.split("(yyyy|qq)", pattern)
    named = {"yyyy": "(20[0-9]{2})", "qq": "[qQ]([1-4])"}
    return "/" + "".join(named.get(p, re.escape(p)) for p in parts) + "(?:/[^/]*)?$"


def read_headers(files: DataFrame, encoding: str) -> DataFrame:
    """``path`` and ``header`` of CSV files; only the first line of each is read, all in one job."""
    charset = python_encoding(encoding)

    def first_lines(batches):
        for batch in batches:
            headers = []
            for path in batch.column("path").to_pylist():
                with io.TextIOWrapper(open_file(path), encoding=charset, newline="") as lines:
                    headers.append(next(csv.reader(lines), []))
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(headers, pa.list_(pa.string()))],
                                             ["path", "header"])

    return files.select("path").mapInArrow(first_lines, "path string, header array<string>")


def read_dated_files(spark: SparkSession, folder: str, pattern: str, *,
                     columns: list[str], encoding: str = "utf-8", sheet: str = "Sheet1") -> DataFrame:
    """Union of every existing file in ``folder`` matching ``pattern``, CSV files or workbooks.

    Files are listed without reading their contents. CSV files with the same header are read together and
    the groups unioned by name, with missing columns NULL, so the number of jobs and scans depends on the
    number of headers, not of files. ``date_from_filename`` is 'yyyy-N' (or 'yyyy').
    """
    regex = pattern_regex(pattern)

    def date(path: Column) -> Column:
        found = [F.regexp_extract(path, regex, i + 1) for i in range(1 + ("qq" in pattern))]
        return F.concat_ws("-", *found).alias("date_from_filename")

    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
               .select("path").filter(F.col("path").rlike(regex)))
    if pattern.lower().endswith(".xlsx"):
        paths = [r["path"] for r in listing.collect()]
        parts = [read_workbooks(spark, paths, columns, sheet=sheet)
                 .withColumn("file_path", F.concat(F.lit("/"), F.col("file_name")))] if paths else []
    else:
        groups = read_headers(listing, encoding).groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
        parts = [read_csv_text(spark, g["paths"], encoding=encoding, columns=columns, tag="file_path") for g in groups]
    if not parts:
        schema = ", ".join(["date_from_filename string"] + [f"`{c}` string" for c in columns])
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    return rows.select(date(F.col("file_path")), *[F.col(f"`{c}`") for c in columns])


ship_with_tasks(__name__)
