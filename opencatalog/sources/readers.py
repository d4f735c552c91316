"""Custom readers: table functions that a spec names, for sources with no reader of their own.

A reader is a class whose ``eval`` takes the path of one file and yields its records one by one, each as a
one-element tuple of a dict of texts. Spark runs it as a Python table function on the executors,
a call for each file, and the records are conformed like those of any other source.
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.text import ARTEFACTS, WHITE_SPACE
from opencatalog.session import ship_with_tasks

READERS: dict[str, type] = {}


def register_reader(name: str):
    """Class decorator that lets specs name a reader."""
    def wrap(reader: type) -> type:
        READERS[name] = reader
        return reader
    return wrap


def read_custom(spark: SparkSession, name: str, path: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of the records that the reader ``name`` finds in the files at ``path``; absent ones are NULL."""
    if name not in READERS:
        raise ValueError(f"no custom reader named {name!r}")
    read = F.udtf(READERS[name], returnType="record map<string, string>")
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.lateralJoin(read(F.col("path").outer())).select(
        *[F.try_element_at("record", F.lit(c)).alias(c) for c in columns])


def open_file(path: str, seek: bool = False) -> io.BufferedIOBase:
    """A file of any file system that Arrow knows, opened in a task; with ``seek`` not just to be read from its start."""
    store, place = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    return store.open_input_file(place) if seek else store.open_input_stream(place)


def text_records(path: str) -> Iterator[dict]:
    """Records of a CSV file with a header, or of a JSON file that holds a list of objects."""
    with io.TextIOWrapper(open_file(path), encoding="utf-8-sig", newline="") as lines:
        if path.lower().endswith(".csv"):
            yield from csv.DictReader(lines)
        else:
            yield from json.load(lines)


@register_reader("repaired_permits")
class RepairedPermits:
    """Permit records whose text had legacy encoding and markup artefacts."""

    def eval(self, path: str):
        for record in text_records(path):
            yield ({name: self.repair(value) for name, value in record.items() if value not in (None, "")},)

    def repair(self, value: str) -> str:
        for artefact, text in ARTEFACTS.items():
            value = value.replace(artefact, text)
        return value.strip(WHITE_SPACE)


ship_with_tasks(__name__)
