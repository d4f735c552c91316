"""One entry point from resource specs to conformed rows.

A spec says where a source lies (``url``, a path that Spark can read) and how it is read: ``format`` and
the options ``encoding``, ``sheet`` and ``jsonpath``. Three settings go before the format, in this order: ``custom_reader``
names a registered reader, ``agol`` marks the pages of a feature service, and ``multi`` a dated
set, whose url holds ``yyyy`` and perhaps ``qq``. A reader's text rows are conformed by the resource's dictionary in
one projection, so reading, renaming and typing form one plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.operators import conform as cf
from opencatalog.session import run_folder
from opencatalog.sources import binary, dated, files, pages, readers

FORMATS = ("csv", "json", "geojson", "xlsx")
INGESTED = "spec_id bigint, resource_id string, reader string, record string, error string"


def choose_reader(spec: dict) -> str:
    """The kind of reader a spec asks for; fails when it names none that exists."""
    kind = (spec.get("format") or "").lower()
    if not spec.get("url"):
        raise ValueError("the spec has no url")
    if not kind:
        raise ValueError("the spec has no format")
    for setting, reader in (("custom_reader", "custom"), ("agol", "feature_pages"), ("multi", "dated_set")):
        if spec.get(setting):
            return reader
    if kind not in FORMATS:
        raise ValueError(f"no reader for format {kind!r}")
    return kind


def raw_rows(spark: SparkSession, spec: dict, attrs: list[cf.Attribute]) -> DataFrame:
    """The chosen reader's rows, every declared source column as text."""
    reader, url = choose_reader(spec), spec["url"]
    encoding, sheet = spec.get("encoding") or "utf-8", spec.get("sheet") or "Sheet1"
    columns = [a.source for a in attrs if a.source != "geometry"]
    fields = dict.fromkeys(columns, "string")
    if reader == "custom":
        return readers.read_custom(spark, spec["custom_reader"], url, columns)
    if reader == "feature_pages":
        return pages.read_feature_pages(spark, url, fields)
    if reader == "dated_set":
        folder, _, pattern = url.rpartition("/")
        return dated.read_dated_files(spark, folder, pattern, columns=columns, encoding=encoding, sheet=sheet)
    if reader == "csv":
        return files.read_csv_text(spark, url, encoding=encoding)
    if reader == "json":
        return files.read_json_records(spark, url, spec.get("jsonpath") or "$", fields)
    if reader == "geojson":
        return files.read_geojson(spark, url, fields)
    return binary.read_workbooks(spark, url, columns, sheet=sheet)


def ingest(spark: SparkSession, spec: dict) -> DataFrame:
    """Conformed rows of the source that a spec describes; its ``attributes`` are the resource's dictionary.

    Rows of a dated set keep ``date_from_filename``.
    """
    attrs = cf.attributes_from_rows(spec.get("attributes"))
    if not attrs:
        raise ValueError("the resource has no data dictionary")
    rows = raw_rows(spark, spec, attrs)
    rows = rows.select(*[F.col(f"`{c}`").alias(c.strip()) for c in rows.columns])
    return cf.conform(rows, attrs, keep=[c for c in rows.columns if c == "date_from_filename"])


def ingest_all(spark: SparkSession, specs: DataFrame, resources: DataFrame, side_by_side: int = 8) -> DataFrame:
    """Read every source of a table of specs, whatever its format, into one table.

    One row per source row: ``spec_id``, ``resource_id``, ``reader`` (the kind that read it) and ``record``, the conformed
    row as JSON, since dictionaries differ. A source that can't be read gives one row with its ``error`` and
    leaves the others alone. Up to ``side_by_side`` sources are read at a time; each is a
    distributed read of its own. Only the specs themselves come to the driver.
    """
    root, todo = run_folder(spark, "ingest"), specs.join(
        resources.select("resource_id", "attributes"), "resource_id", "left").collect()

    def run(row) -> tuple | None:
        spec, reader = row.asDict(), None
        try:
            reader = choose_reader(spec)
            rows = ingest(spark, spec)
            (rows.select(F.lit(spec["spec_id"]).cast("bigint").alias("spec_id"),
                         F.lit(spec["resource_id"]).alias("resource_id"), F.lit(reader).alias("reader"),
                         F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"),
                         F.lit(None).cast("string").alias("error"))
             .write.parquet(f"{root}/{spec['spec_id']}"))
            return None
        except Exception as problem:  # kept as the source's result
            return spec["spec_id"], spec["resource_id"], reader, None, str(problem).split("\n")[0]

    with ThreadPoolExecutor(side_by_side) as pool:
        failed = list(pool.map(run, todo))
    done = [f"{root}/{row['spec_id']}" for row, problem in zip(todo, failed) if problem is None]
    problems = spark.createDataFrame([problem for problem in failed if problem], INGESTED)
    return spark.read.schema(INGESTED).parquet(*done).unionAll(problems) if done else problems
