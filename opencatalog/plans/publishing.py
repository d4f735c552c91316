"""Publishing permit tables from successive raw extracts.

The extracts are landed once, in folders by resource and date. Each resource is then
published from its extracts in date order, and resources side by side, since they don't depend on each other. A run
conforms the extract strictly by the resource's dictionary: a value failing
its declared type fails the run and the table stays as it was; an extract
whose conformed rows equal the published ones (as a multiset) is skipped;
otherwise the rows replace the table. Validation and fingerprints of all
extracts of a resource come from one grouped pass, so the sequential part of
the job only decides and writes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.operators import conform as cf
from opencatalog.operators import publish as pub
from opencatalog.operators.fingerprint import fingerprint_groups
from opencatalog.plans.permits import ACTIVE, CLEARED, conform_permits, extract_of
from opencatalog.session import run_folder
from opencatalog.tables import load

RESULT_SCHEMA = ("resource_id string, extract_date string, action string, rows_in bigint, "
                 "rows_published bigint, failed_column string")
SIDE_BY_SIDE = 8


def land_extracts(spark: SparkSession, extract: DataFrame) -> DataFrame:
    """The extract lines stored by resource and date, so that each load reads only its own."""
    folder, keys = run_folder(spark, "landing"), ["resource_id", "extract_date"]
    # rebalancing joins small pieces and splits large extracts over several files
    extract.hint("rebalance", *keys).write.partitionBy(*keys).parquet(folder)
    return spark.read.schema(extract.schema).parquet(folder).select(*extract.columns)


def extract_checks(lines: DataFrame, attrs: list[cf.Attribute]) -> dict[str, dict]:
    """Per extract_date: rows, conformed fingerprint and one failing column."""
    failed = F.array_min(F.transform(cf.failures(lines, attrs), lambda cell: cell["column_name"]))
    typed = lines.select("extract_date", failed.alias("failed_column"), *cf.conformed_columns(lines, attrs))
    rows = fingerprint_groups(typed, ["extract_date"], typed.columns[2:], least="failed_column").collect()
    return {r["extract_date"]: r.asDict() for r in rows}


def publish_resource(spark: SparkSession, root: str, resource_id: str,
                     attrs: list[cf.Attribute], lines: DataFrame,
                     export: bool = True) -> list[tuple]:
    """Run every extract of one resource in date order; one result row each.

    A resource without a data dictionary cannot be conformed: each of its
    extracts fails and no table is written.
    """
    table = f"{root}/tables/{resource_id}"
    if not attrs:
        counts = lines.groupBy("extract_date").count().orderBy("extract_date").collect()
        return [(resource_id, r["extract_date"], "failed", r["count"], 0, None) for r in counts]
    cf.require_columns(lines, attrs)
    checks = extract_checks(lines, attrs)
    current = pub.current_entry(spark, table)
    fingerprint = current["fingerprint"] if current else None
    published = current["n_rows"] if current and current["path"] else 0
    results = []
    for date in sorted(checks):
        c = checks[date]
        if c["failed_column"] is not None:
            results.append((resource_id, date, "failed", c["n_rows"], published, c["failed_column"]))
            continue
        if fingerprint == c["fingerprint"]:
            results.append((resource_id, date, "skipped", c["n_rows"], published, None))
            continue
        typed = cf.conform(lines.filter(F.col("extract_date") == date), attrs)
        info = pub.replace(spark, table, typed, fingerprint=c["fingerprint"], expected_rows=c["n_rows"],
                           data_date=date)
        if info is None:
            results.append((resource_id, date, "failed", c["n_rows"], published, None))
            continue
        fingerprint, published = c["fingerprint"], info["n_rows"]
        if export:
            pub.export_copies(spark, spark.read.parquet(info["path"]),
                              f"{root}/exports/{resource_id}", formats=("csv", "json"))
        results.append((resource_id, date, "loaded", c["n_rows"], published, None))
    return results


def publish_permits(spark: SparkSession, data_dir: str, *, root: str | None = None,
                    export: bool = True) -> DataFrame:
    """Publish each permit resource from its successive extracts."""
    lines = land_extracts(spark, load(spark, data_dir, "permit_extract"))
    specs = (load(spark, data_dir, "resources")
             .join(lines.select("resource_id").distinct(), "resource_id", "left_semi")
             .select("resource_id", "attributes").orderBy("resource_id").collect())
    root = root or run_folder(spark, "permits")

    def publish(spec) -> list[tuple]:
        return publish_resource(spark, root, spec["resource_id"], cf.attributes_from_rows(spec["attributes"]),
                                lines.filter(F.col("resource_id") == spec["resource_id"]), export)

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        results = [row for rows in pool.map(publish, specs) for row in rows]
    return spark.createDataFrame(results, RESULT_SCHEMA)


def restore_permits(spark: SparkSession, data_dir: str, *, resource: str = CLEARED, as_of: str = "2024-07-31",
                    root: str | None = None) -> DataFrame:
    """Put a permit table back to how it stood on the date ``as_of``, after a bad load.

    The resource's extracts are published first. The rows returned are those of the restored table, with the
    date of its data in ``version_date``. Later versions stay readable. When nothing had been loaded
    by then, there are no rows and the table stays as it was.
    """
    rid, attrs = cf.dictionary_for(load(spark, data_dir, "resources"), name=resource)
    lines = load(spark, data_dir, "permit_extract").filter(F.col("resource_id") == rid)
    root = root or run_folder(spark, "permits")
    publish_resource(spark, root, rid, attrs, lines, export=False)
    restored = pub.restore(spark, f"{root}/tables/{rid}", as_of)
    rows = cf.conform(lines, attrs).limit(0) if restored is None else pub.read(spark, f"{root}/tables/{rid}")
    return rows.withColumn("version_date", F.lit(restored).cast("string"))


def permit_map_layer(spark: SparkSession, data_dir: str, *, export_dir: str | None = None) -> DataFrame:
    """Publish the active permits as a GeoJSON layer and read it back.

    The coordinate columns are left out, as the geometry holds them. A layer is complete before it
    takes the place of an earlier one.
    """
    layer = cf.drop_geo_columns(conform_permits(spark, data_dir))
    export_dir = export_dir or f"{run_folder(spark, 'permits')}/layer"
    pub.export_copies(spark, layer, export_dir, formats=("geojson",))
    return pub.read_export(spark, "geojson", f"{pub.current_export(spark, export_dir)}/geojson", layer.schema)


def summarise_loads(runs: DataFrame, resources: DataFrame) -> DataFrame:
    """One message per package and extract date that names the loaded resources and their records."""
    loaded = runs.filter("action = 'loaded'").join(
        resources.select("resource_id", "package_name", "name", "format"), "resource_id")
    lines = F.transform(F.array_sort(F.collect_list(F.struct("name", "resource_id", "format", "rows_published"))),
                        lambda r: F.concat(F.lit("\t\t\t\t- "), r["name"], F.lit(" `"),
                                           F.coalesce(r["format"], F.lit("")), F.lit("`: "),
                                           r["rows_published"].cast("string"), F.lit(" records")))
    return loaded.groupBy("package_name", "extract_date").agg(
        F.count(F.lit(1)).alias("resources"), F.sum("rows_published").alias("records"),
        F.concat_ws("\n", F.concat(F.lit("*Package*: "), F.col("package_name")), F.lit("\t\t*Resources*:"),
                    lines).alias("message"))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the permit resources and announce what was loaded."""
    return summarise_loads(publish_permits(spark, data_dir), load(spark, data_dir, "resources"))


def upsert_permits(spark: SparkSession, data_dir: str, *, resource: str = CLEARED,
                   key: tuple[str, ...] = ("PERMIT_NUM", "REVISION_NUM"),
                   table: str | None = None) -> DataFrame:
    """The cleared-permits table maintained by upserting each extract on its key.

    Extracts are applied in date order, each written as the table's new
    version; within an extract the line with the largest line_no wins per key.
    Applying an extract again leaves the table unchanged.
    """
    resources = load(spark, data_dir, "resources")
    rid, attrs = cf.dictionary_for(resources, name=resource)
    extract = load(spark, data_dir, "permit_extract").filter(F.col("resource_id") == rid)
    dates = [r["extract_date"] for r in extract.select("extract_date").distinct()
             .orderBy("extract_date").collect()]
    table = table or f"{run_folder(spark, 'permits')}/tables/{rid}-upsert"
    names = [a.target for a in attrs]
    if not attrs:
        raise ValueError(f"resource {resource!r} has no data dictionary, so no key to merge on")
    for date in dates:
        lines = extract.filter(F.col("extract_date") == date)
        typed = cf.conform(lines, attrs, keep=["line_no"]).withColumn("extract_date", F.lit(date))
        pub.upsert_by_key(spark, table, typed.select(*names, "extract_date", "line_no"),
                          list(key), order=["line_no"], batch="extract_date")
    return pub.read(spark, table).select(*names, "extract_date")


def clear_table(spark: SparkSession, data_dir: str, *, resource: str = ACTIVE,
                keep_schema: bool = True, root: str | None = None) -> DataFrame:
    """Empty a published permit table keeping its schema, or drop it.

    A table that was never published is created empty. The returned frame is the emptied table; after a drop
    it is an empty frame with the schema of the resource's extracts.
    """
    lines, rid, attrs = extract_of(spark, data_dir, resource)
    table, typed = f"{root or run_folder(spark, 'permits')}/tables/{rid}", cf.conform(lines, attrs)
    pub.clear(spark, table, keep_schema=keep_schema, schema_of=typed)
    return pub.read(spark, table) if keep_schema else typed.limit(0)


def export_formats(spark: SparkSession, data_dir: str, *, export_dir: str | None = None) -> DataFrame:
    """Write CSV, JSON and XML copies of the active permit table and read each back."""
    lines, rid, attrs = extract_of(spark, data_dir, ACTIVE)
    table = cf.conform(lines, attrs)
    export_dir = export_dir or f"{run_folder(spark, 'permits')}/exports/{rid}"
    paths = pub.export_copies(spark, table, export_dir)
    rows = []
    for fmt, path in paths.items():
        back = pub.read_export(spark, fmt, path, table.schema)
        rows.append((fmt, back.count(), len(back.columns)))
    return spark.createDataFrame(rows, "format string, n_rows bigint, n_columns int")

