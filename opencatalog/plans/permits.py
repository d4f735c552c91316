"""Building-permit extracts: typing, quarantine, repair, flags and changes.

``permit_extract`` holds raw extract lines of several permit resources, every
value as text; ``resources`` holds each resource's data dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opencatalog.functions import dates, text
from opencatalog.operators import conform as cf
from opencatalog.operators.fingerprint import fingerprint_groups
from opencatalog.session import run_folder
from opencatalog.tables import load

ACTIVE = "building-permits-active"
CLEARED = "building-permits-cleared-2024"
GREEN_ROOFS = "building-permits-green-roofs"

# Columns an extract line carries besides the source values.
LINE_COLUMNS = ["resource_id", "extract_date", "source_file", "line_no"]


def source_columns(extract: DataFrame) -> list[str]:
    return [c for c in extract.columns if c not in LINE_COLUMNS]


def latest_extract_date(extract: DataFrame, resource_id: str) -> str | None:
    """The newest extract_date of one resource (a single value)."""
    row = (extract.filter(F.col("resource_id") == resource_id).select("extract_date").distinct()
           .agg(F.max("extract_date").alias("d")).collect()[0])
    return row["d"]


def extract_of(spark: SparkSession, data_dir: str, resource: str = ACTIVE,
               extract_date: str | None = None):
    """(raw lines of one extract, resource_id, attributes)."""
    resources = load(spark, data_dir, "resources")
    rid, attrs = cf.dictionary_for(resources, name=resource)
    extract = load(spark, data_dir, "permit_extract")
    if extract_date is None:
        extract_date = latest_extract_date(extract, rid)
    lines = extract.filter((F.col("resource_id") == rid) & (F.col("extract_date") == extract_date))
    return lines, rid, attrs


def conform_permits(spark: SparkSession, data_dir: str, resource: str = ACTIVE,
                    extract_date: str | None = None) -> DataFrame:
    """One extract typed by its resource's dictionary; bad values become NULL."""
    lines, _, attrs = extract_of(spark, data_dir, resource, extract_date)
    return cf.conform(lines, attrs)


def permit_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days active permits wait for issue and completion, by type and quarter of the end date.

    Percentiles are exact: permits are counted per number of days, and those counts, few per group, are summed up.
    """
    def stage(name: str, start: str, end: str) -> Column:
        return F.struct(F.lit(name).alias("stage"), F.col(start).alias("start"), F.col(end).alias("end"))

    waits = (conform_permits(spark, data_dir).distinct()
             .select(F.col("PERMIT_TYPE").alias("permit_type"), F.inline(F.array(
                 stage("issue", "APPLICATION_DATE", "ISSUED_DATE"), stage("completion", "ISSUED_DATE", "COMPLETED_DATE"))))
             .filter(F.col("end") >= F.col("start"))
             .withColumn("quarter", F.concat_ws("-", F.year("end"), F.quarter("end"))))
    group = ["stage", "permit_type", "quarter"]
    counts = waits.groupBy(*group, F.datediff("end", "start").alias("days")).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("days"))
    whole = F.sum("n").over(Window.partitionBy(*group))

    def percentile(p: int) -> Column:
        return F.min(F.when(100 * F.col("upto") >= p * F.col("whole"), F.col("days")))

    return counts.withColumns({"upto": upto, "whole": whole}).groupBy(*group).agg(
        F.sum("n").alias("permits"), percentile(50).alias("median_days"), percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"))


def quarantine_permits(spark: SparkSession, data_dir: str, resource: str = ACTIVE,
                       extract_date: str | None = None, *,
                       table_dir: str | None = None) -> DataFrame:
    """Every cell of one extract that fails its declared type, raw value kept.

    The typed table (failing values as NULL) and the quarantined cells are
    written side by side under ``table_dir`` (``typed`` and ``quarantine``),
    so bad rows can be set aside instead of failing the load.
    """
    lines, _, attrs = extract_of(spark, data_dir, resource, extract_date)
    bad = cf.failing_cells(lines, attrs, ["source_file", "line_no"])
    table_dir = table_dir or run_folder(spark, "quarantine")
    cf.conform(lines, attrs, keep=["source_file", "line_no"]).write.mode("overwrite") \
        .parquet(f"{table_dir}/typed")
    bad.write.mode("overwrite").parquet(f"{table_dir}/quarantine")
    return spark.read.parquet(f"{table_dir}/quarantine")


def guess_permit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permit dates of unknown format parsed by the legacy loader's formats."""
    extract = load(spark, data_dir, "permit_extract")
    return extract.select(
        "source_file", "line_no",
        dates.guess_timestamp(F.col("APPLICATION_DATE")).alias("application_ts"),
        dates.guess_timestamp(F.col("ISSUED_DATE")).alias("issued_ts"),
        dates.guess_timestamp(F.col("COMPLETED_DATE")).alias("completed_ts"),
    )


def repair_permit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permit descriptions cleaned of encoding and markup artefacts."""
    extract = load(spark, data_dir, "permit_extract")
    return extract.select("source_file", "line_no",
                          text.repair_text(F.col("DESCRIPTION")).alias("description"))


def green_roof_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green-roof permit rows flagged when they start some building permit number.

    The right side is reduced to its distinct 9-character prefixes before a
    left join, so rows never multiply; Spark's partial aggregation makes the
    distinct cheap and AQE broadcasts it when it is small.
    """
    resources = load(spark, data_dir, "resources")
    extract = load(spark, data_dir, "permit_extract")
    green_id, _ = cf.dictionary_for(resources, name=GREEN_ROOFS)
    active_id, _ = cf.dictionary_for(resources, name=ACTIVE)
    left = extract.filter(F.col("resource_id") == green_id).select(
        "extract_date", "source_file", "line_no", "PERMIT_NUM")
    prefixes = (extract.filter(F.col("resource_id") == active_id)
                .select(F.substring("PERMIT_NUM", 1, 9).alias("_prefix"))
                .where(F.col("_prefix").isNotNull()).distinct()
                .withColumn("_hit", F.lit(True)))
    joined = left.join(prefixes, left["PERMIT_NUM"] == prefixes["_prefix"], "left")
    return joined.select("extract_date", "source_file", "line_no", "PERMIT_NUM",
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("eco_roof"))


def _latest_per_key(lines: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key: the line with the largest line_no, of ties the one with the largest values."""
    packed = F.struct(*[F.col(f"`{c}`") for c in value_cols])
    return (lines.groupBy(*key)
                 .agg(F.max_by(packed, F.struct("line_no", packed)).alias("_v"))
                 .select(*key, "_v.*"))


def permit_changes(spark: SparkSession, data_dir: str, resource: str = ACTIVE,
                   older: str | None = None, newer: str | None = None) -> DataFrame:
    """Permits added, removed or changed between two extracts of a resource."""
    resources = load(spark, data_dir, "resources")
    extract = load(spark, data_dir, "permit_extract")
    rid, _ = cf.dictionary_for(resources, name=resource)
    mine = extract.filter(F.col("resource_id") == rid)
    if older is None or newer is None:
        last_two = [r["extract_date"] for r in mine.select("extract_date").distinct()
                    .orderBy(F.desc("extract_date")).limit(2).collect()]
        newer = newer or last_two[0]
        older = older or (last_two[1] if len(last_two) > 1 else last_two[0])
    key = ["PERMIT_NUM", "REVISION_NUM"]
    values = [c for c in source_columns(extract) if c not in key]

    def side(date: str) -> DataFrame:
        lines = mine.filter((F.col("extract_date") == date)
                            & F.col("PERMIT_NUM").isNotNull() & F.col("REVISION_NUM").isNotNull())
        return _latest_per_key(lines, key, values)

    a = side(older).select(*key, F.struct(*values).alias("a"))
    b = side(newer).select(*key, F.struct(*values).alias("b"))
    j = a.join(b, key, "full_outer")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    change = (F.when(F.col("a").isNull(), "added")
               .when(F.col("b").isNull(), "removed")
               .when(differs, "changed"))
    return j.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order-independent digest of every extract, keyed by resource and date."""
    extract = load(spark, data_dir, "permit_extract")
    return fingerprint_groups(extract, ["resource_id", "extract_date"], source_columns(extract))


def permit_cost_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued permits and declared construction cost per ward and month."""
    table = conform_permits(spark, data_dir)
    return (table.where(F.col("ISSUED_DATE").isNotNull())
                 .groupBy(F.substring("WARD_GRID", 1, 3).alias("ward"),
                          F.date_format("ISSUED_DATE", "yyyyMM").alias("month"))
                 .agg(F.count(F.lit(1)).alias("permits"),
                      F.count("EST_CONST_COST").alias("costed"),
                      F.sum("EST_CONST_COST").alias("total_cost")))


def history(extract: DataFrame) -> DataFrame:
    """Versions of each permit over the successive extracts of its resource.

    A version spans successive extracts that hold the permit with the same values. Only
    extract dates are numbered per resource; the lines are windowed per permit.
    """
    key = ["resource_id", "PERMIT_NUM", "REVISION_NUM"]
    values = source_columns(extract)
    by_date = Window.partitionBy("resource_id").orderBy("extract_date")
    dates_of = (extract.select("resource_id", "extract_date").distinct()
                .withColumns({"n": F.row_number().over(by_date), "next_date": F.lead("extract_date").over(by_date)}))
    held = _latest_per_key(extract.filter("PERMIT_NUM IS NOT NULL AND REVISION_NUM IS NOT NULL"),
                           [*key, "extract_date"], [c for c in values if c not in key])
    row = F.struct(*(F.col(c) for c in values))
    over = Window.partitionBy(*key).orderBy("n")
    starts = ~(F.lag("n").over(over).eqNullSafe(F.col("n") - 1) & F.lag("row").over(over).eqNullSafe(F.col("row")))
    steps = (held.join(dates_of, ["resource_id", "extract_date"])
             .select(*key, "extract_date", "n", "next_date", row.alias("row"))
             .withColumns({"starts": starts, "stays": F.lead("n").over(over).eqNullSafe(F.col("n") + 1)})
             .withColumn("version", F.sum(F.col("starts").cast("int")).over(over).cast("int")))
    # Within a version the values are the same, so its last extract tells all but the first date.
    last = F.col("last")
    return (steps.groupBy(*key, "version")
            .agg(F.min_by("extract_date", "n").alias("valid_from"),
                 F.max_by(F.struct("row", "next_date", "stays"), "n").alias("last"))
            .select("resource_id", "version", "valid_from", last["next_date"].alias("valid_to"),
                    F.when(last["next_date"].isNotNull(), F.when(last["stays"], "changed").otherwise("removed"))
                    .alias("ended"), "last.row.*"))


def permit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every permit, with the dates between which it was valid."""
    return history(load(spark, data_dir, "permit_extract"))
