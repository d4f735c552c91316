"""Dashboard key indicators: measure points, targets, period notes and their alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.functions.numbers import to_plain_double
from opencatalog.functions.text import newlines_to_spaces, strip, unescape_amp
from opencatalog.session import run_folder
from opencatalog.tables import load

# Period numbers of month and season words in note tags.
PERIOD_WORDS = {
    "January": 1, "February": 2, "March": 3, "April": 4, "May": 5, "June": 6, "July": 7,
    "August": 8, "September": 9, "October": 10, "November": 11, "December": 12,
    "Winter": 1, "Spring": 2, "Summer": 3, "Fall": 4,
}

POINT_COLUMNS = ["measure_id", "measure_name", "interval_type", "value_type", "decimal_accuracy",
                 "desired_direction", "category", "data_source_notes", "city_perspective_note"]


def measure_attributes(indicators: DataFrame) -> DataFrame:
    """One row per measure with its published attribute columns."""
    return indicators.select(
        "measure_id",
        unescape_amp(newlines_to_spaces(F.col("m"))).alias("measure_name"),
        F.col("it").alias("interval_type"), F.col("vt").alias("value_type"),
        F.col("da").alias("decimal_accuracy"), F.col("dd").alias("desired_direction"),
        unescape_amp(F.try_element_at("c", F.lit(1))).alias("category"),
        unescape_amp(F.col("ds")).alias("data_source_notes"),
        F.col("cp").alias("city_perspective_note"), "vs", "targets", "notes", "c")


def require_categories(indicators: DataFrame) -> None:
    """Fail, naming some of them, if there are measures without exactly one category."""
    bad = indicators.filter(F.coalesce(F.size("c"), F.lit(0)) != 1).select("measure_id").limit(5).collect()
    if bad:
        raise ValueError(f"measures without exactly one category: {[r['measure_id'] for r in bad]}")


def points(indicators: DataFrame) -> DataFrame:
    attrs = measure_attributes(indicators)
    ex = attrs.select(*POINT_COLUMNS, F.explode("vs").alias("p"))
    return ex.select(*POINT_COLUMNS, F.col("p.y").alias("year"),
                     F.col("p.p").alias("period_number_in_year"),
                     to_plain_double(F.col("p.v")).alias("measure_value"))


def indicator_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per measure and data point; fails when a measure lacks a single category."""
    ind = load(spark, data_dir, "indicators")
    require_categories(ind)
    return points(ind)


def targets(indicators: DataFrame) -> DataFrame:
    ex = indicators.select("measure_id", F.explode("targets").alias("t"))
    return ex.select("measure_id", F.col("t.y").alias("year"),
                     F.col("t.p").alias("period_number_in_year"),
                     to_plain_double(F.col("t.v")).alias("target"))


def indicator_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure's targets, one row per measure, year and period."""
    return targets(load(spark, data_dir, "indicators"))


def notes(indicators: DataFrame) -> DataFrame:
    """Narrative split into notes tagged with year and period number."""
    long_enough = indicators.filter(F.length("notes") > 10)
    pieces = long_enough.select("measure_id", F.explode(F.split("notes", "<br /><br />", -1)).alias("raw"))
    piece = unescape_amp(strip(F.replace(F.col("raw"), F.lit("<br />"), F.lit(""))))
    p = pieces.select("measure_id", piece.alias("piece"))
    quarter = r"(?s)^\[Quarter ([0-9]) ([0-9]{4})\](.*)$"
    annual = r"(?s)^\[Annual ([0-9]{4})\](.*)$"
    worded = r"(?s)^\[([A-Za-z]{3,15}) ([0-9]{4})\](.*)$"
    words = F.create_map(*[x for k, v in PERIOD_WORDS.items() for x in (F.lit(k), F.lit(v))])
    c = F.col("piece")
    year = (F.when(c.rlike(quarter), F.regexp_extract(c, quarter, 2))
             .when(c.rlike(annual), F.regexp_extract(c, annual, 1))
             .when(c.rlike(worded), F.regexp_extract(c, worded, 2)))
    period = (F.when(c.rlike(quarter), F.regexp_extract(c, quarter, 1).cast("int"))
               .when(c.rlike(annual), F.regexp_extract(c, annual, 1).cast("int"))
               .when(c.rlike(worded), F.try_element_at(words, F.regexp_extract(c, worded, 1))))
    note = (F.when(c.rlike(quarter), F.regexp_extract(c, quarter, 3))
             .when(c.rlike(annual), F.regexp_extract(c, annual, 2))
             .when(c.rlike(worded), F.regexp_extract(c, worded, 3)))
    tagged = p.select("measure_id", year.cast("int").alias("year"),
                      period.cast("int").alias("period_number_in_year"), note.alias("note"))
    return tagged.filter(F.col("period_number_in_year").isNotNull() & (F.col("note") != ""))


def indicator_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure's narrative split into period-tagged notes."""
    return notes(load(spark, data_dir, "indicators"))


def dashboard(indicators: DataFrame) -> DataFrame:
    keys = ["measure_id", "year", "period_number_in_year"]
    pts = points(indicators)
    tgt = targets(indicators)
    aligned = pts.join(tgt, keys, "left")
    attrs = measure_attributes(indicators).select(*POINT_COLUMNS)
    target_only = (tgt.join(pts.select(*keys), keys, "left_anti")
                   .join(attrs, "measure_id", "inner")
                   .withColumn("measure_value", F.lit(None).cast("double")))
    both = aligned.unionByName(target_only)
    nt = notes(indicators).select(F.col("measure_id"), F.col("year").cast("bigint").alias("year"),
                                  F.col("period_number_in_year").cast("bigint")
                                  .alias("period_number_in_year"), "note")
    out = both.join(nt, keys, "left")
    return out.select(*POINT_COLUMNS, "year", "period_number_in_year", "measure_value",
                      "target", "note")


def dashboard_indicators(spark: SparkSession, data_dir: str, *,
                         table_dir: str | None = None) -> DataFrame:
    """The key-indicator table, published by replacing the table at ``table_dir``."""
    ind = load(spark, data_dir, "indicators")
    require_categories(ind)
    out = dashboard(ind)
    table_dir = table_dir or run_folder(spark, "key_indicators")
    out.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)
