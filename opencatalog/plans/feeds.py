"""Nested source feeds flattened for publishing: inspections, bids, API usage, tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opencatalog.functions import dates, geometry, keys
from opencatalog.functions.numbers import to_plain_double
from opencatalog.functions.text import newlines_to_spaces
from opencatalog.operators.nested import explode_level, first_per_key, iso_date
from opencatalog.operators.publish import upsert_by_key
from opencatalog.session import run_folder
from opencatalog.tables import load


# ---------------------------------------------------------------- inspections

def food_flat(inspections: DataFrame) -> DataFrame:
    est = inspections.filter(F.col("program") == "food")
    u = explode_level(est, "units", "u", "upos")
    i = explode_level(u, "u.inspections", "i", "ipos")
    f = explode_level(i, "i.infractions", "f", "fpos", outer=True)
    keyed = f.select(
        keys.md5_key(F.col("est_id"), F.col("i.insp_date"),
                     F.when(F.col("f").isNotNull(), F.col("f.type_desc"))).alias("row_key"),
        "est_id", "est_name", "est_type", "address", "unit", "postal", "latitude", "longitude",
        F.col("i.status").alias("inspection_status"),
        iso_date(F.col("i.insp_date")).alias("inspection_date"),
        F.col("f.type_desc").alias("infraction_type"), F.col("f.severity").alias("severity"),
        F.col("f.details").alias("_details"), "upos", "ipos",
        F.coalesce("fpos", F.lit(-1)).alias("fpos"))
    firsts = first_per_key(keyed, "row_key", ["upos", "ipos", "fpos"])
    d = firsts.select("*", F.posexplode_outer("_details").alias("dpos", "d"))
    return d.select(
        "row_key", "est_id", "est_name", "est_type", "address", "unit", "postal", "latitude",
        "longitude", "inspection_status", "inspection_date", "infraction_type", "severity",
        F.col("d.action").alias("action"), iso_date(F.col("d.outcome_date")).alias("outcome_date"),
        F.col("d.outcome_desc").alias("outcome_desc"),
        F.col("d.amount_fined").alias("amount_fined"), F.col("dpos"))


def food_inspections_flat(spark: SparkSession, data_dir: str, *,
                          table_dir: str | None = None) -> DataFrame:
    """Food inspections: one row per inspection, infraction and prosecution.

    The flat rows are published by upsert on row_key, the last prosecution
    row per key winning, into ``table_dir``.
    """
    flat = food_flat(load(spark, data_dir, "inspections"))
    table_dir = table_dir or run_folder(spark, "food_inspections")
    upsert_by_key(spark, table_dir, flat, ["row_key"], order=["dpos"])
    return flat.drop("dpos")


def body_inspections_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-service inspections flattened, empty deeper levels padded with NULLs."""
    est = load(spark, data_dir, "inspections").filter(F.col("program") == "body")
    u = explode_level(est, "units", "u", "upos")
    i = explode_level(u, "u.inspections", "i", "ipos", outer=True)
    f = explode_level(i, "i.infractions", "f", "fpos", outer=True)
    d = explode_level(f, "f.details", "d", "dpos", outer=True)
    return d.select(
        "est_id", "est_name", "address", F.col("u.unit_name").alias("service"),
        F.col("i.status").alias("inspection_status"),
        iso_date(F.col("i.insp_date")).alias("inspection_date"),
        F.col("i.observation").alias("observation"),
        F.col("f.category").alias("infraction_category"),
        F.col("f.type_desc").alias("infraction_type"),
        F.col("d.action").alias("action"), iso_date(F.col("d.outcome_date")).alias("outcome_date"),
        F.col("d.outcome_desc").alias("outcome_desc"),
        F.col("d.amount_fined").alias("amount_fined"),
        geometry.point(F.col("longitude"), F.col("latitude")).alias("geometry"))


def pool_inspections_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool inspections: clean inspections one row, infractions one row per detail."""
    est = load(spark, data_dir, "inspections").filter(F.col("program") == "pool")
    u = explode_level(est, "units", "u", "upos")
    i = explode_level(u, "u.inspections", "i", "ipos")
    f = explode_level(i, "i.infractions", "f", "fpos", outer=True)
    d = explode_level(f, "f.details", "d", "dpos", outer=True)
    kept = d.filter(F.col("f").isNull() | F.col("d").isNotNull())
    keyed = kept.select(
        keys.md5_key(F.col("u.unit_name"), F.col("i.insp_date"),
                     F.when(F.col("f").isNotNull(), F.col("f.type_desc"))).alias("row_key"),
        "est_id", F.col("est_name").alias("facility"), "address",
        F.col("u.unit_name").alias("pool"), F.col("u.access").alias("access"),
        F.col("i.status").alias("inspection_status"),
        iso_date(F.col("i.insp_date")).alias("inspection_date"),
        F.col("f.type_desc").alias("infraction_type"), F.col("d.action").alias("action"),
        "upos", "ipos", F.coalesce("fpos", F.lit(-1)).alias("fpos"),
        F.coalesce("dpos", F.lit(-1)).alias("dpos"))
    return first_per_key(keyed, "row_key", ["upos", "ipos", "fpos", "dpos"]).drop(
        "upos", "ipos", "fpos", "dpos")


def hazard_case_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inspection finding keyed by a hash of case, date and hazard; repeats kept."""
    est = load(spark, data_dir, "inspections")
    u = est.select("est_id", "program", F.explode("units").alias("u"))
    i = u.select("est_id", "program", F.explode("u.inspections").alias("i"))
    f = i.select("est_id", "program", F.col("i.insp_date").alias("insp_date"),
                 F.explode("i.infractions").alias("f"))
    return f.select(keys.md5_key(F.col("est_id"), F.col("insp_date"), F.col("f.type_desc"))
                    .alias("row_key"), "est_id", "program", "insp_date",
                    F.col("f.type_desc").alias("type_desc"), F.col("f.severity").alias("severity"))


def inspection_fines_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prosecutions and fines per year and severity from the flat food table."""
    flat = food_flat(load(spark, data_dir, "inspections"))
    return (flat.filter(F.col("outcome_date").isNotNull())
            .groupBy(F.year("outcome_date").alias("year"), "severity")
            .agg(F.count(F.lit(1)).alias("prosecutions"), F.count("amount_fined").alias("fined"),
                 F.coalesce(F.sum("amount_fined"), F.lit(0.0)).alias("total_fined")))


# ---------------------------------------------------------------- bids

CALL_TEXT = ["call_number", "notice_type", "status", "title", "description", "commodity",
             "buyer_name", "buyer_email", "issue_date", "closing_date"]


def _call_columns(prefix: str = "") -> list:
    cols = [newlines_to_spaces(F.col(f"{prefix}{c}")).alias(c) for c in CALL_TEXT]
    cols.insert(6, F.array_join(F.col(f"{prefix}client_division"), ",").alias("client_division"))
    return cols


def awarded(bids: DataFrame) -> DataFrame:
    """One row per awarded supplier; supplier fields override the call's."""
    ex = bids.select("*", F.explode("awarded_suppliers").alias("s"))
    cols = _call_columns()

    def overlay(c: str):
        return F.coalesce(F.col(f"s.{c}"), newlines_to_spaces(F.col(c))).alias(c)

    return ex.select(*cols, overlay("award_date"), F.col("s.successful_bidder").alias("successful_bidder"),
                     F.col("s.award_amount").alias("award_amount"), overlay("supplier_address"),
                     overlay("supplier_city"), F.col("client_division").alias("_divisions"))


def awarded_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procurement calls as one row per awarded supplier."""
    return awarded(load(spark, data_dir, "bids")).drop("_divisions")


def open_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open procurement calls as flat rows, lists joined and newlines removed."""
    bids = load(spark, data_dir, "bids").filter(F.col("status") == "Open")
    text_cols = ["call_number", "notice_type", "title", "description", "commodity"]
    buyer_cols = ["buyer_name", "buyer_email", "issue_date", "closing_date"]
    return bids.select(*[newlines_to_spaces(F.col(c)).alias(c) for c in text_cols],
                       F.array_join("client_division", ",").alias("client_division"),
                       *[newlines_to_spaces(F.col(c)).alias(c) for c in buyer_cols])


def awards_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awarded contract value per client division and year."""
    a = awarded(load(spark, data_dir, "bids"))
    divs = F.when(F.size("_divisions") == 0, F.array(F.lit(None).cast("string"))) \
            .otherwise(F.transform("_divisions", lambda x: F.trim(x)))
    ex = a.select(F.explode(divs).alias("division"),
                  F.year(iso_date(F.col("award_date"))).alias("year"),
                  to_plain_double(F.col("award_amount")).alias("amount"))
    return ex.groupBy("division", "year").agg(F.count(F.lit(1)).alias("awards"),
                                              F.sum("amount").alias("total_amount"))


# ---------------------------------------------------------------- API usage

def usage_counts(api_usage: DataFrame) -> DataFrame:
    """One count per day, endpoint and id, with the list each id came from."""
    def part(list_col: str, field: str, kind: str):
        return F.transform(F.coalesce(F.col(list_col), F.array()),
                           lambda x: F.struct(F.lit(kind).alias("kind"),
                                              x[field].alias("id"), x["cnt"].alias("count")))

    lists = F.concat(part("pids", "pid", "pid"), part("rids", "rid", "rid"),
                     part("ids", "id", "id"))
    none = F.col("pids").isNull() & F.col("rids").isNull() & F.col("ids").isNull()
    rows = F.when(none, F.array(F.struct(F.lit(None).cast("string").alias("kind"),
                                         F.lit(None).cast("string").alias("id"),
                                         F.col("cnt").alias("count")))).otherwise(lists)
    return api_usage.select(iso_date(F.col("log_date")).alias("log_date"), "uri",
                            F.inline(rows))


def api_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily API log unpivoted to one count per day, endpoint and id."""
    return usage_counts(load(spark, data_dir, "api_usage")).drop("kind")


def api_usage_daily_load(spark: SparkSession, data_dir: str, *,
                         last_day: dt.date = dt.date(2024, 6, 30),
                         as_of: dt.datetime = dt.datetime(2025, 1, 1),
                         table_dir: str | None = None) -> DataFrame:
    """Load the API usage feed by day, replacing each loaded day's partition.

    Days after ``last_day`` and before ``as_of``'s date are written with
    dynamic partition overwrite, so a rerun replaces the same days and leaves
    the others untouched; the new high-water mark is written beside the table.
    """
    counts = usage_counts(load(spark, data_dir, "api_usage")).drop("kind")
    new = counts.filter((F.col("log_date") > F.lit(last_day))
                        & (F.col("log_date") < F.lit(as_of.date())))
    table_dir = table_dir or run_folder(spark, "api_usage")
    (new.withColumn("day", F.col("log_date").cast("string")).write
        .mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(f"{table_dir}/counts"))
    mark = new.agg(F.max("log_date").alias("loaded_through")).first()["loaded_through"]
    if mark is not None:
        (spark.range(1).select(F.lit(mark).alias("loaded_through"))
         .write.mode("overwrite").parquet(f"{table_dir}/high_water_mark"))
    return new


def api_top_packages(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """The most requested packages each month by API calls that name them."""
    counts = usage_counts(load(spark, data_dir, "api_usage")).filter(F.col("kind") == "pid")
    names = load(spark, data_dir, "packages").select(
        F.col("package_id").alias("id"), F.col("name").alias("_name"))
    j = counts.join(names, "id", "left")
    monthly = (j.groupBy(F.date_format("log_date", "yyyyMM").alias("month"),
                         F.coalesce("_name", "id").alias("package_name"))
               .agg(F.sum("count").alias("calls")))
    w = Window.partitionBy("month").orderBy(F.desc("calls"), F.asc("package_name"))
    ranked = monthly.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


# ---------------------------------------------------------------- tickets

def _first_item(entry):
    return F.try_element_at(entry["items"], F.lit(1))


def intake_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One public row per data-request ticket."""
    t = load(spark, data_dir, "tickets")
    desc = F.filter("changelog", lambda e: _first_item(e)["field"] == "Public Description")
    divisions = F.array_join(F.transform("divisions", lambda x: F.trim(x)), ", ")
    return t.select(
        F.col("ticket_key").alias("ticket_id"), F.trim("summary").alias("ticket_name"),
        F.when(F.size("divisions") > 0, divisions).alias("division"),
        _first_item(F.try_element_at(desc, F.lit(1)))["to_string"].alias("public_description"),
        F.coalesce("request_type", F.lit("Unknown")).alias("request_type"),
        dates.drop_offset_time(F.col("created")).alias("created"),
        dates.drop_offset_time(F.try_element_at("first_response", F.lit(1))).alias("first_response"),
        (F.col("resolution").isNotNull() & (F.col("resolution") != "")).alias("resolved"),
        F.array_join(F.filter(F.transform("issuelinks", lambda x: x["inward_key"]),
                              lambda k: k.isNotNull()), ",").alias("linked_ticket_ids"))


def status_history(tickets: DataFrame) -> DataFrame:
    """Each ticket's change log as one row per status transition (unsorted)."""
    status = F.reverse(F.filter("changelog", lambda e: _first_item(e)["field"] == "status"))
    steps = F.transform(status, lambda e: F.struct(
        _first_item(e)["from_string"].alias("from_status"),
        _first_item(e)["to_string"].alias("to_status"), e["created"].alias("at")))
    created = F.array(F.struct(F.lit(None).cast("string").alias("from_status"),
                               F.lit("Created").alias("to_status"), F.col("created").alias("at")))
    last_to = F.element_at(status, -1)
    final = F.when((F.size(status) > 0)
                   & ~_first_item(last_to)["to_string"].eqNullSafe(F.col("current_status")),
                   F.array(F.struct(_first_item(last_to)["to_string"].alias("from_status"),
                                    F.col("current_status").alias("to_status"),
                                    F.col("status_changed").alias("at")))) \
              .otherwise(F.array().cast("array<struct<from_status:string,to_status:string,at:string>>"))
    rows = tickets.select(F.col("ticket_key").alias("ticket_id"),
                          dates.drop_offset_time(F.col("created")).alias("created"),
                          F.inline(F.concat(created, steps, final)))
    return rows.select("ticket_id", "created", "from_status", "to_status",
                       dates.drop_offset_time(F.col("at")).alias("status_ts"))


def intake_status_history(spark: SparkSession, data_dir: str, *,
                          table_dir: str | None = None) -> DataFrame:
    """Ticket status transitions, published by replacing the status-log table."""
    hist = status_history(load(spark, data_dir, "tickets")).orderBy(
        F.desc("created"), F.desc("ticket_id"), F.desc("status_ts"))
    table_dir = table_dir or run_folder(spark, "status_log")
    hist.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir).orderBy(
        F.desc("created"), F.desc("ticket_id"), F.desc("status_ts"))


def ticket_time_to_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from creation to first publication per data request."""
    hist = status_history(load(spark, data_dir, "tickets"))
    pub = (hist.filter(F.col("to_status") == "Published")
           .groupBy("ticket_id").agg(F.first("created").alias("created"),
                                     F.min("status_ts").alias("published_at")))
    return pub.select("ticket_id", "created", "published_at",
                      dates.whole_days(F.col("created"), F.col("published_at")).alias("days"))
