"""Published tables by date, stored JSON columns, map layers and package drafts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from opencatalog.operators import publish as pub
from opencatalog.plans import drafts, permits, premises, publishing
from opencatalog.tables import load
from tests.compare import canon, rows_of_spark


def test_restoring_a_date_keeps_later_versions(spark, tmp_path):
    table = str(tmp_path / "t")
    for day, rows in (("2024-01-31", [1, 2]), ("2024-03-31", [3]), ("2024-02-29", [4, 4])):
        pub.replace(spark, table, spark.createDataFrame([(r,) for r in rows], "k int"), data_date=day)

    def current(as_of=None):
        return sorted(r["k"] for r in pub.read(spark, table, as_of).collect())

    assert pub.restore(spark, table, "2024-01-30") is None and current() == [4, 4]
    assert pub.restore(spark, table, "2024-02-10") == "2024-01-31" and current() == [1, 2]
    assert pub.restore(spark, table, "2024-02-10") == "2024-01-31" and current() == [1, 2]
    assert current("2024-03-01") == [4, 4] and current("2025-01-01") == [3]
    assert pub.restore(spark, table, "2024-12-31") == "2024-03-31" and current() == [3]
    with pytest.raises(FileNotFoundError):
        pub.read(spark, table, "2023-12-31")


def test_restoring_a_damaged_version_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    old = pub.replace(spark, table, spark.range(10).repartition(2), data_date="2024-01-01")
    pub.replace(spark, table, spark.range(3), data_date="2024-02-01")
    spark.range(4).write.mode("append").parquet(old["path"])  # the snapshot no longer has the rows it was logged with
    with pytest.raises(ValueError, match="rows"):
        pub.restore(spark, table, "2024-01-15")
    assert pub.read(spark, table).count() == 3


def test_restored_permits_are_those_of_the_last_load_by_then(spark, small, tmp_path):
    got = publishing.restore_permits(spark, small, root=str(tmp_path))
    runs = publishing.publish_permits(spark, small, export=False).join(
        load(spark, small, "resources").filter(F.col("name") == permits.CLEARED), "resource_id")
    date = runs.filter("action = 'loaded' AND extract_date <= '2024-07-31'").agg(F.max("extract_date")).first()[0]
    want = permits.conform_permits(spark, small, permits.CLEARED, date).withColumn("version_date", F.lit(date))
    assert got.schema.names == want.schema.names and want.count() > 0
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(want), key=str)
    assert publishing.restore_permits(spark, small, as_of="2023-01-01", root=str(tmp_path / "x")).count() == 0


def test_extract_lines_are_scanned_once_however_many_loads(spark, small, monkeypatch):
    scans, load_table = [], publishing.load

    def counted(session, data_dir, name):
        scans.append(name)
        return load_table(session, data_dir, name)

    monkeypatch.setattr(publishing, "load", counted)
    publishing.publish_permits(spark, small, export=False)
    assert sorted(scans) == ["permit_extract", "resources"]
    lines = publishing.land_extracts(spark, load(spark, small, "permit_extract"))
    one = lines.filter("resource_id = 'a' AND extract_date = '2024-01-01'")
    assert "PartitionFilters: [isnotnull(resource_id" in one._jdf.queryExecution().toString()
    assert lines.exceptAll(load(spark, small, "permit_extract")).count() == 0
    assert lines.count() == load(spark, small, "permit_extract").count()


def test_published_floats_hold_no_nan(spark, tmp_path):
    rows = spark.createDataFrame([(1, float("nan"), 2.5), (2, 1.0, None)], "k int, `a b` double, c float")
    pub.replace(spark, str(tmp_path), rows)
    assert sorted(map(tuple, pub.read(spark, str(tmp_path)).collect())) == [(1, None, 2.5), (2, 1.0, None)]


def plain(value):
    """Rows as lists of their values, with None for NaN."""
    if isinstance(value, (list, tuple)):
        return [plain(v) for v in value]
    return None if value != value else value


def plain_premises(row):
    """The record of one establishment, worked out without Spark."""
    visits = [i for u in row["units"] or [] if u for i in u["inspections"] or []]
    dated = [(i["insp_date"], i["status"]) for i in visits if i and len(i["insp_date"] or "") == 10]
    fines = [d["amount_fined"] for i in visits if i for f in i["infractions"] or [] if f for d in f["details"] or [] if d]
    parts = [(row[c] or "").strip() for c in ("address", "unit", "postal")]
    return (row["est_id"], row["program"], row["est_name"].strip(), ", ".join(p for p in parts if p), len(visits),
            max(dated)[0] if dated else None, sum(x for x in fines if x is not None and x == x))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_premises_records(spark, request, tmp_path, which):
    data_dir, table = request.getfixturevalue(which), str(tmp_path / "records")
    source = load(spark, data_dir, "inspections")
    got = premises.premises_records(spark, data_dir, table=table)
    assert dict(pub.read(spark, table).dtypes)["history"] == "variant"
    columns = ["est_id", "program", "est_name", "full_address", "inspections", "last_inspected", "total_fined"]
    want = [plain_premises(r) for r in source.distinct().collect()]
    assert sorted(rows_of_spark(got.select(*columns)), key=str) == sorted((tuple(map(canon, r)) for r in want), key=str)
    # the history reads back as it was, but for NaN
    units = source.schema["units"].dataType
    back = got.select("est_id", F.from_json("history", units).alias("units")).collect()
    assert sorted(str(plain(r)) for r in back) == sorted(
        str(plain(r)) for r in source.distinct().select("est_id", "units").collect())
    statuses = premises.history_values(spark, table, "$[0].inspections[0].status").collect()
    first = sorted(str((r["est_id"], r["units"][0]["inspections"][0]["status"]
                        if r["units"] and r["units"][0] and r["units"][0]["inspections"] else None))
                   for r in source.distinct().collect())
    assert sorted(str(tuple(r)) for r in statuses) == first


def test_map_layer_reads_back_to_the_table(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(pub, "FEATURES_PER_FILE", 20)
    layer = publishing.permit_map_layer(spark, small, export_dir=str(tmp_path))
    want = permits.conform_permits(spark, small).drop("LATITUDE", "LONGITUDE")
    assert layer.schema == want.schema
    assert sorted(rows_of_spark(layer), key=str) == sorted(rows_of_spark(want), key=str)
    texts = spark.read.text(f"{pub.current_export(spark, str(tmp_path))}/geojson", wholetext=True).collect()
    sizes = [len(json.loads(t["value"])["features"]) for t in texts]
    assert len(sizes) > 5 and max(sizes) == 20 and sum(sizes) == want.count()


def test_drafts_of_earlier_runs_stay(spark, small, tmp_path):
    found = drafts.draft_packages(spark, small, drafts=str(tmp_path / "d"))
    free = {r["name"] for r in found.filter("NOT name_taken").collect()}
    drafts.draft_packages(spark, small, drafts=str(tmp_path / "d"))
    stored = [r["name"] for r in spark.read.parquet(str(tmp_path / "d")).collect()]
    assert sorted(stored) == sorted(free)
