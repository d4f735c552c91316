"""What jobs leave behind besides their result: requests, partitions, reports and catalogues of later runs."""

from __future__ import annotations

from opencatalog.plans import catalogue, traffic
from opencatalog.sources.files import read_json_lines
from opencatalog.tables import load


def test_outdated_exports_are_requested_in_every_format(spark, small, tmp_path):
    names = {r["package_name"] for r in catalogue.outdated_exports(spark, small, request_dir=str(tmp_path)).collect()}
    asked = {(r["package_name"], r["format"]) for r in spark.read.parquet(str(tmp_path)).collect()}
    assert asked == {(n, f) for n in names for f in ("csv", "json", "xml")} and names


def test_unreadable_times_count_as_outdated(spark):
    # Made-up resources: an unreadable reference time, an unreadable export time, and a current export.
    rows = [("a", "soon", "2024-01-02T00:00:00"), ("b", "2024-01-01 00:00:00", "never"),
            ("c", "2024-01-01T00:00:00", "2024-01-01 00:00:00.5")]
    resources = spark.createDataFrame(
        [(n, True, ref, "2020-01-01", cache) for n, ref, cache in rows],
        "package_name string, datastore_active boolean, last_modified string, created string, "
        "datastore_cache_last_update string")
    assert {r[0] for r in catalogue.outdated_export_packages(resources).collect()} == {"a", "b"}


def test_reports_lie_in_a_partition_each(spark, small, tmp_path):
    for dimension in ("browser", "os"):
        traffic.ranked_breakdown(spark, small, dimension=dimension, report_dir=str(tmp_path))
    months = {p.name for p in tmp_path.glob("period=*")}
    assert len(months) > 12
    assert all({p.name for p in (tmp_path / m).glob("report=*")} == {"report=browser", "report=os"} for m in months)


def test_registering_again_adds_nothing(spark, small):
    packages = load(spark, small, "packages").select("name", "package_id", "title", "refresh_rate", "site")
    contrib = packages.filter("site = 'contrib'").drop("site")
    once = catalogue.merge_new_entries(packages.filter("site = 'delivery'").drop("site"), contrib)
    again = catalogue.merge_new_entries(once.drop("is_new"), contrib)
    assert once.filter("is_new").count() > 0 == again.filter("is_new").count()
    assert again.count() == once.count()


def test_filled_tables_are_reported_once_all_hold_data(spark, small, tmp_path, monkeypatch):
    before = catalogue.empty_tables(spark, small, result_dir=str(tmp_path / "a"))
    assert before.count() > 0
    catalogue.empty_tables(spark, small, previous=before, result_dir=str(tmp_path / "b"))
    assert not (tmp_path / "b" / "filled_report").exists()
    monkeypatch.setattr(catalogue, "empty_table_rows", lambda *_: before.limit(0))
    catalogue.empty_tables(spark, small, previous=before, result_dir=str(tmp_path / "c"))
    assert spark.read.json(str(tmp_path / "c" / "filled_report")).count() == 1


def test_rejected_lines_are_counted(spark, tmp_path):
    # Made-up feed: two records, a cut-off line, a list and an empty line.
    (tmp_path / "feed.jsonl").write_text('{"a": 1}\n{"a": \n[1]\n\n{"b": 2}\n')
    rows, rejected = read_json_lines(spark, str(tmp_path), {"a": "int"})
    assert sorted(str(r["a"]) for r in rows.collect()) == ["1", "None"] and rejected.first()[0] == 3
