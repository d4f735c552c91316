"""Jobs over successive extracts, remote files, gauges and portal use, against plain Python versions."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from opencatalog.functions.dates import parse_catalogue_time
from opencatalog.plans import file_sync, gauges, permits, publishing, traffic, usage
from opencatalog.tables import load


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_permit_history_follows_each_permit(spark, request, folder):
    extract = load(spark, request.getfixturevalue(folder), "permit_extract")
    columns = permits.source_columns(extract)
    dates, held = defaultdict(set), defaultdict(lambda: defaultdict(list))
    for r in extract.collect():
        dates[r["resource_id"]].add(r["extract_date"])
        if r["PERMIT_NUM"] is not None and r["REVISION_NUM"] is not None:
            held[r["resource_id"], r["PERMIT_NUM"], r["REVISION_NUM"]][r["extract_date"]].append(
                (r["line_no"], tuple(r[c] for c in columns)))

    def order(line):
        return line[0], [(v is not None, v or "") for v in line[1]]

    want = []
    for (resource, *_), lines in held.items():
        before, version = None, 0
        for date in sorted(dates[resource]):
            now = max(lines[date], key=order)[1] if date in lines else None
            if before is not None and now != before:
                want[-1][3:5] = [date, "removed" if now is None else "changed"]
            if now is not None and now != before:
                version += 1
                want.append([resource, version, date, None, None, *now])
            before = now
    got = [tuple(r) for r in permits.history(extract).collect()]
    assert Counter(got) == Counter(map(tuple, want))


def test_rainfall_extremes_add_up_windows(spark, odd):
    readings = gauges.rain_readings(load(spark, odd, "gauge_readings"), load(spark, odd, "gauge_sites")).collect()
    latest = {}
    for r in sorted(readings, key=lambda r: r["received_at"]):
        latest[r["site_id"], r["reading_ts"]] = r["value"]
    sites = defaultdict(list)
    for (site, at), value in latest.items():
        if value is not None and value >= 0:
            sites[site].append((at, value))
    want = defaultdict(float)
    for site, rows in sites.items():
        for minutes in (5, 1440):
            for at, _ in rows:
                depth = sum(v for t, v in rows if at - dt.timedelta(minutes=minutes) < t <= at)
                want[site, at.year, minutes] = max(want[site, at.year, minutes], depth)
    got = {(r["site_id"], r["year"], r["duration_min"]): r["max_mm"]
           for r in gauges.rainfall_extremes(spark, odd, durations=(5, 1440)).collect()}
    assert got == pytest.approx(dict(want))


def test_rain_just_before_new_year_counts(spark):
    at = [dt.datetime(2023, 12, 31, 23, 50), dt.datetime(2024, 1, 1, 0, 10), dt.datetime(2024, 1, 1, 0, 50)]
    rain = spark.createDataFrame([(1, t, 2.0) for t in at], "site_id bigint, reading_ts timestamp_ntz, rainfall double")
    got = {(r["year"], r["duration_min"]): (r["max_mm"], r["ended_at"]) for r in gauges.extremes(rain, (60, 61)).collect()}
    assert got[2024, 60][0] == 4.0  # the first reading is exactly 60 minutes before the last
    assert got[2024, 61] == (6.0, at[2])
    assert got[2023, 61] == (2.0, at[0])


def test_related_datasets_count_common_sessions(spark, odd):
    names = {r["name"] for r in load(spark, odd, "packages").collect()
             if r["site"] == "delivery" and r["state"] == "active"}
    seen = defaultdict(set)
    for r in traffic.labeled_hits(spark, odd).filter("hit_type = 'view'").collect():
        page = r["page_url"].split("?")[0].rstrip("/")
        name = page.removeprefix(f"{traffic.PORTAL}/dataset/")
        if name != page and name in names:
            seen[r["visitor_id"], r["session_no"]].add(name)
    shared = Counter(p for s in seen.values() for a, b in combinations(s, 2) for p in ((a, b), (b, a)))
    want = set()
    for name in names:
        others = sorted((-n, b) for (a, b), n in shared.items() if a == name)[:3]
        want |= {(name, i, b, -n) for i, (n, b) in enumerate(others, 1)}
    assert {tuple(r) for r in usage.related_datasets(spark, odd, k=3).collect()} == want


def test_usage_report_agrees_with_other_reports(spark, odd):
    report = {r["name"]: r for r in usage.dataset_usage_report(
        spark, odd, start=dt.datetime(2000, 1, 1), end=dt.datetime(2100, 1, 1)).collect()}
    downloads = Counter()
    for r in traffic.file_url_clicks(spark, odd).collect():
        downloads[r["package_name"]] += r["clicks"]
    visits = defaultdict(set)
    for r in traffic.unique_hits(load(spark, odd, "web_hits")).filter("hit_type = 'view'").collect():
        visits[r["page_url"].split("?")[0].rstrip("/").removeprefix(f"{traffic.PORTAL}/dataset/")].add(r["hit_id"])
    calls = Counter()
    for r in load(spark, odd, "api_usage").collect():
        for p in r["pids"] or []:
            calls[p[0]] += p["cnt"]
    for name, r in report.items():
        assert r["downloads"] == downloads[name] and r["views"] == len(visits[name])
        assert r["api_calls"] == calls[name] + calls[r["package_id"]]
        assert (r["last_used"] is None) == (r["views"] + r["downloads"] + r["api_calls"] == 0)


FILES = "path string, modified string, size_bytes bigint"


def test_file_sync_changes_what_differs_once(spark, odd):
    packages = spark.createDataFrame(
        [("p1", "a", "delivery", "active"), ("p2", "b", "delivery", "active"), ("p3", "c", "contrib", "active")],
        "package_id string, name string, site string, state string")
    resources = spark.createDataFrame(
        [("r1", "p1", "a", "same", "active", None, "2024-01-01T00:00:00", None),
         ("r2", "p1", "a", "old/x", "active", None, "2023-01-01T00:00:00", "2023-02-01 00:00:00.5"),
         ("r3", "p1", "a", "gone", "deleted", None, "2023-01-01T00:00:00", None),
         ("r4", "p2", "b", "one", "active", None, "2023-01-01T00:00:00", None)],
        "resource_id string, package_id string, package_name string, name string, state string, url_type string,"
        " created string, last_modified string")
    files = spark.createDataFrame(
        [("a/same", "2024-01-01 00:00:00", 1), ("a/old/x", "2023-02-01T00:00:00", None),
         ("a/gone", "2024-01-01 00:00:00", 1), ("b/one", "2024-01-01 00:00:00", 1), ("b/two", None, 1),
         ("c/draft", "2024-01-01 00:00:00", 1), ("loose", "2024-01-01 00:00:00", 1)], FILES)
    actions = {r["name"]: r["action"] for r in file_sync.plan_sync(files, packages, resources).collect()}
    assert actions == {"same": "skip", "old/x": "update", "gone": "create", "one": "error", "two": "error"}
    after = spark.createDataFrame(file_sync.sync_resources(files, packages, resources).collect(),
                                  resources.schema.add("change", "string"))
    changes = {(r["name"], r["state"]): r["change"] for r in after.collect()}
    assert changes == {("same", "active"): None, ("old/x", "active"): "updated", ("gone", "deleted"): None,
                       ("gone", "active"): "created", ("one", "active"): None}
    again = file_sync.sync_resources(files, packages, after.drop("change"))
    assert again.filter("change IS NOT NULL").count() == 0


def test_file_sync_keeps_the_catalogue(spark, odd, tmp_path):
    first = file_sync.sync_file_resources(spark, odd, catalogue_dir=str(tmp_path / "one"))
    again = file_sync.sync_file_resources(spark, odd, resources=spark.read.parquet(str(tmp_path / "one")).drop("change"),
                                          catalogue_dir=str(tmp_path / "two"))
    assert {r["change"] for r in first.collect()} > {None}
    assert Counter(first.drop("change").collect()) == Counter(again.drop("change").collect())
    assert again.filter("change IS NOT NULL").count() == 0
    stored = load(spark, odd, "resources")
    untouched = first.filter("change IS NULL").select("resource_id", "last_modified")
    assert untouched.exceptAll(stored.select("resource_id", parse_catalogue_time(stored["last_modified"]))).count() == 0


def test_load_message_names_loaded_resources(spark):
    runs = spark.createDataFrame(
        [("r1", "2024-01", "loaded", 5), ("r2", "2024-01", "loaded", 7), ("r1", "2024-02", "failed", 5),
         ("r2", "2024-02", "skipped", 7)], "resource_id string, extract_date string, action string, rows_published bigint")
    resources = spark.createDataFrame([("r1", "roads", "z", None), ("r2", "roads", "a", "CSV")],
                                      "resource_id string, package_name string, name string, format string")
    assert [tuple(r) for r in publishing.summarise_loads(runs, resources).collect()] == [
        ("roads", "2024-01", 2, 12, "*Package*: roads\n\t\t*Resources*:\n\t\t\t\t- a `CSV`: 7 records\n"
                                    "\t\t\t\t- z ``: 5 records")]
