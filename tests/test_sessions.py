"""Sessionization and the session-based reports against a sequential fold."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from opencatalog.operators import sessions as sess
from opencatalog.plans import traffic
from opencatalog.tables import load
from tests import brute


@pytest.fixture(scope="module")
def unique_hits(spark, small):
    return traffic.unique_hits(load(spark, small, "web_hits")).select(
        "hit_id", "visitor_id", "ts", "hit_type", "page_url")


@pytest.fixture(scope="module")
def hit_rows(unique_hits):
    return [r.asDict() for r in unique_hits.collect()]


@pytest.mark.parametrize("limits", [
    {},
    {"max_hits": 3, "chunk_size": 7, "bucket_seconds": 600},
    {"max_hits": 5, "chunk_size": 5, "max_span_seconds": 1800, "bucket_seconds": 86400},
])
def test_labels_match_sequential_fold(unique_hits, hit_rows, limits):
    want = brute.sessions(hit_rows, idle=limits.get("idle_seconds", 1800),
                          span=limits.get("max_span_seconds", 7200),
                          cap=limits.get("max_hits", 5000))
    got = {r["hit_id"]: (r["visitor_id"], r["session_no"])
           for r in sess.label_sessions(unique_hits, **limits).collect()}
    assert got == want


def test_boundaries_on_made_up_hits(spark):
    # Made-up hits: gaps of exactly 30 minutes join, a hit exactly 2 hours
    # after the session start opens a new one, equal times order by hit id.
    t0 = dt.datetime(2024, 1, 1, 8, 0, 0)
    rows = [(1, 7, t0), (2, 7, t0 + dt.timedelta(minutes=30)),
            (3, 7, t0 + dt.timedelta(minutes=60)), (4, 7, t0 + dt.timedelta(minutes=90)),
            (5, 7, t0 + dt.timedelta(minutes=120)), (6, 7, t0 + dt.timedelta(minutes=120)),
            (7, 7, t0 + dt.timedelta(minutes=151)), (8, 9, t0)]
    df = spark.createDataFrame(rows, "hit_id long, visitor_id long, ts timestamp_ntz")
    got = {r["hit_id"]: r["session_no"] for r in sess.label_sessions(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 3, 8: 1}
    capped = {r["hit_id"]: r["session_no"]
              for r in sess.label_sessions(df, max_hits=2, chunk_size=2).collect()}
    assert capped == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 3, 7: 4, 8: 1}


def test_session_rows(spark, small, hit_rows):
    labels = brute.sessions(hit_rows)
    want = defaultdict(lambda: [None, None, 0, 0])
    for r in hit_rows:
        key = labels[r["hit_id"]]
        w = want[key]
        w[0] = r["ts"] if w[0] is None else min(w[0], r["ts"])
        w[1] = r["ts"] if w[1] is None else max(w[1], r["ts"])
        w[2] += 1
        w[3] += r["hit_type"] == "view"
    got = {(r["visitor_id"], r["session_no"]): [r["session_start"], r["session_end"], r["hits"],
                                                 r["views"]]
           for r in traffic.sessionize_hits(spark, small).collect()}
    assert got == {k: list(v) for k, v in want.items()}


def _brute_sessions(hit_rows):
    labels = brute.sessions(hit_rows)
    info = defaultdict(lambda: {"views": 0, "start": None, "end": None, "view_hits": []})
    for r in hit_rows:
        s = info[labels[r["hit_id"]]]
        s["start"] = r["ts"] if s["start"] is None else min(s["start"], r["ts"])
        s["end"] = r["ts"] if s["end"] is None else max(s["end"], r["ts"])
        if r["hit_type"] == "view":
            s["views"] += 1
            s["view_hits"].append(r)
    return labels, info


def test_page_metrics(spark, small, hit_rows):
    labels, info = _brute_sessions(hit_rows)
    groups = defaultdict(list)
    for r in hit_rows:
        if r["hit_type"] == "view":
            groups[(r["ts"].strftime("%Y%m"), brute.page(r["page_url"]))].append(r)
    want = {}
    for (month, pg), rs in groups.items():
        keys = {labels[r["hit_id"]] for r in rs}
        bounced = [k for k in keys if info[k]["views"] == 1]
        durations = [(info[k]["end"] - info[k]["start"]).total_seconds() for k in keys
                     if info[k]["views"] != 1]
        want[(month, pg)] = (len(keys), len({r["visitor_id"] for r in rs}), len(rs),
                             round(len(rs) / len(keys), 6), round(100 * len(bounced) / len(keys), 6),
                             round(sum(durations) / len(durations), 3) if durations else None)
    got = {}
    for r in traffic.page_metrics(spark, small).collect():
        avg = r["avg_session_duration_sec"]
        got[(r["month"], r["page"])] = (r["sessions"], r["users"], r["views"],
                                        round(r["views_per_session"], 6), round(r["bounce_rate"], 6),
                                        round(avg, 3) if avg is not None else None)
    assert got == want


def test_entry_exit_pages(spark, small, hit_rows):
    _, info = _brute_sessions(hit_rows)
    want = defaultdict(lambda: [0, 0])
    for s in info.values():
        views = sorted(s["view_hits"], key=lambda r: (r["ts"], r["hit_id"]))
        if not views:
            continue
        month = s["start"].strftime("%Y%m")
        want[(month, brute.page(views[0]["page_url"]))][0] += 1
        want[(month, brute.page(views[-1]["page_url"]))][1] += 1
    got = {(r["month"], r["page"]): [r["entries"], r["exits"]]
           for r in traffic.entry_exit_pages(spark, small).collect()}
    assert got == dict(want)


def test_page_users_approx_within_bound(spark, small, hit_rows):
    exact = defaultdict(set)
    for r in load(spark, small, "web_hits").filter("hit_type = 'view'").collect():
        exact[(r["ts"].strftime("%Y%m"), brute.page(r["page_url"]))].add(r["visitor_id"])
    got = {(r["month"], r["page"]): r["users_approx"]
           for r in traffic.page_users_approx(spark, small).collect()}
    assert set(got) == set(exact)
    for k, users in exact.items():
        assert got[k] >= 1
        assert abs(got[k] - len(users)) <= 0.05 * len(users), k


def test_portal_usage_load_months(spark, small, tmp_path_factory):
    history = str(tmp_path_factory.mktemp("usage"))
    first = traffic.portal_usage_load(spark, small, history_dir=history).collect()
    assert {r["month"] for r in first} == {f"2024{m:02d}" for m in range(1, 13)}
    again = traffic.portal_usage_load(spark, small, history_dir=history).collect()

    import math
    before = {(r["month"], r["page"]): r for r in first}
    assert {(r["month"], r["page"]) for r in again} == set(before)
    for r in again:
        old = before[(r["month"], r["page"])]
        for a, b in zip(r, old):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9)
            else:
                assert a == b
    none = traffic.portal_usage_load(spark, small, last_end=dt.date(2024, 12, 31),
                                     history_dir=str(tmp_path_factory.mktemp("usage2")))
    assert none.count() == 0


def test_reports_label_the_hits_once(spark, small, monkeypatch):
    monkeypatch.setattr(sess, "CHUNK_SIZE", 5000)
    plan = traffic.page_metrics(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas ") == 1, plan
