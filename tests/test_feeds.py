"""Flattened feeds against plain-Python flattening of the same rows."""

from __future__ import annotations

import hashlib

import pytest

from opencatalog.plans import feeds, indicators
from opencatalog.tables import load
from tests.compare import canon, rows_of_spark


def key(*parts):
    return hashlib.md5("_".join(str(p) for p in parts if p is not None).encode()).hexdigest()


def iso(d):
    import datetime as dt
    import re
    if d is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        return None
    try:
        return dt.date.fromisoformat(d).isoformat()
    except ValueError:
        return None


def test_food_inspections_flat(spark, odd):
    rows = load(spark, odd, "inspections").filter("program = 'food'").collect()
    firsts = {}
    for e in rows:
        for ui, u in enumerate(e["units"] or []):
            for ii, i in enumerate(u["inspections"] or []):
                infs = i["infractions"] or []
                items = [(fi, f) for fi, f in enumerate(infs)] or [(-1, None)]
                for fi, f in items:
                    k = key(e["est_id"], i["insp_date"], f["type_desc"] if f is not None else None)
                    order = (ui, ii, fi)
                    if k not in firsts or order < firsts[k][0]:
                        firsts[k] = (order, e, i, f)
    want = []
    for k, (_, e, i, f) in firsts.items():
        details = (f["details"] if f is not None else None) or [None]
        for d in details:
            want.append(tuple(canon(x) for x in (
                k, e["est_id"], e["est_name"], e["est_type"], e["address"], e["unit"], e["postal"],
                e["latitude"], e["longitude"], i["status"], iso(i["insp_date"]),
                f["type_desc"] if f else None, f["severity"] if f else None,
                d["action"] if d else None, iso(d["outcome_date"]) if d else None,
                d["outcome_desc"] if d else None, d["amount_fined"] if d else None)))
    got = rows_of_spark(feeds.food_flat(load(spark, odd, "inspections")).drop("dpos"))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_pool_inspections_flat(spark, odd):
    rows = load(spark, odd, "inspections").filter("program = 'pool'").collect()
    firsts = {}
    for e in rows:
        for ui, u in enumerate(e["units"] or []):
            for ii, i in enumerate(u["inspections"] or []):
                infs = i["infractions"] or []
                paths = []
                if not infs:
                    paths.append(((ui, ii, -1, -1), None, None))
                for fi, f in enumerate(infs):
                    for di, d in enumerate(f["details"] or []):
                        paths.append(((ui, ii, fi, di), f, d))
                for order, f, d in paths:
                    k = key(u["unit_name"], i["insp_date"], f["type_desc"] if f else None)
                    row = (k, e["est_id"], e["est_name"], e["address"], u["unit_name"], u["access"],
                           i["status"], iso(i["insp_date"]), f["type_desc"] if f else None,
                           d["action"] if d else None)
                    if k not in firsts or order < firsts[k][0]:
                        firsts[k] = (order, row)
    got = {r[0]: r for r in rows_of_spark(feeds.pool_inspections_flat(spark, odd))}
    assert set(got) == set(firsts)
    for k, (_, row) in firsts.items():
        # Equal pool names on one date collide across facilities; the facility is open.
        assert got[k][4:] == tuple(canon(x) for x in row)[4:], k


def test_dashboard_indicators(spark, small):
    pts = rows_of_spark(indicators.indicator_points(spark, small))
    tgt = rows_of_spark(indicators.indicator_targets(spark, small))
    nts = rows_of_spark(indicators.indicator_notes(spark, small))
    attrs = {p[0]: p[:9] for p in pts}
    measures = rows_of_spark(indicators.measure_attributes(load(spark, small, "indicators"))
                             .select(*indicators.POINT_COLUMNS))
    attrs.update({m[0]: m for m in measures})
    tmap, nmap = {}, {}
    for t in tgt:
        tmap.setdefault(t[:3], []).append(t[3])
    for n in nts:
        nmap.setdefault(n[:3], []).append(n[3])
    base = []
    point_keys = set()
    for p in pts:
        k = (p[0], p[9], p[10])
        point_keys.add(k)
        for t in tmap.get(k, [None]):
            base.append(p + (t,))
    for t in tgt:
        if t[:3] not in point_keys:
            base.append(attrs[t[0]] + (t[1], t[2], None, t[3]))
    want = []
    for b in base:
        for n in nmap.get((b[0], b[9], b[10]), [None]):
            want.append(b + (n,))
    got = rows_of_spark(indicators.dashboard_indicators(spark, small))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_indicator_points_fail_on_bad_categories(spark, tmp_path):
    # Made-up measure with two categories.
    df = spark.createDataFrame(
        [(1, "m", "q", "n", 0, "up", ["a", "b"], "ds", "cp", [(2024, 1, "5")], [], None)],
        "measure_id long, m string, it string, vt string, da long, dd string, c array<string>, "
        "ds string, cp string, vs array<struct<y:long,p:long,v:string>>, "
        "targets array<struct<y:long,p:long,v:string>>, notes string")
    df.write.parquet(str(tmp_path / "indicators.parquet"))
    with pytest.raises(ValueError, match="exactly one category"):
        indicators.indicator_points(spark, str(tmp_path))
