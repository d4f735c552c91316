"""Publishing: fingerprint laws, skip and fail paths, upsert, clear and exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from opencatalog.operators import publish as pub
from opencatalog.operators.fingerprint import fingerprint_table
from opencatalog.plans import permits, publishing
from opencatalog.tables import load
from tests.compare import rows_of_spark


def _fp(df):
    return fingerprint_table(df).collect()[0]["fingerprint"]


def test_fingerprint_laws(spark):
    rows = [("a", "1"), ("b", None), ("b", None), ("c", "")]
    df = spark.createDataFrame(rows, "x string, y string")
    base = _fp(df)
    assert _fp(spark.createDataFrame(list(reversed(rows)), "x string, y string").repartition(3)) == base
    assert _fp(spark.createDataFrame(rows[:3], "x string, y string")) != base
    assert _fp(spark.createDataFrame(rows + [("b", None)], "x string, y string")) != base
    assert _fp(spark.createDataFrame([("a", "1"), ("b", None), ("b", None), ("c", None)],
                                     "x string, y string")) != base
    assert _fp(spark.createDataFrame([("1", "a"), ("b", None), ("b", None), ("c", "")],
                                     "x string, y string")) != base
    assert _fp(df.toDF("x", "z")) != base


def test_extract_fingerprints_are_order_independent(spark, small):
    fps = {(r["resource_id"], r["extract_date"]): r["fingerprint"]
           for r in permits.table_fingerprint(spark, small).collect()}
    shuffled = load(spark, small, "permit_extract").orderBy(F.rand(7)).repartition(5)
    from opencatalog.operators.fingerprint import fingerprint_groups
    again = {(r["resource_id"], r["extract_date"]): r["fingerprint"]
             for r in fingerprint_groups(shuffled, ["resource_id", "extract_date"],
                                         permits.source_columns(shuffled)).collect()}
    assert again == fps


def test_publish_skip_and_change(spark, small, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    first = pub.replace(spark, table, df)
    assert pub.current_entry(spark, table)["fingerprint"] == first["fingerprint"]
    same = spark.createDataFrame([(2, "b"), (1, "a")], "k long, v string")
    assert _fp(same) == first["fingerprint"]
    changed = spark.createDataFrame([(1, "a"), (2, "c")], "k long, v string")
    pub.replace(spark, table, changed)
    assert sorted(map(tuple, pub.read(spark, table).collect())) == [(1, "a"), (2, "c")]
    pub.restore_previous(spark, table)
    assert sorted(map(tuple, pub.read(spark, table).collect())) == [(1, "a"), (2, "b")]


def test_publish_permits_runs(spark, small, tmp_path):
    out = publishing.publish_permits(spark, small, root=str(tmp_path), export=False).collect()
    extract = load(spark, small, "permit_extract")
    n = {(r["resource_id"], r["extract_date"]): r["count"]
         for r in extract.groupBy("resource_id", "extract_date").count().collect()}
    assert {(r["resource_id"], r["extract_date"]) for r in out} == set(n)
    published = 0
    for r in sorted(out, key=lambda r: (r["resource_id"], r["extract_date"])):
        assert r["rows_in"] == n[(r["resource_id"], r["extract_date"])]
        assert r["action"] in ("loaded", "skipped", "failed")
        if r["action"] == "loaded":
            assert r["rows_published"] == r["rows_in"]
        if r["action"] == "failed":
            assert r["failed_column"] is not None
    del published


def test_publishing_twice_skips(spark, small, tmp_path):
    resources = load(spark, small, "resources")
    extract = load(spark, small, "permit_extract")
    from opencatalog.operators import conform as cf
    rid, attrs = cf.dictionary_for(resources, name=permits.GREEN_ROOFS)
    lines = extract.filter(F.col("resource_id") == rid)
    first_date = lines.agg(F.min("extract_date")).first()[0]
    one = lines.filter(F.col("extract_date") == first_date)
    twice = one.unionByName(one.withColumn("extract_date", F.lit("9999-12-31")))
    res = publishing.publish_resource(spark, str(tmp_path), rid, attrs, twice, export=False)
    assert [r[2] for r in res] == ["loaded", "skipped"]


def test_failed_extract_keeps_the_table(spark, small, tmp_path):
    resources = load(spark, small, "resources")
    extract = load(spark, small, "permit_extract")
    from opencatalog.operators import conform as cf
    rid, attrs = cf.dictionary_for(resources, name=permits.GREEN_ROOFS)
    lines = extract.filter(F.col("resource_id") == rid)
    good = lines.filter(F.col("extract_date") == lines.agg(F.min("extract_date")).first()[0])
    bad = good.withColumn("extract_date", F.lit("9999-12-31")).withColumn("GEO_ID", F.lit("x1"))
    res = publishing.publish_resource(spark, str(tmp_path), rid, attrs, good.unionByName(bad),
                                      export=False)
    assert [r[2] for r in res] == ["loaded", "failed"]
    assert res[1][5] == "GEO_ID"
    assert res[1][4] == res[0][4]


def test_upsert_matches_one_pass_and_is_idempotent(spark, small, tmp_path):
    table = str(tmp_path / "cleared")
    got = publishing.upsert_permits(spark, small, table=table)
    got_rows = rows_of_spark(got)
    resources = load(spark, small, "resources")
    from opencatalog.operators import conform as cf
    rid, attrs = cf.dictionary_for(resources, name=permits.CLEARED)
    lines = load(spark, small, "permit_extract").filter(F.col("resource_id") == rid)
    typed = cf.conform(lines, attrs, keep=["line_no", "extract_date"])
    key = ["PERMIT_NUM", "REVISION_NUM"]
    names = [a.target for a in attrs]
    keyed = typed.filter(F.col("PERMIT_NUM").isNotNull() & F.col("REVISION_NUM").isNotNull())
    last = (keyed.groupBy(*key).agg(F.max_by(F.struct(*[c for c in names if c not in key],
                                                      "extract_date"),
                                             F.struct("extract_date", "line_no")).alias("r"))
            .select(*key, "r.*"))
    nulls = typed.filter(F.col("PERMIT_NUM").isNull() | F.col("REVISION_NUM").isNull()) \
        .select(*names, "extract_date")
    assert sorted(got_rows, key=str) == sorted(rows_of_spark(last.unionByName(nulls)), key=str)
    dates = sorted(r[0] for r in lines.select("extract_date").distinct().collect())
    latest = lines.filter(F.col("extract_date") == dates[-1])
    again = cf.conform(latest, attrs, keep=["line_no"]).withColumn("extract_date", F.lit(dates[-1]))
    pub.upsert_by_key(spark, table, again.select(*names, "extract_date", "line_no"), key,
                      order=["line_no"])
    assert sorted(rows_of_spark(pub.read(spark, table).select(*names, "extract_date")),
                  key=str) == sorted(got_rows, key=str)


def test_clear_table(spark, small, tmp_path):
    kept = publishing.clear_table(spark, small, root=str(tmp_path / "a"))
    full = permits.conform_permits(spark, small)
    assert kept.count() == 0 and kept.schema == full.schema
    publishing.clear_table(spark, small, keep_schema=False, root=str(tmp_path / "b"))
    resources = load(spark, small, "resources")
    from opencatalog.operators import conform as cf
    rid, _ = cf.dictionary_for(resources, name=permits.ACTIVE)
    with pytest.raises(FileNotFoundError):
        pub.read(spark, str(tmp_path / "b" / "tables" / rid))


def test_exports_read_back_to_the_same_rows(spark, small, tmp_path):
    table = permits.conform_permits(spark, small)
    paths = pub.export_copies(spark, table, str(tmp_path / "exports"))
    want = sorted(rows_of_spark(table), key=str)
    for fmt, path in paths.items():
        back = pub.read_export(spark, fmt, path, table.schema)
        assert back.columns == table.columns
        assert sorted(rows_of_spark(back), key=str) == want, fmt
