"""Small operators: text composition, geo column dropping, table diffs."""

from pyspark.sql import functions as F

from opencatalog.functions.text import address, repair_text, slug
from opencatalog.operators.conform import drop_geo_columns
from opencatalog.operators.publish import diff_tables


def test_address_and_slug(spark):
    # Made-up address parts and title.
    df = spark.createDataFrame([(" 12 Main St\n", None, "Lakeport", " \t", "M1M 1M1", "Parks & Rec:  2024/25")],
                               "a string, b string, c string, d string, e string, t string")
    r = df.select(address(*[F.col(c) for c in "abcde"]).alias("addr"), slug(F.col("t")).alias("s")).first()
    assert r["addr"] == "12 Main St, Lakeport, M1M 1M1"
    assert r["s"] == "parks-&-rec:--2024-25"


def test_repair_text(spark):
    # Made-up legacy text with a stray U+0092, escaped ampersand, markup and NUL.
    df = spark.createDataFrame([("  It\u0092s <br />A &amp; B\nC\u0000D  ",), (None,)], "v string")
    assert [r[0] for r in df.select(repair_text(F.col("v"))).collect()] == ["It's A & B C D", None]


def test_drop_geo_columns(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4.0, "x")], "id int, LATITUDE double, Lng double, Shape__Area double, name string")
    assert drop_geo_columns(df).columns == ["id", "name"]


def test_diff_tables(spark):
    a = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    same = spark.createDataFrame([(2, "b"), (1, "a"), (2, "b")], "k int, v string")
    other = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    assert diff_tables(a, same)["changed"] is False
    d = diff_tables(a, other)
    assert d["changed"] and d["added"] == 1 and d["removed"] == 1
    assert diff_tables(a, a.limit(1))["reason"] == "row_count"
    assert diff_tables(a, a.toDF("k", "w"))["reason"] == "columns"
