"""Cases where a job must fail loudly, stay the same in every time zone, or survive a rerun."""

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest

from opencatalog.functions.dates import wall_clock
from opencatalog.operators import publish as pub
from opencatalog.plans import feeds, indicators
from opencatalog.sources.files import read_csv_text, read_json_records


def test_clock_times_do_not_depend_on_the_process(spark):
    code = ("import datetime as dt, tempfile; from pyspark.sql import SparkSession;"
            "from opencatalog.functions.dates import wall_clock;"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
            ".config('spark.sql.session.timeZone', 'UTC').getOrCreate();"
            "print('AT', s.range(1).select(wall_clock(dt.datetime(2025, 1, 1)).cast('string')).first()[0])")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for zone in ("America/Toronto", "Asia/Tokyo"):
        out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, cwd=root,
                             env=os.environ | {"TZ": zone, "PYTHONPATH": root}, timeout=120)
        assert "AT 2025-01-01 00:00:00" in out.stdout, out.stderr[-500:]
    assert spark.range(1).select(wall_clock(dt.datetime(2025, 1, 1, 5))).first()[0] == dt.datetime(2025, 1, 1, 5)


def test_upsert_of_rows_without_a_key_is_repeatable(spark):
    table = tempfile.mkdtemp(prefix="upsert-") + "/t"
    for day in ("d1", "d2", "d2"):
        new = spark.createDataFrame([(None, 1, day), ("a", 2, day)], "k string, v int, day string")
        pub.upsert_by_key(spark, table, new, ["k"], batch="day")
    assert sorted(map(tuple, pub.read(spark, table).collect()), key=str) == [
        ("a", 2, "d2"), (None, 1, "d1"), (None, 1, "d2")]


def test_snapshot_of_the_wrong_size_is_not_published(spark):
    table = tempfile.mkdtemp(prefix="replace-") + "/t"
    assert pub.replace(spark, table, spark.range(3), expected_rows=4) is None
    assert not pub.exists(spark, table)
    assert pub.replace(spark, table, spark.range(3), expected_rows=3)["n_rows"] == 3


def test_readers_fail_on_what_they_cannot_place(spark):
    folder = tempfile.mkdtemp(prefix="readers-")
    for name, text in (("a.csv", "x,y\n1,2\n"), ("b.csv", "y,x\n3,4\n"), ("c.json", '{"other": []}')):
        with open(f"{folder}/{name}", "w") as out:
            out.write(text)
    with pytest.raises(Exception, match="header"):
        read_csv_text(spark, [f"{folder}/a.csv", f"{folder}/b.csv"]).collect()
    with pytest.raises(Exception, match="no array at"):
        read_json_records(spark, f"{folder}/c.json", "$.data", {"x": "string"}).collect()


def test_measure_without_one_category_fails(spark):
    with pytest.raises(ValueError, match="7"):
        indicators.require_categories(spark.createDataFrame([(7, ["a", "b"])], "measure_id int, c array<string>"))


def test_load_without_new_days_keeps_the_mark(spark, small):
    table = tempfile.mkdtemp(prefix="usage-")
    feeds.api_usage_daily_load(spark, small, table_dir=table)
    mark = spark.read.parquet(f"{table}/high_water_mark").first()[0]
    feeds.api_usage_daily_load(spark, small, last_day=dt.date(2030, 1, 1), table_dir=table)
    assert spark.read.parquet(f"{table}/high_water_mark").first()[0] == mark is not None
