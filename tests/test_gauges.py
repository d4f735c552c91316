"""Incremental gauge loads: only touched years are rewritten and reruns add nothing."""

import os

from opencatalog.plans import gauges


def _partition_files(table):
    out = {}
    for part in sorted(os.listdir(table)):
        if part.startswith("year="):
            d = os.path.join(table, part)
            out[part] = sorted((f, os.path.getmtime(os.path.join(d, f))) for f in os.listdir(d))
    return out


def test_load_rewrites_touched_years_and_reruns_add_nothing(spark, small, tmp_path):
    table = str(tmp_path / "precipitation")
    first = gauges.gauge_rainfall_load(spark, small, table_dir=table).count()
    assert first > 0
    before = _partition_files(table)
    mark = gauges.high_water_mark(spark.read.parquet(table)).collect()[0]["latest"]
    again = gauges.gauge_rainfall_load(spark, small, table_dir=table).count()
    assert again == 0
    assert _partition_files(table) == before
    stored = spark.read.parquet(table)
    assert stored.count() == stored.dropDuplicates(
        ["site_id", "channel_id", "reading_ts", "rainfall"]).count()
    assert mark.year >= 2024


def test_older_years_stay_byte_for_byte(spark, small, tmp_path):
    table = str(tmp_path / "precipitation")
    gauges._prepared_table(spark, small, table, gauges.LOADED_BY)
    before = _partition_files(table)
    gauges.rewrite_year_partitions(spark, small, table_dir=table)
    after = _partition_files(table)
    mark_year = gauges.LOADED_BY.year
    for part, files in before.items():
        if int(part.split("=")[1]) < mark_year:
            assert after[part] == files
