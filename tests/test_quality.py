"""Quality scores: known answers on made-up catalogue rows and brute-force checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opencatalog.functions.text import name_words
from opencatalog.plans import catalogue
from opencatalog.tables import load

PACKAGE_SCHEMA = ("package_id string, site string, name string, title string, "
                  "dataset_category string, refresh_rate string, last_refreshed string, "
                  "is_retired boolean, owner_division string, owner_email string, notes string, "
                  "information_url string, state string, topics array<string>, "
                  "civic_issues array<string>, tags array<string>, formats array<string>, "
                  "metadata_modified string")
RESOURCE_SCHEMA = ("resource_id string, package_id string, package_name string, name string, "
                   "format string, state string, url_type string, url string, "
                   "datastore_active boolean, is_datastore_cache_file boolean, created string, "
                   "last_modified string, datastore_cache_last_update string, datastore_rows bigint, "
                   "attributes array<struct<id:string,type:string,format:string,notes:string,"
                   "source_name:string,target_name:string>>")


def _catalogue(spark):
    # Made-up packages shaped like the scoring fixtures: a monthly table
    # package with documented columns and no information URL, a file package
    # with every field filled, and an empty package.
    attrs = [("CIVIC_CENTRE", "text", None, "Centre.", None, None),
             ("DEATH_LICENSES", "int", None, "Licences.", None, None),
             ("PLACE_OF_DEATH", "text", None, "Place.", None, None),
             ("TIME_PERIOD", "text", None, "Period.", None, None)]
    packages = spark.createDataFrame([
        ("p1", "delivery", "death-registry", "Death Registry", "Table", "Monthly",
         "2024-12-20T00:00:00", False, "Registry", "registry@example.org", "Notes.", None,
         "active", ["Health"], [], ["tag"], ["CSV"], "2024-12-20"),
        ("p2", "delivery", "routes", "Routes", "Document", "Monthly", "2024-12-20", None,
         "Transit", "transit@example.org", "Notes.", "https://example.org/info", "active",
         ["Transportation"], [], ["a", "b", "c"], ["ZIP"], "2024-12-20"),
        ("p3", "delivery", "empty", None, "Table", None, None, None, None, None, None, None,
         "active", None, None, [], None, "2024-12-20"),
    ], PACKAGE_SCHEMA)
    resources = spark.createDataFrame([
        ("r1", "p1", "death-registry", "deaths", "CSV", "active", "datastore", "u", True, False,
         "2024-01-01", None, None, 100, attrs),
        ("r2", "p2", "routes", "routes-zip", "ZIP", "active", "upload", "u", False, False,
         "2024-01-01", None, None, None, []),
        ("r3", "p3", "empty", "empty-table", "CSV", "active", "datastore", "u", True, False,
         "2024-01-01", None, None, 0, None),
    ], RESOURCE_SCHEMA)
    return packages, resources


def test_name_words_known_answers(spark):
    df = spark.createDataFrame([("Test Camel_",), ("",), ("PERMIT_NUM",), ("AmtCode3",),
                                ("already-split words",)], "v string")
    got = [r[0] for r in df.select(name_words(F.col("v"))).collect()]
    assert got == [["test", "camel"], [], ["permit", "num"], ["amt", "code3"],
                   ["already", "split", "words"]]
