"""Spark jobs that load, publish and audit an open-data catalogue.

The library reads a catalogue (packages, resources and their data
dictionaries), raw source extracts and portal traffic, and turns them into
published tables, quality scores and audit reports. Everything is expressed
with DataFrames so that Catalyst plans it and it scales with the cluster.

Sub-packages:

* ``functions``  column expressions (text repair, dates, numbers, keys)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``sources``    readers for CSV, JSON, GeoJSON, workbooks, archives, pages
* ``streaming``  Structured Streaming jobs that keep tables current
* ``plans``      the jobs themselves, each taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
