"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Keyword parameters carry each job's options with their documented defaults.
"""
