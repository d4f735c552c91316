"""Hashed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '_', NULL parts skipped."""
    return F.md5(F.concat_ws("_", *[p.cast("string") for p in parts]))
