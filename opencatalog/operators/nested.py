"""Flattening nested feeds: explode levels, keep list positions, pick firsts.

List positions are carried with ``posexplode`` so that "first in list order"
is an explicit ordering column. De-duplication is an aggregate
(``min_by`` over a packed row), which Spark pre-aggregates on the map side, so
a key repeated many times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_level(df: DataFrame, array_col: str, alias: str, pos_alias: str,
                  outer: bool = False) -> DataFrame:
    """One row per element of ``array_col`` as ``alias``, its position as ``pos_alias``.

    ``outer`` keeps a row with NULL element and position when the list is NULL
    or empty.
    """
    fn = F.posexplode_outer if outer else F.posexplode
    keep = [c for c in df.columns]
    return df.select(*keep, fn(F.col(array_col)).alias(pos_alias, alias))


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the first row per ``key`` by the ``order`` columns."""
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(f"`{c}`") for c in others])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(key).agg(F.min_by(packed, ordering).alias("_first"))
              .select(key, "_first.*"))


def iso_date(c: Column) -> Column:
    """A 'yyyy-MM-dd' text as a date, NULL when it does not read."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))
