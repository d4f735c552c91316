"""Conforming raw extracts to a data dictionary.

A data dictionary is an ordered list of attributes ``{id, type, format,
notes, source_name, target_name}``. Conforming keeps the declared columns in
declared order, renames source to target names and converts every value with
its declared type, all in one projection so the scan, the conversion and any
later filter fuse into one whole-stage-codegen span.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opencatalog.functions import dates, geometry, numbers, text

SPARK_TYPES = {
    "text": "string",
    "int": "bigint",
    "float": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "json": "string",
}


@dataclass(frozen=True)
class Attribute:
    id: str
    type: str
    format: str | None = None
    notes: str | None = None
    source_name: str | None = None
    target_name: str | None = None

    @property
    def source(self) -> str:
        return self.source_name if self.source_name is not None else self.id

    @property
    def target(self) -> str:
        return self.target_name if self.target_name is not None else self.id

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES.get((self.type or "text").lower(), "string")


def attributes_from_rows(rows) -> list[Attribute]:
    """Attributes from the ``attributes`` list of a resources row."""
    out = []
    for r in rows or []:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        out.append(
            Attribute(
                id=d.get("id"),
                type=d.get("type") or "text",
                format=d.get("format"),
                notes=d.get("notes"),
                source_name=d.get("source_name"),
                target_name=d.get("target_name"),
            )
        )
    return out


def dictionary_for(resources: DataFrame, *, name: str | None = None,
                   resource_id: str | None = None) -> tuple[str, list[Attribute]]:
    """(resource_id, attributes) of one resource picked by name or id.

    Only the one catalogue row is brought to the driver; the dictionary is
    spec-sized, never data-sized.
    """
    if resource_id is not None:
        rows = resources.filter(F.col("resource_id") == resource_id)
    else:
        rows = resources.filter(F.col("name") == name)
    found = rows.select("resource_id", "attributes").orderBy("resource_id").limit(1).collect()
    if not found:
        raise ValueError(f"no resource {name or resource_id!r} in the catalogue")
    return found[0]["resource_id"], attributes_from_rows(found[0]["attributes"])


def require_columns(df: DataFrame, attrs: list[Attribute]) -> None:
    """Fail unless every declared source column except geometry exists."""
    have = {c.strip() for c in df.columns}
    missing = [a.source for a in attrs if a.target != "geometry" and a.source.strip() not in have]
    if missing:
        raise ValueError(f"declared columns missing from the source: {missing}")


def _convert(raw: Column, attr: Attribute) -> Column:
    kind = (attr.type or "text").lower()
    if kind == "int":
        return numbers.to_long(raw)
    if kind == "float":
        return numbers.to_double(raw)
    if kind == "date":
        if not attr.format:
            raise ValueError(f"date column {attr.id!r} declares no format")
        if attr.format == "epoch":
            return dates.epoch_millis_to_local(raw).cast("date")
        return dates.parse_date_with_format(raw, attr.format)
    if kind == "timestamp":
        if not attr.format:
            raise ValueError(f"timestamp column {attr.id!r} declares no format")
        if attr.format == "epoch":
            return dates.epoch_millis_to_local(raw)
        return F.date_trunc("second", dates.parse_with_format(raw, attr.format)).cast("timestamp_ntz")
    if kind == "json":
        return F.when(F.try_parse_json(raw).isNotNull(), raw)
    return text.clean_text(raw)


def _is_blank(raw: Column) -> Column:
    return raw.isNull() | (text.strip(raw) == "")


def _geometry_column(df: DataFrame) -> Column:
    lon, lat = geometry.find_coordinate_columns(df.columns)
    if lon is None or lat is None:
        return F.lit(None).cast("string")
    return geometry.point(numbers.to_double(F.col(f"`{lon}`")),
                          numbers.to_double(F.col(f"`{lat}`")))


def conformed_columns(df: DataFrame, attrs: list[Attribute]) -> list[Column]:
    """The typed output columns, named and ordered as the dictionary says."""
    have = set(df.columns)
    cols = []
    for a in attrs:
        if a.target == "geometry" and a.source not in have:
            cols.append(_geometry_column(df).alias("geometry"))
            continue
        raw = F.col(f"`{a.source}`")
        cols.append(_convert(raw, a).cast(a.spark_type).alias(a.target))
    return cols


def conform(df: DataFrame, attrs: list[Attribute], keep: list[str] | None = None) -> DataFrame:
    """Typed table: values failing their declared type become NULL.

    ``keep`` names raw columns (such as ``line_no``) carried in front.
    """
    require_columns(df, attrs)
    carried = [F.col(f"`{k}`") for k in (keep or [])]
    return df.select(*carried, *conformed_columns(df, attrs))


def failures(df: DataFrame, attrs: list[Attribute]) -> Column:
    """Per row, the cells that are neither NULL nor blank yet fail their type: column_name and raw_value.

    Text never fails and geometry is not checked.
    """
    checks = [F.lit(None).cast("struct<column_name: string, raw_value: string>")]
    for a in attrs:
        if (a.type or "text").lower() in ("int", "float", "date", "timestamp", "json") \
                and not (a.target == "geometry" and a.source not in df.columns):
            raw = F.col(f"`{a.source}`")
            bad = ~_is_blank(raw) & _convert(raw, a).isNull()
            checks.append(F.when(bad, F.struct(F.lit(a.target).alias("column_name"),
                                               raw.alias("raw_value"))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def failing_cells(df: DataFrame, attrs: list[Attribute],
                  identity: list[str]) -> DataFrame:
    """One row per cell that fails its type: the ``identity`` columns, ``column_name`` and ``raw_value``."""
    return df.select(*[F.col(f"`{c}`") for c in identity], F.inline(failures(df, attrs)))


# Coordinate and shape-measure column names dropped from mapped extracts.
GEO_COLUMNS = ["lat", "latitude", "y", "y coordinate", "point_y", "long", "lng", "longitude",
               "x", "x coordinate", "point_x", "lon", "shape__length", "shape__area",
               "shape_length", "shape_area"]


def drop_geo_columns(df: DataFrame) -> DataFrame:
    """Drop coordinate, shape length and shape area columns, ignoring case."""
    return df.drop(*[c for c in df.columns if c.lower() in GEO_COLUMNS])
