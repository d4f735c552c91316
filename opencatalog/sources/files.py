"""CSV, JSON, GeoJSON and JSON-lines readers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Source encodings as data dictionaries name them, and Spark's charset names.
ENCODINGS = {"utf-8": "UTF-8", "utf-8-sig": "UTF-8", "utf8": "UTF-8", "latin1": "ISO-8859-1",
             "latin-1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1", "cp1252": "windows-1252"}


def python_encoding(encoding: str) -> str:
    """The name by which Python knows a source encoding; a UTF-8 byte-order mark is skipped."""
    charset = ENCODINGS.get(encoding.lower(), encoding)
    return "utf-8-sig" if charset == "UTF-8" else charset


def read_csv_text(spark: SparkSession, path: str | list[str], *, encoding: str = "utf-8",
                  multiline: bool = True, columns: list[str] | None = None, tag: str = "file_name") -> DataFrame:
    """CSV files whose header row names the columns, every value as text.

    Empty fields are NULL, quoted line breaks stay inside values (multi-line
    parsing), a UTF-8 byte-order mark is not part of the first name, and
    ``file_name`` names the source file; as ``tag``, ``file_path`` gives its whole path instead. Files read together must have the same header;
    another one fails the read. ``columns`` selects and orders the
    output, NULL where a file lacks one.
    """
    charset = ENCODINGS.get(encoding.lower(), encoding)
    df = (spark.read.option("header", True).option("multiLine", multiline)
          .option("escape", '"').option("encoding", charset).option("inferSchema", False)
          .option("enforceSchema", False)
          .csv(path))
    df = df.toDF(*[c.lstrip("\ufeff") for c in df.columns])
    out = df.select(F.col(f"_metadata.{tag}").alias(tag), "*")
    if columns is not None:
        out = out.select(tag, *[F.col(f"`{c}`") if c in df.columns
                                        else F.lit(None).cast("string").alias(c) for c in columns])
    return out


def variant_path(json_path: str) -> str:
    """'$.data.1' -> '$.data[1]': dot steps name keys, digit steps index arrays."""
    steps = json_path.lstrip("$").strip(".").split(".") if json_path.strip("$.") else []
    out = "$"
    for s in steps:
        out += f"[{s}]" if s.isdigit() else f".{s}" if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", s) \
            else f"['{s}']"
    return out


def _field(v, name: str, dtype: str):
    path = f"$.{name}" if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) else f"$['{name}']"
    if dtype == "string":
        return F.variant_get(v, path, "string").alias(name)
    return F.variant_get(v, path, dtype).alias(name)


def read_json_records(spark: SparkSession, path: str | list[str], json_path: str,
                      fields: dict[str, str]) -> DataFrame:
    """Records from the array at ``json_path`` in every JSON document.

    Each file is one document, parsed once as a variant; a document where the
    path does not lead to an array fails the read. Absent fields are NULL and
    a text field holding a list or object gives its JSON text.
    """
    docs = spark.read.option("wholetext", True).text(path)
    arr = F.variant_get(F.parse_json("value"), variant_path(json_path), "array<variant>")
    missing = F.raise_error(F.lit(f"a JSON document has no array at {json_path}"))
    recs = docs.select(F.explode(F.coalesce(arr, missing)).alias("r"))
    return recs.select(*[_field(F.col("r"), n, t) for n, t in fields.items()])


def read_geojson(spark: SparkSession, path: str | list[str],
                 properties: dict[str, str]) -> DataFrame:
    """One row per feature: declared properties plus ``geometry`` as GeoJSON text."""
    docs = spark.read.option("wholetext", True).text(path)
    feats = docs.select(F.explode(F.variant_get(F.parse_json("value"), "$.features",
                                                "array<variant>")).alias("f"))
    geom = F.variant_get("f", "$.geometry", "variant")
    props = [F.variant_get("f", f"$.properties.{n}" if re.fullmatch(r"[A-Za-z_]\w*", n)
                           else f"$.properties['{n}']", t).alias(n)
             for n, t in properties.items()]
    return feats.select(*props, F.when(~F.is_variant_null(geom), F.to_json(geom)).alias("geometry"))


def read_json_lines(spark: SparkSession, path: str | list[str],
                    fields: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): one row per line that parses as a JSON object.

    Malformed lines (and JSON that is not an object) give no row; ``rejected``
    is a one-row frame counting them. Both come from one scan of the lines
    when the caller reads them together.
    """
    lines = spark.read.text(path).select(F.try_parse_json("value").alias("v"))
    is_obj = F.coalesce(F.startswith(F.schema_of_variant("v"), F.lit("OBJECT")), F.lit(False))
    tagged = lines.select("v", is_obj.alias("_ok"))
    rows = tagged.filter("_ok").select(*[_field(F.col("v"), n, t) for n, t in fields.items()])
    rejected = tagged.agg(F.count_if(~F.col("_ok")).alias("rejected_lines"))
    return rows, rejected
