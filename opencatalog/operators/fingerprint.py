"""Order-independent fingerprints of tables and of groups of rows.

Each row is hashed as the MD5 of its JSON form (column names included, so a
value moved to another column changes the hash, and NULL differs from an
empty string). Two 60-bit slices of the hash are summed as decimals, which
counts repeated rows and cannot cancel them the way XOR would. The sums,
the row count and the schema text are hashed once more into the digest. The
aggregation is partial (map-side), so it needs one small shuffle per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_text(df: DataFrame, columns: list[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ",".join(f"{c}:{types[c]}" for c in columns)


def _row_hash_slices(columns: list[str]):
    h = F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns])))
    lo = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    hi = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(38,0)")
    return lo, hi


def fingerprint_groups(df: DataFrame, keys: list[str], columns: list[str],
                       least: str | None = None) -> DataFrame:
    """Per group of ``keys``: n_rows, n_columns and a digest of ``columns``.

    ``least`` names a further column whose smallest value is returned too, from the same pass.
    """
    also = [least] if least else []
    lo, hi = _row_hash_slices(columns)
    schema = schema_text(df, columns)
    agg = (df.select(*keys, *also, lo.alias("_lo"), hi.alias("_hi"))
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("n_rows"), *[F.min(c).alias(c) for c in also],
                  F.sum("_lo").alias("_slo"), F.sum("_hi").alias("_shi")))
    digest = F.md5(F.concat_ws("|", F.lit(schema), F.col("n_rows").cast("string"),
                               F.col("_slo").cast("string"), F.col("_shi").cast("string")))
    return agg.select(*keys, *also, "n_rows", F.lit(len(columns)).alias("n_columns"),
                      digest.alias("fingerprint"))


def fingerprint_table(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: n_rows, n_columns and the digest of the whole table."""
    columns = columns or df.columns
    lo, hi = _row_hash_slices(columns)
    schema = schema_text(df, columns)
    agg = df.select(lo.alias("_lo"), hi.alias("_hi")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("_lo"), F.lit(0).cast("decimal(38,0)")).alias("_slo"),
        F.coalesce(F.sum("_hi"), F.lit(0).cast("decimal(38,0)")).alias("_shi"))
    digest = F.md5(F.concat_ws("|", F.lit(schema), F.col("n_rows").cast("string"),
                               F.col("_slo").cast("string"), F.col("_shi").cast("string")))
    return agg.select("n_rows", F.lit(len(columns)).alias("n_columns"),
                      digest.alias("fingerprint"))
