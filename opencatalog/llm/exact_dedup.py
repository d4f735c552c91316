"""Exact de-duplication with frequent digests removed before the shuffle.

Most digests occur once or a few times and are grouped by an ordinary
shuffle. A digest that holds a large share of the rows would put them all in
one task. A Misra-Gries style frequent-items sketch (Spark's
``approx_top_k``) finds those digests; their exact winners and counts, a
table of at most ``hot_groups`` rows, are broadcast, and every row that loses
against its winner is settled where it was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opencatalog.tables import load

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def mark_copies(docs: DataFrame, hot_groups: int = 1000) -> DataFrame:
    """Mark, for each text, the one row that stays.

    Two texts are equal when they are identical without white space. Of equal
    texts the row with the most code points stays, then the smallest
    ``doc_id`` (a NULL id comes last, of fully repeated rows any one stays).
    A NULL text counts as empty. Every input row is returned with ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``; an input column with one of
    these names is replaced.

    The sketch tracks ten times ``hot_groups`` items, so each digest with more
    than about a thousandth of the rows is found. One that it misses costs
    time, not correctness.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({
        "text_sha256": F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256),
        "_order": F.struct((-F.char_length(text)).alias("chars"),
                           F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id")),
    })
    frequent = (rows
                .agg(F.expr(f"approx_top_k(text_sha256, {hot_groups}, {10 * hot_groups})").alias("top"))
                .select(F.explode("top.item").alias("text_sha256")))
    winners = (rows.select("text_sha256", "_order")
               .join(F.broadcast(frequent), "text_sha256", "left_semi")
               .groupBy("text_sha256")
               .agg(F.min("_order").alias("_best"), F.count(F.lit(1)).alias("_size")))
    dealt = rows.join(F.broadcast(winners), "text_sha256", "left")
    loses = F.col("_best").isNotNull() & (F.col("_order") != F.col("_best"))
    loses = F.coalesce(loses, F.lit(False))

    settled = dealt.filter(loses).withColumns({
        "keep_id": F.col("_best.id"), "group_size": F.col("_size"), "kept": F.lit(False)})
    group = Window.partitionBy("text_sha256")
    shuffled = dealt.filter(~loses).withColumns({
        "keep_id": F.min("_order").over(group)["id"],
        "group_size": F.coalesce("_size", F.count(F.lit(1)).over(group)),
        "kept": F.row_number().over(group.orderBy("_order")) == 1})
    return settled.unionByName(shuffled).drop("_order", "_best", "_size")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with their own columns."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    return mark_copies(packed).filter("kept").select("_row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
