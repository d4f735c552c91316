"""Sharding by a k-d tree over document metadata.

The corpus is cut in two at a weighted median of its widest dimension, and each half
again, until every leaf has the target bytes. Documents close in length,
source and language so end up together, in shards of nearly equal size.

A coordinate is one integer: the metadata value in the high bits, then a hash
of the text, then one of the id. Equal texts, which take the metadata of one of them,
are therefore neighbours in every dimension and stay together, unless a cut
has to go through a group to keep the sizes equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.llm.ordering import add_positions
from opencatalog.session import cut_lineage
from opencatalog.tables import load

VALUE_BITS, TEXT_BITS, ID_BITS = 16, 26, 20
STEP_BITS = (16, 13, 13, 10, 10)  # digits of a coordinate, for the search of the median
TOLERANCE = 0.002  # of the target size


def _prefix(name: str):
    """The first six bytes of a text as a number, in the order of the texts; 0 for NULL."""
    return F.coalesce(F.conv(F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 6)), 12, "0"),
                             16, 10).cast("double"), F.lit(0.0))


def _cuts(rows: DataFrame, leaves: dict, dims: list[str], slack: float) -> dict:
    """For every node of one level: (dimension, first coordinate of the right half).

    ``leaves`` has the number of leaves below each node. The place of the cut
    is found digit by digit from sums over all rows, for all nodes at once.
    """
    spans = {r["node"]: r for r in rows.groupBy("node").agg(
        F.sum("size").alias("size"), *(F.min(d).alias(f"{d}_0") for d in dims),
        *(F.max(d).alias(f"{d}_1") for d in dims)).collect() if leaves.get(r["node"], 0) > 1}
    if not spans:
        return {}
    low = VALUE_BITS + TEXT_BITS + ID_BITS
    widest = {n: max(dims, key=lambda d: (r[f"{d}_1"] >> low - VALUE_BITS)
                     - (r[f"{d}_0"] >> low - VALUE_BITS)) for n, r in spans.items()}
    wanted = {n: r["size"] * (leaves[n] // 2) / leaves[n] for n, r in spans.items()}
    found, open_nodes = dict.fromkeys(spans, 0), set(spans)
    coordinate = F.coalesce(*(F.when(F.col("node").isin([n for n in spans if widest[n] == d]), F.col(d))
                              for d in dims))
    for bits in STEP_BITS:
        inside = F.lit(False)
        for n in open_nodes:
            inside |= (F.col("node") == n) & (F.shiftright("at", low) == found[n] >> low)
        low -= bits
        digits = (rows.withColumn("at", coordinate).filter(inside)
                  .groupBy("node", F.shiftright("at", low).alias("digit"))
                  .agg(F.sum("size").alias("size")).collect())
        for n in sorted(open_nodes):
            before = 0
            for digit, size in sorted((r["digit"], r["size"]) for r in digits if r["node"] == n):
                if before + size > wanted[n]:
                    break
                before += size
            wanted[n] -= before
            found[n] = digit << low
            if min(wanted[n], size - wanted[n]) <= slack or not low:
                if size - wanted[n] < wanted[n]:
                    found[n] = digit + 1 << low
                open_nodes.discard(n)
        if not open_nodes:
            break
    return {n: (widest[n], found[n]) for n in spans}


def shard_by_tree(docs: DataFrame, target_bytes: int | None = None, shards: int = 8) -> DataFrame:
    """Put each document into a shard; the shards have nearly equal bytes.

    There are as many shards as ``target_bytes`` asks for, or ``shards`` without it.
    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``shard`` and ``slot``, the gapless place in the shard from 0.
    A NULL text has size 1 and the checksum of nothing; a NULL source or
    language comes before all others. Repeated rows are separate documents. A
    single document is never cut, so a shard is off by at most about one document.
    """
    text = F.coalesce("text", F.lit(""))
    slim = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        _prefix("source").alias("source"), _prefix("lang").alias("lang")))
    groups = (slim.groupBy("text_hash").agg(
        F.count(F.lit(1)).alias("n"), F.min("source").alias("source_1"), F.min("lang").alias("lang_1"))
        .filter("n > 1 ").drop("n"))
    rows = (slim.join(groups, "text_hash", "left")
            .withColumns({"source": F.coalesce("source_1", "source"),
                          "lang": F.coalesce("lang_1", "lang"), "length": F.log2("size")}))
    dims = ["length", "source", "lang"]
    edge = slim.agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("n"),
                    *(F.min(d).alias(f"{d}_0") for d in dims[1:]),
                    *(F.max(d).alias(f"{d}_1") for d in dims[1:]),
                    F.log2(F.min("size")).alias("length_0"), F.log2(F.max("size")).alias("length_1")).first()
    total = edge["total"] or 0
    leaves = max(1, -(-total // target_bytes)) if target_bytes else shards
    text_part = F.shiftrightunsigned("text_hash", 64 - TEXT_BITS)
    id_part = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)
    for d in dims:
        span = (edge[f"{d}_1"] or 0) - (edge[f"{d}_0"] or 0) or 1.0
        value = F.floor((F.col(d) - F.lit(edge[f"{d}_0"])) / span * (2 ** VALUE_BITS - 1))
        rows = rows.withColumn(d, F.shiftleft(value, TEXT_BITS + ID_BITS)
                               + F.shiftleft(text_part, ID_BITS) + id_part)
    rows = cut_lineage(rows.select("doc_id", "size", "text_crc32", *dims, F.lit(0).alias("node")))

    count, first = {0: leaves}, {0: 0}  # leaves below each node of the level, and its first shard
    while any(n > 1 for n in count.values()):
        cuts = _cuts(rows, count, dims, TOLERANCE * total / leaves)
        step, below, begins = F.col("node") * 2, {}, {}
        for n, k in count.items():
            left = k // 2 if k > 1 else k
            below[2 * n], begins[2 * n] = left, first[n]
            if k > 1:
                below[2 * n + 1], begins[2 * n + 1] = k - left, first[n] + left
        for n, (d, at) in cuts.items():
            step = F.when(F.col("node") == n, 2 * n + (F.col(d) >= at).cast("int")).otherwise(step)
        rows, count, first = rows.withColumn("node", step), below, begins
    shard = F.lit(0)
    for n, begin in first.items():
        shard = F.when(F.col("node") == n, begin).otherwise(shard)
    rows = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return (add_positions(rows, "shard", [F.col("doc_id"), F.col("text_crc32")], "size", edge["n"],
                          "slot", "_before").drop("_before"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the documents with nearly equal bytes, alike documents together."""
    return shard_by_tree(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
