"""Interleaving sources by target weight with a proportionate-fair schedule.

Each source is cut into blocks of about equal bytes. With weight w, block i
of a source (from 0) is released at slot floor(i / w) and due by slot
ceil((i + 1) / w). Running, in every slot, the released block that is due
first keeps each source within one block of its exact share at any point.

Weights are taken exactly, as fractions, so the schedule needn't repeat: it is worked out
for all blocks. When a source runs out, the others go on in a new phase, in the
same proportions to each other, so no document is dropped or repeated.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.llm.ordering import add_positions
from opencatalog.tables import load


def fair_cycle(weights: dict, length: int | None = None) -> dict:
    """The first ``length`` slots given to each source: earliest deadline first among released blocks.

    Without ``length`` it is one cycle of whole-number weights.
    """
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = lcm(*(w.denominator for w in exact.values()))
    names = sorted(exact, key=str)
    share = [int(exact[s] * scale) for s in names]
    total, given = sum(share), {s: [] for s in weights}
    waiting, ready = [(0, k) for k in range(len(names))], []
    for now in range(total if length is None else length):
        while waiting and waiting[0][0] <= now:
            k = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(given[names[k]]) + 1) * total // share[k]), k))
        k = heapq.heappop(ready)[1]
        given[names[k]].append(now)
        heapq.heappush(waiting, (len(given[names[k]]) * total // share[k], k))
    return given


def block_slots(blocks: dict, weights: dict) -> dict:
    """The slot of every block of each source; sources of weight 0 come after all others."""
    out, start = {s: [] for s in blocks}, 0
    while left := {s: n - len(out[s]) for s, n in blocks.items() if n > len(out[s])}:
        active = {s: Fraction(weights[s]) for s in left if weights[s] > 0} or dict.fromkeys(left, Fraction(1))
        total = sum(active.values())
        given = fair_cycle(active, min(-(-left[s] * total // w) for s, w in active.items()))
        # the phase lasts until the last block of the source that ends first
        span = min(slots[left[s] - 1] + 1 for s, slots in given.items() if len(slots) >= left[s])
        for s, slots in given.items():
            out[s] += [start + x for x in slots if x < span]
        start += span
    return out


def mix_sources(docs: DataFrame, weights: dict | None = None, block_bytes: int = 65_536,
                row_blocks: int = 1000) -> DataFrame:
    """Give each document its place in a mixture of the sources.

    Adds ``slot`` (place of the document's block in the mixture) and ``place``
    (order within the source); reading by (slot, place) gives the mixture. An
    input column with one of these names is replaced. A document that is
    longer than a block uses up the slots that it covers.

    ``weights`` maps every source to its target share; without it each gets
    the square root of its bytes, which tempers large sources. A NULL source
    is a source of its own, named by None. NULL texts count as empty, repeated
    rows each get a place, and an empty table gives no rows. The schedule has
    one number for each block, ``row_blocks`` of them in a row.
    """
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    rows = docs.withColumns({"_size": size.cast("bigint"), "_tie": F.xxhash64("text")})
    sizes = {r["source"]: (r["n"], r["s"]) for r in rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_size").alias("s")).collect()}
    if weights is None:
        weights = {s: total ** 0.5 for s, (_, total) in sizes.items()}
    blocks = {s: (total - 1) // block_bytes + 1 for s, (_, total) in sizes.items()}
    plan = [(source, at // row_blocks, slots[at:at + row_blocks])
            for source, slots in block_slots(blocks, weights).items() for at in range(0, len(slots), row_blocks)]
    kinds = pa.string(), pa.int64(), pa.list_(pa.int64())
    schedule = docs.sparkSession.createDataFrame(pa.table(
        [pa.array([row[k] for row in plan], kind) for k, kind in enumerate(kinds)],
        ["_source", "_part", "_slots"]))

    placed = add_positions(rows, "source", [F.col("doc_id"), F.col("_tie")], "_size",
                           sum(n for n, _ in sizes.values()), "place", "_before")
    block = F.floor(F.col("_before") / block_bytes)
    return (placed.withColumn("_block", block)
            .join(schedule, F.col("source").eqNullSafe(F.col("_source"))
                  & (F.floor(F.col("_block") / row_blocks) == F.col("_part")))
            .withColumn("slot", F.get("_slots", (F.col("_block") % row_blocks).cast("int")))
            .select(*docs.drop("slot", "place").columns, "slot", "place"))


def in_mixture_order(docs: DataFrame) -> DataFrame:
    """``docs`` in the order of the mixture, which files written from it keep."""
    return (mix_sources(docs).repartitionByRange("slot", "place").sortWithinPartitions("slot", "place")
            .select(*docs.columns))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in a mixture that gives sources their tempered share."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    docs = load(spark, data_dir, "documents").withColumn("size", size)
    return mix_sources(docs).select("doc_id", "source", "size", "slot", "place")
