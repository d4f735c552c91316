"""Hard negatives by a vertical scan: rows almost as close to an anchor as its own kind.

A block of vectors is stored by dimension. Each anchor reads the dimensions in falling order of its own
components, so that the first ones decide most of the inner product. The least and greatest
value of every dimension bound what the unread ones can still add; rows that can't reach the
best any more, or can't fall into a window of scores, leave the candidates. Those that stay to the end have exact scores.

Blocks of rows meet blocks of anchors by key, so a task holds one of each, whatever the sizes of the tables.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from opencatalog.session import ship_with_tasks

SCALE = 256
BLOCK_NUMBERS = 1 << 19
DIMENSIONS_PER_STEP = 8
POSITIVE = "anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVE = f"{POSITIVE}, negative_id bigint, negative_score bigint"


def by_dimension(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per dimension, of components scaled to whole numbers; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros((int(sizes.max(initial=0)), len(sizes)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[np.arange(len(row)) - starts[row], row] = np.floor(
        SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


class VerticalBlock:
    """Vectors stored by dimension, with the least and greatest value of each."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.least, self.greatest = columns.min(1), columns.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray,
             stay: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``rows`` that stay to the end and their inner products with the anchor.

        After every few dimensions ``stay`` gets the least and greatest score that each row can still reach.
        """
        width = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:width]), kind="stable")
        ends = np.stack([anchor[order] * self.least[order], anchor[order] * self.greatest[order]])
        low, high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(0), ends.max(0)))
        score = np.zeros(len(rows))
        for at in range(0, width, DIMENSIONS_PER_STEP):
            read = order[at:at + DIMENSIONS_PER_STEP]
            for d in read:
                score += anchor[d] * self.columns[d][rows]
            left = at + len(read)
            alive = stay(score + low[left], score + high[left])
            if not alive.all():
                rows, score = rows[alive], score[alive]
        return rows, score


def reaches_best(low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Rows whose greatest score isn't below the least scores of ``k`` others."""
    if len(low) <= k:
        return np.ones(len(low), bool)
    return high >= np.partition(low, -k)[-k]


def reaches_windows(low: np.ndarray, high: np.ndarray, windows: list[tuple[int, int]], k: int) -> np.ndarray:
    """Rows that may be among the best ``k`` within a window of scores."""
    alive = np.zeros(len(low), bool)
    for bottom, top in windows:
        possible = (high >= bottom) & (low <= top)
        sure = low[(low >= bottom) & (high <= top)]
        if len(sure) >= k:
            possible &= high >= np.partition(sure, -k)[-k]
        alive |= possible
    return alive


def best_of(ids: np.ndarray, score: np.ndarray, k: int) -> list[tuple[int, int]]:
    order = np.lexsort((ids, -score))[:k]
    return [(int(ids[i]), int(score[i])) for i in order]


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def find_positives(rows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """Each anchor's best ``k`` rows of its own label in one block."""
    found = []
    if rows.num_rows and anchors.num_rows:
        ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        block, wanted = VerticalBlock(by_dimension(rows.column("vector"))), by_dimension(anchors.column("vector")).T
        for anchor, label, vector in zip(*(anchors.column(c).to_numpy() for c in ("anchor_id", "label")), wanted):
            same = np.flatnonzero((labels == label) & (ids != anchor))
            near, score = block.scan(vector, same, lambda low, high: reaches_best(low, high, k))
            found += [(anchor, *hit) for hit in best_of(ids[near], score, k)]
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def find_negatives(rows: pa.Table, anchors: pa.Table, k: int, nearest: int) -> pa.Table:
    """For each anchor's positives the best ``k`` rows of other labels in one block within the window of scores."""
    found = []
    if rows.num_rows and anchors.num_rows:
        ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        block, wanted = VerticalBlock(by_dimension(rows.column("vector"))), by_dimension(anchors.column("vector")).T
        for anchor, label, positives, vector in zip(
                *(anchors.column(c).to_numpy() for c in ("anchor_id", "label")),
                anchors.column("positives").to_pylist(), wanted):
            # whole scores between nearest / 100 of the positive's and the positive's
            windows = {p["positive_score"]: (-(-nearest * p["positive_score"] // 100), p["positive_score"])
                       for p in positives}
            near, score = block.scan(vector, np.flatnonzero(labels != label), lambda low, high: reaches_windows(
                low, high, list(windows.values()), k))
            for p in positives:
                bottom, top = windows[p["positive_score"]]
                inside = (score >= bottom) & (score <= top)
                found += [(anchor, p["positive_id"], p["positive_score"], *hit)
                          for hit in best_of(ids[near[inside]], score[inside], k)]
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], search, schema: str) -> DataFrame:
    """Run ``search`` on every block of rows with every block of anchors."""
    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    mine = rows.withColumn("row_block", (F.monotonically_increasing_id() % blocks[0]).cast("int")).withColumn(
        "anchor_block", numbers(blocks[1]))
    theirs = anchors.withColumn("anchor_block", F.pmod(F.hash("anchor_id"), F.lit(blocks[1]))).withColumn(
        "row_block", numbers(blocks[0]))
    keys = ["row_block", "anchor_block"]
    return mine.groupBy(*keys).cogroup(theirs.groupBy(*keys)).applyInArrow(search, schema)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   nearest: int = 80) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as each of its best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Closeness is the inner product of the
    components, each scaled by 256 and rounded down. An anchor's positives are the ``positives`` closest other
    rows of its label. For each of them come the ``negatives`` closest rows of other labels whose score lies between
    ``nearest`` percent of the positive's score and that score; where it is negative there is no such row.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Ties go to the smaller id. Rows without an id, a label or a vector, or with a component that is NULL or not finite,
    take no part. Shorter vectors count as ended by zeros. Repeated rows each count, but an id is one anchor (the row
    with the smallest label, then vector) and never its own positive, and a repeated positive has its negatives once. Other columns are ignored, and an empty table
    gives no rows. Scores are exact up to 2**53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                          & F.coalesce(finite, F.lit(False)))
    anchors = (rows.filter(is_anchor).groupBy(F.col("vec_id").cast("bigint").alias("anchor_id"))
               .agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), F.col("embedding").alias("vector")))
                    .alias("a")).select("anchor_id", "a.*"))
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                       F.col("embedding").alias("vector"))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    per_block = max(1, BLOCK_NUMBERS // max(1, size["width"] or 1))
    blocks = size["n"] // per_block + 1, anchors.count() // per_block + 1

    near = _meet(rows, anchors, blocks, lambda left, right: find_positives(left, right, positives), POSITIVE)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
            .groupBy("anchor_id").agg(F.collect_set(F.struct("positive_id", "positive_score")).alias("positives")))
    hard = _meet(rows, anchors.join(near, "anchor_id"), blocks,
                 lambda left, right: find_negatives(left, right, negatives, nearest), NEGATIVE)
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(
        F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


ship_with_tasks(__name__)
