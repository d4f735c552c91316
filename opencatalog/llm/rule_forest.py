"""Quality filter: fixed rules, then an isolation forest on the same statistics.

Every text is described by counts that quality rules look at. Random splits of those
statistics isolate an unusual text after few steps, so a short average path
through many random trees marks an anomaly. The share of anomalies isn't
guessed: documents labelled good or bad set the path length at which the
filter cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.llm.words import (IS_SPACE, LINE_VALUES, WINDOW, chunks, hash_runs, mix,
                                   starts_of, windows, words)
from opencatalog.session import cut_lineage, ship_with_tasks
from opencatalog.tables import load

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_marks"]
TREES, TREE_ROWS = 200, 256
SCORE_STEPS = 1000

IS_SYMBOL, IS_MARK = (np.isin(np.arange(256), list(found)) for found in (b"#*$%&|<>", b"!?"))


def text_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``COUNTS`` and ``MORE`` for each text."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[bounds])

    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64)
    solid = ~IS_SPACE[data]
    hashes, ends = words(data, bounds, fold_case=False)
    repeated = np.zeros(len(ends) - 1, np.int64)
    for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
        _, where, n = np.unique(windows(hashes[start:end]), return_inverse=True, return_counts=True)
        again = np.flatnonzero(n[where] > 1)
        if len(again):
            covers = np.zeros(end - start + 1, np.int64)
            covers[again] += 1
            covers[again + WINDOW] -= 1
            repeated[i] = (np.cumsum(covers) > 0).sum()

    in_line = data != ord("\n")
    starts = starts_of(in_line, bounds)
    has_word = np.add.reduceat(solid, starts) > 0 if len(starts) else np.zeros(0, bool)
    lines = hash_runs(data, starts, LINE_VALUES)[has_word]
    owner = text_of[starts][has_word]
    n_lines = np.bincount(owner.astype(np.int64), minlength=len(ends) - 1)
    _, first = np.unique(mix(lines ^ mix(owner)), return_index=True)
    distinct = np.bincount(owner[first].astype(np.int64), minlength=len(ends) - 1)
    return np.column_stack([
        np.diff(ends), per_text(solid & (data & 0xC0 != 0x80)), per_text(IS_SYMBOL[data]),
        n_lines - distinct, repeated, per_text(IS_MARK[data])])


def count_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the statistics of ``text``, all 0 for a NULL one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in chunks(batch.column("text")):
                found = text_counts(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(found)),
                     *(pa.array(column, pa.int64()) for column in found.T)],
                    ["doc_id", *COUNTS, *MORE])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in [*COUNTS, *MORE]))


def rule_ratios(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Word length, symbols and exclamation or question marks per word.

    Repeated lines and words aren't among them: the fixed rules judge those, and many good
    texts repeat a line or two.
    """
    n_words = np.maximum(np.asarray(counts["n_words"], np.float64), 1)
    return np.column_stack([np.asarray(counts[c]) / n_words for c in ("word_chars", "n_symbols", "n_marks")])


class IsolationForest:
    """Random trees kept as arrays: at node i go to 2i + 1 below ``cut[i]``, else to 2i + 2."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.used = min(TREE_ROWS, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.used, 2)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.column = np.full((trees, nodes), -1)
        self.cut, self.length = np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            stack = [(0, 0, rows[draw.choice(len(rows), self.used, replace=False)])]
            while stack:
                node, depth, part = stack.pop()
                spread = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 else []
                if depth == self.depth or not len(spread):
                    self.length[tree, node] = depth + self.usual(len(part))
                    continue
                column = draw.choice(spread)
                cut = draw.uniform(part[:, column].min(), part[:, column].max())
                self.column[tree, node], self.cut[tree, node] = column, cut
                below = part[:, column] < cut
                stack += [(2 * node + 1, depth + 1, part[below]), (2 * node + 2, depth + 1, part[~below])]

    @staticmethod
    def usual(n: int) -> float:
        """Average path in a random tree of n rows."""
        return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1; the shorter the average path, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, cut, length in zip(self.column, self.cut, self.length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                inner = column[node] >= 0
                right = rows[every, np.maximum(column[node], 0)] >= cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return 2.0 ** (-total / len(self.column) / max(self.usual(self.used), 1e-9))


def threshold(scores: DataFrame, labels: DataFrame, keep_good: float) -> float:
    """The lowest score at which at least ``keep_good`` of the good documents stay.

    From a histogram over every labelled row; repeated or contradictory labels each count.
    Without a good label nothing is an anomaly.
    """
    good = (scores.join(labels.filter("quality = 1").select("doc_id"), "doc_id")
            .groupBy(F.ceil(F.col("anomaly") * SCORE_STEPS).alias("step")).count().orderBy("step").collect())
    left = keep_good * sum(r["count"] for r in good)
    for row in good:
        left -= row["count"]
        if left <= 0:
            return row["step"] / SCORE_STEPS
    return 1.0


def filter_quality(docs: DataFrame, labels: DataFrame, keep_good: float = 0.995,
                   sample_rows: int = 20_000) -> DataFrame:
    """Judge every document by the rules and the forest.

    Returns ``doc_id``, the statistics, ``base_failed`` (under ten words, or over a fifth of
    the words in repeated five-word runs), ``anomaly`` and ``kept``. NULL and empty texts fail
    the rules. The trees are grown from the ``sample_rows`` documents with
    the smallest hashed ids among those that pass; the threshold uses all labels
    (``doc_id``, ``quality`` 1 for good).
    """
    counts = cut_lineage(count_texts(docs)).withColumn(
        "base_failed", (F.col("n_words") < 10)
        | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    passed = counts.filter("NOT base_failed")
    # Only a share of the hashes that holds about twice the sample is sorted for it.
    share = min(1.0, 2 * sample_rows / max(passed.count(), 1))
    sample = (passed.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
              .orderBy(F.xxhash64("doc_id"), *COUNTS).limit(sample_rows).select(*COUNTS, *MORE).toPandas())
    forest = IsolationForest(rule_ratios(sample)) if len(sample) else None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rule_ratios({c: batch.column(c).to_numpy() for c in [*COUNTS, *MORE]})
            scores = forest.score(found) if forest else np.zeros(len(found))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                             [*batch.schema.names, "anomaly"])

    judged = cut_lineage(counts.mapInArrow(judge, counts.withColumn("anomaly", F.lit(0.0)).schema))
    limit = threshold(judged.filter("NOT base_failed"), labels, keep_good)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document, calibrated on the labels table."""
    return filter_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "anomaly")


ship_with_tasks(__name__)
