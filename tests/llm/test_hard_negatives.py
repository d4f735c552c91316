"""Hard negatives on made-up vectors, against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from opencatalog.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def made_up_vectors():
    """Clusters that overlap, copies of one vector with several labels, and odd rows."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(3, 20))
    rows = [(i, (centres[i % 3] + draw.normal(size=20) * .4).astype("float32").tolist(), int(i % 3 + (i % 11 == 0)))
            for i in range(300)]
    rows += [(400 + i, rows[1][1], i % 4) for i in range(40)]
    rows += [(20, rows[20][1], 1), rows[30], rows[31]]  # a repeated id and repeated rows
    bad = rows[0][1][:-1]
    return rows + [(500, None, 1), (510, [*bad, None], 1), (520, [*bad, math.nan], 1), (530, [*bad, -math.inf], 1),
                   (540, rows[3][1], None), (550, [], 2), (560, bad[:7], 0), (570, [-x for x in bad], 9)]


def all_pairs(rows, k, nearest):
    rows = [(i, v, label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    table = np.zeros((len(rows), 20))
    for at, (_, v, _) in enumerate(rows):
        table[at, :len(v)] = np.floor(256 * np.array(v, float))
    out = []
    for anchor in sorted({i for i, *_ in rows if i % 10 == 0}):
        at = min((j for j, r in enumerate(rows) if r[0] == anchor), key=lambda j: (rows[j][2], rows[j][1]))
        scores = (table @ table[at]).astype(int).tolist()
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j][0]))
        near = [j for j in order if rows[j][2] == rows[at][2] and rows[j][0] != anchor][:k]
        for positive, score in {(rows[j][0], scores[j]) for j in near}:
            hard = [j for j in order if rows[j][2] != rows[at][2]
                    and nearest * score <= 100 * scores[j] <= 100 * score][:k]
            out += [(anchor, positive, n + 1, rows[j][0], score, scores[j]) for n, j in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("numbers", [1 << 19, 600])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", numbers)
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("anchor_id", F.lit("clash"))
    found = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0, 4, 4, 80).collect()
    expected = all_pairs(rows, 4, 80)
    assert sorted(map(tuple, found)) == expected and len(expected) > 100


def test_scan_drops_rows_before_the_last_dimension():
    draw = np.random.default_rng(1)
    block = hard_negatives.VerticalBlock(np.floor(draw.normal(size=(64, 4000)) * 256 / np.arange(1, 65)[:, None]))
    anchor, left = block.columns[:, 7], []

    def stay(low, high):
        alive = hard_negatives.reaches_best(low, high, 5)
        left.append(alive.sum())
        return alive

    rows, score = block.scan(anchor, np.arange(4000), stay)
    exact = anchor @ block.columns
    assert set(np.argsort(-exact)[:5]) <= set(rows) and (score == exact[rows]).all()
    assert left[3] < 400


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(none, F.col("vec_id") % 10 == 0).collect() == []
