"""Packing of made-up documents: the pieces against the public tokenizer, the sequences against placing one by one."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from opencatalog.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"


def one_by_one(lengths, limits):
    demand = np.stack([lengths, np.ones_like(lengths), lengths ** 2], 1)
    weights = (demand / limits).mean(0) / limits ** 2.0
    rooms, out = [], np.zeros(len(lengths), int)
    for i in np.argsort(-lengths, kind="stable"):
        left = {k: ((room - demand[i]) ** 2.0 * weights).sum() for k, room in enumerate(rooms)
                if (room >= demand[i]).all()}
        if not left:
            left = {len(rooms): 0}
            rooms.append(limits)
        out[i] = min(left, key=left.get)
        rooms[out[i]] = rooms[out[i]] - demand[i]
    return out


@pytest.mark.parametrize("limits", [(100, 100, 10_000), (100, 3, 10_000), (100, 6, 4000)])
def test_best_fit_equals_placing_one_by_one(limits):
    lengths = np.random.default_rng(2).integers(1, 64, 300)
    sequence, offset = packing.best_fit(lengths, np.array(limits))
    assert (sequence == one_by_one(lengths, np.array(limits))).all()
    for k in range(sequence.max() + 1):
        inside = np.flatnonzero(sequence == k)
        inside = inside[np.argsort(offset[inside])]
        assert (offset[inside] == np.cumsum(lengths[inside]) - lengths[inside]).all()
        assert lengths[inside].sum() <= limits[0] and len(inside) <= limits[1]
        assert (lengths[inside] ** 2).sum() <= limits[2]


def made_up_texts():
    texts = [f"number {i} " * (i % 37) for i in range(200)] + ["same text"] * 60
    return texts + [None, "", " \n", "<|endoftext|>", "é" * 500, "x " * 3000, " " * 120_000 + "end"]


@pytest.mark.parametrize("limits", [{}, {"documents": 4, "attention": 6000}])
def test_every_token_has_one_place(spark, monkeypatch, limits):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 100)
    rows = [(i % 250, text, "clash") for i, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string").repartition(3)
    found = packing.pack_documents(docs, RANKS, 0, 128, **limits).collect()
    public, expected = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), Counter()
    public.encode_special_tokens = True
    longest = 77 if limits else 128  # 77 * 77 is within the attention cost
    for i, text, _ in rows:
        ids = np.array([*public.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range((len(ids) - 1) % longest + 1, len(ids) + 1, longest)]
        expected.update((i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == expected
    sequences = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [a for a, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 128
        assert len(pieces) <= limits.get("documents", 128)
        assert sum(n * n for _, n in pieces) <= limits.get("attention", 128 * 128)
    if not limits:
        assert len(sequences) < 1.02 * sum(r["length"] for r in found) / 128 + 4


def test_no_documents_give_no_rows(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), RANKS, 0).collect() == []
