"""Packing documents into training sequences by vector best fit.

A sequence has room for so many tokens, so many documents and so much attention cost (the
sum of its pieces' squared lengths). Pieces are placed longest first, each into the
sequence that it leaves with the smallest residual, the weighted norm of the room left in all
three; where none has room, a new one is opened. A dimension weighs as much as the
pieces use of it, so plentiful room hardly counts.

Texts are encoded once. Only the pieces' lengths and checksums are written, dealt into
groups of bounded size and packed there, so that packing is spread over all tasks. What groups lose
is at most a few sequences each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, read_ranks, small_batches
from opencatalog.session import run_folder, ship_with_tasks
from opencatalog.tables import load

PIECES_PER_GROUP = 32_768
LONG_SPACE = 100_000
PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint, number bigint"


class Encoder:
    """Token ids of whole texts as an array; special tokens in a text are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.patient = None

    def ids(self, text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            # the public tokenizer's pattern matching runs out of stack on such a run
            self.patient = self.patient or BytePairCodec(self.ranks)
            return np.array(self.patient.encode(text), np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)


def best_fit(lengths: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``limits`` are those on tokens, documents and attention cost.

    Pieces of one length are placed together. One that goes into the sequence with the smallest
    residual makes that residual smaller still, so the next piece of this length goes there too
    while there is room: taking sequences by residual and filling each up gives
    what placing piece by piece gives.
    """
    demand = np.stack([lengths, np.ones_like(lengths), lengths * lengths], 1)
    weights = (demand / limits).mean(0) / limits ** 2.0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, used = np.zeros((len(lengths), 3), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(same):
            continue
        need = demand[same[0]]
        fits = np.flatnonzero((room[:used] >= need).all(1))
        residual = ((room[fits] - need) ** 2.0 * weights).sum(1)
        fits = fits[np.argsort(residual, kind="stable")]
        times = (room[fits] // need).min(1)
        missing, each = len(same) - int(times.sum()), int((limits // need).min())
        if missing > 0:
            new = np.arange(used, used + -(-missing // each))
            room[new], used = limits, used + len(new)
            fits, times = np.append(fits, new), np.append(times, np.full(len(new), each))
        last = int(np.searchsorted(np.cumsum(times), len(same))) + 1
        fits, times = fits[:last], times[:last]
        times[-1] -= times.sum() - len(same)
        turn = np.arange(len(same)) - np.repeat(np.cumsum(times) - times, times)
        sequence[same] = np.repeat(fits, times)
        offset[same] = limits[0] - room[sequence[same], 0] + turn * need[0]
        room[fits] -= times[:, None] * need
    return sequence, offset


def encode_pieces(docs: DataFrame, ranks_path: str, end_id: int, longest: int) -> DataFrame:
    """Pieces of at most ``longest`` tokens with the CRC-32 of their ids; only a document's first may be shorter."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(ranks_path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches):
            rows, pieces = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoder.value.ids(text or ""), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % longest + 1, len(ids) + 1, longest)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append((piece, start, stop - start, zlib.crc32(ids[start:stop]), number))
                    number += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces), [pa.int32(), *[pa.int64()] * 4])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *columns],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "number"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, {PIECES}")


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, tokens: int = 2048,
                   documents: int | None = None, attention: int | None = None) -> DataFrame:
    """Place every document in sequences of at most ``tokens`` tokens, ``documents`` pieces and
    ``attention`` cost, each unlimited but for the tokens if not given.

    A document is its ids and then ``end_id``; a NULL text counts as empty, so it is one token.
    Only documents that no sequence could hold are cut. One row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset``, the place in the sequence. Sequence numbers have gaps.
    Repeated rows and ids are packed like any others, other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    limits = np.array([tokens, documents or tokens, attention or tokens * tokens], np.int64)
    longest = int(min(tokens, isqrt(int(limits[2]))))
    path = f"{run_folder(spark, 'packing')}/pieces"
    encode_pieces(docs, ranks_path, end_id, longest).write.parquet(path)
    pieces = spark.read.parquet(path)
    open_ones = pieces.filter(F.col("length") < tokens)
    groups = open_ones.count() // PIECES_PER_GROUP + 1

    def pack(group: pa.Table) -> pa.Table:
        number = group.column("number").to_numpy()
        sequence, offset = best_fit(group.column("length").to_numpy(), limits)
        first = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(first, sequence, number)
        return (group.append_column("sequence_id", pa.array(first[sequence]))
                .append_column("offset", pa.array(offset)).drop_columns(["number", "group"]))

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = pieces.select(*columns, F.col("number").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    packed = (open_ones.select(*columns, "number", F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group"))
              .groupBy("group").applyInArrow(pack, schema.schema))
    return packed.unionByName(schema.filter(F.col("length") >= tokens))


def document_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in as few sequences of 2,048 tokens as best fit finds, each document ended by id 0.

    ``tokenizers`` is the folder of the vocabulary files; without it the environment
    variable TOKENIZER_DIR names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(load(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken", end_id=0)


ship_with_tasks(__name__)
