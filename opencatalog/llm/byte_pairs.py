"""Byte-level BPE encoding and decoding in two tiers.

A text is cut into pre-tokens by a pattern. Most pre-tokens are themselves in
the vocabulary; a minimal perfect hash, built once from the vocabulary and
broadcast, finds their id in one probe. The rest are merged pair by pair, lowest rank
first, with a heap over a linked list of their bytes, so that a long
pre-token takes n log n steps.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.session import ship_with_tasks
from opencatalog.tables import load

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
KEYS_PER_BUCKET = 3
REMEMBERED = 500_000


def hash_pair(key: bytes) -> tuple[int, int]:
    digest = hashlib.blake2b(key, digest_size=16).digest()
    return int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:], "little")


class PerfectHash:
    """A minimal perfect hash from byte strings to their ids: as many slots as keys.

    Keys fall into small buckets. Each bucket, largest first, gets the first
    displacement that sends all its keys to free slots; a bucket with one key
    stores the slot itself, as a negative number.
    """

    def __init__(self, ids: dict[bytes, int]):
        self.n = len(ids)
        self.buckets = self.n // KEYS_PER_BUCKET + 1
        self.shifts = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.n
        self.ids = [0] * self.n
        grouped: dict[int, list[bytes]] = {}
        for key in ids:
            grouped.setdefault(hash_pair(key)[0] % self.buckets, []).append(key)
        free = self.n - 1
        for bucket, keys in sorted(grouped.items(), key=lambda b: (-len(b[1]), b[0])):
            if len(keys) == 1:
                while self.keys[free] is not None:
                    free -= 1
                self.shifts[bucket], slots = -1 - free, [free]
            else:
                pairs, shift = [hash_pair(key) for key in keys], 0
                while True:
                    slots = [self.slot(pair, shift) for pair in pairs]
                    if len({*slots}) == len(keys) and all(self.keys[s] is None for s in slots):
                        break
                    shift += 1
                self.shifts[bucket] = shift
            for key, slot in zip(keys, slots):
                self.keys[slot], self.ids[slot] = key, ids[key]

    def slot(self, pair: tuple[int, int], shift: int) -> int:
        if shift < 0:
            return -1 - shift
        return (pair[1] + shift * (pair[0] >> 20 | 1)) % 0x1FFFFFFFFFFFFFFF % self.n

    def get(self, key: bytes) -> int | None:
        """The id of ``key``, or None if it isn't in the vocabulary."""
        if not self.n:
            return None
        pair = hash_pair(key)
        slot = self.slot(pair, self.shifts[pair[0] % self.buckets])
        return self.ids[slot] if self.keys[slot] == key else None


class RecentWords(dict):
    """Ids of pre-tokens seen lately, up to a bound; looking up another one finds and keeps its ids."""

    def __init__(self, find: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.find(word)
        return ids


class BytePairCodec:
    """Encodes texts to ids and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        self.pieces = {i: piece for piece, i in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.recent = RecentWords(self.ids_of)

    def ids_of(self, word: str) -> tuple[int, ...]:
        """Ids of one pre-token: its own if it is in the vocabulary, else those of its parts."""
        piece = word.encode()
        whole = self.whole.get(piece)
        return self.merge(piece) if whole is None else (whole,)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of a pre-token outside the vocabulary. Of equal ranks the leftmost pair merges first.

        ``end[i]`` is where the part that starts at i ends, 0 once it has been
        merged into its left neighbour; ``before[i]`` is where the part that
        ends at i starts. A heap entry packs rank, start and end of a pair.
        """
        rank_of, n, push, pop = self.ranks.get, len(piece), heapq.heappush, heapq.heappop
        bits = n.bit_length()
        low = (1 << bits) - 1
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(rank << bits | i) << bits | i + 2 for i in range(n - 1)
                if (rank := rank_of(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            stop, left = entry & low, entry >> bits & low
            right = end[left]
            if not right or right == n or end[right] != stop:
                continue  # one of the two has merged with another neighbour since
            end[left], end[right], before[stop] = stop, 0, left
            if stop < n and (rank := rank_of(piece[left:end[stop]])) is not None:
                push(heap, (rank << bits | left) << bits | end[stop])
            if left and (rank := rank_of(piece[before[left]:stop])) is not None:
                push(heap, (rank << bits | before[left]) << bits | stop)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.recent.__getitem__, self.pattern.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _codec(spark: SparkSession, ranks_path: str):
    """The codec as a broadcast; its size is that of the vocabulary, whatever the corpus."""
    return spark.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path)))


def encode_texts(docs: DataFrame, ranks_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the ``token_ids`` of each text, in the order of ``docs``; a NULL text gives none."""
    codec = _codec(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = pa.array([codec.value.encode(t or "") for t in batch.column("text").to_pylist()],
                           pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), ids], [*keep, "token_ids"])

    schema = docs.select(*keep).withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return docs.select(*keep, "text").mapInArrow(encode, schema)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, so that only a few texts are held as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def count_tokens(docs: DataFrame, ranks_path: str, column: str) -> DataFrame:
    """``docs`` with ``column`` added: the tokens of ``text``, 0 where it is NULL."""
    codec = _codec(docs.sparkSession, ranks_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n = [len(codec.value.encode(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())],
                                             [*batch.schema.names, column])

    return docs.drop(column).mapInArrow(count, docs.drop(column).withColumn(
        column, F.lit(0).cast("bigint")).schema)


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each text, decode the ids again and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256`` (of the decoded bytes). A NULL text counts
    as empty: no tokens, and the digest of nothing.
    """
    codec = _codec(docs.sparkSession, ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n, encoded, decoded = [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.value.encode(text or "")
                n.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.value.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and round-trip digests of every document.

    ``tokenizers`` is the folder of the vocabulary files; without it the
    environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return round_trip(load(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken")


ship_with_tasks(__name__)
