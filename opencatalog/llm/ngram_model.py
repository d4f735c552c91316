"""Scoring texts with an n-gram language model kept as compact tries.

Every run of two and three words of the training texts is in the model, with its exact count. A run
belongs to its context, the words before its last one, and each range of the contexts' hashes has a trie
of its own, so a trie has a bounded size while their number grows with the corpus. In a trie, a
run's number is its context's number times the vocabulary size plus its last word, and these numbers are one increasing
sequence in Elias-Fano form. Tries are files, which tasks map into memory.

A text is followed by two ends. Each of its words and pairs of words then has a word after it, so how often
they occur is the total of the runs that they are the context of.

Between tasks, a frequent word is its rank and any other word its hash. Which words count as frequent
decides how much room the runs take, never what is in the model.

Texts are scored in blocks. Each block asks the tries for the counts of its distinct runs, a question for each
range, and works out the probabilities from the answers. Neither frequent words nor copies of a text
gather in one task: a block asks for each of its runs once.
"""

from __future__ import annotations

import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opencatalog.llm.elias_fano import EliasFano
from opencatalog.llm.language import is_held_out
from opencatalog.llm.words import STEP, chunks, mix, words
from opencatalog.session import cut_lineage, free_shuffles, run_folder, ship_with_tasks
from opencatalog.tables import load

MOST_NODES = 1 << 21
MOST_FREQUENT = 1 << 20
BLOCK_TOKENS = 1 << 20
DISCOUNT = 0.75
ADDED = 0.1
END = np.uint64(1)
RUNS = {"rare": np.uint64, "first": np.uint32, "second": np.uint32, "sizes": np.uint32, "last": np.uint32,
        "n": np.uint32}
ASKED = list(RUNS)[:-1]


class Frequent(NamedTuple):
    """Frequent words by their hashes, and the rank of each. Rank 0 stands for no word."""
    hashes: np.ndarray
    ranks: np.ndarray


class Model(NamedTuple):
    tries: dict[int, str]  # the file of each range that has runs
    ranges: int
    n_tokens: int
    n_kinds: int
    frequent: Frequent


# ---------------------------------------------------------------- arrays in rows and files

def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, all first bytes of its numbers before all second ones."""
    data = b"".join((values >> values.dtype.type(8 * k)).astype(np.uint8).tobytes() for k in range(values.itemsize))
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    values = np.zeros(len(raw) // np.dtype(kind).itemsize, kind)
    for k, part in enumerate(np.frombuffer(raw, np.uint8).reshape(values.itemsize, -1)):
        if part.any():
            values |= part.astype(kind) << kind(8 * k)
    return values


def heads(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def find(values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each number is in sorted ``values``, -1 for those that aren't."""
    if not len(values):
        return np.full(len(asked), -1)
    at = np.minimum(np.searchsorted(values, asked), len(values) - 1)
    return np.where(values[at] == asked, at, -1)


class Runs(NamedTuple):
    """Runs in the order of their contexts, and how many each context has.

    A context is two words, or none and one. Words are ranks, or from the number of frequent words on places in ``rare``.
    """
    rare: np.ndarray
    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray
    last: np.ndarray
    n: np.ndarray | None = None

    def renumber(self, n_frequent: int, places: np.ndarray) -> list[np.ndarray]:
        """First, second and last words, with rare ones at other places. Those at -1 become -1."""
        words, new = [x.astype(np.int64) for x in (self.first, self.second, self.last)], np.where(places < 0, -1, places + n_frequent)
        for x in words:
            rare = np.flatnonzero(x >= n_frequent)
            x[rare] = new[x[rare] - n_frequent]
        return words


class Trie:
    """The runs of one range of contexts, and the total and number of the runs of each context.

    A context of two words has its runs. Those of a single word are contexts themselves, so it has their total and number only.
    """

    def __init__(self, levels: list[EliasFano], n: np.ndarray, total: np.ndarray, kinds: np.ndarray, n_frequent: int):
        self.rare, self.n, self.n_frequent, self.n_single = levels[0], n, n_frequent, len(total)
        self.contexts, self.runs = (level.values().astype(np.int64) for level in levels[1:])
        context, pairs = self.runs // (n_frequent + self.rare.n), len(self.contexts) - len(total)
        self.total = np.append(total, np.bincount(context, n, pairs).astype(np.int64))
        self.kinds = np.append(kinds, np.bincount(context, minlength=pairs))

    @staticmethod
    def save(path: str, runs: Runs, n_frequent: int) -> None:
        size, single = n_frequent + len(runs.rare), int(np.searchsorted(runs.first, 1))
        pairs, kinds = len(runs.first) - single, runs.sizes[:single]
        start = kinds.sum()
        total = np.bincount(np.repeat(np.arange(single), kinds), runs.n[:start], single).astype(np.int64)
        levels = [EliasFano.build(runs.rare, 1 << 64), EliasFano.build(runs.first * size + runs.second, size * size),
                  EliasFano.build(np.repeat(np.arange(pairs), runs.sizes[single:]) * size + runs.last[start:], pairs * size)]
        parts, about, at = {name: np.frombuffer(pack(x), np.uint8) for name, x in
                            (("n", runs.n[start:]), ("total", total), ("kinds", kinds))}, [], 0
        for k, level in enumerate(levels):
            parts |= {f"low{k}": level.low, f"high{k}": level.high, f"zeros{k}": level.zeros}
        for name, array in parts.items():
            about.append((name, array.dtype.str, at, len(array)))
            at += -(-array.nbytes // 8) * 8
        head = json.dumps({"arrays": about, "n_frequent": n_frequent, "levels": [(x.n, x.width) for x in levels]}).encode()
        store, place = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
        store.create_dir(place.rpartition("/")[0])
        with store.open_output_stream(place) as out:
            out.write(len(head).to_bytes(8, "little") + head + bytes(-len(head) % 8))
            for array in parts.values():
                out.write(array.tobytes() + bytes(-array.nbytes % 8))

    @classmethod
    def open(cls, path: str) -> Trie:
        """Map the file, or a passing copy of one that isn't on a local disk."""
        store, place = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
        if isinstance(store, fs.LocalFileSystem):
            data = np.memmap(place, np.uint8, "r")
        else:
            with tempfile.TemporaryFile() as copy, store.open_input_stream(place) as source:
                shutil.copyfileobj(source, copy)
                copy.flush()
                data = np.memmap(copy, np.uint8, "r")
        size = int(data[:8].view(np.uint64)[0])
        head, start = json.loads(data[8:8 + size].tobytes()), 8 + -(-size // 8) * 8
        parts = {n: np.frombuffer(data, np.dtype(kind), length, start + at)
                 for n, kind, at, length in head["arrays"]}
        levels = [EliasFano(parts[f"low{k}"], parts[f"high{k}"], parts[f"zeros{k}"], n, width)
                  for k, (n, width) in enumerate(head["levels"])]
        return cls(levels, *(unpack(parts[name].tobytes(), np.int64) for name in ("n", "total", "kinds")), head["n_frequent"])

    def look_up(self, asked: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count of each run of three words, and the total and number of the runs that each context has in the model."""
        first, second, last = asked.renumber(self.n_frequent, self.rare.find(asked.rare))
        size = self.n_frequent + self.rare.n
        context = find(self.contexts, np.where((first < 0) | (second < 0), -1, first * size + second))
        parent = np.repeat(context, asked.sizes) - self.n_single
        run = find(self.runs, np.where((parent < 0) | (last < 0), -1, parent * size + last))
        return tuple(np.where(at < 0, 0, x[at]) for x, at in ((self.n, run), (self.total, context), (self.kinds, context)))


# ---------------------------------------------------------------- texts to runs

def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: first row, hashes of the words of each text and its two ends, and the number of them."""
    row, parts = 0, []
    for start, data, bounds in chunks(texts):
        hashes, ends = words(data, bounds, fold_case=True)
        parts.append((np.insert(hashes, np.repeat(ends[1:], 2), END), np.diff(ends) + 2))
        end = start + len(bounds) - 1
        if end == len(texts) or sum(len(hashes) for hashes, _ in parts) >= BLOCK_TOKENS:
            yield row, *(np.concatenate(x) for x in zip(*parts))
            row, parts = end, []


def number(hashes: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranks of a block's frequent words, hashes of its other ones, and the number of each token among both."""
    numbers, vocabulary = pd.factorize(hashes, sort=True)
    at = find(frequent.hashes, vocabulary)
    known, rare = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
    ranks = frequent.ranks[at[known]]
    order = np.argsort(ranks)
    new = np.empty(len(vocabulary), np.int64)
    new[np.concatenate([known[order], rare])] = np.arange(1, len(vocabulary) + 1)
    return np.append(np.uint32(0), ranks[order]), vocabulary[rare], new[numbers]


def places(sizes: np.ndarray) -> np.ndarray:
    """The place of each token in its text."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def pairs_and_runs(n: int, numbers: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of a block of ``n`` words, the distinct runs of three, and those that end at each token.

    A pair is its first word times ``n`` plus its last one, a run the place of its first pair times ``n`` plus its last word.
    """
    pair, run = np.zeros((2, len(numbers)), np.int64)
    here = np.flatnonzero(place > 0)
    pairs, pair[here] = np.unique(numbers[here - 1] * n + numbers[here], return_inverse=True)
    here = np.flatnonzero(place > 1)
    runs, run[here] = np.unique(pair[here - 1] * n + numbers[here], return_inverse=True)
    return pairs, runs, pair, run


class Parts:
    """A block's contexts, single words before pairs, and their runs, cut by the ranges of the contexts' hashes."""

    def __init__(self, known: np.ndarray, rare: np.ndarray, pairs: np.ndarray, sizes: np.ndarray, ranges: int):
        n = len(known) + len(rare)
        self.known, self.rare, self.sizes = known, rare, sizes
        self.first, self.second = (np.concatenate(x) for x in zip((np.zeros(n, np.int64), np.arange(n)), np.divmod(pairs, n)))
        hashes = np.concatenate([mix(known.astype(np.uint64)), rare])
        hashes = mix(hashes[self.first] * STEP + hashes[self.second]) >> np.uint64(32)
        range_ = (hashes * np.uint64(ranges) >> np.uint64(32)).astype(np.min_scalar_type(ranges))
        of_run = np.repeat(range_, sizes)
        self.contexts, self.runs = (np.argsort(x, kind="stable") for x in (range_, of_run))
        self.bounds = [np.append(0, np.cumsum(np.bincount(x, minlength=ranges))) for x in (range_, of_run)]

    def rows(self, last: np.ndarray, n: np.ndarray | None, n_frequent: int) -> pa.RecordBatch:
        """A row with the packed runs of each range, and their counts if there are any."""
        numbers, rows = np.concatenate([self.known, np.zeros(len(self.rare), np.uint32)]), []
        (contexts, runs), start = self.bounds, len(self.known)
        for k in np.flatnonzero(np.diff(contexts)):
            here, of = self.contexts[contexts[k]:contexts[k + 1]], self.runs[runs[k]:runs[k + 1]]
            used = self.first[here], self.second[here], last[of]
            rare = np.unique(np.concatenate([x[x >= start] for x in used]))
            numbers[rare] = np.arange(n_frequent, n_frequent + len(rare))
            first, second, ends = (numbers[x] for x in used)
            step, new = np.diff(second, prepend=np.uint32(0)), heads(first)
            step[new] = second[new]
            rows.append((k, *map(pack, (self.rare[rare - start], np.diff(first, prepend=np.uint32(0)), step,
                                        self.sizes[here].astype(np.uint32), ends)),
                         *([] if n is None else [pack(n[of].astype(np.uint32))])))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int32())
                                           for i, c in enumerate(zip(*rows))], ["range", *RUNS][:len(rows[0])])


def unpack_runs(row: Iterable[bytes]) -> Runs:
    """Runs from a packed row, which has first words as steps, and second ones as steps within the same first one."""
    runs = Runs(*(unpack(x, kind) for x, kind in zip(row, RUNS.values())))
    first, second = np.cumsum(runs.first, dtype=np.uint32), np.cumsum(runs.second, dtype=np.int64)
    new = heads(first)
    second -= np.repeat(second[new] - runs.second[new], np.diff(new, append=len(first)))
    return runs._replace(first=first, second=second)


def merge(parts: list[Runs], n_frequent: int) -> Runs:
    """Runs of several blocks as those of one, with their counts added up."""
    rare, places = np.unique(np.concatenate([x.rare for x in parts]), return_inverse=True)
    places = np.split(places, np.cumsum([len(x.rare) for x in parts])[:-1])
    first, second, last = map(np.concatenate, zip(*(x.renumber(n_frequent, at) for x, at in zip(parts, places))))
    size = n_frequent + len(rare)
    contexts, parent = np.unique(first * size + second, return_inverse=True)
    keys = np.repeat(parent, np.concatenate([x.sizes for x in parts])) * size + last
    order = np.argsort(keys)
    keys = keys[order]
    start = heads(keys)
    parent, last = np.divmod(keys[start], size)
    n = np.concatenate([x.n for x in parts]).astype(np.int64)[order]
    return Runs(rare, *np.divmod(contexts, size), np.bincount(parent, minlength=len(contexts)), last,
                np.add.reduceat(n, start) if len(n) else n)


# ---------------------------------------------------------------- training and scoring

def frequent_words(docs: DataFrame, ranges: int, most: int) -> Frequent:
    """About ``most`` of the words that occur most often, and more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.arange(ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges)
        for batch in batches:
            for _, hashes, _ in blocks(batch.column("text")):
                vocabulary, n = np.unique(hashes, return_counts=True)
                bounds = np.append(np.searchsorted(vocabulary, starts), len(vocabulary))
                rows = [(k, vocabulary[i:j].tobytes(), pack(n[i:j]))
                        for k, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                    zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["range", "words", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            more = [np.frombuffer(x, np.uint64) for x in batch.column("words").to_pylist()]
            hashes, at = np.unique(np.concatenate([hashes, *more]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, *(unpack(x, np.int64) for x in batch.column("n").to_pylist())]))
        best = np.argsort(-n, kind="stable")[:-(-most // ranges)]
        best = best[n[best] > 1]
        yield pa.RecordBatch.from_pylist([{"words": hashes[best].tobytes(), "n": pack(n[best].astype(np.int64))}])

    found = (docs.select("text").mapInArrow(count, "range int, words binary, n binary")
             .repartitionById(ranges, "range").mapInArrow(choose, "words binary, n binary").collect())
    hashes = np.concatenate([np.zeros(1, np.uint64), *(np.frombuffer(x["words"], np.uint64) for x in found)])
    n = np.concatenate([np.zeros(1, np.int64), *(unpack(x["n"], np.int64) for x in found)])
    ranks = np.empty(len(n), np.uint32)
    ranks[np.append(0, 1 + np.argsort(-n[1:], kind="stable"))] = np.arange(len(n))
    order = np.argsort(hashes)
    return Frequent(hashes[order], ranks[order])


def train(docs: DataFrame, most_nodes: int = MOST_NODES, most_frequent: int = MOST_FREQUENT) -> Model:
    """Learn from every text of ``docs``. A trie gets about ``most_nodes`` runs at most, counted with their repeats."""
    spark = docs.sparkSession
    free_shuffles(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges, folder = 1 + size // 3 // most_nodes, run_folder(spark, "ngram_model")  # two runs a word of about 6 bytes
    frequent = frequent_words(docs, ranges, most_frequent)
    n_frequent = len(frequent.ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, sizes in blocks(batch.column("text")):
                known, rare, numbers = number(hashes, frequent)
                n, place = len(known) + len(rare), places(sizes)
                pairs, runs, pair, run = pairs_and_runs(n, numbers, place)
                before, last = np.divmod(runs, n)
                parts = Parts(known, rare, pairs, np.concatenate([np.bincount(pairs // n, minlength=n),
                                                                  np.bincount(before, minlength=len(pairs))]), ranges)
                yield parts.rows(np.concatenate([pairs % n, last]), np.concatenate(
                    [np.bincount(pair[place > 0]), np.bincount(run[place > 1])]), n_frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for k, *row in zip(*(c.to_pylist() for c in batch.columns)):
                parts.append(unpack_runs(row))
                waiting += len(parts[-1].last)
                if waiting > 2 * max(most_nodes, len(parts[0].last)):
                    parts, waiting = [merge(parts, n_frequent)], 0
        if parts:
            runs = merge(parts, n_frequent)
            path = f"{folder}/{k}-{uuid.uuid4().hex}"
            Trie.save(path, runs, n_frequent)
            single = runs.first == 0
            yield pa.RecordBatch.from_pylist([{"range": k, "path": path, "n": int(runs.n[np.repeat(single, runs.sizes)].sum()),
                                               "kinds": int((runs.sizes[single] > 0).sum())}])

    tries = (docs.select("text").mapInArrow(count, "range int, " + ", ".join(f"{c} binary" for c in RUNS))
             .repartitionById(ranges, "range").mapInArrow(build, "range bigint, path string, n bigint, kinds bigint").collect())
    return Model({t["range"]: t["path"] for t in tries}, ranges, sum(t["n"] for t in tries), sum(t["kinds"] for t in tries),
                 frequent)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without ``text``, with the log10 probability of each text under the model.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (by the smoothed frequency of each token alone) and ``score``. A NULL or
    empty text is just an end. Without training texts all tokens are unknown.
    """
    tries, ranges, train_tokens, n_kinds, frequent = model
    n_frequent = len(frequent.ranks)
    free_shuffles(docs.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, sizes in blocks(batch.column("text")):
                kept = batch.slice(row, len(sizes))
                rows = pa.StructArray.from_arrays([*(kept.column(c) for c in others), pa.array(sizes - 1)],
                                                  [*others, "n_tokens"])
                known, rare, numbers = number(hashes, frequent)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                     *(pa.array([pack(x)]) for x in (known, rare, numbers.astype(np.uint32)))],
                    ["rows", "known", "rare", "numbers"])

    def read(batch: pa.RecordBatch) -> Iterator[tuple]:
        for i in range(batch.num_rows):
            rows = batch.column("rows")[i].values.flatten()
            known, rare, numbers = (unpack(batch.column(c)[i].as_py(), kind) for c, kind in
                                    (("known", np.uint32), ("rare", np.uint64), ("numbers", np.uint32)))
            n, numbers, sizes = len(known) + len(rare), numbers.astype(np.int64), rows[-1].to_numpy() + 1
            place = places(sizes)
            pairs, runs, pair, run = pairs_and_runs(n, numbers, place)
            before, last = np.divmod(runs, n)
            # the runs of a single word are pairs, which are contexts themselves
            parts = Parts(known, rare, pairs, np.append(np.zeros(n, int), np.bincount(before, minlength=len(pairs))), ranges)
            yield i, rows, parts, last, numbers, place, pair + n, run

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, parts, last, *_ in read(batch):
                asked = parts.rows(last, None, n_frequent)
                yield asked.append_column("block", pa.repeat(batch.column("block")[i], asked.num_rows))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            for k, *row, block in zip(*(c.to_pylist() for c in batch.columns)):
                asked = unpack_runs(row)
                trie = trie or (Trie.open(tries[k]) if k in tries else None)
                found = trie.look_up(asked) if trie else [np.zeros(len(x), np.int64) for x in (asked.last, *[asked.first] * 2)]
                yield pa.RecordBatch.from_pylist([dict(zip(("block", "range", "n", "total", "kinds"),
                                                           (block, k, *map(pack, found))))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, rows, parts, last, numbers, place, pair, run in read(batch):
                n, total, kinds = (np.empty(len(x), np.int64) for x in (parts.runs, *[parts.contexts] * 2))
                for values, name, order in ((n, "n", parts.runs), (total, "total", parts.contexts), (kinds, "kinds", parts.contexts)):
                    values[order] = np.concatenate([unpack(x[name], np.int64) for x in batch.column("answers")[i].as_py()])
                seen = total[numbers]
                p = (seen + ADDED) / (train_tokens + ADDED * (n_kinds + 1))
                base = np.log10(p)
                for k, context, count in ((1, numbers, total[pair]), (2, pair, n[run] if len(n) else seen)):
                    context = np.append(0, context[:-1])
                    whole = total[context]
                    p = np.where((place >= k) & (whole > 0), (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds[context] * p)
                                 / np.maximum(whole, 1), p)
                starts, inside = np.flatnonzero(place == 0), np.append(place[1:] > 0, False)  # all but each second end
                sums = [np.add.reduceat(np.where(inside, x, 0), starts) for x in ((seen > 0).astype(int), base, np.log10(p))]
                yield pa.RecordBatch.from_arrays([*rows, *map(pa.array, sums)],
                                                 [*others, "n_tokens", "n_known", "base_score", "score"])

    added = T.StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double")
    docs = docs.drop(*added.names, "train_tokens")
    kept = docs.drop("text").schema.fields
    others = [field.name for field in kept]
    stored = T.StructType([T.StructField("rows", T.ArrayType(T.StructType([*kept, added[0]]))),
                           *(T.StructField(c, T.BinaryType()) for c in ("known", "rare", "numbers"))])
    texts = cut_lineage(docs.mapInArrow(split, stored).withColumn("block", F.monotonically_increasing_id()))
    answers = (texts.mapInArrow(ask, "range int, " + ", ".join(f"{c} binary" for c in ASKED) + ", block bigint")
               .repartitionById(ranges, "range")
               .mapInArrow(answer, "block bigint, range bigint, n binary, total binary, kinds binary")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "n", "total", "kinds"))).alias("answers")))
    return (texts.join(answers, "block").mapInArrow(score, T.StructType([*kept, *added]))
            .withColumn("train_tokens", F.lit(train_tokens).cast("bigint")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from nine tenths of them."""
    held_out = is_held_out(10, 0)
    docs = load(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, train(docs.filter("NOT held_out"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


ship_with_tasks(__name__)
