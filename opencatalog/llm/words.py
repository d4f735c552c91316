"""Words, lines and shingles of whole text columns, hashed with array functions.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``. Texts are taken from
Arrow batches a few at a time, so memory stays at a small multiple of
``CHUNK_BYTES`` or of one text, if that is longer. Hashes have 64 bits, are
the same in every process, and so can be shuffled and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from opencatalog.session import ship_with_tasks

CHUNK_BYTES = 1 << 21
WINDOW = 5

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LINE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
LINE_VALUES[ord("\n")] = 0
BYTE_VALUES = np.where(IS_SPACE, np.uint64(0), LINE_VALUES)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit affects all output bits."""
    x = x + STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (first row, bytes, bounds of each text); NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def starts_of(solid: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where runs of ``solid`` bytes begin; a new text begins a new run."""
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = solid[heads]
    return np.flatnonzero(first)


def hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash for the bytes of each run, in which their order counts.

    ``values`` has a number for each byte, 0 for those that separate runs.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), STEP))
    return mix(np.add.reduceat(values[data[starts[0]:]] * powers[place], starts - starts[0]))


def words(data: np.ndarray, bounds: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the bounds of each text among them."""
    solid = ~IS_SPACE[data]
    starts = starts_of(solid, bounds)
    return (hash_runs(data, starts, FOLDED_VALUES if fold_case else BYTE_VALUES),
            np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray) -> np.ndarray:
    """Hash of every run of ``WINDOW`` words, at the place of its first word."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        total = total * STEP + hashes[i:i + n]
    return mix(total)


def shingles(hashes: np.ndarray) -> np.ndarray:
    """The sorted set of word runs of one text; a shorter text is one run, an empty one none."""
    if 0 < len(hashes) < WINDOW:
        total = np.uint64(len(hashes))
        for h in hashes:
            total = mix(np.array([total ^ h]))[0]
        return np.array([total])
    return np.unique(windows(hashes))


ship_with_tasks(__name__)
