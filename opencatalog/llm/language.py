"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
product of their vectors, each rotated by its place, so runs with the same
letters in another order are unrelated. The sum over the runs of a text is
the text's profile, the sum over the texts of a language its prototype, and a
text belongs to the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.session import ship_with_tasks
from opencatalog.tables import load

DIMENSIONS = 1024
SYMBOLS = 48  # word boundary, a to z, and shared places for all other letters
UNKNOWN = "und"


def letter_symbols() -> np.ndarray:
    """Symbol of every code point up to U+FFFF: 0 for what isn't a letter, equal for both cases."""
    out = np.zeros(1 << 16, np.int64)
    for code in range(1 << 16):
        if (letter := chr(code)).isalpha():
            low = letter.lower()[0]
            out[code] = (ord(low) - 96 if "a" <= low <= "z"
                         else 27 + zlib.crc32(low.encode("utf-8", "surrogatepass")) % (SYMBOLS - 27))
    return out


def run_vectors() -> np.ndarray:
    """The vector of each run of three symbols, one row for each."""
    letters = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    pairs = (first[:, None, :] * second[None, :, :]).reshape(-1, DIMENSIONS)
    return (pairs[:, None, :] * letters[None, :, :]).reshape(-1, DIMENSIONS)


def letter_runs(text: str, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of three symbols in a text, and how often each occurs."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    found = symbols[np.minimum(codes, 0xFFFF)]
    if codes.size and codes.max() > 0xFFFF:
        for at in np.flatnonzero(codes > 0xFFFF):
            found[at] = 27 + int(codes[at]) % (SYMBOLS - 27) if chr(codes[at]).isalpha() else 0
    if not found.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.concatenate(([0], found, [0]))
    found = found[(found > 0) | np.append(True, found[:-1] > 0)]  # one boundary between words
    return np.unique((found[:-2] * SYMBOLS + found[1:-1]) * SYMBOLS + found[2:], return_counts=True)


def prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector for each ``lang`` of ``docs``; rows with a NULL language or text are left out.

    All texts count. Each task sums its own profiles, so what is shuffled and collected
    depends on the number of languages, not of documents.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, counts = letter_symbols(), {}
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                total = counts.setdefault(lang.as_py(), np.zeros(SYMBOLS ** 3))
                runs, n = letter_runs(text.as_py(), symbols)
                total[runs] += n
        vectors = run_vectors() if counts else None
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            profile = total[used] @ vectors[used]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                 pa.array(profile, pa.float64())], ["lang", "place", "value"])

    sums = (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .mapInArrow(bundle, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")))
    out: dict[str, np.ndarray] = {}
    for row in sums.collect():
        out.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["value"]
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(out.items()) if v.any()}


def identify(docs: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that prototype, from 0 to 1.

    Only ``text`` is looked at. A text that is NULL or has no letter, and any
    text if no language is known, gets 'und' and 0. Of equal cosines the first
    language by name wins. Input columns with the result's names are replaced.
    """
    names, matrix = list(known), np.array(list(known.values())).reshape(len(known), DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, vectors = letter_symbols(), run_vectors()
        for batch in batches:
            best, scores = [], []
            for text in batch.column("text"):
                runs, n = letter_runs(text.as_py() or "", symbols)
                if not len(runs) or not names:
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                profile = n.astype(np.float32) @ vectors[runs].astype(np.float32)
                cosines = matrix @ profile / (np.linalg.norm(profile) or 1.0)
                best.append(names[int(cosines.argmax())])
                scores.append(float(np.clip(cosines.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def is_held_out(parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept out of training, by the CRC-32 of its id; a NULL id isn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = load(spark, data_dir, "documents")
    known = prototypes(docs.filter(~is_held_out()))
    return (identify(docs.select("doc_id", is_held_out().alias("held_out"), "text"), known)
            .select("doc_id", "held_out", "lang_pred", "score"))


def drop_unknown(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no language; a NULL ``lang`` is filled with the one found.

    If no text has a known language, there is none to find: texts with a letter stay as they are.
    """
    known = prototypes(docs)
    if not known:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    named = identify(docs, known).filter(F.col("lang_pred") != UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


ship_with_tasks(__name__)
