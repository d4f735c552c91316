"""How the sources of a language differ in their use of words.

Every task folds whole documents into hash stripes: for a term the number of documents that hold
it and its occurrences by source. Full tables of stripes are spilled, and all stripes of
a term are merged by key. What leaves a task grows with the vocabulary, not with the
text. The merged stripes then give each source's share of every term, and from these
the divergence of each source from the others and the terms that it prefers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opencatalog.llm.byte_pairs import small_batches
from opencatalog.session import run_folder, ship_with_tasks
from opencatalog.tables import load

# Bytes of a term stay, ASCII letters in lower case; all others separate terms.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
SLICE_BYTES = 1 << 20
STRIPE_ENTRIES = 400_000
TERMS_PER_GROUP = 65_536
CELLS = 1 << 21
STRIPES = "lang string, term string, documents bigint, counts array<struct<source: string, n: bigint>>"
DIVERGENCES = "lang string, source string, part string, item string, value bigint"


def count_terms(text: str) -> Counter:
    """Terms of a whole text, which is split a slice at a time."""
    data, found, start = text.encode().translate(TERM_BYTES), Counter(), 0
    while start < len(data):
        stop = data.find(b" ", start + SLICE_BYTES)
        stop = len(data) if stop < 0 else stop
        found.update(data[start:stop].split())
        start = stop
    return found


def _spill(stripes: dict[str, dict[bytes, dict]]) -> Iterator[pa.RecordBatch]:
    for lang, terms in stripes.items():
        documents = pa.array([s.pop(None) for s in terms.values()], pa.int64())
        ends = np.cumsum([0, *map(len, terms.values())]).astype(np.int32)
        entries = pa.StructArray.from_arrays(
            [pa.array([x for s in terms.values() for x in s], pa.string()),
             pa.array([n for s in terms.values() for n in s.values()], pa.int64())], ["source", "n"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
             documents, pa.ListArray.from_arrays(pa.array(ends), entries)],
            ["lang", "term", "documents", "counts"])


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents of one task: a dict per term, with the documents under the key None."""
    stripes, entries = {}, 0
    for batch in small_batches(batches):
        for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
            terms = stripes.setdefault(lang, {})
            for term, n in count_terms(text).items():
                stripe = terms.get(term)
                if stripe is None:
                    stripe = terms[term] = {None: 0}
                stripe[None] += 1
                if source in stripe:
                    stripe[source] += n
                else:
                    stripe[source] = n
                    entries += 1
            if entries >= STRIPE_ENTRIES:
                yield from _spill(stripes)
                stripes, entries = {}, 0
    yield from _spill(stripes)


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / total), by long division so that it stays exact in 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def diverge(key: tuple, stripes: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """Divergences of one language over a group of its terms: sums for all pairs of sources, and the best terms."""
    lang, names = key[0].as_py(), sources.column("source").to_pylist()
    place = {name: i for i, name in enumerate(names)}
    kept, total = sources.column("kept").to_numpy()[0], sources.column("n").to_numpy()
    terms = stripes.column("term").to_pylist()
    counts = stripes.column("counts").combine_chunks()
    row_of = np.repeat(np.arange(len(terms)), counts.value_lengths().to_numpy(zero_copy_only=False))
    entries = counts.flatten()
    column_of = np.array([place[s] for s in entries.field("source").to_pylist()], np.int64)
    values = entries.field("n").to_numpy()
    pairs = np.zeros((len(names), len(names)), np.int64)
    best = [[] for _ in names]
    step = max(1, CELLS // len(names))
    for start in range(0, len(terms), step):
        inside = (row_of >= start) & (row_of < start + step)
        table = np.zeros((len(names), min(step, len(terms) - start)), np.int64)
        table[column_of[inside], row_of[inside] - start] = values[inside]
        own = shares(table, (total + kept)[:, None])
        whole = shares(table.sum(0), total.sum() + kept)
        for s in range(len(names)):
            pairs[:, s] += ((own - own[s]) ** 2 // own[s]).sum(1)
            more = np.flatnonzero((table[s] > 0) & (own[s] > whole))
            value = (own[s, more] - whole[more]) ** 2 // whole[more]
            best[s] += zip((-value).tolist(), (terms[start + i].encode() for i in more))
            best[s] = sorted(best[s])[:top]
    rows = [(lang, names[a], "pair", names[b], int(pairs[a, b]))
            for a in range(len(names)) for b in range(len(names)) if a != b]
    rows += [(lang, names[s], "term", term.decode(), -value) for s in range(len(names)) for value, term in best[s]]
    kinds = [pa.string()] * 4 + [pa.int64()]
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                    ["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """Divergence of every source from each other source of its language, and the terms it prefers.

    Terms are runs of letters A to Z, in lower case, and characters outside ASCII. A language keeps the
    V terms that occur in at least ``min_documents`` of its documents. A source that uses a kept term ``n``
    times, and all of them N times, has the share p = 1 + floor(10**9 * (n + 1) / (N + V)) in it. The
    divergence of p from q is floor((p - q)**2 / q).

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 by falling value, then by
    item). Part ``pair`` has every other source of the language, with the divergence from its shares summed over
    all kept terms (0 without any). Part ``term`` has the ``top`` terms that the source uses more than its
    language as a whole, with the divergence from the language's share.

    A NULL text, language or source counts as empty. Repeated rows count each time, other columns are ignored,
    and an empty table gives no rows. A task holds one number for each pair of sources of a language, like the result.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    path = f"{run_folder(spark, 'source_audit')}/stripes"
    # an entry of a spilled stripe carries its documents once, so that sums of entries are right
    entries = (docs.mapInArrow(fold_documents, STRIPES).repartition("lang", "term")
               .select("lang", "term", "documents", F.posexplode("counts"))
               .select("lang", "term", "col.*", F.when(F.col("pos") == 0, F.col("documents")).alias("documents")))
    (entries.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
     .groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                  F.collect_list(F.struct("source", "n")).alias("counts"))
     .filter(F.col("documents") >= min_documents).write.parquet(path))
    stripes = spark.read.parquet(path)

    kept = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    totals = stripes.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .join(kept, "lang", "left").fillna(0, ["n", "kept"]))
    groups = (kept.agg(F.max("kept")).first()[0] or 0) // TERMS_PER_GROUP + 1
    dealt = stripes.select("lang", F.pmod(F.xxhash64("term"), F.lit(groups)).alias("part"), "term", "counts")
    copies = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")))
                            .alias("part"), "source", "n", "kept")
    found = dealt.groupBy("lang", "part").cogroup(copies.groupBy("lang", "part")).applyInArrow(
        lambda key, left, right: diverge(key, left, right, top), DIVERGENCES)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top)))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(load(spark, data_dir, "documents"))


ship_with_tasks(__name__)
