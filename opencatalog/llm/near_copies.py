"""Similarity join of word-shingle sets with PartEnum signatures.

Two sets with a Jaccard similarity of 0.75 or more, none larger than u, differ
in at most k = 2u / 7 elements. Split the domain of all shingles into
k/2 + 1 partitions: one of them holds at most one of the differences. Split that
one into three parts: the two parts without the difference are the same in
both sets. So a set gets, for each partition and each pair of its parts, a
signature that hashes its elements there, and similar sets share one.

k follows from the size, so sizes are put into bands that grow by 4/3, and a set
gets the signatures of its own band and of the next one, where larger partners
may lie. A band of large sets has very many partitions, of which a similar
pair shares about half; ``PARTITIONS`` of them leave a pair exactly at the threshold
unmatched with a probability under one in a million, and closer pairs with
much less. Small sets, whose partitions are often empty, are partitioned
several times with other hashes until they have as many.

Equal sets are joined by their hash first, and only one of each takes part. The others
are grouped around central sets, which joins most copies at little cost. Then all pairs that
share a signature and aren't in one group yet are compared. A signature that many sets have mostly comes
from a passage that they quote. Comparing all of them would take a number of pairs that grows with its square,
so they must share one of their rarest shingles as well, which similar sets always do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opencatalog.llm.components import components
from opencatalog.llm.words import chunks, mix, shingles, words
from opencatalog.session import cut_lineage, free_shuffles, ship_with_tasks
from opencatalog.tables import load

PARTITIONS = 20
BINS = 128
FEW_BINS = 32
CELL_ROWS = 1000
POPULAR = 16
SLOTS = 1 << 18
BANDS = np.unique(np.ceil((4 / 3) ** np.arange(0, 100)).astype(np.int64))


def band_signatures(elements: np.ndarray, band: int) -> np.ndarray:
    """Signatures of one set under the partitioning of a size band."""
    most = int(BANDS[band + 1]) - 1
    split = (2 * most // 7) // 2 + 1
    rounds = -(-PARTITIONS // split)
    hashed = mix(elements[None, :] ^ (np.arange(1, rounds + 1, dtype=np.uint64)[:, None]
                                      * np.uint64(0xD1342543DE82EF95) + np.uint64(band)))
    part = (hashed % np.uint64(3 * split)).astype(np.int64) + 3 * split * np.arange(rounds)[:, None]
    used = part < 3 * PARTITIONS
    part, hashed = part[used], mix(hashed[used])
    total, count = np.zeros(3 * PARTITIONS, np.uint64), np.bincount(part, minlength=3 * PARTITIONS)
    np.add.at(total, part, hashed)
    total, count = total.reshape(-1, 3), count.reshape(-1, 3)
    pairs = total.sum(1, keepdims=True) - total
    held = count.sum(1, keepdims=True) - count
    label = np.arange(3 * PARTITIONS, dtype=np.uint64).reshape(-1, 3) + np.uint64(band * 1000)
    return mix(pairs ^ mix(label))[held > 0]


def signatures(elements: np.ndarray) -> np.ndarray:
    band = int(np.searchsorted(BANDS, len(elements), "right")) - 1
    return np.concatenate([band_signatures(elements, band), band_signatures(elements, band + 1)])


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, hash, outline (a short sketch) and signatures of the shingle set of each text."""
    for batch in batches:
        for row, data, bounds in chunks(batch.column("text")):
            hashes, ends = words(data, bounds, fold_case=True)
            rows = []
            for start, end in zip(ends[:-1], ends[1:]):
                found = shingles(hashes[start:end])
                if len(found):
                    rows.append((len(found), found.sum().view(np.int64),
                                 mix(found ^ np.uint64(7)).sum().view(np.int64),
                                 sketch(found, FEW_BINS), signatures(found).view(np.int64)))
                else:
                    rows.append((0, 0, 0, bytes(FEW_BINS), np.zeros(0, np.int64)))
            sizes, one, two, outline, signed = zip(*rows)
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in signed]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(rows)), pa.array(sizes, pa.int64()),
                 pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(outline, pa.binary()),
                 pa.ListArray.from_arrays(offsets, np.concatenate(signed))],
                ["doc_id", "n_shingles", "set_1", "set_2", "outline", "signatures"])


def sketch(elements: np.ndarray, bins: int = BINS) -> bytes:
    """One byte for each of ``bins`` parts of the domain: its smallest element, scrambled, or 0 for none."""
    hashed = np.sort(mix(elements ^ np.uint64(13)))
    part = (hashed >> np.uint64(65 - bins.bit_length())).astype(np.int64)
    part, first = np.unique(part, return_index=True)
    out = np.zeros(bins, np.uint8)
    out[part] = 1 + hashed[first] % np.uint64(255)
    return out.tobytes()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingles of each text as bytes, and their sketch."""
    for batch in batches:
        for row, data, bounds in chunks(batch.column("text")):
            hashes, ends = words(data, bounds, fold_case=True)
            found = [shingles(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(found)),
                 pa.array([sketch(x) for x in found], pa.binary()),
                 pa.array([x.tobytes() for x in found], pa.binary())],
                ["doc_id", "sketch", "elements"])


def _maybe_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose sketches agree on under half of their bins, six standard errors below 0.75."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS)
                for c in ("of_a", "of_b"))
        agree, used = ((x == y) & (x > 0)).sum(1), ((x > 0) | (y > 0)).sum(1)
        yield batch.filter(pa.array(2 * agree >= used)).select(["a", "b"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets share 75 elements for each 100 of their union."""
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("of_a"), batch.column("of_b")):
            x = np.frombuffer(one.as_buffer(), np.uint64)
            y = np.frombuffer(two.as_buffer(), np.uint64)
            shared = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(100 * shared >= 75 * (len(x) + len(y) - shared))
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``doc_id`` whose whole shingle sets are similar enough."""
    def compare(rows: DataFrame, column: str, test) -> DataFrame:
        return (rows.join(sets.select(F.col("doc_id").alias("a"), F.col(column).alias("of_a")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col(column).alias("of_b")), "b")
                .mapInArrow(test, "a bigint, b bigint"))

    return cut_lineage(compare(compare(pairs.select("a", "b"), "sketch", _maybe_similar),
                               "elements", _similar))


def shared_buckets(signed: DataFrame) -> DataFrame:
    """The rows whose ``signature`` several sets have, with the number of those sets as ``size``."""
    return cut_lineage(signed.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("signature")))
                       .filter("size > 1"))


def central_pairs(shared: DataFrame) -> DataFrame:
    """Each set with the most central set of its buckets that it meets most often.

    Central is a set that meets many others over all its buckets, as the original of many
    edited copies does.
    """
    met = shared.groupBy("doc_id").agg(F.sum("size").alias("met"))
    bucket = Window.partitionBy("signature").orderBy(F.desc("met"), "doc_id")
    return (shared.join(met, "doc_id")
            .select(F.first("doc_id").over(bucket).alias("a"), F.col("doc_id").alias("b"))
            .filter("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")))


def rarest(elements: np.ndarray, popularity: np.ndarray) -> np.ndarray:
    """So many of the set's rarest shingles that each similar set has one of them among its own rarest.

    A similar set shares at least three quarters of the elements, so it can't miss more than a quarter.
    Any order that is the same for all sets will do; the one by popularity leaves quoted passages to the end.
    """
    order = np.lexsort((elements, popularity[elements % np.uint64(SLOTS)]))
    return elements[order[:len(elements) - -(-3 * len(elements) // 4) + 1]]


def without_popular(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """``shared`` with the sets of popular signatures under their rarest shingles instead.

    ``place`` tells how many rarer shingles the set has, 0 for the signatures that stay. How popular a
    shingle is is counted in a fixed number of slots, over the sets concerned.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for one in batch.column("elements"):
                np.add.at(total, np.frombuffer(one.as_buffer(), np.uint64) % np.uint64(SLOTS), 1)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rarest(np.frombuffer(one.as_buffer(), np.uint64), popularity.value).view(np.int64)
                     for one in batch.column("elements")]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, found)]).astype(np.int32), np.concatenate(found))],
                    ["doc_id", "signatures"])

    concerned = cut_lineage(sets.select("doc_id", "elements").join(
        shared.filter(F.col("size") > POPULAR).select("doc_id").distinct(), "doc_id", "left_semi"))
    counted = concerned.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    popularity = shared.sparkSession.sparkContext.broadcast(counts)
    return shared.filter(F.col("size") <= POPULAR).withColumn("place", F.lit(0)).unionByName(
        shared_buckets(concerned.mapInArrow(keys, "doc_id bigint, signatures array<bigint>")
                       .select("doc_id", F.posexplode("signatures").alias("place", "signature"))))


def close_pairs(key: np.ndarray, group: np.ndarray, size: np.ndarray, left: np.ndarray, outline: np.ndarray,
                closest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows with equal ``key``, but not ``group``, whose sets may be similar.

    Rows come sorted by ``key``. Similar sets share three sevenths of their sizes' sum, and what they share
    comes no earlier than the key, from which on a set has ``left`` elements: pairs with fewer are dropped. So are
    those whose outlines agree on under a quarter of their bins, six standard errors below it; with few bins in
    use the outline says too little. With ``closest`` each row has only its best partner after it.
    """
    first, step, found = np.arange(len(key)), 0, []
    best, partner = np.full(len(key), -1.0), np.zeros(len(key), np.int64)
    while len(first):
        step += 1
        first = first[first + step < len(key)]
        first = first[key[first] == key[first + step]]
        a, b = first, first + step
        maybe = (group[a] != group[b]) & (7 * np.minimum(left[a], left[b]) >= 3 * (size[a] + size[b]))
        a, b = a[maybe], b[maybe]
        x, y = outline[a], outline[b]
        agree, used = ((x == y) & (x > 0)).sum(1), ((x > 0) | (y > 0)).sum(1)
        close = (4 * agree >= used) | (used < 8)
        a, b, share = a[close], b[close], (agree / np.maximum(used, 1))[close]
        if closest:
            better = share > best[a]
            best[a[better]], partner[a[better]] = share[better], b[better]
        else:
            found.append((a, b))
    if closest:
        a = np.flatnonzero(best >= 0)
        return a, partner[a]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (first, first)


def pairs_apart(shared: DataFrame, sets: DataFrame, groups: DataFrame, closest: bool) -> DataFrame:
    """All pairs that share a signature, aren't in one group yet and may be similar.

    A large bucket is dealt into parts, and each two parts are compared in a place of their own,
    so that no task holds a whole bucket. With ``closest`` only the best partners are
    returned, which join most groups without listing every pair between them.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(key, doc, group, size, left, outline):
            a, b = close_pairs(key, group, size, left, outline, closest)
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(doc[a], doc[b])),
                                               pa.array(np.maximum(doc[a], doc[b]))], ["a", "b"])

        rows = None
        for batch in filter(len, batches):
            new = [batch.column(c).to_numpy() for c in ("key", "doc_id", "group", "n_shingles", "left")]
            new.append(np.frombuffer(b"".join(batch.column("outline").to_pylist()), np.uint8)
                       .reshape(-1, FEW_BINS))
            rows = [np.concatenate(x) for x in zip(rows, new)] if rows else new
            whole = np.searchsorted(rows[0], rows[0][-1])  # the last key may go on in the next batch
            yield pairs(*(x[:whole] for x in rows))
            rows = [x[whole:] for x in rows]
        if rows:
            yield pairs(*rows)

    named = sets.join(groups.select(F.col("b").alias("doc_id"), F.col("a").alias("group")), "doc_id", "left") \
        .select("doc_id", "n_shingles", "outline", F.coalesce("group", "doc_id").alias("group"))
    bucket = Window.partitionBy("signature")
    # the smaller set of a similar pair has at least six sevenths of its elements left
    apart = (shared.join(named, "doc_id").withColumn("left", F.col("n_shingles") - F.col("place"))
             .withColumns({"low": F.min("group").over(bucket), "high": F.max("group").over(bucket),
                           "most": F.max(F.expr("7 * left - 6 * n_shingles")).over(bucket)})
             .filter("low < high AND most >= 0"))
    parts = F.greatest(F.lit(2), F.ceil(F.col("size") * 2 / CELL_ROWS)).cast("int")
    return (apart.withColumn("parts", parts)
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).filter("part <> other")
            .select(F.xxhash64("signature", F.least("part", "other"), F.greatest("part", "other")).alias("key"),
                    "doc_id", "group", "n_shingles", "left", "outline")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def group_near_copies(docs: DataFrame) -> DataFrame:
    """For each document the size of its shingle set and the group of near copies it is in.

    Words are lower-cased for A to Z; a set holds the distinct runs of five words, or
    the whole text if it has fewer. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links of similar
    documents reach. A NULL or empty text is linked with nothing. Rows
    that repeat a ``doc_id`` are one document to the links and return one row each;
    a NULL ``doc_id`` is linked with nothing and has a NULL ``component_id``.
    """
    free_shuffles(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    profiles = cut_lineage(docs.mapInArrow(
        _profile, "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, outline binary,"
        " signatures array<bigint>"))
    known = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    key = ["set_1", "set_2", "n_shingles"]
    copies = cut_lineage(known.groupBy(*key).agg(F.min("doc_id").alias("stands_for")))
    one_each = known.join(copies.select(F.col("stands_for").alias("doc_id"), *key)
                          .hint("shuffle_hash"), ["doc_id", *key], "left_semi")
    shared = shared_buckets(one_each.select("doc_id", F.explode("signatures").alias("signature")))
    sets = cut_lineage(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        _sets, "doc_id bigint, sketch binary, elements binary"))
    groups = components(verify(central_pairs(shared), sets))
    shared = without_popular(shared, sets)
    for closest in (True, False):
        groups = components(groups.unionByName(
            verify(pairs_apart(shared, one_each, groups, closest), sets)))

    named = copies.join(groups.select(F.col("b").alias("stands_for"), "a"), "stands_for", "left") \
        .select(*key, F.coalesce("a", "stands_for").alias("component_id"))
    return (profiles.select("doc_id", *key).join(named, key, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component_id", "doc_id")).alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group of near copies."""
    gone = group_near_copies(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by five-word shingles at 0.75."""
    return group_near_copies(load(spark, data_dir, "documents"))


ship_with_tasks(__name__)
