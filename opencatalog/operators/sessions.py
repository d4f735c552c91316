"""Sessionization of visitor hits with idle, span and size limits.

A visitor's hits, ordered by time then hit id, form sessions: a hit joins the
open session when it comes at most ``idle`` after the previous hit, less than
``max_span`` after the session's first hit, and the session holds fewer than
``max_hits`` hits; otherwise it opens a new session.

The idle rule alone is a window computation, but the span and size rules make
session starts a sequential fold: where a session starts decides where the
next one can start. A busy crawler may own a large share of all hits, so the
fold must never see one visitor's hits in a single task. The plan:

1. Hits are grouped by (visitor, time bucket). A window inside each bucket
   and a small per-bucket summary give every hit its position in the
   visitor's sequence and its gap to the previous hit. The result is stored once.
2. Positions are cut into chunks of ``chunk_size`` hits. Each chunk also sees
   the first ``max_hits`` hits of the next chunk, so every session that starts
   in a chunk is whole there.
3. For every chunk but a visitor's last, a grouped step tells for each possible first session start
   where the next chunk's first session starts, and how many sessions lie between. Neighbouring starts mostly
   share an answer, or differ from it by a constant, so few rows say it all.
4. A walk over those rows, chunk by chunk, gives each chunk its true first start and session number.
5. One ``mapInPandas`` pass over partitions sorted by (visitor, chunk) follows the
   sessions from there and labels their hits with the session's number and totals.

Visitors of one chunk have no rows in steps 3 and 4, which then cost next to nothing. No task holds more than
``chunk_size + max_hits`` hits of a visitor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opencatalog.session import run_folder, ship_with_tasks

IDLE_SECONDS = 30 * 60
MAX_SPAN_SECONDS = 2 * 60 * 60
MAX_HITS = 5000
CHUNK_SIZE = 1_000_000
BUCKET_SECONDS = 3600
CHUNK = ["visitor_id", "chunk"]
PIECES = "visitor_id bigint, chunk bigint, first bigint, next bigint, slope bigint, sessions bigint"


def _micros(c):
    return F.unix_micros(F.col(c).cast("timestamp"))


def index_hits(hits: DataFrame, idle_seconds: int = IDLE_SECONDS,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``idx`` (0-based position in the visitor's sequence) and ``forced``
    (the hit follows an idle gap, or is the visitor's first) to unique hits."""
    b = hits.withColumn("_us", _micros("ts")).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy("visitor_id", "_bucket").orderBy("_us", "hit_id")
    ranked = (b.withColumn("_r", F.row_number().over(w))
               .withColumn("_prev", F.lag("_us").over(w)))
    summary = b.groupBy("visitor_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_us").alias("_last"))
    sw = Window.partitionBy("visitor_id").orderBy("_bucket")
    summary = (summary
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_prev_bucket_last", F.lag("_last").over(sw))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy("visitor_id")))
               .drop("_n", "_last"))
    j = ranked.join(summary, ["visitor_id", "_bucket"])
    prev = F.when(F.col("_r") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev"))
    forced = prev.isNull() | ((F.col("_us") - prev) > F.lit(idle_seconds * 1_000_000))
    return (j.withColumn("idx", (F.col("_offset") + F.col("_r") - 1).cast("bigint"))
             .withColumn("forced", forced)
             .drop("_bucket", "_r", "_prev", "_offset", "_prev_bucket_last"))


def _group_heads(pdf: pd.DataFrame) -> np.ndarray:
    """Whether a row is the first of its visitor and chunk."""
    head = np.ones(len(pdf), bool)
    head[1:] = (pdf[CHUNK].to_numpy()[1:] != pdf[CHUNK].to_numpy()[:-1]).any(1)
    return head


def next_starts(us: np.ndarray, breaks: np.ndarray, span_us: int, max_hits: int) -> np.ndarray:
    """Where the next session would start if one started at each row; ``breaks`` always start one."""
    n = len(us)
    # a clock that runs on over all groups: a break takes it beyond the reach of any session
    clock = np.cumsum(np.where(breaks, span_us, np.diff(us, prepend=us[:1])))
    by_span = np.searchsorted(clock, clock + span_us, side="left")
    places = np.append(np.flatnonzero(breaks), n)
    by_break = places[np.searchsorted(places, np.arange(n), side="right").clip(max=len(places) - 1)]
    return np.minimum(np.minimum(np.arange(n) + max_hits, by_span), by_break)


def chunk_exits(pdf: pd.DataFrame, span_us: int, max_hits: int) -> pd.DataFrame:
    """For each possible first start in a chunk, the first start in the next one, as runs of starts with equal steps."""
    pdf = pdf.sort_values("idx")
    own = int((~pdf["lookahead"].to_numpy(bool)).sum())
    after = next_starts(pdf["_us"].to_numpy(), pdf["forced"].to_numpy(bool), span_us, max_hits)[:own]
    sessions = np.ones(own, np.int64)
    while (inside := after < own).any():  # each round doubles the sessions passed over
        target = after[inside]
        sessions[inside] += sessions[target]
        after[inside] = after[target]
    first = np.arange(min(max_hits, own))
    after, sessions = after[first] - own, sessions[first]
    step = np.diff(after, prepend=after[0])
    new = (step > 1) | (np.diff(sessions, prepend=-1) != 0) | (np.diff(step, prepend=0) != 0)
    new[0] = True
    slope = np.where(np.append(new[1:], True), 0, np.append(step[1:], 0))
    return pd.DataFrame({"visitor_id": pdf["visitor_id"].iloc[0], "chunk": pdf["chunk"].iloc[0], "first": first[new],
                         "next": after[new], "slope": slope[new], "sessions": sessions[new]})


def walk_chunks(pieces: pd.DataFrame) -> pd.DataFrame:
    """The true first start (``entry``) of a visitor's chunks after the first, and the sessions ``before`` them."""
    entry = before = 0
    rows = []
    for chunk, piece in pieces.sort_values(["chunk", "first"]).groupby("chunk"):
        at = piece.iloc[np.searchsorted(piece["first"].to_numpy(), entry, side="right") - 1]
        entry, before = int(at["next"] + at["slope"] * (entry - at["first"])), before + int(at["sessions"])
        rows.append((pieces["visitor_id"].iloc[0], chunk + 1, entry, before))
    return pd.DataFrame(rows, columns=[*CHUNK, "entry", "before"])


def label_groups(pdf: pd.DataFrame, names: list[str], span_us: int, max_hits: int) -> pd.DataFrame:
    """The hits of all sessions that start in the chunks of ``pdf``, with their session's number and totals."""
    head = _group_heads(pdf)
    after = next_starts(pdf["_us"].to_numpy(), pdf["forced"].to_numpy(bool) | head, span_us, max_hits)
    begins = np.flatnonzero(head)
    own_ends = begins + np.add.reduceat(~pdf["lookahead"].to_numpy(bool), begins, dtype=np.int64)
    following, starts, numbers = after.tolist(), [], []
    for begin, end, entry, number in zip(begins.tolist(), own_ends.tolist(), pdf["entry"].to_numpy()[begins].tolist(),
                                         pdf["before"].to_numpy()[begins].tolist()):
        at = begin + entry
        while at < end:
            number += 1
            starts.append(at)
            numbers.append(number)
            at = following[at]
    starts = np.array(starts, np.int64)
    hits = after[starts] - starts
    place = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
    out = pdf[names].take(np.repeat(starts, hits) + place)
    ts = pdf["ts"].to_numpy()
    totals = {"session_no": np.array(numbers, np.int64), "session_start": ts[starts],
              "session_end": ts[after[starts] - 1], "session_hits": hits}
    if "hit_type" in names:
        views = np.append(0, np.cumsum(pdf["hit_type"].to_numpy() == "view"))
        totals["session_views"] = views[after[starts]] - views[starts]
    return out.assign(session_hit=place, **{name: np.repeat(values, hits) for name, values in totals.items()})


def label_sessions(hits: DataFrame, *, idle_seconds: int = IDLE_SECONDS,
                   max_span_seconds: int = MAX_SPAN_SECONDS, max_hits: int = MAX_HITS,
                   chunk_size: int = CHUNK_SIZE,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Unique hits (one row per hit_id) with their session.

    ``hits`` needs visitor_id, ts and hit_id; other columns are carried. Added are ``session_no`` (from 1 per
    visitor), ``session_hit`` (the hit's place in the session, from 0) and the session's totals: ``session_start``,
    ``session_end``, ``session_hits`` and, where hits have a ``hit_type``, ``session_views``.
    """
    if chunk_size < max_hits:
        raise ValueError("chunk_size must be at least max_hits")
    spark, span_us = hits.sparkSession, max_span_seconds * 1_000_000
    path = f"{run_folder(spark, 'sessions')}/hits"
    index_hits(hits, idle_seconds, bucket_seconds).write.parquet(path)
    own = F.floor(F.col("idx") / chunk_size)
    ahead = (own > 0) & (F.col("idx") % chunk_size < max_hits)
    spread = (spark.read.parquet(path)
              .withColumn("chunk", F.explode(F.when(ahead, F.array(own, own - 1)).otherwise(F.array(own))))
              .withColumn("lookahead", F.col("chunk") < own))

    long = spread.filter((F.col("_total") > chunk_size) & (F.col("chunk") < F.floor((F.col("_total") - 1) / chunk_size)))
    entries = (long.select(*CHUNK, "idx", "_us", "forced", "lookahead").groupBy(*CHUNK)
               .applyInPandas(lambda pdf: chunk_exits(pdf, span_us, max_hits), PIECES)
               .groupBy("visitor_id").applyInPandas(
                   walk_chunks, "visitor_id bigint, chunk bigint, entry bigint, before bigint"))
    names = hits.columns
    added = ["session_hit bigint", "session_no bigint", "session_start timestamp_ntz", "session_end timestamp_ntz",
             "session_hits bigint"] + ["session_views bigint"] * ("hit_type" in names)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in hits.schema.fields] + added)

    def label(batches):
        held = []  # batches of one visitor's chunk, joined only when the chunk is complete
        for pdf in batches:
            if held:
                pdf = pd.concat([held[-1].tail(1), pdf], ignore_index=True)
                held[-1] = held[-1].iloc[:-1]
            last = int(np.flatnonzero(_group_heads(pdf))[-1]) if len(pdf) else 0
            if last:
                yield label_groups(pd.concat([*held, pdf.iloc[:last]], ignore_index=True), names, span_us, max_hits)
                held = []
            held.append(pdf.iloc[last:])
        if held and sum(map(len, held)):
            yield label_groups(pd.concat(held, ignore_index=True), names, span_us, max_hits)

    columns = dict.fromkeys([*names, "chunk", "idx", "_us", "forced", "lookahead"])
    return (spread.select(*columns).repartition(*CHUNK).join(entries, CHUNK, "left").fillna(0, ["entry", "before"])
            .sortWithinPartitions(*CHUNK, "idx").mapInPandas(label, schema))


def sessions(labeled: DataFrame) -> DataFrame:
    """One row per session: start, end, hits and views."""
    return labeled.filter("session_hit = 0").select(
        "visitor_id", "session_no", "session_start", "session_end", F.col("session_hits").alias("hits"),
        F.col("session_views").alias("views"))


ship_with_tasks(__name__)
