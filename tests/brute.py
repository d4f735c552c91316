"""Plain-Python computations used to check the Spark jobs."""

from __future__ import annotations

from collections import defaultdict


def sessions(rows, idle=1800, span=7200, cap=5000):
    """hit_id -> (visitor_id, session_no) by a sequential fold over each visitor's hits."""
    by = defaultdict(list)
    for r in rows:
        by[r["visitor_id"]].append(r)
    out = {}
    for v, rs in by.items():
        rs.sort(key=lambda r: (r["ts"], r["hit_id"]))
        no, start, n, prev = 0, None, 0, None
        for r in rs:
            if (prev is None or (r["ts"] - prev).total_seconds() > idle
                    or (r["ts"] - start).total_seconds() >= span or n >= cap):
                no, start, n = no + 1, r["ts"], 0
            n += 1
            prev = r["ts"]
            out[r["hit_id"]] = (v, no)
    return out


def page(url: str) -> str:
    base = url.split("?", 1)[0]
    return base if base.endswith("/") else base + "/"
