"""Fetching one remote report per request row, with a concurrency cap.

Requests are a DataFrame (for example one row per site and period). They
are spread over ``concurrency`` partitions, so at most that many tasks call
the service at once, and each task calls ``fetch`` per request inside
``mapInPandas``. A failing request yields one row with its ``error`` text and
NULL report fields; the other requests are unaffected.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from opencatalog.session import ship_with_tasks

ship_with_tasks(__name__)


def fetch_requests(requests: DataFrame, fetch: Callable[[dict], list[dict]],
                   report_schema: str, *, concurrency: int = 4) -> DataFrame:
    """Request columns, the report fields ``fetch`` returns, and ``error``."""
    report = StructType.fromDDL(report_schema)
    req_fields = list(requests.columns)
    out_schema = StructType(list(requests.schema.fields) + list(report.fields)).add("error", "string")
    names = [f.name for f in report.fields]

    def call(batches):
        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                try:
                    rows = fetch(req) or []
                    for r in rows:
                        out.append({**req, **{n: r.get(n) for n in names}, "error": None})
                except Exception as exc:  # isolate the failure to this request
                    out.append({**req, **{n: None for n in names},
                                "error": f"{type(exc).__name__}: {exc}"})
            yield pd.DataFrame(out, columns=req_fields + names + ["error"])

    return requests.repartition(concurrency).mapInPandas(call, out_schema)
