"""Workbook and ZIP archive readers: one task decodes each binary file.

Files are listed with Spark's ``binaryFile`` source. Their contents are read by
``mapInArrow`` on the executors with the standard library (``zipfile`` and
``xml.etree``), so no workbook library is needed and no file passes through
the driver. A task reads its file row by row; of a workbook it only holds the shared strings.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from opencatalog.session import ship_with_tasks
from opencatalog.sources.readers import open_file

ship_with_tasks(__name__)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


BATCH_ROWS = 1000


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _children(book: zipfile.ZipFile, part: str, parent: str, child: str) -> Iterator[ET.Element]:
    """The ``child`` elements of a workbook part one by one, each let go before the next."""
    parent, child, holder = f"{{{_NS['m']}}}{parent}", f"{{{_NS['m']}}}{child}", None
    with book.open(part) as xml:
        for event, el in ET.iterparse(xml, ("start", "end")):
            if event == "end":
                if el.tag == child:
                    yield el
                    holder.clear()
            elif el.tag == parent:
                holder = el


def sheet_rows(book: zipfile.ZipFile, sheet: str) -> Iterator[dict[str, str | None]]:
    """Rows of one named sheet, each with the texts of its cells by column letters."""
    rid = None
    for s in ET.fromstring(book.read("xl/workbook.xml")).iter(f"{{{_NS['m']}}}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{{{_NS['r']}}}id")
    if rid is None:
        raise ValueError(f"workbook has no sheet named {sheet!r}")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{{{_NS['rel']}}}Relationship")
                  if r.get("Id") == rid)
    target = target.lstrip("/")
    target = target if target.startswith("xl/") else f"xl/{target}"
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = [_text(si) for si in _children(book, "xl/sharedStrings.xml", "sst", "si")]
    value, inline = f"{{{_NS['m']}}}v", f"{{{_NS['m']}}}is"
    for row in _children(book, target, "sheetData", "row"):
        cells = {}
        for c in row:
            kind, v = c.get("t"), c.find(value)
            if kind == "inlineStr":
                val = _text(c.find(inline)) if c.find(inline) is not None else None
            elif kind == "s" and v is not None:
                val = shared[int(v.text)]
            else:
                val = v.text if v is not None else None
            cells[c.get("r").rstrip("0123456789")] = val
        yield cells


def _clean(cell: str | None) -> str | None:
    if cell is None:
        return None
    t = cell.strip()
    return t if t else None


def read_workbooks(spark: SparkSession, path: str | list[str], columns: list[str],
                   sheet: str = "Sheet1") -> DataFrame:
    """One row per data row of the named sheet of every workbook under ``path``.

    The first row names the columns; cells become trimmed text, empty or
    blank cells NULL. ``file_name`` names the workbook; ``columns`` are the
    declared output columns. A workbook without the sheet fails the read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    schema = pa.schema([("file_name", pa.string())] + [(c, pa.string()) for c in columns])
    spark_schema = ", ".join(["file_name string"] + [f"`{c}` string" for c in columns])

    def decode(batches):
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_file(path, seek=True) as file, zipfile.ZipFile(file) as book:
                rows = sheet_rows(book, sheet)
                place = {_clean(text): letters for letters, text in next(rows, {}).items()}
                found = ([path.rsplit("/", 1)[-1], *(_clean(row.get(place.get(c))) for c in columns)] for row in rows)
                for some in batched(found, BATCH_ROWS):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*some)], schema=schema)

    return files.select("path").mapInArrow(decode, spark_schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every CSV member of the ZIP archives under ``path``.

    Members sit in period folders (``<period>/<report>.csv``) with a header
    ``value,views``. Output: archive, period, report, value (text, empty is
    NULL) and views (bigint). Members that are not CSV are ignored.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    schema = pa.schema([("archive", pa.string()), ("period", pa.string()),
                        ("report", pa.string()), ("value", pa.string()), ("views", pa.int64())])

    def decode(batches):
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_file(path, seek=True) as file, zipfile.ZipFile(file) as z:
                for member in z.namelist():
                    if not member.lower().endswith(".csv"):
                        continue
                    period, _, name = member.rpartition("/")
                    about = path.rsplit("/", 1)[-1], period.rsplit("/", 1)[-1], name[:-4]
                    with io.TextIOWrapper(z.open(member), "utf-8", newline="") as text:
                        for some in batched(csv.DictReader(text), BATCH_ROWS):
                            views = [(rec.get("views") or "").strip() for rec in some]
                            yield pa.RecordBatch.from_pylist(
                                [dict(zip(schema.names, (*about, rec.get("value") or None, int(n) if n else None)))
                                 for rec, n in zip(some, views)], schema=schema)

    return files.select("path").mapInArrow(
        decode, "archive string, period string, report string, value string, views bigint")
