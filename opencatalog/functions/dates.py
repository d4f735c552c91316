"""Date and time parsing for catalogue texts and source values.

Source formats are written the way data dictionaries declare them, in
``strptime`` notation (``%m/%d/%Y``). They are translated to Spark datetime
patterns plus a regular expression that the whole value must match, so a
value either reads completely or gives NULL. Parsing always happens in UTC and
results are wall-clock ``timestamp_ntz`` values.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five accepted forms of catalogue time text: ISO date and time with a
# 'T' or a space, with or without a fraction of up to six digits, or a date.
CATALOGUE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?)?$"
)

# The legacy loader's date formats, tried in this order when a source value
# has no declared format; the first one that reads the whole value wins.
GUESS_FORMATS = [
    "%Y-%m-%dT%H:%M:%S.%f",
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y-%m-%d",
    "%d-%b-%Y",
    "%d-%b-%y",
    "%b-%d-%Y",
    "%m-%d-%y",
    "%m-%d-%Y",
    "%d-%m-%y",
    "%d-%m-%Y",
    "%Y%m%d%H%M%S",
    "%m-%d-%Y %I:%M:%S %p",
    "%d%m%Y",
    "%d%b%Y",
    "%Y-%b-%d",
    "%b %d, %Y",
    "%Y-%m-%d %H:%M %p",
    "%Y%m%d",
]

# strptime directive -> (Spark pattern letter, regex for the value).
_DIRECTIVES = {
    "Y": ("yyyy", "[0-9]{4}"),
    "m": ("M", "[0-9]{1,2}"),
    "d": ("d", "[0-9]{1,2}"),
    "y": ("yy", "[0-9]{2}"),
    "H": ("H", "[0-9]{1,2}"),
    "I": ("h", "[0-9]{1,2}"),
    "M": ("m", "[0-9]{1,2}"),
    "S": ("s", "[0-9]{1,2}"),
    "f": ("SSSSSS", "[0-9]{1,6}"),
    "b": ("MMM", "[A-Za-z]{3}"),
    "p": ("a", "(AM|PM|am|pm|Am|Pm|aM|pM)"),
}
# Directives whose fields touch another number field need fixed widths.
_FIXED = {"Y": ("yyyy", "[0-9]{4}"), "m": ("MM", "[0-9]{2}"), "d": ("dd", "[0-9]{2}"),
          "H": ("HH", "[0-9]{2}"), "M": ("mm", "[0-9]{2}"), "S": ("ss", "[0-9]{2}")}


def translate_format(fmt: str) -> tuple[str, str]:
    """(Spark pattern, anchored regex) for a ``strptime`` format."""
    tokens = re.findall(r"%.|[^%]+", fmt)
    numeric = [t[1] in "YmdHMSyIf" if t.startswith("%") else False for t in tokens]
    pattern, regex = [], []
    for i, tok in enumerate(tokens):
        if tok.startswith("%"):
            d = tok[1]
            adjacent = (i > 0 and numeric[i - 1]) or (i + 1 < len(tokens) and numeric[i + 1])
            if adjacent and d in _FIXED:
                p, r = _FIXED[d]
            elif d in _DIRECTIVES:
                p, r = _DIRECTIVES[d]
            else:
                raise ValueError(f"unsupported date directive {tok} in {fmt!r}")
            pattern.append(p)
            regex.append(r)
        else:
            quoted = "".join(f"'{ch}'" if ch.isalpha() else ch for ch in tok)
            pattern.append(quoted)
            regex.append(re.escape(tok))
    return "".join(pattern), "^" + "".join(regex) + "$"


def _ntz(c: Column) -> Column:
    # Session time zone is UTC, so this cast keeps the wall-clock value.
    return c.cast("timestamp_ntz")


def parse_with_format(value: Column, fmt: str) -> Column:
    """Timestamp read with a declared ``strptime`` format, NULL if it does not read.

    '/' and '-' are interchangeable in the value and the format.
    """
    fmt = fmt.replace("/", "-")
    pattern, regex = translate_format(fmt)
    v = F.replace(value, F.lit("/"), F.lit("-"))
    ts = _ntz(F.try_to_timestamp(v, F.lit(pattern)))
    if "%y" in fmt:
        ts = F.when(F.year(ts) >= 2069, ts - F.expr("INTERVAL 100 YEARS")).otherwise(ts)
    return F.when(v.rlike(regex), ts)


def parse_date_with_format(value: Column, fmt: str) -> Column:
    """Date read with a declared format; see :func:`parse_with_format`."""
    return parse_with_format(value, fmt).cast("date")


def guess_timestamp(value: Column) -> Column:
    """Timestamp from the first of :data:`GUESS_FORMATS` that reads the value.

    '/' becomes '-' first. Two-digit years 69-99 mean 19xx. The AM/PM marker
    beside a 24-hour field is ignored. Fractions are dropped.
    """
    v = F.replace(value, F.lit("/"), F.lit("-"))
    candidates = []
    for fmt in GUESS_FORMATS:
        if fmt == "%Y-%m-%d %H:%M %p":
            stripped = F.regexp_replace(v, r"\s*(AM|PM|am|pm|Am|Pm|aM|pM)$", "")
            pattern, regex = translate_format("%Y-%m-%d %H:%M")
            full = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2} (AM|PM|am|pm|Am|Pm|aM|pM)$"
            ts = F.when(v.rlike(full), _ntz(F.try_to_timestamp(stripped, F.lit(pattern))))
        else:
            ts = parse_with_format(v, fmt)
        candidates.append(ts)
    return F.date_trunc("second", F.coalesce(*candidates)).cast("timestamp_ntz")


def parse_catalogue_time(value: Column) -> Column:
    """Catalogue time text in one of its five accepted forms; else NULL.

    No zone shift is applied and the fraction is kept. ``'2022-05'`` is NULL.
    """
    return F.when(value.rlike(CATALOGUE_TIME_PATTERN), value.try_cast("timestamp_ntz"))


def drop_offset_time(value: Column) -> Column:
    """Time text with its last nine characters (fraction and offset) dropped.

    ``'2023-04-19T05:38:10.694-0400'`` reads as 2023-04-19 05:38:10, with no
    zone conversion.
    """
    head = F.substring(value, F.lit(1), F.length(value) - 9)
    return F.when(F.length(value) > 9, head.try_cast("timestamp_ntz"))


def epoch_millis_to_local(value: Column, zone: str = "America/New_York") -> Column:
    """Epoch-millisecond text as wall-clock time in ``zone``, milliseconds dropped."""
    t = F.trim(value)
    ms = F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.try_cast("bigint"))
    utc = F.timestamp_seconds(F.floor(ms / F.lit(1000))).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def wall_clock(value: dt.datetime) -> Column:
    """A literal with exactly the clock time of ``value``, whatever the time zone of the process."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
