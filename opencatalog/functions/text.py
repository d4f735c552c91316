"""Text cleaning and composition expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters that count as white space around a value.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip(c: Column) -> Column:
    """Text without surrounding white space, line breaks included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_text(c: Column) -> Column:
    """Text as published: NUL characters become spaces, NULL stays NULL."""
    return F.translate(c.cast("string"), "\u0000", " ")


# Legacy encoding and markup artefacts in free text, and what replaces them, in this order.
ARTEFACTS = {"\u0092": "'", "&amp;": "&", "\n": " ", "<br />": "", "\u0000": " "}


def repair_text(c: Column) -> Column:
    """Free text without legacy encoding and markup artefacts, and without white space around it."""
    for artefact, replacement in ARTEFACTS.items():
        c = F.replace(c, F.lit(artefact), F.lit(replacement))
    return strip(c)


def unescape_amp(c: Column) -> Column:
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def newlines_to_spaces(c: Column) -> Column:
    return F.replace(c, F.lit("\n"), F.lit(" "))


def name_words(c: Column) -> Column:
    """Split a column name into lower-case words.

    An underscore goes before each upper-case letter that follows any
    character and is followed by lower-case letters, and between a lower-case
    letter or digit and a following upper-case letter; the result is
    lower-cased and split on ``-``, ``_`` and white space, dropping empty
    pieces. ``'Test Camel_'`` gives ``[test, camel]``.
    """
    s = F.regexp_replace(c, r"(.)([A-Z][a-z]+)", "$1_$2")
    s = F.regexp_replace(s, r"([a-z0-9])([A-Z])", "$1_$2")
    parts = F.split(F.lower(s), r"[-_\s]")
    return F.filter(parts, lambda w: w != F.lit(""))


def address(*parts: Column) -> Column:
    """An address from its parts, each trimmed, joined by ', '; NULL and blank parts are skipped."""
    return F.concat_ws(", ", *[F.nullif(strip(p), F.lit("")) for p in parts])


def slug(title: Column) -> Column:
    """The catalogue name of a title: lower case, with '-' for every space and slash."""
    return F.translate(F.lower(title), "/ ", "--")
