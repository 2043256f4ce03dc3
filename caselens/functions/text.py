"""Column expressions for corpus lines: the line filter, the document parser, the tokeniser.

A corpus line looks like ``<doc id="AU123" url="..." title="...">body</doc>``.
All expressions are built-in Spark SQL functions, so they stay inside
whole-stage code generation and push down wherever Catalyst can push them.
Positions are counted in characters (code points), as Python slicing does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers the parser needs, and the substrings the line filter looks for.
ID_OPEN = 'id="'
ID_CLOSE = '" url='
BODY_OPEN = '">'
FILTER_ID = "id"
FILTER_URL = "url="
# Number of trailing characters dropped from every body (the closing ``</doc>``).
BODY_TRAILER = 6
# Document ids starting with this prefix are court cases (label 1).
POSITIVE_PREFIX = "AU"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def passes_filter(value: Column | str = "value") -> Column:
    """True when the line contains both ``id`` and ``url=`` (case-sensitive, anywhere).

    A null line never passes.
    """
    v = _col(value)
    return F.coalesce(v.contains(FILTER_ID) & v.contains(FILTER_URL), F.lit(False))


def parses(value: Column | str = "value") -> Column:
    """True when the line also holds every marker the parser needs."""
    v = _col(value)
    return F.coalesce(
        v.contains(ID_OPEN) & v.contains(ID_CLOSE) & v.contains(BODY_OPEN), F.lit(False)
    )


def doc_id(value: Column | str = "value") -> Column:
    """Text from the end of the first ``id="`` to the start of the first ``" url=``.

    Empty when that start lies before the end. Only meaningful where ``parses``.
    """
    v = _col(value)
    start = F.instr(v, ID_OPEN) + F.lit(len(ID_OPEN))
    stop = F.instr(v, ID_CLOSE)
    return F.substring(v, start, F.greatest(stop - start, F.lit(0)))


def body_text(value: Column | str = "value") -> Column:
    """Everything after the first ``">``, less its last six characters (empty if six or fewer)."""
    v = _col(value)
    start = F.instr(v, BODY_OPEN) + F.lit(len(BODY_OPEN))
    # Characters after the marker: total length minus the characters up to and including it.
    remaining = F.length(v) - start + F.lit(1)
    return F.substring(v, start, F.greatest(remaining - F.lit(BODY_TRAILER), F.lit(0)))


def tokens(text: Column | str = "text") -> Column:
    """Lower-case runs of ASCII letters, in order, repeats kept.

    Every character other than A-Z and a-z becomes a separator *before* lower-casing,
    so that characters such as ``İ`` or the Kelvin sign never turn into ASCII letters.
    A null text gives an empty array.
    """
    t = F.coalesce(_col(text), F.lit(""))
    spaced = F.lower(F.regexp_replace(t, "[^A-Za-z]+", " "))
    return F.array_remove(F.split(spaced, " "), "")


def label(doc: Column | str = "doc_id", prefix: str = POSITIVE_PREFIX) -> Column:
    """1 when the id starts with ``prefix`` (case-sensitive, no trimming), else 0."""
    return F.coalesce(_col(doc).startswith(prefix), F.lit(False)).cast("int")
