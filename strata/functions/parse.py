"""Strict text-to-type parsers.

Landing feeds deliver every business column as text. These parsers turn text
into typed values and yield NULL instead of raising for anything that does not
fit, so a single bad value never fails a run under ANSI mode. Each parser first
checks the text against the exact accepted shape with a regular expression and
only then casts, so lenient casts (``'12.7'`` to int, ``'NaN'`` to double,
``'2024-1-5'`` to date) do not slip through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import trim_spaces

# Accepted shapes of the typed silver columns.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Text accepted as a boolean, compared in lower case.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")

# First dated folder in a landing path: /yyyy/MM/dd/
PATH_DATE_PATTERN = r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Optional sign and digits within 32-bit range; outer spaces ignored."""
    t = trim_spaces(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_double(c: str | Column) -> Column:
    """Decimal or exponent number; outer spaces ignored; no NaN or Infinity."""
    t = trim_spaces(_col(c))
    value = t.try_cast("double")
    return F.when(t.rlike(DOUBLE_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_date(c: str | Column) -> Column:
    """A real calendar date written yyyy-MM-dd; outer spaces ignored.

    The pattern check fixes the shape, so the fast built-in cast parser can
    do the calendar check (it yields NULL for dates such as 2024-02-30).
    """
    t = trim_spaces(_col(c))
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def parse_date_strict(c: str | Column) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, nothing around it."""
    t = _col(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def parse_bool(c: str | Column) -> Column:
    """t/true/y/yes/1 and f/false/n/no/0 in any case; anything else is NULL."""
    t = F.lower(trim_spaces(_col(c)))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def path_date(path: str | Column) -> Column:
    """Date of the first ``/yyyy/MM/dd/`` folder of a path, NULL if none or invalid."""
    seg = F.regexp_extract(_col(path), PATH_DATE_PATTERN, 1)
    return F.when(seg != "", F.translate(seg, "/", "-").try_cast("date"))


def json_map(c: str | Column) -> Column:
    """JSON object text to ``map<string,string>``.

    String values come back unquoted; arrays, objects, numbers and booleans as
    compact JSON text. Invalid or non-object JSON gives NULL.
    """
    return F.from_json(_col(c), "map<string,string>")


def json_string_array(c: str | Column) -> Column:
    """JSON array text to ``array<string>`` in order; invalid JSON gives NULL."""
    return F.from_json(_col(c), "array<string>")


def map_string_array(m: str | Column, key: str) -> Column:
    """Read ``key`` of a text map as a JSON array of strings.

    The value may be the array itself (kept as JSON text by :func:`json_map`)
    or the array escaped as a JSON string; both parse to the same array.
    """
    return json_string_array(F.element_at(_col(m), F.lit(key)))
