"""Point-in-time (as-of interval) joins against type-2 history.

Spark has no interval join; an equi-join on the business key with a residual
range predicate is enough because each key has only a handful of versions.
Catalyst keeps the key as the join condition, so the plan is a hash or
sort-merge join (adaptive execution turns it into a broadcast join when the
history turns out small, and splits a skewed key).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.history import END, START

# Stand-in for an open end when an interval must be closed on both sides.
FAR_FUTURE = _dt.date(2400, 1, 1)


def in_version(at: Column, start: Column, end: Column, closed: str = "left") -> Column:
    """Is ``at`` inside the version ``[start, end)`` or ``[start, end]``?

    ``closed="left"`` is half-open with an open end unbounded, so exactly one
    version matches. ``closed="both"`` reads an open end as 2400-01-01 and
    includes both ends, so a date on a change day matches two versions.
    """
    if closed == "both":
        return (start <= at) & (at <= F.coalesce(end, F.lit(FAR_FUTURE)))
    if closed == "left":
        return (start <= at) & (end.isNull() | (at < end))
    raise ValueError(f"unknown closed={closed!r}")


def join_point_in_time(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    at: str,
    closed: str = "left",
    how: str = "inner",
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Join each fact row to the dimension version valid at ``fact[at]``.

    ``keys`` must be named alike on both sides; the dimension should carry
    only the columns wanted in the result besides its bounds, which are dropped.
    """
    f = fact.alias("__f")
    d = dim.alias("__d")
    cond = [F.col(f"__f.{k}") == F.col(f"__d.{k}") for k in keys]
    cond.append(in_version(F.col(f"__f.{at}"), F.col(f"__d.{start}"), F.col(f"__d.{end}"), closed))
    dim_cols = [c for c in dim.columns if c not in set(keys) | {start, end}]
    return f.join(d, cond, how).select(
        *[F.col(f"__f.{c}") for c in fact.columns],
        *[F.col(f"__d.{c}") for c in dim_cols],
    )


def join_current_version(fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join facts to the open version of each key (``__END_AT`` NULL)."""
    current = dim.where(F.col(END).isNull()).drop(START, END)
    return fact.join(current, list(keys), how)
