"""Aggregation helpers: half-up rounding, exact ratios and quantiles.

Quantiles are computed without sending a whole column to one task: values
are first reduced to a histogram (value, count), then a prefix sum is taken
over range partitions (each partition sums locally, the small per-partition
totals give offsets), and the wanted ranks are picked out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import new_run_dir


def money(c: str | Column, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places (Spark rounds doubles half-up)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, scale)


# Money (at most two decimals, below 10^18) as an exact decimal. Dividing two
# such values keeps 17-18 fractional digits, so rounding the quotient to a few
# places is exact; wider operands would leave only 6 and round twice.
MONEY_DECIMAL = "decimal(20,2)"


def ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` of money values rounded half-up in exact decimal
    arithmetic, as double. NULL when either side is NULL or the denominator
    is 0. Amounts too large for the decimal type are divided as doubles.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    q = F.try_divide(n.try_cast(MONEY_DECIMAL), d.try_cast(MONEY_DECIMAL))
    return F.coalesce(F.round(q, scale).cast("double"), F.round(F.try_divide(n.cast("double"), d.cast("double")), scale))


def relative_change(cur: str | Column, prev: str | Column, scale: int = 2) -> Column:
    """``(cur - prev) / prev`` of money values, rounded half-up in exact
    decimal arithmetic.

    NULL when ``prev`` is 0 or either side is NULL. Amounts too large for the
    decimal type are compared as doubles.
    """
    c = F.col(cur) if isinstance(cur, str) else cur
    p = F.col(prev) if isinstance(prev, str) else prev
    exact, base = c.try_cast(MONEY_DECIMAL), p.try_cast(MONEY_DECIMAL)
    rough = F.try_divide(c.cast("double") - p.cast("double"), p.cast("double"))
    return F.coalesce(F.round(F.try_divide(exact - base, base), scale).cast("double"), F.round(rough, scale))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_total(df: DataFrame, order: str | Column | Sequence[str | Column], weight: str | Column,
                  out: str = "__cum") -> DataFrame:
    """Add the inclusive running sum of ``weight`` in ``order``.

    ``order`` (a column name or sort expressions) must be unique per row.
    Rows are range partitioned on it; each partition computes its local
    running sum and adds the total of the partitions before it (one small row
    per partition, broadcast), so no single task holds the whole input. The
    ranges are written once, so both steps see the same ones. With a weight of
    1 this is a global row number.
    """
    if isinstance(order, (str, Column)):
        order = [order]
    sort = [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]
    w = F.col(weight) if isinstance(weight, str) else weight
    n = _partitions(df)
    path = new_run_dir(df.sparkSession, "ranges")
    df.repartitionByRange(n, *sort).withColumn("__pid", F.spark_partition_id()).withColumn("__w", w).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    totals = ranged.groupBy("__pid").agg(F.sum("__w").alias("__part"))
    offsets = totals.select(
        "__pid",
        F.coalesce(
            F.sum("__part").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    local = ranged.withColumn(
        "__local",
        F.sum("__w").over(Window.partitionBy("__pid").orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)),
    )
    return local.join(F.broadcast(offsets), "__pid").select(
        *df.columns, (F.col("__off") + F.col("__local")).alias(out)
    )


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... in a total ``order`` without a single-task window."""
    return running_total(df, order, F.lit(1), out).withColumn(out, F.col(out).cast("int"))


def nearest_rank_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` (NULLs ignored).

    For each p the result is the smallest v with at least p of the rows at
    most v, i.e. the value at rank ceil(p * N). Returns one row with columns
    ``q0``, ``q1``, ... in the order of ``probs`` (NULL on empty input).
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    # N is one scalar; fetching it keeps the pick a plain filter.
    total = hist.agg(F.sum("__n")).first()[0] or 0
    cum = running_total(hist, "__v", "__n")
    picks = []
    for i, p in enumerate(probs):
        rank = exact_rank(p, total)
        hit = (F.col("__cum") >= rank) & (F.col("__cum") - F.col("__n") < rank)
        picks.append(F.min(F.when(hit, F.col("__v"))).alias(f"q{i}"))
    return cum.agg(*picks)


def exact_rank(p: float, n: int) -> int:
    """Rank ceil(p * n) used by nearest-rank quantiles (at least 1)."""
    return max(1, math.ceil(p * n - 1e-9))
