"""Rule-driven data quality: flag, route and measure.

Rules are SQL predicates over the typed, cleansed row (``amount > 0``,
``snapshot_date IS NOT NULL``). They are stored as data in a rule catalogue,
fetched once per run (a few dozen rows) and compiled into one Column
expression, so checking them costs a single projection with no shuffle.

A row passes a rule when the predicate is true. Predicates can be NULL; the
flag follows SQL three-valued logic unless a NULL policy says otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAG = "is_quarantined"


@dataclass(frozen=True)
class Rule:
    """One named SQL predicate."""

    name: str
    predicate: str


def rules_from_table(rules_df: DataFrame, table: str, order_by: str = "expectation_id") -> list[Rule]:
    """Fetch the rules filed under ``table`` in a rule catalogue, in id order.

    The catalogue holds ``table_name``, ``expectation_name`` and
    ``expectation_value`` (the predicate). Only the few matching rule rows
    reach the driver.
    """
    rows = (
        rules_df.where(F.col("table_name") == table)
        .select(order_by, "expectation_name", "expectation_value")
        .orderBy(order_by)
        .collect()
    )
    return [Rule(r["expectation_name"], r["expectation_value"]) for r in rows]


def all_rules(rules: Sequence[Rule]) -> Column:
    """AND of every rule, each evaluated on its own (parenthesised)."""
    if not rules:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.expr(f"({r.predicate})") for r in rules])


def joined_rule_text(rules: Sequence[Rule]) -> Column:
    """Rule texts joined with ``AND`` and no parentheses, as one predicate.

    A rule with a top-level ``OR`` then binds with its neighbours by SQL
    precedence. This reproduces routing that builds its condition by string
    concatenation; :func:`all_rules` is the strict alternative.
    """
    if not rules:
        return F.lit(True)
    return F.expr(" AND ".join(r.predicate for r in rules))


def quarantine_flag(
    df: DataFrame,
    condition: Column,
    null_policy: str = "propagate",
    flag: str = FLAG,
) -> DataFrame:
    """Add ``flag = NOT(condition)``.

    ``null_policy``: ``propagate`` keeps SQL logic, so a NULL condition gives a
    NULL flag and the row reaches neither the good nor the bad subset;
    ``quarantine`` routes such rows to bad.
    """
    flag_col = ~condition
    if null_policy == "quarantine":
        flag_col = F.coalesce(flag_col, F.lit(True))
    elif null_policy != "propagate":
        raise ValueError(f"unknown null_policy {null_policy!r}")
    return df.withColumn(flag, flag_col)


def strict_flag(df: DataFrame, rules: Sequence[Rule], flag: str = FLAG) -> DataFrame:
    """Flag rows failing any rule, a NULL rule counting as a failure; never NULL."""
    ok = reduce(
        lambda a, b: a & b,
        [F.coalesce(F.expr(f"({r.predicate})"), F.lit(False)) for r in rules],
        F.lit(True),
    )
    return df.withColumn(flag, ~ok)


def good_records(flagged: DataFrame, flag: str = FLAG) -> DataFrame:
    """Rows whose flag is false, flag dropped."""
    return flagged.where(~F.col(flag)).drop(flag)


def bad_records(flagged: DataFrame, flag: str = FLAG) -> DataFrame:
    """Rows whose flag is true, flag dropped."""
    return flagged.where(F.col(flag)).drop(flag)


def expectation_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule, rows passing (predicate true) and failing (false or NULL).

    One aggregate evaluates every rule in a single scan with partial
    aggregation, then the one-row result is unpivoted to one row per rule.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "expectation_name string, passed bigint, failed bigint")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(F.coalesce(F.expr(f"({r.predicate})"), F.lit(False))).alias(f"__p{i}"))
    one = df.agg(*aggs)
    stack = ", ".join(f"'{_sql_str(r.name)}', __p{i}" for i, r in enumerate(rules))
    return one.selectExpr(f"stack({len(rules)}, {stack}) AS (expectation_name, passed)", "__rows").select(
        "expectation_name",
        F.col("passed").cast("bigint").alias("passed"),
        (F.col("__rows") - F.col("passed")).cast("bigint").alias("failed"),
    )


def route_counts(df: DataFrame, condition: Column) -> DataFrame:
    """Rows, good (true), bad (false) and unrouted (NULL) under one condition."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(condition.eqNullSafe(F.lit(True))).alias("good"),
        F.count_if(condition.eqNullSafe(F.lit(False))).alias("bad"),
        F.count_if(condition.isNull()).alias("unrouted"),
    )


def date_validity(c: str) -> Column:
    """A date that is present and survives a round trip through its text."""
    col = F.col(c)
    return col.isNotNull() & (col == F.try_to_date(col.cast("string"), "yyyy-MM-dd"))


def conditional_rule(condition: str, requirement: str) -> Column:
    """``requirement`` must hold wherever ``condition`` does."""
    return F.expr(f"NOT ({condition}) OR ({requirement})")


def _sql_str(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def rule_map(rules: Sequence[Rule]) -> Mapping[str, str]:
    return {r.name: r.predicate for r in rules}
