"""Test-volume generators as distributed table-to-table jobs.

Random choices are functions of the row key (``xxhash64`` buckets), so the
output does not depend on partitioning, task retries or run order, and any
scale can be produced by feeding a larger base table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_bucket(salt: str, *cols: str | Column, buckets: int = 100) -> Column:
    """A stable bucket in [0, buckets) from the key columns and a salt."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(F.lit(salt), *parts), F.lit(buckets)).cast("int")


def expand_snapshots(
    df: DataFrame,
    key: str,
    dates: Sequence[_dt.date],
    change_col: str,
    new_pct: int = 5,
    change_pct: int = 20,
    change_factor: float = 1.1,
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Dated full snapshots of ``df`` (one row per key and date).

    About ``new_pct`` percent of keys first appear at each later date; on the
    last date about ``change_pct`` percent of rows have ``change_col``
    multiplied by ``change_factor``. Dates are an exploded literal array, so
    no join is needed.
    """
    n = len(dates)
    b_new = key_bucket("new", key)
    first = F.when(b_new < F.lit(new_pct * (n - 1)), (b_new / F.lit(new_pct)).cast("int") + 1).otherwise(0)
    arr = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(d).alias("d")) for i, d in enumerate(dates)])
    out = df.withColumn("__first", first).withColumn("__s", F.explode(arr)).where(F.col("__s.i") >= F.col("__first"))
    changed = (F.col("__s.i") == F.lit(n - 1)) & (key_bucket("change", key) < F.lit(change_pct))
    base = F.col(change_col)
    numeric = base.cast("double")
    new_val = F.when(changed & numeric.isNotNull(), F.round(numeric * F.lit(change_factor), 2).cast(df.schema[change_col].dataType)).otherwise(base)
    cols = [new_val.alias(c) if c == change_col else F.col(c) for c in df.columns if c != date_col]
    return out.select(*cols, F.col("__s.d").alias(date_col))


def inject_dirty_values(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    blank_pct: int = 5,
    pad_pct: int = 10,
    case_pct: int = 10,
) -> DataFrame:
    """Degrade text columns: about ``blank_pct`` percent blanked (spaces only);
    of the rest about ``pad_pct`` percent padded with spaces and ``case_pct``
    percent case-scrambled (upper or lower case). Buckets come from the key and
    column name."""
    out = []
    for c in df.columns:
        if c not in cols:
            out.append(F.col(c))
            continue
        b = key_bucket(c, key)
        v = F.col(c)
        dirty = (
            F.when(v.isNull(), v)
            .when(b < F.lit(blank_pct), F.lit("   "))
            .when(b < F.lit(blank_pct + pad_pct), F.concat(F.lit("  "), v, F.lit(" ")))
            .when(b < F.lit(blank_pct + pad_pct + case_pct // 2), F.upper(v))
            .when(b < F.lit(blank_pct + pad_pct + case_pct), F.lower(v))
            .otherwise(v)
        )
        out.append(dirty.alias(c))
    return df.select(*out)


def billing_schedule(
    policies: DataFrame,
    months: Sequence[_dt.date],
    paid_pct: int = 90,
    key: str = "policy_id",
    premium_col: str = "premium",
    agent_col: str = "agent_id",
) -> DataFrame:
    """One premium transaction per policy and billed month at the policy's
    premium: due on a day of the month picked from the key, about
    ``paid_pct`` percent paid on the due date, the rest unpaid and undated.

    ``policies`` should hold one row per policy (for example the open
    versions of the policy history)."""
    arr = F.array(*[F.lit(m.replace(day=1)) for m in months])
    rows = policies.select(key, premium_col, agent_col, F.explode(arr).alias("snapshot_date"))
    day = key_bucket("due", key, "snapshot_date", buckets=28)
    due = F.date_add(F.col("snapshot_date"), day)
    paid = key_bucket("paid", key, "snapshot_date") < F.lit(paid_pct)
    return rows.select(
        F.concat(F.lit("PRM"), F.col(key), F.date_format("snapshot_date", "yyyyMM")).alias(
            "premium_txn_id"
        ),
        F.col(key).alias("policy_id"),
        due.alias("due_date"),
        F.col(premium_col).cast("double").alias("premium_amount"),
        paid.alias("paid_flag"),
        F.when(paid, due).alias("payment_date"),
        F.col("snapshot_date"),
        F.col(agent_col).alias("agent_id"),
    )
