"""Analyses over time and across tables: dangling keys, the claims run-off
triangle, and what moved the premium of each agent between two snapshots.

Every function aggregates facts or versions by key before it joins, so a key
that holds much of a table is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.aggregate import money
from strata.operators.history import END, START
from strata.operators.quality import FLAG
from strata.operators.temporal import in_version

# Child table, its key column and the dimension the key refers to.
LINKS = (
    ("dim_policies", "agent_id", "dim_agents"),
    ("dim_policies", "customer_id", "dim_customers"),
    ("dim_policies", "product_id", "dim_products"),
    ("fact_claims", "policy_id", "dim_policies"),
    ("fact_claims", "agent_id", "dim_agents"),
    ("fact_premium_transactions", "policy_id", "dim_policies"),
    ("fact_premium_transactions", "agent_id", "dim_agents"),
)


def orphan_keys(tables: Mapping[str, DataFrame], arrived: Mapping[str, DataFrame]) -> DataFrame:
    """Keys of facts and policies that no row of their dimension has.

    ``arrived`` holds the flagged rows of a dimension's feed: ``delivered``
    tells whether the parent came in but never passed its rules. NULL keys are
    not reported.
    """
    out = None
    for child, column, parent in LINKS:
        key = F.col(column).alias("missing_key")
        held = tables[child].where(F.col(column).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("child_rows"))
        missing = held.join(tables[parent].select(key).distinct(), "missing_key", "left_anti")
        if parent in arrived:
            seen = arrived[parent].select(key).distinct().withColumn("delivered", F.lit(True))
            missing = missing.join(seen, "missing_key", "left")
        else:
            missing = missing.withColumn("delivered", F.lit(False))
        part = missing.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("key_column"), "missing_key", "child_rows",
            F.coalesce("delivered", F.lit(False)).alias("delivered"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def claims_development(flagged_claims: DataFrame) -> DataFrame:
    """Claims and their amount by month of loss and months until the report.

    A claim delivered in several files counts once, reported with the first.
    ``flagged_claims`` carries ``file_mtime``. The running totals go over the
    delays of one month of loss, which are few.
    """
    claim = ["claim_id", "policy_id", "claim_date", "amount", "agent_id"]
    reported = flagged_claims.where(~F.col(FLAG)).groupBy(*claim).agg(F.min("file_mtime").alias("reported"))
    months = F.lit(12) * (F.year("reported") - F.year("claim_date")) + F.month("reported") - F.month("claim_date")
    counted = reported.groupBy(
        F.trunc("claim_date", "month").alias("claim_month"), months.cast("int").alias("delay_months")
    ).agg(F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("claim_amount"))
    so_far = Window.partitionBy("claim_month").orderBy("delay_months").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumns(
        {"claims_to_date": F.sum("claims").over(so_far), "amount_to_date": F.sum("claim_amount").over(so_far)}
    )


def in_force(flagged_policies: DataFrame, policies: DataFrame) -> DataFrame:
    """The policies in force on each snapshot date, with the terms of the version valid then.

    A policy is in force on a date if the date's snapshot lists it, in whatever
    quality, and one of its versions is valid then.
    """
    listed = flagged_policies.where(F.col("snapshot_date").isNotNull()).select("policy_id", "snapshot_date").distinct()
    versions = policies.drop("snapshot_date")
    valid = in_version(F.col("snapshot_date"), F.col(START), F.col(END))
    return listed.join(versions, "policy_id").where(valid).drop(START, END)


def premium_movement_by_agent(flagged_policies: DataFrame, policies: DataFrame) -> DataFrame:
    """Opening and closing premium per agent and snapshot, and what lies between.

    Each date is compared with the one before: ``new_premium`` and ``lapsed`` are policies on one of the
    dates only, ``moved_in`` and ``moved_out`` those that changed the agent, at
    the old premium, and ``repriced`` is the change of premium of those on both.
    """
    held = in_force(flagged_policies, policies).select(
        "policy_id", "snapshot_date", F.struct("agent_id", "premium").alias("terms")
    )
    # One row per snapshot: a small set, so one window over all of it is fine.
    dates = held.select("snapshot_date").distinct()
    in_order = Window.orderBy("snapshot_date")
    steps = dates.select(
        "snapshot_date", F.lag("snapshot_date").over(in_order).alias("before"), F.lead("snapshot_date").over(in_order).alias("after")
    )
    nothing = F.lit(None).cast(held.schema["terms"].dataType)
    stepped = held.join(F.broadcast(steps), "snapshot_date")
    later = stepped.where(F.col("before").isNotNull()).select("policy_id", "snapshot_date", nothing.alias("old"), F.col("terms").alias("new"))
    earlier = stepped.where(F.col("after").isNotNull()).select("policy_id", F.col("after").alias("snapshot_date"), F.col("terms").alias("old"), nothing.alias("new"))
    pairs = later.unionByName(earlier).groupBy("policy_id", "snapshot_date").agg(F.max("old").alias("old"), F.max("new").alias("new"))

    was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
    before, after = F.col("old.premium"), F.col("new.premium")
    moved = was & now & ~F.col("old.agent_id").eqNullSafe(F.col("new.agent_id"))
    sums = ("opening", "new_premium", "moved_in", "repriced", "moved_out", "lapsed", "closing")

    def side(agent: str, **amounts):
        values = [F.coalesce(amounts.get(name, F.lit(None)).cast("double"), F.lit(0.0)).alias(name) for name in sums]
        return F.struct(F.col(agent).alias("agent_id"), *values)

    old_side = side("old.agent_id", opening=before, lapsed=F.when(~now, before), moved_out=F.when(moved, before))
    new_side = side(
        "new.agent_id", closing=after, new_premium=F.when(~was, after), moved_in=F.when(moved, before), repriced=F.when(was, after - before)
    )
    sides = F.array_compact(F.array(F.when(was, old_side), F.when(now, new_side)))
    lines = pairs.select("snapshot_date", F.explode(sides).alias("line")).select("snapshot_date", "line.*")
    return lines.groupBy("snapshot_date", "agent_id").agg(*[money(F.sum(name)).alias(name) for name in sums])
