"""What policies in force should have brought, against what was billed, paid and claimed.

Snapshot dates cut time into periods: a policy in force on one date is in force
until the day before the next one. Facts are deduplicated and summed per policy
and date before they meet the periods of their policy, so a policy with very
many facts is reduced before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.aggregate import money
from strata.operators.history import END, START
from strata.operators.temporal import in_version, join_point_in_time

UNTIL = "__until"


def periods(held: DataFrame) -> DataFrame:
    """Snapshot dates with policies in force and the next such date (NULL for the last)."""
    dates = held.select("snapshot_date").distinct()  # one row per snapshot, so one window over all is fine
    return dates.withColumn(UNTIL, F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))


def policy_period_mart(
    held: DataFrame, agents: DataFrame, customers: DataFrame, premium: DataFrame, claims: DataFrame
) -> DataFrame:
    """Each policy in force per snapshot with its customer, agent and region then, payments and claims.

    Facts that are equal in every column count once. Those dated before the
    first snapshot, or in a period in which their policy isn't in force, are
    left out.
    """
    terms = held.select("snapshot_date", "policy_id", "customer_id", "product_id", "agent_id", F.col("premium").alias("policy_premium"))
    terms = join_point_in_time(terms, agents.select("agent_id", "region", START, END), ["agent_id"], "snapshot_date", how="left")
    terms = join_point_in_time(terms, customers.select("customer_id", "income", START, END), ["customer_id"], "snapshot_date", how="left")
    covered = held.select("policy_id", "snapshot_date").join(F.broadcast(periods(held)), "snapshot_date")

    def per_period(facts: DataFrame, at: str, amount: str, count: str, total: str) -> DataFrame:
        daily = facts.distinct().groupBy("policy_id", F.col(at).alias("__at")).agg(F.count(F.lit(1)).alias("__n"), F.sum(amount).alias("__s"))
        placed = daily.join(covered, "policy_id").where(in_version(F.col("__at"), F.col("snapshot_date"), F.col(UNTIL)))
        return placed.groupBy("policy_id", "snapshot_date").agg(F.sum("__n").alias(count), F.sum("__s").alias(total))

    paid = per_period(premium.where("paid_flag"), "snapshot_date", "premium_amount", "payments", "paid_premium")
    claimed = per_period(claims, "claim_date", "amount", "claims", "claim_amount")
    wide = terms.join(paid, ["policy_id", "snapshot_date"], "left").join(claimed, ["policy_id", "snapshot_date"], "left")
    return wide.select(
        "snapshot_date", "policy_id", "customer_id", "product_id", "agent_id", "region", "income", "policy_premium",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), money("paid_premium").alias("paid_premium"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"), F.col("claim_amount").cast("bigint").alias("claim_amount"),
    )


def billing_reconciliation(held: DataFrame, flagged_premium: DataFrame) -> DataFrame:
    """Policies whose bills of a month disagree with what was due: missing, unfounded and wrong bills.

    Due are the policies in force on the latest snapshot up to the month's end.
    A bill that was sent again or corrected counts once, at its latest amount.
    ``flagged_premium`` carries ``file_mtime``.
    """
    month = F.trunc("snapshot_date", "month").alias("bill_month")
    sent = flagged_premium.where(F.col("policy_id").isNotNull() & F.col("snapshot_date").isNotNull())
    latest = F.max(F.struct("file_mtime", "premium_amount"))["premium_amount"].alias("amount")
    billed = (
        sent.groupBy("premium_txn_id", "policy_id", month)
        .agg(latest)
        .groupBy("bill_month", "policy_id")
        .agg(F.count(F.lit(1)).alias("bills"), money(F.sum("amount")).alias("billed_premium"))
    )
    # Months and snapshot dates are few: one window finds the latest snapshot up to each month's end.
    months = sent.select(month).distinct()
    points = months.select("bill_month", F.last_day("bill_month").alias("at"), F.lit(None).cast("date").alias("snapshot_date"))
    dates = held.select("snapshot_date").distinct().select(F.lit(None).cast("date").alias("bill_month"), F.col("snapshot_date").alias("at"), "snapshot_date")
    so_far = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    as_of = points.unionByName(dates).withColumn("snapshot_date", F.max("snapshot_date").over(so_far)).where(F.col("bill_month").isNotNull())
    due = held.join(F.broadcast(as_of.select("bill_month", "snapshot_date")), "snapshot_date").select(
        "bill_month", "policy_id", money("premium").alias("due_premium"), F.lit(True).alias("due")
    )
    differs = ~F.col("due_premium").eqNullSafe(F.col("billed_premium"))
    finding = F.when(F.col("bills").isNull(), "not billed").when(F.col("due").isNull(), "not due").when(differs, "amount differs")
    return due.join(billed, ["bill_month", "policy_id"], "full").withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        "bill_month", "policy_id", "finding", "due_premium", F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills"), "billed_premium"
    )


def claims_outside_cover(held: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims for days on which their policy wasn't in force.

    ``in_force_before`` and ``in_force_after`` are the nearest snapshot dates
    on which it was: a lapsed policy has only the first, one that had yet to
    begin only the second, a gap has both. A claim without a date is never
    covered.
    """
    cover = F.collect_set(F.struct(F.col("snapshot_date").alias("since"), F.col(UNTIL).alias("until"))).alias("cover")
    per_policy = held.join(F.broadcast(periods(held)), "snapshot_date").groupBy("policy_id").agg(cover)
    day = F.col("claim_date")
    covered = F.exists("cover", lambda p: in_version(day, p["since"], p["until"]))
    before = F.array_max(F.filter("cover", lambda p: p["since"] <= day))["since"]
    after = F.array_min(F.filter("cover", lambda p: p["since"] > day))["since"]
    return claims.distinct().join(per_policy, "policy_id", "left").where(~F.coalesce(covered, F.lit(False))).select(
        *claims.columns, before.alias("in_force_before"), after.alias("in_force_after")
    )
