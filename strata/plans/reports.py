"""Report queries over the gold views: pivots, distributions and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.aggregate import nearest_rank_quantiles

TIERS = ("Low", "Medium", "High", "Very High")


def premium_region_pivot(region_daily: DataFrame, dates: Sequence | None = None) -> DataFrame:
    """Region-by-payment-date matrix of premium, regions with the largest
    total first. Without ``dates`` Spark discovers the distinct dates (a
    bounded calendar) before pivoting."""
    totals = region_daily.groupBy("region").agg(F.sum("daily_premium").alias("__total"))
    data = region_daily.where(F.col("payment_date").isNotNull()).withColumn(
        "payment_date", F.date_format("payment_date", "yyyy-MM-dd")
    )
    if dates is not None:
        dates = [str(d) for d in dates]
    pivot = data.groupBy("region").pivot("payment_date", dates).agg(F.round(F.sum("daily_premium"), 2))
    return (
        pivot.join(totals, "region", "left")
        .orderBy(F.desc_nulls_last("__total"), F.asc_nulls_last("region"))
        .drop("__total")
    )


def agents_by_premium_tier(performance: DataFrame, bounds: Sequence[float] | None = None) -> DataFrame:
    """Agents per premium tier Low, Medium, High, Very High.

    Bounds default to the exact nearest-rank quartiles of total_premium over
    agents that have a total.
    """
    rows = performance.where(F.col("total_premium").isNotNull())
    if bounds is None:
        q = nearest_rank_quantiles(rows, "total_premium", [0.25, 0.5, 0.75]).first()
        bounds = [q[0], q[1], q[2]]
    q1, q2, q3 = [F.lit(b) for b in bounds]
    tp = F.col("total_premium")
    tier = F.when(tp <= q1, TIERS[0]).when(tp <= q2, TIERS[1]).when(tp <= q3, TIERS[2]).otherwise(TIERS[3])
    return (
        rows.withColumn("premium_tier", tier)
        .groupBy("premium_tier")
        .agg(F.count(F.lit(1)).alias("num_agents"))
        .orderBy(F.desc("num_agents"), "premium_tier")
    )


def claims_by_sub_product(claim_ratio: DataFrame) -> DataFrame:
    """Claim total per sub-product, smallest first."""
    return (
        claim_ratio.groupBy("sub_product_name")
        .agg(F.sum("claim_amount").cast("bigint").alias("claim_amount"))
        .orderBy(F.asc_nulls_first("claim_amount"), F.asc_nulls_first("sub_product_name"))
    )


def customers_by_income_level(distribution: DataFrame) -> DataFrame:
    """Customer groups per income level, most first."""
    return (
        distribution.groupBy("income_level")
        .agg(F.count(F.lit(1)).alias("num_customers"))
        .orderBy(F.desc("num_customers"), "income_level")
    )


def top_agents(performance: DataFrame, k: int = 5) -> DataFrame:
    """The k agents with the highest total premium, ranked 1..k.

    ``orderBy().limit()`` plans as a distributed top-k; the numbering window
    then sees only k rows.
    """
    order = [
        F.desc_nulls_last("total_premium"),
        F.asc_nulls_last("agent_id"),
        F.asc_nulls_last("first_name"),
        F.asc_nulls_last("last_name"),
    ]
    best = performance.select("agent_id", "first_name", "last_name", "total_premium").orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy("rank")


def refresh_date(feeds: dict[str, DataFrame]) -> DataFrame:
    """Oldest of the feeds' latest landing dates: one row."""
    parts = [df.agg(F.max("file_mtime").alias("m")) for df in feeds.values()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.to_date(F.min("m")).alias("refresh_date"))
