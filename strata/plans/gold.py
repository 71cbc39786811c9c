"""Gold: the nine analytic views and the analyses built beside them.

Facts are reduced before they meet a dimension wherever the result allows
it (sums per policy, per agent and date, ...), so joins see aggregates
instead of raw transactions and a hot agent or policy is collapsed by
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.aggregate import global_row_number, money, nearest_rank_quantiles, ratio, relative_change
from strata.operators.history import END, current_rows
from strata.operators.temporal import in_version

# Flag labels of the payment red-flag view, as the report shows them.
COUNT_FLAG = "neobvykly pocet plateb"
VOLUME_FLAG = "vyssi objem prijatych platieb"


def _paid(premium: DataFrame) -> DataFrame:
    return premium.where(F.col("paid_flag"))


# --------------------------------------------------------------------------
# agent performance
def agent_performance(
    agents: DataFrame, policies: DataFrame, premium: DataFrame, claims: DataFrame, fanout: bool = True
) -> DataFrame:
    """Per (agent_id, first_name, last_name): distinct policies and claims,
    premium and claim totals.

    With ``fanout`` the totals equal summing over the left join of agent
    versions, policy versions, premium rows and claim rows, where every
    combination counts. That join is never built: with ``A`` agent versions
    under a name, ``V`` versions of a policy under the agent and ``nP``,
    ``sP``, ``nC``, ``sC`` the premium and claim row counts and sums of the
    policy, the totals are ``A * sum(V * sP * max(nC, 1))`` and
    ``A * sum(V * sC * max(nP, 1))``. Without ``fanout`` each fact row counts
    once per agent: ``sum(sP)`` and ``sum(sC)`` over the agent's distinct
    policies.
    """
    prem = premium.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("nP"), F.sum("premium_amount").alias("sP")
    )
    clm = claims.groupBy("policy_id").agg(F.count(F.lit(1)).alias("nC"), F.sum("amount").alias("sC"))
    pv = (
        policies.where(F.col("agent_id").isNotNull() & F.col("policy_id").isNotNull())
        .groupBy("agent_id", "policy_id")
        .agg(F.count(F.lit(1)).alias("V"))
    )
    pw = pv.join(prem, "policy_id", "left").join(clm, "policy_id", "left")
    if fanout:
        wp = F.col("V") * F.col("sP") * F.greatest(F.coalesce("nC", F.lit(0)), F.lit(1))
        wc = F.col("V") * F.col("sC") * F.greatest(F.coalesce("nP", F.lit(0)), F.lit(1))
    else:
        wp, wc = F.col("sP"), F.col("sC")
    per_agent = pw.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("num_policies"),
        F.sum(wp).alias("wp"),
        F.sum(wc).alias("wc"),
    )
    agent_claims = (
        claims.where(F.col("claim_id").isNotNull())
        .select("policy_id", "claim_id")
        .distinct()
        .join(pv.select("policy_id", "agent_id"), "policy_id")
        .groupBy("agent_id")
        .agg(F.count_distinct("claim_id").alias("num_claims"))
    )
    groups = agents.groupBy("agent_id", "first_name", "last_name").agg(F.count(F.lit(1)).alias("A"))
    mult = F.col("A") if fanout else F.lit(1)
    return (
        groups.join(per_agent, "agent_id", "left")
        .join(agent_claims, "agent_id", "left")
        .select(
            "agent_id",
            "first_name",
            "last_name",
            F.coalesce("num_policies", F.lit(0)).cast("bigint").alias("num_policies"),
            money(mult * F.col("wp")).cast("double").alias("total_premium"),
            F.coalesce("num_claims", F.lit(0)).cast("bigint").alias("num_claims"),
            (mult * F.col("wc")).cast("bigint").alias("total_claim_amount"),
        )
    )


# --------------------------------------------------------------------------
def agent_language_distribution(agents: DataFrame) -> DataFrame:
    """Distinct agents per language over all agent versions, most first."""
    return (
        agents.select("agent_id", F.explode("languages").alias("language_code"))
        .groupBy("language_code")
        .agg(F.count_distinct("agent_id").alias("num_agents"))
        .orderBy(F.desc("num_agents"), F.asc_nulls_last("language_code"))
    )


def income_level(income: F.Column) -> F.Column:
    """low below 250,000, medium below 1,000,000, otherwise (NULL too) high."""
    return F.when(income < 250000, "low").when(income < 1000000, "medium").otherwise("high")


def customer_income_distribution(customers: DataFrame) -> DataFrame:
    """Current customers grouped by name, email and address with summed income
    and its band, largest income first."""
    return (
        current_rows(customers)
        .groupBy("first_name", "last_name", "email", "address")
        .agg(F.sum(F.col("income").cast("bigint")).alias("income"))
        .withColumn("income_level", income_level(F.col("income")))
        .orderBy(F.desc_nulls_last("income"), "first_name", "last_name", "email", "address")
    )


# --------------------------------------------------------------------------
# payment red flags
def _payment_counts(premium: DataFrame) -> DataFrame:
    """Paid rows with a payment date counted per agent and date."""
    return (
        _paid(premium)
        .where(F.col("payment_date").isNotNull())
        .groupBy("agent_id", "payment_date")
        .agg(F.count(F.lit(1)).alias("payment_count"))
    )


def agents_flagged_per_day(premium: DataFrame, factor: float = 2.0) -> DataFrame:
    """Agent-days whose paid count exceeds ``factor`` times that day's mean
    count per active agent."""
    counts = _payment_counts(premium)
    day_avg = counts.groupBy("payment_date").agg(F.avg("payment_count").alias("day_avg"))
    return (
        counts.join(day_avg, "payment_date")
        .where(F.col("payment_count") > F.lit(factor) * F.col("day_avg"))
        .select("agent_id", "payment_date", "payment_count", "day_avg")
    )


def payment_volume_threshold(premium: DataFrame, p: float = 0.95) -> float | None:
    """Exact nearest-rank ``p`` quantile of paid row counts per agent."""
    per_agent = _paid(premium).groupBy("agent_id").agg(F.count(F.lit(1)).alias("n"))
    return nearest_rank_quantiles(per_agent, "n", [p]).first()[0]


def agents_with_flagged_payments(
    premium: DataFrame, agents: DataFrame, factor: float = 2.0, p: float = 0.95, per_day: bool = False
) -> DataFrame:
    """Agents with unusual paid-payment counts, with their names.

    Count test: per agent, paid rows with a payment date are counted per
    date and compared with ``factor`` times the date's mean per active agent.
    By default rows are grouped by agent and that mean (so dates with equal
    means merge, as the published view does); ``per_day`` tests each date.
    Volume test: agents whose paid row count is above the exact nearest-rank
    ``p`` quantile over agents. Names come from every version of the agent.
    """
    counts = _payment_counts(premium)
    day_avg = counts.groupBy("payment_date").agg(F.avg("payment_count").alias("day_avg"))
    joined = counts.join(day_avg, "payment_date")
    if per_day:
        by_count = joined.where(F.col("payment_count") > F.lit(factor) * F.col("day_avg"))
    else:
        by_count = (
            joined.groupBy("agent_id", "day_avg")
            .agg(F.sum("payment_count").alias("c"))
            .where(F.col("c") > F.lit(factor) * F.col("day_avg"))
        )
    by_count = by_count.select("agent_id", F.lit(COUNT_FLAG).alias("payment_red_flag"))

    per_agent = _paid(premium).groupBy("agent_id").agg(F.count(F.lit(1)).alias("n"))
    threshold = nearest_rank_quantiles(per_agent, "n", [p]).first()[0]
    if threshold is None:
        by_volume = per_agent.where(F.lit(False))
    else:
        by_volume = per_agent.where(F.col("n") > F.lit(threshold))
    by_volume = by_volume.select("agent_id", F.lit(VOLUME_FLAG).alias("payment_red_flag"))

    flagged = by_count.unionByName(by_volume).distinct()
    names = agents.select("agent_id", "first_name", "last_name")
    return (
        flagged.join(names, "agent_id", "left")
        .select("agent_id", "first_name", "last_name", "payment_red_flag")
        .distinct()
    )


# --------------------------------------------------------------------------
def coverage_distribution(policies: DataFrame) -> DataFrame:
    """Occurrences of each coverage on current policies, with a unique
    position by count (ties by name). Positions come from a range-partitioned
    numbering, so the vocabulary of coverages is never ranked in one task."""
    counts = (
        current_rows(policies)
        .select(F.explode("coverages").alias("coverage_name"))
        .groupBy("coverage_name")
        .agg(F.count("coverage_name").alias("coverage_count"))
    )
    order = [F.desc("coverage_count"), F.asc_nulls_last("coverage_name")]
    return global_row_number(counts, order, "coverage_position").orderBy("coverage_position")


def daily_premium_trend(premium: DataFrame) -> DataFrame:
    """Paid total per payment date and the change against the previous date
    with payments, on rounded totals. The window runs over one row per date."""
    daily = _paid(premium).groupBy("payment_date").agg(money(F.sum("premium_amount")).alias("daily_paymend"))
    w = Window.orderBy(F.asc_nulls_first("payment_date"))
    prev = F.lag("daily_paymend", 1, 0.0).over(w)
    return daily.select(
        "payment_date",
        "daily_paymend",
        F.when(prev == 0, F.lit(None).cast("double"))
        .otherwise(relative_change(F.col("daily_paymend"), prev))
        .alias("payment_ratio_act_day_vs_prev_day"),
    ).orderBy(F.asc_nulls_first("payment_date"))


def claim_ratio_per_product(
    claims: DataFrame, premium: DataFrame, policies: DataFrame, products: DataFrame
) -> DataFrame:
    """Claims over paid premium per product through current policies.

    Each side joins facts to current policies and products and sums per
    (product_id, product_name, sub_product); the sides then join on
    product_id alone, so an id listed under k names on both sides gives k x k
    rows. Facts are summed per policy before joining.
    """
    current = current_rows(policies).select("policy_id", "product_id")
    prods = products.select("product_id", "product_name", "sub_product")

    def side(facts: DataFrame, amount: str, out: str) -> DataFrame:
        per_policy = facts.groupBy("policy_id").agg(F.sum(amount).alias("__s"))
        return (
            per_policy.join(current, "policy_id")
            .join(prods, "product_id")
            .groupBy("product_id", "product_name", "sub_product")
            .agg(F.sum("__s").alias(out))
        )

    c = side(claims, "amount", "claim_amount").alias("c")
    p = side(_paid(premium), "premium_amount", "premium_amount").alias("p")
    return (
        c.join(p, F.col("c.product_id") == F.col("p.product_id"))
        .select(
            F.col("c.product_id").alias("product_id"),
            F.col("c.product_name").alias("product_name"),
            F.col("c.sub_product").alias("sub_product_name"),
            F.col("c.claim_amount").cast("bigint").alias("claim_amount"),
            money(F.col("p.premium_amount")).alias("premium_amount"),
        )
        .withColumn("claim_ratio", ratio("claim_amount", "premium_amount"))
        .orderBy(F.desc_nulls_last("claim_ratio"), "product_id", "product_name", "sub_product_name")
    )


def daily_premium_by_region(premium: DataFrame, agents: DataFrame, closed: str = "both") -> DataFrame:
    """Paid total per payment date and the agent's region at each
    transaction's snapshot date.

    ``closed="both"`` includes both version ends (an open end read as
    2400-01-01), so a transaction on a change day counts under both versions;
    ``closed="left"`` counts it once. Transactions are summed per (agent,
    snapshot date, payment date) before the interval join.
    """
    facts = (
        _paid(premium)
        .where(F.col("agent_id").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("agent_id", "snapshot_date", "payment_date")
        .agg(F.sum("premium_amount").alias("__s"))
        .alias("f")
    )
    dims = agents.select("agent_id", "region", "__START_AT", END).alias("d")
    cond = (F.col("f.agent_id") == F.col("d.agent_id")) & in_version(
        F.col("f.snapshot_date"), F.col("d.__START_AT"), F.col(f"d.{END}"), closed
    )
    return (
        facts.join(dims, cond)
        .groupBy(F.col("f.payment_date").alias("payment_date"), F.col("d.region").alias("region"))
        .agg(money(F.sum("__s")).alias("daily_premium"))
        .orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("payment_date"))
    )


def top_customers_by_premium(
    premium: DataFrame,
    policies: DataFrame,
    customers: DataFrame,
    paid_only: bool = False,
    k: int | None = None,
    closed: str = "both",
) -> DataFrame:
    """Premium per customer who held the policy at each transaction's
    snapshot date, with the customer's current name.

    By default every transaction counts (paid or not), both version ends
    match and transactions whose holder is no current customer form one
    all-NULL row. ``paid_only`` keeps paid rows; ``k`` returns the k best
    customers with a ``rank`` (ties by customer id), leaving out the all-NULL
    row.
    """
    facts = premium if not paid_only else _paid(premium)
    facts = (
        facts.where(F.col("policy_id").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("policy_id", "snapshot_date")
        .agg(F.sum("premium_amount").alias("__s"))
        .alias("f")
    )
    pol = policies.select("policy_id", "customer_id", "__START_AT", END).alias("p")
    cond = (F.col("f.policy_id") == F.col("p.policy_id")) & in_version(
        F.col("f.snapshot_date"), F.col("p.__START_AT"), F.col(f"p.{END}"), closed
    )
    held = facts.join(pol, cond).select(F.col("p.customer_id").alias("holder"), F.col("__s"))
    cur = current_rows(customers).select(
        F.col("customer_id"), F.col("first_name"), F.col("last_name")
    )
    joined = held.join(cur, held["holder"] == cur["customer_id"], "left")
    totals = joined.groupBy("customer_id", "first_name", "last_name").agg(
        money(F.sum("__s")).alias("paid_premium")
    )
    if k is None:
        return totals
    ranked = (
        totals.where(F.col("customer_id").isNotNull())
        .orderBy(F.desc_nulls_last("paid_premium"), F.asc("customer_id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc_nulls_last("paid_premium"), F.asc("customer_id"))
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


# --------------------------------------------------------------------------
# analyses beside the views
def loss_ratio_by_region_month(premium: DataFrame, claims: DataFrame, agents: DataFrame) -> DataFrame:
    """Claims over paid premium per agent region and month, each fact placed
    in the region its agent held at the fact's date (half-open versions)."""
    dims = agents.select("agent_id", "region", "__START_AT", END).alias("d")

    def placed(facts: DataFrame, at: str, month_of: str, amount: str, out: str) -> DataFrame:
        f = (
            facts.where(F.col("agent_id").isNotNull() & F.col(at).isNotNull())
            .groupBy("agent_id", F.col(at).alias("__at"), F.trunc(month_of, "month").alias("month"))
            .agg(F.sum(amount).alias("__s"))
            .alias("f")
        )
        cond = (F.col("f.agent_id") == F.col("d.agent_id")) & in_version(
            F.col("f.__at"), F.col("d.__START_AT"), F.col(f"d.{END}"), "left"
        )
        return f.join(dims, cond).groupBy(F.col("d.region").alias("region"), F.col("f.month").alias("month")).agg(
            F.sum("__s").alias(out)
        )

    paid = _paid(premium).where(F.col("payment_date").isNotNull())
    prem = placed(paid, "snapshot_date", "payment_date", "premium_amount", "paid_premium")
    clm = placed(claims, "claim_date", "claim_date", "amount", "claim_amount")
    return (
        prem.join(clm, ["region", "month"], "full")
        .select(
            "region",
            "month",
            money("paid_premium").alias("paid_premium"),
            F.col("claim_amount").cast("bigint").alias("claim_amount"),
        )
        .withColumn(
            "loss_ratio",
            F.when(F.col("paid_premium") == 0, F.lit(None).cast("double")).otherwise(
                ratio("claim_amount", "paid_premium", 4)
            ),
        )
        .orderBy(F.asc_nulls_first("region"), "month")
    )


def customer_policy_summary(customers: DataFrame, policies: DataFrame, premium: DataFrame, claims: DataFrame) -> DataFrame:
    """Per current customer: current policies, paid premium and claims on them."""
    cur_pol = (
        current_rows(policies)
        .where(F.col("customer_id").isNotNull() & F.col("policy_id").isNotNull())
        .select("customer_id", "policy_id")
        .distinct()
    )
    prem = _paid(premium).groupBy("policy_id").agg(F.sum("premium_amount").alias("sP"))
    clm = claims.groupBy("policy_id").agg(F.count(F.lit(1)).alias("nC"), F.sum("amount").alias("sC"))
    per_customer = (
        cur_pol.join(prem, "policy_id", "left")
        .join(clm, "policy_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("policies"),
            F.sum("sP").alias("sP"),
            F.sum("nC").alias("nC"),
            F.sum("sC").alias("sC"),
        )
    )
    cur = current_rows(customers).select("customer_id", "first_name", "last_name")
    return cur.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
        money("sP").alias("paid_premium"),
        F.coalesce("nC", F.lit(0)).cast("bigint").alias("claims"),
        F.col("sC").cast("bigint").alias("claim_amount"),
    )


def premium_with_policy_version(premium: DataFrame, policies: DataFrame) -> DataFrame:
    """Each paid transaction with the policy version valid at its snapshot
    date (half-open intervals, so at most one match; NULL when none)."""
    facts = _paid(premium).select("premium_txn_id", "policy_id", "snapshot_date", "premium_amount").alias("f")
    pol = policies.select(
        "policy_id", "customer_id", "product_id", F.col("premium").alias("policy_premium"), "__START_AT", END
    ).alias("p")
    cond = (F.col("f.policy_id") == F.col("p.policy_id")) & in_version(
        F.col("f.snapshot_date"), F.col("p.__START_AT"), F.col(f"p.{END}"), "left"
    )
    return facts.join(pol, cond, "left").select(
        "f.premium_txn_id", "f.policy_id", "f.snapshot_date", "f.premium_amount",
        "p.customer_id", "p.product_id", "p.policy_premium",
    )


def unpaid_premium_by_agent(latest: DataFrame, as_of: _dt.date = _dt.date(2024, 7, 1)) -> DataFrame:
    """Open premium per agent: unpaid, due before ``as_of``, on the latest row
    of each transaction (so a later correction to paid closes it)."""
    return (
        latest.where((~F.col("paid_flag")) & (F.col("due_date") < F.lit(as_of)))
        .groupBy("agent_id")
        .agg(
            F.count(F.lit(1)).alias("open_items"),
            money(F.sum("premium_amount")).alias("open_amount"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )


def agent_premium_for_month(premium: DataFrame, month: _dt.date | None = None) -> DataFrame:
    """Paid premium and payments per agent within one calendar month; by
    default the month of the latest paid payment date."""
    paid = _paid(premium)
    if month is None:
        latest = paid.agg(F.max("payment_date")).first()[0]
        if latest is None:
            return paid.select(
                "agent_id", F.lit(0).cast("bigint").alias("payments"), F.lit(None).cast("double").alias("paid_premium")
            ).where(F.lit(False))
        month = latest.replace(day=1)
    month = month.replace(day=1)
    nxt = (month.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return (
        paid.where((F.col("payment_date") >= F.lit(month)) & (F.col("payment_date") < F.lit(nxt)))
        .groupBy("agent_id")
        .agg(F.count(F.lit(1)).alias("payments"), money(F.sum("premium_amount")).alias("paid_premium"))
    )


def premium_collection_rate(latest: DataFrame, agents: DataFrame) -> DataFrame:
    """Billed against collected premium per billing month and agent region.

    ``latest`` holds one current row per transaction (later corrections
    applied). Each transaction is placed in the region its agent held at the
    billing snapshot (half-open versions); unmatched ones drop out. Rows are
    summed per (agent, snapshot date) before the interval join.
    """
    facts = (
        latest.where(F.col("agent_id").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("agent_id", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.sum("premium_amount").alias("__billed"),
            F.count_if(F.col("paid_flag")).alias("__np"),
            F.sum(F.when(F.col("paid_flag"), F.col("premium_amount"))).alias("__paid"),
        )
        .alias("f")
    )
    dims = agents.select("agent_id", "region", "__START_AT", END).alias("d")
    cond = (F.col("f.agent_id") == F.col("d.agent_id")) & in_version(
        F.col("f.snapshot_date"), F.col("d.__START_AT"), F.col(f"d.{END}"), "left"
    )
    return (
        facts.join(dims, cond)
        .groupBy(F.col("d.region").alias("region"), F.trunc("f.snapshot_date", "month").alias("billing_month"))
        .agg(
            F.sum("__n").cast("bigint").alias("billed_items"),
            money(F.sum("__billed")).alias("billed_amount"),
            F.sum("__np").cast("bigint").alias("paid_items"),
            money(F.sum("__paid")).alias("paid_amount"),
        )
        .withColumn("collection_rate", ratio("paid_amount", "billed_amount", 4))
        .orderBy(F.asc_nulls_first("region"), "billing_month")
    )


def policy_lapse_report(good_policies: DataFrame, policies: DataFrame) -> DataFrame:
    """Policies that stop appearing in the snapshot drops.

    A policy lapses at the first drop after the last drop it appeared in;
    policies seen in the latest drop are active. Counts are per lapse date
    and the product and agent of the policy's last version. The drop dates
    are the distinct snapshot dates (one per drop), a small set, so the
    next-drop lookup is a window over that set joined on the last-seen date.
    """
    last_seen = good_policies.where(F.col("snapshot_date").isNotNull()).groupBy("policy_id").agg(
        F.max("snapshot_date").alias("last_seen")
    )
    drops = good_policies.where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct()
    next_drop = drops.select(
        F.col("snapshot_date").alias("last_seen"),
        F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("lapse_date"),
    ).where(F.col("lapse_date").isNotNull())
    last_version = current_rows(policies).select("policy_id", "product_id", "agent_id")
    return (
        last_seen.join(next_drop, "last_seen")
        .join(last_version, "policy_id", "left")
        .groupBy("lapse_date", "product_id", "agent_id")
        .agg(F.count(F.lit(1)).alias("lapsed_policies"))
        .orderBy("lapse_date", F.asc_nulls_first("product_id"), F.asc_nulls_first("agent_id"))
    )


def claim_frequency_by_product(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims per thousand current policies, per product and claim month.

    Claims attach to products through the current policy versions; claims are
    counted per policy and month before the join, and the policy base per
    product is the number of distinct current policies.
    """
    current = current_rows(policies).where(F.col("policy_id").isNotNull()).select("policy_id", "product_id")
    base = current.groupBy("product_id").agg(F.count_distinct("policy_id").alias("current_policies"))
    per_policy = (
        claims.where(F.col("claim_date").isNotNull())
        .groupBy("policy_id", F.trunc("claim_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_product = (
        per_policy.join(current, "policy_id")
        .groupBy("product_id", "month")
        .agg(F.sum("__n").cast("bigint").alias("claims"))
    )
    return (
        per_product.join(base, "product_id")
        .withColumn("claims_per_1000", ratio(F.col("claims") * F.lit(1000), F.col("current_policies")))
        .select("product_id", "month", "claims", F.col("current_policies").cast("bigint"), "claims_per_1000")
        .orderBy(F.asc_nulls_first("product_id"), "month")
    )
