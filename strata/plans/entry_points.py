"""Runnable queries: each takes a SparkSession and the folder of delivered
feed tables and returns a DataFrame (nothing is collected).

These are thin bindings of :class:`~strata.plans.warehouse.Warehouse` layers
to the gold, report, governance and audit functions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.history import latest_per_key
from strata.operators.quality import FLAG
from strata.plans import audits, cover, gold, governance, movements, reports
from strata.plans.bronze import bronze_counts, bronze_output_columns
from strata.plans.config import rules_per_target
from strata.plans.feeds import FEEDS, RULE_TABLES, SNAPSHOT_FEEDS
from strata.plans.silver import CLEAN_COLUMNS
from strata.plans.warehouse import Warehouse

def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# -- bronze --------------------------------------------------------------
def _bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    return _w(spark, root).bronze(name).select(*bronze_output_columns(name))


def bronze_agents(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "agents")


def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "customers")


def bronze_policies(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "policies")


def bronze_products(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "products")


def bronze_claims(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "claims")


def bronze_premium(spark: SparkSession, root: str) -> DataFrame:
    return _bronze(spark, root, "premium")


def bronze_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows per feed and snapshot date, computed without writing."""
    w = _w(spark, root)
    return bronze_counts({n: w.bronze(n) for n in FEEDS})


# -- silver flagged, good and bad ------------------------------------------
def _flagged(spark, root, name):
    return _w(spark, root).flagged(name).select(*CLEAN_COLUMNS[name], FLAG)


def _bad(spark, root, name):
    return _w(spark, root).bad(name).select(*CLEAN_COLUMNS[name])


def agents_flagged(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root, "agents")


def customers_flagged(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root, "customers")


def policies_flagged(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root, "policies")


def claims_flagged(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root, "claims")


def premium_flagged(spark: SparkSession, root: str) -> DataFrame:
    return _flagged(spark, root, "premium")


def premium_quality_strict(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).flagged("premium", strict=True).select(*CLEAN_COLUMNS["premium"], FLAG)


def agents_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _bad(spark, root, "agents")


def customers_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _bad(spark, root, "customers")


def policies_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _bad(spark, root, "policies")


def claims_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _bad(spark, root, "claims")


def premium_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _bad(spark, root, "premium")


# -- silver targets --------------------------------------------------------
def silver_agents_history(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).agents


def silver_customers_history(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).customers


def silver_policies_history(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).policies


def silver_products_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).products


def silver_claims_fact(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).claims


def silver_premium_fact(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).premium


def products_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 products: the row of the latest landing per product id."""
    clean = _w(spark, root).clean("products", keep_lineage=True)
    latest = latest_per_key(
        clean.select("product_id", "product_name", "category", "sub_product", "file_mtime", "source_file"),
        ["product_id"],
        ["file_mtime", "source_file", "product_name", "category", "sub_product"],
    )
    return latest.select(*CLEAN_COLUMNS["products"])


def premium_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction id from its latest file (a later correction
    overwrites an earlier row)."""
    w = _w(spark, root)
    good = w.flagged("premium", keep_lineage=True).where(~F.col(FLAG)).drop(FLAG)
    cols = list(CLEAN_COLUMNS["premium"]) + ["source_file"]
    # Ties inside one file fall back to the row's own values, so the survivor
    # is the same on every run.
    order = ["file_mtime", "source_file"] + [c for c in CLEAN_COLUMNS["premium"] if c != "premium_txn_id"]
    latest = latest_per_key(good, ["premium_txn_id"], order)
    return latest.select(*cols)


# -- quality audits ----------------------------------------------------------
def _flagged_sets(w: Warehouse) -> dict[str, DataFrame]:
    return {n: w.flagged(n) for n in RULE_TABLES}


def expectation_metrics(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    flagged = _flagged_sets(w)
    return audits.quality_metrics(flagged, {RULE_TABLES[n]: w.rule_list(n) for n in RULE_TABLES}).select(
        "table_name", "expectation_name", "passed", "failed"
    )


def rule_catalogue_validation(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    from strata.operators.quality import rules_from_table

    tables = [r[0] for r in w.rules.select("table_name").distinct().collect()]
    by_rule_table = {RULE_TABLES[n]: w.flagged(n) for n in RULE_TABLES}
    rules = {t: rules_from_table(w.rules, t) for t in sorted(tables) if t in by_rule_table}
    return audits.rule_catalogue_validation(by_rule_table, rules)


def unrouted_rows(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return audits.unrouted_rows(_flagged_sets(w), {n: w.feed(n) for n in RULE_TABLES})


def parse_failure_report(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return audits.parse_failure_report({n: w.feed(n) for n in audits.TYPED_COLUMNS})


def snapshot_date_from_path(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return audits.snapshot_date_from_path({n: w.feed(n) for n in SNAPSHOT_FEEDS})


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return audits.late_arrival_report({n: w.feed(n) for n in SNAPSHOT_FEEDS})


def duplicate_fact_report(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return audits.duplicate_fact_report({n: w.feed(n) for n in ("claims", "premium")})


def dimension_change_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return audits.dimension_change_counts(
        {"agents": w.agents, "customers": w.customers, "policies": w.policies},
        {"agents": "agent_id", "customers": "customer_id", "policies": "policy_id"},
    )


def refresh_date(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return reports.refresh_date({n: w.feed(n) for n in FEEDS})


def payment_count_p95(spark: SparkSession, root: str) -> DataFrame:
    return audits.payment_count_p95(_w(spark, root).premium)


def config_tables_load(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return rules_per_target(w.registry, w.rules)


# -- gold ------------------------------------------------------------------
def agent_performance(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.agent_performance(w.agents, w.policies, w.premium, w.claims)


def agent_performance_true_totals(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.agent_performance(w.agents, w.policies, w.premium, w.claims, fanout=False)


def agent_language_distribution(spark: SparkSession, root: str) -> DataFrame:
    return gold.agent_language_distribution(_w(spark, root).agents)


def customer_income_distribution(spark: SparkSession, root: str) -> DataFrame:
    return gold.customer_income_distribution(_w(spark, root).customers)


def agents_with_flagged_payments(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.agents_with_flagged_payments(w.premium, w.agents)


def agents_flagged_per_day(spark: SparkSession, root: str) -> DataFrame:
    return gold.agents_flagged_per_day(_w(spark, root).premium)


def coverage_distribution(spark: SparkSession, root: str) -> DataFrame:
    return gold.coverage_distribution(_w(spark, root).policies)


def daily_premium_trend(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_premium_trend(_w(spark, root).premium)


def claim_ratio_per_product(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.claim_ratio_per_product(w.claims, w.premium, w.policies, w.products)


def daily_premium_by_region(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.daily_premium_by_region(w.premium, w.agents)


def daily_premium_by_region_half_open(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.daily_premium_by_region(w.premium, w.agents, closed="left")


def top_customers_by_premium(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.top_customers_by_premium(w.premium, w.policies, w.customers)


def top_customers_paid_top_k(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.top_customers_by_premium(w.premium, w.policies, w.customers, paid_only=True, k=10)


def loss_ratio_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.loss_ratio_by_region_month(w.premium, w.claims, w.agents)


def customer_policy_summary(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.customer_policy_summary(w.customers, w.policies, w.premium, w.claims)


def premium_with_policy_version(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return gold.premium_with_policy_version(w.premium, w.policies)


def unpaid_premium_by_agent(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2024, 7, 1)) -> DataFrame:
    return gold.unpaid_premium_by_agent(premium_upsert_latest(spark, root), as_of)


def agent_premium_last_month(spark: SparkSession, root: str) -> DataFrame:
    return gold.agent_premium_for_month(_w(spark, root).premium)


# -- reports ---------------------------------------------------------------
def premium_region_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.premium_region_pivot(daily_premium_by_region(spark, root))


def agents_by_premium_tier(spark: SparkSession, root: str) -> DataFrame:
    return reports.agents_by_premium_tier(agent_performance(spark, root))


def claims_by_sub_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.claims_by_sub_product(claim_ratio_per_product(spark, root))


def customers_by_income_level(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_by_income_level(customer_income_distribution(spark, root))


def top_agents(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_agents(agent_performance(spark, root))


# -- governance ------------------------------------------------------------
def governed_agents_non_member(spark: SparkSession, root: str) -> DataFrame:
    return governance.governed_agents(_w(spark, root).agents, groups=())


def governed_customers_non_member(spark: SparkSession, root: str) -> DataFrame:
    return governance.governed_customers(_w(spark, root).customers, groups=())


def income_distribution_as_non_member(spark: SparkSession, root: str) -> DataFrame:
    return gold.customer_income_distribution(governance.governed_customers(_w(spark, root).customers, groups=()))


def agent_performance_as_non_member(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    agents = governance.governed_agents(w.agents, groups=())
    return gold.agent_performance(agents, w.policies, w.premium, w.claims)


# -- volume generators and exports -------------------------------------------
SNAPSHOT_MONTHS = (_dt.date(2024, 1, 1), _dt.date(2024, 2, 1), _dt.date(2024, 3, 1))
BILLING_MONTHS = tuple(_dt.date(2024, m, 1) for m in range(1, 7))


def expand_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Current policies expanded into dated snapshots with new and changed keys."""
    from strata.operators.generate import expand_snapshots as expand

    base = _w(spark, root).current("policies").drop("__START_AT", "__END_AT")
    return expand(base, "policy_id", SNAPSHOT_MONTHS, "premium")


def inject_dirty_values(spark: SparkSession, root: str) -> DataFrame:
    """Customer feed rows with names, email and address degraded."""
    from strata.operators.generate import inject_dirty_values as inject

    feed = _w(spark, root).feed("customers")
    return inject(feed, "customer_id", ["first_name", "last_name", "email", "address"])


def billing_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Monthly premium transactions of the current policies at their latest premium."""
    from strata.operators.generate import billing_schedule as schedule

    return schedule(_w(spark, root).current("policies"), BILLING_MONTHS)


def export_dated_csv(spark: SparkSession, root: str) -> DataFrame:
    """Good policy rows exported as dated header CSV and read back."""
    from strata.functions import parse_double, path_date
    from strata.sources.landing import csv_glob_scan
    from strata.sources.tables import export_dated_csv as export
    from strata.sources.tables import new_run_dir

    good = _w(spark, root).good("policies").select(*CLEAN_COLUMNS["policies"])
    out = good.withColumn("coverages", F.to_json("coverages"))
    target = new_run_dir(spark, "export")
    export(out, target, "snapshot_date", "policies")
    cols = ["policy_id", "customer_id", "product_id", "premium", "agent_id", "coverages"]
    back = csv_glob_scan(spark, f"{target}/policies", cols, multiline=True)
    return back.select(
        "policy_id", "customer_id", "product_id", parse_double("premium").alias("premium"),
        path_date("source_file").alias("snapshot_date"), "agent_id", "coverages",
    )


def compact_and_cluster(spark: SparkSession, root: str) -> DataFrame:
    """The premium fact rewritten into at most 8 range-partitioned, sorted files."""
    from strata.plans.jobs import compact_premium_fact

    return compact_premium_fact(spark, root, n_files=8)


# -- further analyses -------------------------------------------------------
def premium_collection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Billed and collected premium per billing month and agent region."""
    return gold.premium_collection_rate(premium_upsert_latest(spark, root), _w(spark, root).agents)


def policy_lapse_report(spark: SparkSession, root: str) -> DataFrame:
    """Policies lapsing per drop date, product and agent."""
    w = _w(spark, root)
    return gold.policy_lapse_report(w.good("policies"), w.policies)


def claim_frequency_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Claims per thousand current policies per product and month."""
    w = _w(spark, root)
    return gold.claim_frequency_by_product(w.claims, w.policies)


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys of facts and policies that have no dimension row."""
    w = _w(spark, root)
    arrived = {f"dim_{name}": w.flagged(name) for name in ("agents", "customers", "policies")}
    return movements.orphan_keys(w.silver_tables(), arrived)


def claims_development(spark: SparkSession, root: str) -> DataFrame:
    """Claims by month of loss and delay of the report."""
    return movements.claims_development(_w(spark, root).flagged("claims", keep_lineage=True))


def premium_movement_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """New, lapsed, transferred and repriced premium per agent and snapshot."""
    w = _w(spark, root)
    return movements.premium_movement_by_agent(w.flagged("policies"), w.policies)


def _in_force(w: Warehouse) -> DataFrame:
    return movements.in_force(w.flagged("policies"), w.policies)


def policy_period_mart(spark: SparkSession, root: str) -> DataFrame:
    """Policies in force per snapshot with customer, agent, region, payments and claims."""
    w = _w(spark, root)
    return cover.policy_period_mart(_in_force(w), w.agents, w.customers, w.premium, w.claims)


def billing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unfounded and wrong bills per month and policy."""
    w = _w(spark, root)
    return cover.billing_reconciliation(_in_force(w), w.flagged("premium", keep_lineage=True))


def claims_outside_cover(spark: SparkSession, root: str) -> DataFrame:
    """Claims for days on which their policy wasn't in force."""
    w = _w(spark, root)
    return cover.claims_outside_cover(_in_force(w), w.claims)
