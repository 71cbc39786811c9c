"""Every gold query as a member and as a non-member reader."""

import pytest

from strata.plans import gold, governance
from strata.plans.warehouse import Warehouse

GOLD = {
    "agent_performance": lambda a, c, w: gold.agent_performance(a, w.policies, w.premium, w.claims),
    "agent_language_distribution": lambda a, c, w: gold.agent_language_distribution(a),
    "customer_income_distribution": lambda a, c, w: gold.customer_income_distribution(c),
    "agents_with_flagged_payments": lambda a, c, w: gold.agents_with_flagged_payments(w.premium, a),
    "coverage_distribution": lambda a, c, w: gold.coverage_distribution(w.policies),
    "daily_premium_trend": lambda a, c, w: gold.daily_premium_trend(w.premium),
    "claim_ratio_per_product": lambda a, c, w: gold.claim_ratio_per_product(w.claims, w.premium, w.policies, w.products),
    "daily_premium_by_region": lambda a, c, w: gold.daily_premium_by_region(w.premium, a),
    "top_customers_by_premium": lambda a, c, w: gold.top_customers_by_premium(w.premium, w.policies, c),
}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def warehouse(spark, small):
    return Warehouse(spark, small)


@pytest.mark.parametrize("name", sorted(GOLD))
def test_member_sees_unmasked_result(warehouse, name):
    w = warehouse
    a = governance.governed_agents(w.agents, groups=["viewers"])
    c = governance.governed_customers(w.customers, groups=["viewers"])
    assert _rows(GOLD[name](a, c, w)) == _rows(GOLD[name](w.agents, w.customers, w))


@pytest.mark.parametrize("name", sorted(GOLD))
def test_non_member_result_is_restricted(warehouse, name):
    w = warehouse
    a = governance.governed_agents(w.agents, groups=["analysts"])
    c = governance.governed_customers(w.customers, groups=["analysts"])
    rows = GOLD[name](a, c, w).collect()
    if name == "customer_income_distribution":
        assert {r.income_level for r in rows} <= {"low"}
    if name == "daily_premium_by_region":
        assert {r.region for r in rows} <= {"West"}
    if name == "agent_performance":
        west = {r.agent_id for r in w.agents.where("region = 'West'").collect()}
        assert {r.agent_id for r in rows} <= west


def test_null_id_filter_reaches_the_scan(spark, small):
    plan = Warehouse(spark, small).claims._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(claim_id)]" in plan
    assert "ReadSchema: struct<claim_id:string,policy_id:string,claim_date:string,amount:string,agent_id:string>" in plan
