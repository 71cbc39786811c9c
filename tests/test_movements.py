"""Analyses over time with expected values worked out by hand."""

import datetime as dt

from strata.plans import jobs, movements
from strata.plans import entry_points as q


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_premium_movement(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    listed = [("kept", jan), ("kept", feb), ("moved", jan), ("moved", feb), ("gone", jan), ("fresh", feb), ("fresh", feb)]
    versions = [
        ("kept", "A", 10.0, jan, feb), ("kept", "A", 12.5, feb, None),
        ("moved", "A", 20.0, jan, feb), ("moved", "B", 21.0, feb, None),
        ("gone", "A", 5.0, jan, None), ("fresh", "B", 7.0, feb, None),
    ]
    got = movements.premium_movement_by_agent(
        spark.createDataFrame(listed, "policy_id string, snapshot_date date"),
        spark.createDataFrame(versions, "policy_id string, agent_id string, premium double, __START_AT date, __END_AT date"),
    )
    assert got.columns[2:] == ["opening", "new_premium", "moved_in", "repriced", "moved_out", "lapsed", "closing"]
    assert _rows(got) == [
        (feb, "A", 35.0, 0.0, 0.0, 2.5, 20.0, 5.0, 12.5),
        (feb, "B", 0.0, 7.0, 20.0, 1.0, 0.0, 0.0, 28.0),
    ]


def test_claims_development(spark):
    loss, jan, mar = dt.date(2024, 1, 31), dt.datetime(2024, 1, 31), dt.datetime(2024, 3, 1)
    claims = [
        ("1", "P", loss, 100, "A", False, mar), ("1", "P", loss, 100, "A", False, jan),
        ("2", "P", loss, 50, "A", False, mar), ("3", "P", loss, 9, "A", True, mar),
    ]
    got = movements.claims_development(spark.createDataFrame(
        claims, "claim_id string, policy_id string, claim_date date, amount int, agent_id string, is_quarantined boolean, file_mtime timestamp"
    ))
    first = dt.date(2024, 1, 1)
    assert _rows(got) == [(first, 0, 1, 100, 1, 100), (first, 2, 1, 50, 2, 150)]


def test_orphan_keys(spark):
    def table(rows, columns):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))

    tables = {
        "dim_agents": table([("A",)], "agent_id"),
        "dim_customers": table([("C",)], "customer_id"),
        "dim_products": table([("R",)], "product_id"),
        "dim_policies": table([("P", "A", "C", "r"), ("Q", "B", "C", "R")], "policy_id agent_id customer_id product_id"),
        "fact_claims": table([("P", "A"), ("", "A"), ("", None)], "policy_id agent_id"),
        "fact_premium_transactions": table([(None, None), ("Q", "A")], "policy_id agent_id"),
    }
    arrived = {n: tables[n] for n in ("dim_customers", "dim_policies")} | {"dim_agents": table([("A",), ("B",)], "agent_id")}
    assert _rows(movements.orphan_keys(tables, arrived)) == [
        ("dim_policies", "agent_id", "B", 1, True),
        ("dim_policies", "product_id", "r", 1, False),
        ("fact_claims", "policy_id", "", 2, False),
    ]


def test_quality_log_keeps_earlier_loads(spark, small):
    layout = jobs.run_layout(spark, "test-quality")
    w = jobs.Warehouse(spark, small)
    once = _rows(jobs.log_quality(w, layout))
    assert _rows(jobs.log_quality(w, layout)) == once
    total = {}
    for _, table, rule, _, passed, failed in once:
        a, b = total.get((table, rule), (0, 0))
        total[table, rule] = (a + passed, b + failed)
    assert total == {(r.table_name, r.expectation_name): (r.passed, r.failed) for r in q.expectation_metrics(spark, small).collect()}


def test_outsiders_lose_rows_of_gold_views(spark, small):
    got = {r.view_name: r for r in jobs.gold_access_audit(spark, small).collect()}
    assert len(got) == 9
    incomes = got["customer_income_distribution"]
    assert incomes.changed_rows == incomes.member_rows > 0
    assert got["agent_performance_view"].non_member_rows < got["agent_performance_view"].member_rows
    assert got["daily_premium_trend"].changed_rows == 0
