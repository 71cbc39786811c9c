"""Cover periods against bills, payments and claims, with expected values worked out by hand."""

import datetime as dt

from strata.plans import cover
from strata.plans import entry_points as q

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _held(spark):
    """P lapses in February and returns in March; Q begins in February."""
    rows = [("P", JAN, "C", "R", 10.0, "A"), ("P", MAR, "C", "R", 12.0, "B"), ("Q", FEB, "D", "R", 5.0, None), ("Q", MAR, "D", "R", 5.0, None)]
    return spark.createDataFrame(rows, "policy_id string, snapshot_date date, customer_id string, product_id string, premium double, agent_id string")


CLAIM = "claim_id string, policy_id string, claim_date date, amount int, agent_id string"


def test_claims_outside_cover(spark):
    days = {"early": dt.date(2023, 12, 31), "in": dt.date(2024, 1, 31), "gap": FEB, "late": dt.date(2025, 1, 1), "undated": None}
    claims = [(f"{p}-{n}", p, day, 1, "A") for p in ("P", "Q", "none") for n, day in days.items()]
    got = {r.claim_id: (r.in_force_before, r.in_force_after) for r in cover.claims_outside_cover(_held(spark), spark.createDataFrame(claims * 2, CLAIM)).collect()}
    assert got == {
        "P-early": (None, JAN), "P-gap": (JAN, MAR), "P-undated": (None, None),
        "Q-early": (None, FEB), "Q-in": (None, FEB), "Q-undated": (None, None),
    } | {f"none-{n}": (None, None) for n in days}


def test_billing_reconciliation(spark):
    first, later = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2)
    bills = [
        ("1", "P", JAN, 99.0, first), ("1", "P", JAN, 10.0, later), ("1", "P", JAN, None, later),  # corrected
        ("2", "P", FEB, 10.0, first), ("3", "Q", FEB, 2.5, first), ("4", "Q", FEB, 2.5, first),
        ("5", "P", dt.date(2024, 3, 31), None, first), ("6", "Z", dt.date(2023, 12, 1), 1.004, first), ("7", None, JAN, 1.0, first),
    ]
    got = cover.billing_reconciliation(_held(spark), spark.createDataFrame(
        bills, "premium_txn_id string, policy_id string, snapshot_date date, premium_amount double, file_mtime timestamp"
    ))
    assert _rows(got) == sorted([
        (FEB, "P", "not due", None, 1, 10.0),
        (MAR, "P", "amount differs", 12.0, 1, None),
        (MAR, "Q", "not billed", 5.0, 0, None),
        (dt.date(2023, 12, 1), "Z", "not due", None, 1, 1.0),
    ], key=repr)


def test_policy_period_mart(spark):
    agents = spark.createDataFrame([("A", "West", JAN, FEB), ("A", "East", FEB, None), ("B", "North", JAN, MAR)], "agent_id string, region string, __START_AT date, __END_AT date")
    customers = spark.createDataFrame([("C", 7, FEB, None)], "customer_id string, income int, __START_AT date, __END_AT date")
    paid = [("1", "P", JAN, 1.005, True), ("1", "P", JAN, 1.005, True), ("2", "P", dt.date(2024, 1, 9), 2.0, True), ("3", "P", FEB, 4.0, True), ("4", "Q", MAR, 4.0, False)]
    premium = spark.createDataFrame(paid, "premium_txn_id string, policy_id string, snapshot_date date, premium_amount double, paid_flag boolean")
    claims = spark.createDataFrame([("1", "Q", dt.date(2024, 5, 1), 3, "A"), ("2", "Q", JAN, 9, "A")], CLAIM)
    assert _rows(cover.policy_period_mart(_held(spark), agents, customers, premium, claims)) == [
        (JAN, "P", "C", "R", "A", "West", None, 10.0, 2, 3.01, 0, None),
        (FEB, "Q", "D", "R", None, None, None, 5.0, 0, None, 0, None),
        (MAR, "P", "C", "R", "B", None, 7, 12.0, 0, None, 0, None),
        (MAR, "Q", "D", "R", None, None, None, 5.0, 0, None, 1, 3),
    ]


def test_findings_on_delivered_tables(spark, small):
    claims = q.silver_claims_fact(spark, small).distinct()
    outside = q.claims_outside_cover(spark, small)
    assert 0 < outside.count() < claims.count() and outside.select(*claims.columns).exceptAll(claims).isEmpty()
    mart = q.policy_period_mart(spark, small)
    assert mart.count() == mart.select("snapshot_date", "policy_id").distinct().count() > 0
    assert {r.finding for r in q.billing_reconciliation(spark, small).select("finding").distinct().collect()} == {"not billed", "not due", "amount differs"}
