"""Quality routing: flags, good and bad subsets and metrics."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.quality import (
    FLAG,
    Rule,
    all_rules,
    bad_records,
    expectation_metrics,
    good_records,
    joined_rule_text,
    quarantine_flag,
    strict_flag,
)

POLICY_RULES = [
    Rule("valid_policy_id", "policy_id IS NOT NULL"),
    Rule("valid_agent_id", "agent_id IS NOT NULL"),
    Rule("positive_premium", "premium > 0"),
]

PREMIUM_RULES = [
    Rule("valid_premium_txn_id", "premium_txn_id IS NOT NULL"),
    Rule("valid_policy_id", "policy_id IS NOT NULL"),
    Rule("valid_agent_id", "agent_id IS NOT NULL"),
    Rule("positive_premium_amount", "premium_amount > 0"),
    Rule("valid_due_date", "due_date IS NOT NULL"),
    Rule("valid_paid_flag", "paid_flag IS NOT NULL"),
    Rule("valid_payment_date", "paid_flag = FALSE OR (paid_flag = TRUE AND payment_date IS NOT NULL)"),
    Rule("valid_snap_date", "snapshot_date IS NOT NULL"),
]


def test_null_rule_gives_null_flag(spark):
    df = spark.createDataFrame(
        [("p1", "a", 10.0), ("p2", "a", 0.0), ("p3", "a", None), ("p4", None, None)],
        "policy_id string, agent_id string, premium double",
    )
    flagged = quarantine_flag(df, all_rules(POLICY_RULES))
    got = {r["policy_id"]: r[FLAG] for r in flagged.collect()}
    assert got == {"p1": False, "p2": True, "p3": None, "p4": True}
    assert [r.policy_id for r in good_records(flagged).collect()] == ["p1"]
    assert sorted(r.policy_id for r in bad_records(flagged).collect()) == ["p2", "p4"]
    routed = quarantine_flag(df, all_rules(POLICY_RULES), null_policy="quarantine")
    assert {r["policy_id"]: r[FLAG] for r in routed.collect()}["p3"] is True


def _premium(spark, rows):
    return spark.createDataFrame(
        rows,
        "premium_txn_id string, policy_id string, agent_id string, premium_amount double, due_date date, "
        "paid_flag boolean, payment_date date, snapshot_date date",
    )


def test_premium_routing_precedence(spark):
    d = dt.date(2024, 1, 5)
    df = _premium(
        spark,
        [
            ("paid_no_date", "p", "a", 10.0, d, True, None, d),
            ("unpaid_no_date", "p", "a", 10.0, d, False, None, d),
            ("paid_negative", "p", "a", -5.0, d, True, d, d),
            ("unpaid_no_snapshot", "p", "a", 10.0, d, False, None, None),
            ("unpaid_negative", "p", "a", -5.0, d, False, None, d),
            ("unpaid_null_agent", "p", None, 10.0, d, False, None, d),
        ],
    )
    joined = {r.premium_txn_id: r[FLAG] for r in quarantine_flag(df, joined_rule_text(PREMIUM_RULES)).collect()}
    assert joined == {
        "paid_no_date": True,
        "unpaid_no_date": False,
        "paid_negative": False,
        "unpaid_no_snapshot": False,
        "unpaid_negative": True,
        "unpaid_null_agent": True,
    }
    strict = {r.premium_txn_id: r[FLAG] for r in strict_flag(df, PREMIUM_RULES).collect()}
    assert strict["paid_negative"] is True and strict["unpaid_no_snapshot"] is True
    assert strict["unpaid_no_date"] is False


def test_metrics_add_up(spark):
    df = spark.createDataFrame(
        [("p1", "a", 10.0), ("p2", None, 0.0), ("p3", "a", None), (None, None, None)],
        "policy_id string, agent_id string, premium double",
    )
    m = {r.expectation_name: (r.passed, r.failed) for r in expectation_metrics(df, POLICY_RULES).collect()}
    assert m == {"valid_policy_id": (3, 1), "valid_agent_id": (2, 2), "positive_premium": (1, 3)}
    assert all(p + f == 4 for p, f in m.values())


def test_flag_is_one_projection(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("policy_id"), F.lit("a").alias("agent_id"), F.lit(1.0).alias("premium"))
    plan = quarantine_flag(df, all_rules(POLICY_RULES))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
