"""Gold and report functions on small hand-built tables."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from strata.operators.aggregate import nearest_rank_quantiles, ratio, relative_change
from strata.operators.temporal import join_point_in_time
from strata.plans import gold, governance, reports

AGENTS = "agent_id string, email string, region string, first_name string, last_name string, languages array<string>, __START_AT date, __END_AT date"
POLICIES = "policy_id string, customer_id string, product_id string, agent_id string, coverages array<string>, __START_AT date, __END_AT date"
PREMIUM = "premium_txn_id string, policy_id string, premium_amount double, paid_flag boolean, payment_date date, snapshot_date date, agent_id string"
CLAIMS = "claim_id string, policy_id string, amount int, claim_date date, agent_id string"
D1 = dt.date(2024, 1, 1)


def _perf_inputs(spark):
    agents = spark.createDataFrame([("a1", "e", "West", "Ann", "Lee", ["en"], D1, None)], AGENTS)
    policies = spark.createDataFrame([("p1", "c1", "x", "a1", ["fire"], D1, None)], POLICIES)
    premium = spark.createDataFrame(
        [("t1", "p1", 10.0, True, D1, D1, "a1"), ("t2", "p1", 20.0, False, None, D1, "a1")], PREMIUM
    )
    claims = spark.createDataFrame(
        [("c1", "p1", 1, D1, "a1"), ("c2", "p1", 2, D1, "a1"), ("c3", "p1", 3, D1, "a1")], CLAIMS
    )
    return agents, policies, premium, claims


def test_agent_performance_fanout_example(spark):
    a, p, pr, c = _perf_inputs(spark)
    r = gold.agent_performance(a, p, pr, c).collect()[0]
    assert (r.num_policies, r.total_premium, r.num_claims, r.total_claim_amount) == (1, 90.0, 3, 12)
    r = gold.agent_performance(a, p, pr, c, fanout=False).collect()[0]
    assert (r.total_premium, r.total_claim_amount) == (30.0, 6)


def test_agent_performance_matches_brute_force_join(spark):
    rnd = random.Random(7)
    agents = [(f"a{i % 3}", "e", "W", f"n{i % 2}", "l", None, D1, None) for i in range(5)]
    policies = [(f"p{i % 6}", "c", "x", f"a{i % 4}", None, D1, None) for i in range(9)]
    premium = [(f"t{i}", f"p{rnd.randrange(8)}", float(rnd.randrange(1, 50)), True, D1, D1, "a") for i in range(25)]
    claims = [(f"c{i % 9}", f"p{rnd.randrange(8)}", rnd.randrange(1, 9), D1, "a") for i in range(14)]
    A, P, PR, C = (spark.createDataFrame(x, s) for x, s in ((agents, AGENTS), (policies, POLICIES), (premium, PREMIUM), (claims, CLAIMS)))
    got = {(r.agent_id, r.first_name, r.last_name): tuple(r)[3:] for r in gold.agent_performance(A, P, PR, C).collect()}
    a = A.select("agent_id", "first_name", "last_name")
    p = P.select(F.col("agent_id").alias("p_agent"), F.col("policy_id").alias("pid"))
    pr = PR.select(F.col("policy_id").alias("pr_pid"), "premium_amount")
    c = C.select(F.col("policy_id").alias("c_pid"), "claim_id", "amount")
    j = (
        a.join(p, a.agent_id == p.p_agent, "left")
        .join(pr, F.col("pid") == F.col("pr_pid"), "left")
        .join(c, F.col("pid") == F.col("c_pid"), "left")
        .groupBy("agent_id", "first_name", "last_name")
        .agg(
            F.count_distinct("pid"), F.round(F.sum("premium_amount"), 2),
            F.count_distinct("claim_id"), F.sum("amount"),
        )
    )
    want = {(r[0], r[1], r[2]): tuple(r)[3:] for r in j.collect()}
    assert got == want


def test_income_bands(spark):
    df = spark.createDataFrame(
        [(f"f{i}", "l", "e", "a", inc, D1, None) for i, inc in enumerate([249999, 250000, 1000000, None])],
        "first_name string, last_name string, email string, address string, income int, __START_AT date, __END_AT date",
    )
    got = {r.first_name: r.income_level for r in gold.customer_income_distribution(df).collect()}
    assert got == {"f0": "low", "f1": "medium", "f2": "high", "f3": "high"}


def test_daily_trend_example(spark):
    rows = [(f"t{i}", "p", amt, True, dt.date(2024, 1, day), D1, "a") for i, (amt, day) in enumerate([(100.0, 1), (150.0, 2), (75.0, 5)])]
    out = gold.daily_premium_trend(spark.createDataFrame(rows, PREMIUM)).collect()
    assert [r.payment_ratio_act_day_vs_prev_day for r in out] == [None, 0.5, -0.5]


def test_point_in_time_closed_and_half_open(spark):
    fact = spark.createDataFrame([("k", dt.date(2024, 1, 3))], "agent_id string, at date")
    dim = spark.createDataFrame(
        [("k", "A", dt.date(2024, 1, 1), dt.date(2024, 1, 3)), ("k", "B", dt.date(2024, 1, 3), None)],
        "agent_id string, region string, __START_AT date, __END_AT date",
    )
    assert join_point_in_time(fact, dim, ["agent_id"], "at", closed="both").count() == 2
    assert [r.region for r in join_point_in_time(fact, dim, ["agent_id"], "at", closed="left").collect()] == ["B"]


def test_nearest_rank_quantiles_brute_force(spark):
    rnd = random.Random(3)
    for n in (1, 2, 5, 20, 101):
        vals = [rnd.randrange(0, 30) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals], "v int")
        got = list(nearest_rank_quantiles(df, "v", [0.25, 0.5, 0.75, 0.95]).first())
        s = sorted(vals)
        want = [s[max(1, math.ceil(p * n - 1e-9)) - 1] for p in (0.25, 0.5, 0.75, 0.95)]
        assert got == want, (n, vals)


def test_exact_ratios(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.25, 10.0), (5.0, 0.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.33, 0.13, None, None]
    # 10779.75 / 12697.75 = 0.848949...: a quotient kept to 6 places would round twice to 0.8490.
    df = spark.createDataFrame([(10779.75, 12697.75)], "a double, b double")
    assert df.select(ratio("a", "b", 4)).first()[0] == 0.8489
    df = spark.createDataFrame([(150.0, 100.0), (75.0, 150.0)], "a double, b double")
    assert [r[0] for r in df.select(relative_change("a", "b")).collect()] == [0.5, -0.5]


def test_governance_non_member(spark):
    agents = spark.createDataFrame(
        [("a1", "x@y", "West", "A", "B", None, D1, None), ("a2", None, "West", "A", "B", None, D1, None),
         ("a3", "z@y", "East", "A", "B", None, D1, None), ("a4", "w@y", None, "A", "B", None, D1, None)],
        AGENTS,
    )
    out = governance.governed_agents(agents, groups=()).collect()
    assert [(r.agent_id, r.email) for r in out] == [("a1", governance.REDACTED), ("a2", governance.REDACTED)]
    assert governance.governed_agents(agents, groups=["viewers"]).count() == 4
    cust = spark.createDataFrame([("c1", 5), ("c2", None)], "customer_id string, income int")
    masked = governance.governed_customers(cust, groups=())
    assert [r.income for r in masked.collect()] == [-1, -1]
    assert dict(masked.dtypes)["income"] == "int"


def test_top_agents_ranks(spark):
    perf = spark.createDataFrame(
        [("a1", "x", "y", 5.0), ("a2", "x", "y", None), ("a0", "x", "y", 5.0), ("a3", "x", "y", 9.0)],
        "agent_id string, first_name string, last_name string, total_premium double",
    )
    out = [(r.agent_id, r.rank) for r in reports.top_agents(perf, 3).collect()]
    assert out == [("a3", 1), ("a0", 2), ("a1", 3)]


def test_global_row_number_matches_sort(spark):
    from strata.operators.aggregate import global_row_number

    rnd = random.Random(11)
    rows = [(f"n{i:03d}", rnd.randrange(0, 7)) for i in range(200)] + [(None, 3)]
    df = spark.createDataFrame(rows, "name string, c int")
    out = global_row_number(df, [F.desc("c"), F.asc_nulls_last("name")], "pos").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    got = [(r.name, r.c) for r in sorted(out, key=lambda r: r.pos)]
    assert got == want and sorted(r.pos for r in out) == list(range(1, 202))
