"""The insurance warehouse over the smallest delivered tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.operators.quality import FLAG
from strata.plans import entry_points as q
from strata.plans import jobs
from strata.plans.oracle_sql import ORACLE_SQL
from strata.plans.warehouse import Warehouse

FEED_TABLES = ["agent_feed", "customer_feed", "policy_feed", "product_feed", "claim_feed", "premium_feed", "table_registry", "quality_rules"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_routes_add_up(spark, small):
    w = Warehouse(spark, small)
    for name in ("agents", "customers", "policies", "claims", "premium"):
        f = w.flagged(name)
        n = f.count()
        parts = f.groupBy(FLAG).count().collect()
        assert sum(r["count"] for r in parts) == n
        assert w.good(name).count() + w.bad(name).count() + f.where(F.col(FLAG).isNull()).count() == n


def test_history_invariants(spark, small):
    w = Warehouse(spark, small)
    for name, key in (("agents", "agent_id"), ("customers", "customer_id"), ("policies", "policy_id")):
        h = w.history(name)
        assert h.where(F.col("__END_AT").isNull()).groupBy(key).count().where("count > 1").count() == 0
        assert h.where(F.col("__END_AT") <= F.col("__START_AT")).count() == 0
        assert h.select(key).distinct().count() == w.good(name).select(key).distinct().count()


def test_published_views_equal_dataframe_queries(spark, small):
    layout = jobs.run_layout(spark, "test-gold")
    copies = jobs.promote(spark, layout, Warehouse(spark, small).silver_tables())
    jobs.register_tables(spark, layout, "governed", {n: layout.path("governed", n) for n in copies})
    jobs.publish_secure_views(spark, layout)
    status = {r.view_name: r.created for r in jobs.publish_views(spark, layout).collect()}
    assert all(status.values()), status
    db = layout.database("gold")
    pairs = {
        "agent_performance_view": q.agent_performance,
        "agent_language_distribution": q.agent_language_distribution,
        "customer_income_distribution": q.customer_income_distribution,
        "agents_with_flagged_payments": q.agents_with_flagged_payments,
        "coverage_distribution": q.coverage_distribution,
        "daily_premium_trend": q.daily_premium_trend,
        "claim_ratio_per_product": q.claim_ratio_per_product,
        "daily_premium_by_region": q.daily_premium_by_region,
        "top_customers_by_premium": q.top_customers_by_premium,
    }
    for view, fn in pairs.items():
        assert _rows(spark.table(f"{db}.{view}")) == _rows(fn(spark, small)), view


def test_publish_reports_failure_and_continues(spark, small):
    layout = jobs.run_layout(spark, "test-fail")
    views = {"broken": ("SELECT no_such_column FROM {agents}", "x"), "ok": ("SELECT 1 AS one", "y")}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layout.database('governed')} LOCATION '{layout.folder('governed')}.db'")
    status = {r.view_name: r.created for r in jobs.publish_views(spark, layout, views).collect()}
    assert status == {"broken": False, "ok": True}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_oracle_sql(spark, small, name):
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    want = sorted((tuple(r) for r in con.execute(ORACLE_SQL[name]).fetchall()), key=repr)
    got = _rows(getattr(q, name)(spark, small))
    assert got == want


def test_filters_reach_the_scan(spark, small):
    plan = q.silver_premium_fact(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan or "FileScan" in plan
    paid = q.daily_premium_by_region(spark, small)
    text = paid._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_stream_free_queries_have_no_python(spark, small):
    for fn in (q.agent_performance, q.customers_flagged, q.agents_flagged, q.top_customers_by_premium):
        text = fn(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "CartesianProduct" not in text


def test_export_round_trip(spark, small):
    back = q.export_dated_csv(spark, small)
    good = Warehouse(spark, small).good("policies").select(
        "policy_id", "customer_id", "product_id", "premium", "snapshot_date", "agent_id", F.to_json("coverages").alias("coverages")
    )
    assert back.exceptAll(good).count() == 0 and good.exceptAll(back).count() == 0


def test_refresh_rerun_changes_nothing(spark, small):
    a = _rows(jobs.warehouse_daily_refresh(spark, small, "dev"))
    b = _rows(jobs.warehouse_daily_refresh(spark, small, "dev"))
    assert a == b
    prod = _rows(jobs.warehouse_daily_refresh(spark, small, "prod"))
    assert [r[1:] for r in prod] == [r[1:] for r in a]


def test_compaction_bounds_files(spark, small):
    from strata.sources import fs
    from strata.sources.tables import compact_and_cluster, new_run_dir

    path = new_run_dir(spark, "test-compact")
    w = Warehouse(spark, small)
    out = compact_and_cluster(w.premium, path, "premium_txn_id", 3)
    files = fs.data_files(spark, path)
    assert 1 <= len(files) <= 3
    ranges = [spark.read.parquet(f).agg(F.min("premium_txn_id"), F.max("premium_txn_id")).first() for f in files]
    ranges = sorted((r[0], r[1]) for r in ranges if r[0] is not None)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert out.exceptAll(w.premium).count() == 0 and w.premium.exceptAll(out).count() == 0


def test_secure_views_follow_membership(spark, small):
    layout = jobs.run_layout(spark, "test-secure")
    copies = jobs.promote(spark, layout, Warehouse(spark, small).silver_tables())
    jobs.register_tables(spark, layout, "governed", {n: layout.path("governed", n) for n in copies})
    me = spark.sql("SELECT current_user()").first()[0]
    db = layout.database("governed")
    agents = spark.table(f"{db}.dim_agents_mask")

    jobs.publish_secure_views(spark, layout, spark.createDataFrame([(me, "analysts")], jobs.MEMBERS_SCHEMA))
    outside = spark.table(f"{db}.dim_agents_secure")
    assert _rows(outside) == _rows(
        agents.where("region = 'West'").withColumn("email", F.lit("*** REDACTED ***")).select(*agents.columns)
    )
    assert spark.table(f"{db}.dim_customers_secure").where("income <> -1").count() == 0

    jobs.publish_secure_views(spark, layout, spark.createDataFrame([(me, "viewers")], jobs.MEMBERS_SCHEMA))
    assert _rows(spark.table(f"{db}.dim_agents_secure")) == _rows(agents)
    assert _rows(spark.table(f"{db}.dim_customers_secure")) == _rows(spark.table(f"{db}.dim_customers_mask"))


def test_files_of_a_rewritten_fact_fit_a_task(spark, monkeypatch):
    """Rows in memory take many times their stored size, so a table of a gigabyte is sorted by 16 tasks or more."""
    monkeypatch.setattr(jobs.fs, "size_of", lambda spark, path: 1 << 30)
    assert jobs._files_for(spark, "fact") >= 16
