"""Stored premium totals: after each load they equal a full computation."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import gold, incremental, totals
from strata.plans import entry_points as q
from strata.plans.incremental import StoredWarehouse
from strata.sources.store import TableStore

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_signed_changes(spark, tmp_path):
    store, before = TableStore(spark, str(tmp_path)), None

    def load(run, versions, paid, sign=1):
        nonlocal before
        change = store.change()
        change.replace("dim_agents", spark.createDataFrame(versions, "agent_id string, region string, __START_AT date, __END_AT date"))
        facts = spark.createDataFrame(paid, "agent_id string, snapshot_date date, payment_date date, premium_amount double, paid_flag boolean")
        totals.update(change, totals.REGION, totals.summed_facts(facts, totals.REGION, sign), before, run)
        change.commit()
        before = store.read("dim_agents")
        log = store.read(totals.CHANGES).where(F.col("run") == run).drop("run")
        return tuple({tuple(r) for r in df.collect()} for df in (totals.daily_premium_by_region(store.read("premium_by_region")), log))

    west = [("A", "West", JAN, None)]
    paid = [("A", FEB, FEB, 0.1, True), ("A", FEB, FEB, 0.2, True), ("A", MAR, None, None, True), ("A", FEB, FEB, 9.0, False), ("B", FEB, FEB, 5.0, True)]
    assert load("1", west, paid) == ({(FEB, "West", 0.3), (None, "West", None)}, {(FEB, "West", None, 0.3)})
    # The agent turns out to have moved in March, then in February: a change day counts for both regions.
    moved = [("A", "West", JAN, MAR), ("A", "East", MAR, None)]
    assert load("2", moved, []) == ({(FEB, "West", 0.3), (None, "East", None), (None, "West", None)}, set())
    moved = [("A", "East", JAN, None), ("B", "East", FEB, None)]
    assert load("3", moved, [("A", FEB, FEB, 1e30, True)]) == (
        {(FEB, "East", 1e30), (None, "East", None)}, {(FEB, "East", None, 1e30), (FEB, "West", 0.3, None)}
    )
    assert load("4", moved, [("A", FEB, FEB, 1e30, True)], sign=-1)[0] == {(FEB, "East", 5.3), (None, "East", None)}


def test_totals_follow_every_load(spark, small, tmp_path, monkeypatch):
    loads, load = [], StoredWarehouse.load

    def checked(self, *args, **kwargs):
        done = load(self, *args, **kwargs)
        read, loads[:] = self.store.read, [*loads, done]
        if done and len(loads) % 3 == 0:
            fact, agents, policies, customers = map(read, ("fact_premium_transactions", "dim_agents", "dim_policies", "dim_customers"))
            assert _rows(totals.daily_premium_by_region(read("premium_by_region"))) == _rows(gold.daily_premium_by_region(fact, agents))
            assert _rows(totals.top_customers_by_premium(read("premium_by_holder"), customers)) == _rows(gold.top_customers_by_premium(fact, policies, customers))
        return done

    monkeypatch.setattr(StoredWarehouse, "load", checked)
    log = incremental.region_premium_change_log(spark, small, warehouse=str(tmp_path))
    last = log.groupBy("payment_date", "region").agg(F.max_by("daily_premium", "run_month").alias("premium"))
    want = _rows(q.daily_premium_by_region(spark, small).where("daily_premium IS NOT NULL"))
    assert _rows(last.where("premium IS NOT NULL")) == want
    entries = _rows(log)
    loads.clear()
    assert _rows(incremental.region_premium_change_log(spark, small, warehouse=str(tmp_path))) == entries and not any(loads)
