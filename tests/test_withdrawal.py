"""Billing files taken back out of the stored warehouse."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import gold, jobs, totals
from strata.plans.audits import repeated_files
from strata.plans.incremental import QUALITY_LOG, WITHDRAWN, StoredWarehouse
from strata.plans.warehouse import Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_files(spark):
    day = {n: dt.datetime(2024, 1, n) for n in range(1, 5)}
    rows = [
        ("1", None, "first", day[1]), ("2", "x", "first", day[1]), ("1", None, "same day", day[1]),
        ("1", None, "again", day[2]), ("1", None, "again", day[2]), ("2", "x", "padded", day[3]), ("2", "x ", "padded", day[3]),
        ("2", "x ", "mixed", day[4]), ("1", None, "mixed", day[2]),
    ]
    feed = spark.createDataFrame(rows, "id string, v string, source_file string, file_mtime timestamp")
    assert _rows(repeated_files(feed)) == [("again",), ("mixed",)]


def test_withdrawn_files_leave_no_trace(spark, small, tmp_path):
    """The warehouse ends up as one that never saw the files, and stays so."""
    source = Warehouse(spark, small)
    feeds = {name: source.feed(name) for name in ("agents", "policies", "premium")}
    gone = repeated_files(feeds["premium"])
    stored, other = (StoredWarehouse(spark, str(tmp_path / n), buckets=2) for n in ("with", "without"))
    stored.load(source, "2024-01-01", feeds, keep_totals=True)
    other.load(source, "2024-01-01", feeds | {"premium": feeds["premium"].join(gone, "source_file", "left_anti").select(*feeds["premium"].columns)}, keep_totals=True)
    report = _rows(jobs.withdraw_repeated_files(spark, small, warehouse=None))
    assert report and report == _rows(stored.withdraw_premium(source, gone, "2024-02-01").select("source_file", "rows", "fact_rows", "paid_premium"))

    premium = ["premium_transactions_bronze", "premium_good", "premium_bad", "premium_unrouted", "premium_latest", "fact_premium_transactions", QUALITY_LOG]
    for name in premium:
        want = other.store.read(name).drop("ingestion_ts")
        got = stored.store.read(name).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name
    regional = _rows(totals.daily_premium_by_region(stored.store.read("premium_by_region")))
    assert regional == _rows(gold.daily_premium_by_region(other.store.read("fact_premium_transactions"), other.store.read("dim_agents")))

    version = stored.store.version()
    assert _rows(stored.withdraw_premium(source, gone, "again").select("source_file", "rows", "fact_rows", "paid_premium")) == report
    landed_again = feeds["premium"].join(gone, "source_file", "left_semi").select(*feeds["premium"].columns)
    landed_again = landed_again.withColumn("file_mtime", F.col("file_mtime") + F.expr("INTERVAL 1 DAY"))
    assert not stored.load(source, "later", {"premium": landed_again}) and stored.store.version() == version
    assert stored.load(source, "rebuild", feeds, anew=True) and stored.store.read(WITHDRAWN).count() == len(report)
    assert stored.store.read("fact_premium_transactions").count() == other.store.read("fact_premium_transactions").count()
