"""Audits of the landing feeds."""

from strata.plans import audits
from strata.plans.feeds import FEEDS


def test_fact_rows_are_dealt_out_before_they_are_grouped(spark):
    """No task of the scan holds the distinct rows of its split in memory."""
    feeds = {}
    for name in ("claims", "premium"):
        columns = FEEDS[name].columns
        rows = [("1", *["x"] * (len(columns) - 1)), ("1", *["x"] * (len(columns) - 1)), ("1", *["y"] * (len(columns) - 1)), (None,) * len(columns)]
        feeds[name] = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    report = audits.duplicate_fact_report(feeds)
    assert [tuple(r) for r in report.collect()] == [(n, 4, 3, 1, 1) for n in feeds]
    plan = audits.duplicate_fact_report(feeds)._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "Scan" in line]
    above = [next(line for line in reversed(plan[:i]) if "Exchange" in line or "Aggregate" in line) for i in scans]
    assert len(above) == 2 and all("Exchange" in line for line in above)
