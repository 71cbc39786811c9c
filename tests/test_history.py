"""Type-2 history properties and hand-written cases."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.history import SEEN, current_rows, extended_history, latest_per_key, renewed_history, scd2_history


def D(day):
    return dt.date(2024, 1, day)


def _hist(spark, rows, schema="k string, d date, region string"):
    df = spark.createDataFrame(rows, schema)
    out = scd2_history(df, ["k"], "d").orderBy("k", "__START_AT")
    return [tuple(r) for r in out.collect()]


def test_null_is_a_value_and_last_seen_date(spark):
    rows = [("a", D(1), "N"), ("a", D(2), "N"), ("a", D(3), "W"), ("a", D(4), None), ("a", D(5), "N")]
    assert _hist(spark, rows) == [
        ("a", D(2), "N", D(1), D(3)),
        ("a", D(3), "W", D(3), D(4)),
        ("a", D(4), None, D(4), D(5)),
        ("a", D(5), "N", D(5), None),
    ]


def test_absent_key_stays_open_and_aba_is_three(spark):
    rows = [("a", D(1), "A"), ("a", D(3), "A"), ("b", D(1), "A"), ("b", D(2), "B"), ("b", D(3), "A")]
    out = _hist(spark, rows)
    assert ("a", D(3), "A", D(1), None) in out
    assert [r[3] for r in out if r[0] == "b"] == [D(1), D(2), D(3)]


def test_late_snapshot_splits_version(spark):
    before = _hist(spark, [("a", D(1), "A"), ("a", D(3), "A")])
    after = _hist(spark, [("a", D(1), "A"), ("a", D(3), "A"), ("a", D(2), "B")])
    assert before == [("a", D(3), "A", D(1), None)]
    assert after == [("a", D(1), "A", D(1), D(2)), ("a", D(2), "B", D(2), D(3)), ("a", D(3), "A", D(3), None)]


def test_same_day_conflict_takes_greatest_tracked(spark):
    rows = [("a", D(1), "N"), ("a", D(1), "W"), ("a", D(1), None), ("a", D(1), "W")]
    assert _hist(spark, rows) == [("a", D(1), "W", D(1), None)]


def test_arrays_compare_in_order(spark):
    schema = "k string, d date, c array<string>"
    rows = [("a", D(1), ["x", "y"]), ("a", D(2), ["x", "y"]), ("a", D(3), ["y", "x"])]
    out = _hist(spark, rows, schema)
    assert [r[3] for r in out] == [D(1), D(3)]


def test_one_open_version_per_key_and_no_gaps(spark):
    rows = [(f"k{i % 7}", D(1 + (i * 3) % 9), f"v{(i * 5) % 3}") for i in range(60)]
    df = spark.createDataFrame(rows, "k string, d date, region string")
    h = scd2_history(df, ["k"], "d")
    assert current_rows(h).groupBy("k").count().where("count <> 1").count() == 0
    assert current_rows(h).count() == df.select("k").distinct().count()
    nxt = F.lead("__START_AT").over(Window.partitionBy("k").orderBy("__START_AT"))
    gaps = h.withColumn("n", nxt).where(~F.col("__END_AT").eqNullSafe(F.col("n")))
    assert gaps.count() == 0


def test_exchanges_reduce_before_the_key_window(spark):
    df = spark.createDataFrame([("a", D(1), "N")], "k string, d date, region string")
    plan = scd2_history(df, ["k"], "d")._jdf.queryExecution().executedPlan().toString()
    # One exchange after the partial (key, date) aggregate, one on the key.
    assert plan.count("Exchange") == 2
    assert "partial_max" in plan


def test_hot_key_is_reduced(spark):
    rows = [("", D(1 + i % 3), "N") for i in range(300)] + [("b", D(1), "S")]
    out = _hist(spark, rows)
    assert out == [("", D(3), "N", D(1), None), ("b", D(1), "S", D(1), None)]


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [("t1", 1, "f1", "x"), ("t1", 2, "f2", "y"), ("t2", 1, "f1", "z")], "k string, m int, f string, v string"
    )
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["m", "f"]).collect()}
    assert got == {"t1": "y", "t2": "z"}


def test_renewed_history_rebuilds_touched_keys_in_one_shuffle(spark):
    schema = "k string, d date, v string, new boolean"
    day = lambda n: dt.date(2024, 1, n)
    known = [("a", day(1), "A"), ("a", day(3), "A"), ("b", day(1), "B"), (None, day(1), "N"), ("c", day(1), "C")]
    fresh = [("a", day(2), "late"), (None, day(2), "M"), ("c", None, "no date")]
    observed = spark.createDataFrame([(*r, False) for r in known] + [(*r, True) for r in fresh], schema)
    previous = scd2_history(spark.createDataFrame(known, "k string, d date, v string"), ["k"], "d")
    got = renewed_history(observed, ["k"], "d", "new", previous)
    want = scd2_history(observed.drop("new"), ["k"], "d")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    plan = renewed_history(observed, ["k"], "d", "new", None)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_extended_history_equals_a_rebuild_from_all_observations(spark):
    """Batches in, before, between and on known days; the versions alone stand for what was seen before."""
    batches = [
        [("a", D(3), "A"), ("a", D(9), "A"), (None, D(3), "N"), ("b", D(3), "B"), ("b", D(5), "C")],
        [("a", D(12), "A"), ("b", D(7), "C"), (None, D(5), None), ("c", None, "no date"), ("d", D(1), None)],
        [("a", D(6), "late"), ("b", D(5), "B"), ("b", D(3), "Z"), (None, D(1), "N"), ("d", D(1), "x")],
        [("a", D(6), "A"), ("a", D(1), "A"), ("b", D(4), "Z")],
    ]
    schema, seen, history = "k string, d date, v string", [], None
    for rows in batches:
        seen += rows
        new = spark.createDataFrame(rows, schema)
        history = extended_history(new, ["k"], "d", history, tasks=3)
        plan = history._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
        history = spark.createDataFrame(history.collect(), history.schema)  # nothing but the versions is kept
        want = scd2_history(spark.createDataFrame(seen, schema), ["k"], "d")
        assert sorted(map(repr, history.drop(SEEN).collect())) == sorted(map(repr, want.collect()))
