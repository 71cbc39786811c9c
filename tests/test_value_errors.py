"""Values at the edge of what parsers, ratios and numbering accept."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.parse import parse_date_strict, parse_double, parse_int
from strata.operators.aggregate import global_row_number, ratio, relative_change
from strata.operators.generate import billing_schedule


def test_line_breaks_and_infinity_are_not_numbers(spark):
    df = spark.createDataFrame([("12\n", "2024-01-05\n", "1e999"), ("12", "2024-01-05", "-1e3")], "i string, d string, x string")
    got = df.select(parse_int("i"), parse_date_strict("d"), parse_double("x")).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (12, dt.date(2024, 1, 5), -1000.0)]


def test_huge_amounts_have_ratios(spark):
    df = spark.createDataFrame([(1e300, 1e299), (1.0, 8.0), (1.0, 0.0)], "a double, b double")
    assert [tuple(r) for r in df.select(ratio("a", "b"), relative_change("a", "b")).collect()] == [(10.0, 9.0), (0.13, -0.88), (None, None)]


def test_row_numbers_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.lit("x").alias("extra"))
        got = global_row_number(rows, [F.col("key").asc()]).agg(F.count_distinct("row_number"), F.min("row_number"), F.max("row_number")).first()
        assert tuple(got) == (400_000, 1, 400_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_billing_ids_are_unique(spark):
    policies = spark.createDataFrame([("POLI1", 5, "a"), ("OLD1", 5, "a")], "policy_id string, premium int, agent_id string")
    got = billing_schedule(policies, [dt.date(2024, 1, 1), dt.date(2024, 2, 1)])
    assert got.select("premium_txn_id").distinct().count() == 4
