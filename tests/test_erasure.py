"""Customers erased from the stored tables, their older versions and later loads."""

from pyspark.sql import functions as F

from strata.plans import entry_points as q
from strata.plans import jobs
from strata.plans.incremental import StoredWarehouse, customer_digest
from strata.plans.warehouse import Warehouse


def test_ids_are_compared_without_case_and_outer_space(spark):
    ids = [("Cust1",), ("  cust1\t\r\n ",), ("cust 1",), (" 　\n",), (None,)]
    a, b, c, blank, none = (r[0] for r in spark.createDataFrame(ids, "id string").select(customer_digest(F.col("id"))).collect())
    assert a == b != c and blank is None and none is None


def test_erased_customers_leave_no_trace(spark, small, tmp_path):
    root = str(tmp_path / "w")
    got = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.erase_customers(spark, small, warehouse=root).collect()}
    feed = q._w(spark, small).feed("customers")
    insured = {(r[0] or "").strip().lower() for r in q._w(spark, small).feed("policies").select("customer_id").distinct().collect()} - {""}
    ids = [r[0] for r in feed.select("customer_id").distinct().collect()]
    erased = [i for i in ids if i and i.strip() and i.strip().lower() not in insured]
    kept = Warehouse(spark, small, feeds={"customers": feed.where(F.col("customer_id").isNull() | ~F.col("customer_id").isin(erased))})
    full = Warehouse(spark, small)

    def sizes(w):
        dim = w.customers.count()
        return [w.bronze("customers").count(), w.flagged("customers").count(), w.good("customers").count(), w.bad("customers").count(), dim, dim]

    assert erased and list(got.values()) == list(zip(sizes(full), sizes(kept)))
    stored = StoredWarehouse(spark, root)
    want = kept.customers
    have = stored.store.read("dim_customers").select(*want.columns)
    assert have.exceptAll(want).isEmpty() and want.exceptAll(have).isEmpty()
    files = spark.read.option("recursiveFileLookup", "true").schema("customer_id string").parquet(f"{root}/dev/data")
    assert files.where(F.col("customer_id").isin(erased)).isEmpty()  # older versions too
    assert stored.load(full, "rebuild", {"customers": feed}, anew=True) and stored.store.read("dim_customers").count() == have.count()
