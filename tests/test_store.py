"""Stored tables: switching versions, merges and folding; loads that stop halfway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.plans.incremental import LEDGER, QUALITY_LOG, RUNS, StoredWarehouse
from strata.plans.warehouse import Warehouse
from strata.sources import fs
from strata.sources.landing import RESCUED, csv_glob_scan, split_malformed
from strata.sources.store import Change, StaleChange, TableStore, _bits_of, _with_maybe
from strata.sources.tables import OPEN_FILES


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tables_switch_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("a") is None
    first = store.change()
    first.append("a", spark.range(3))
    first.append("b", spark.range(1))
    assert store.read("a") is None
    first.commit()
    second, third = store.change(), store.change()
    second.append("a", spark.range(3, 5))
    second.replace("b", spark.range(2).withColumn("new", F.lit("x")))
    assert store.read("a").count() == 3
    second.commit()
    assert _rows(TableStore(spark, str(tmp_path)).read("a")) == [(k,) for k in range(5)]
    assert _rows(store.read("b")) == [(0, "x"), (1, "x")] and store.read("b", version=1).count() == 1
    with pytest.raises(StaleChange):
        third.commit()


def test_merge_keeps_latest_and_rewrites_touched_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def merge(rows):
        change = store.change()
        before = {p["path"] for p in change.parts("t")}
        change.merge("t", spark.createDataFrame(rows, "k int, day int, v string"), ["k"], ["day"], buckets=8)
        change.commit()
        return before & {p["path"] for p in change.parts("t")}

    merge([(k, 5, "old") for k in range(40)])
    kept = merge([(1, 6, "new"), (2, 4, "late"), (2, 3, "later"), (None, 1, "no key")])
    assert len(kept) >= 5
    got = {r.k: (r.day, r.v) for r in store.read("t").collect()}
    assert got[1] == (6, "new") and got[2] == (5, "old") and got[None] == (1, "no key") and len(got) == 41


def test_merge_leaves_earlier_parts_until_it_folds_them(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for day in range(9):
        change = store.change()
        before = {p["path"] for p in change.parts("t")}
        change.merge("t", spark.range(day, day + 2).selectExpr("id as k", f"{day} as day").coalesce(1), ["k"], ["day"], buckets=1)
        after = {p["path"] for p in change.parts("t")}
        assert before <= after or len(after) == 1
        change.commit()
    assert len(after) < 9
    assert sorted((r.k, r.day) for r in store.read("t").collect()) == [(k, min(k, 8)) for k in range(10)]


def test_folding_bounds_parts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for k in range(30):
        change = store.change()
        change.append("t", spark.range(k, k + 1).coalesce(1))
        change.fold("t", fan_in=4)
        change.commit()
    assert len(store.tables()["t"]["parts"]) <= 9 and sorted(r.id for r in store.read("t").collect()) == list(range(30))


#: Made-up deliveries: a customer's income changes twice, and the middle snapshot lands last.
def _landed(spark, files):
    rows = []
    for day, landed, people in files:
        path = f"/landing/customers/2024/01/{day:02d}/c{landed}.csv"
        rows += [(c, "Ann", "Lee", f"{c}@example.com", "1 Road", i, None, None, path, dt.datetime(2024, 2, landed)) for c, i in people]
    names = "customer_id first_name last_name email address income snapshot_date preferences source_file".split()
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", file_mtime timestamp")


FILES = [(1, 1, [("c1", "10"), ("c2", "5"), ("c3", "-1")]), (3, 3, [("c1", "10"), ("c2", "5")]), (2, 4, [("c1", "20")])]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_at", [1, 3, 5, "commit"])
def test_stopped_load_has_no_effect(spark, small, tmp_path, monkeypatch, stop_at):
    stored = StoredWarehouse(spark, str(tmp_path), buckets=2)
    source = Warehouse(spark, small)
    stored.load(source, "first", {"customers": _landed(spark, FILES[:2])})
    before = {n: _rows(stored.store.read(n)) for n in stored.store.tables()}
    writes, write = [], Change.write

    def failing(self, *args, **kwargs):
        writes.append(1)
        if len(writes) == stop_at:
            raise Stopped
        return write(self, *args, **kwargs)

    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(Change, "write", failing)
        if stop_at == "commit":
            m.setattr(fs, "write_text", lambda *a: (_ for _ in ()).throw(Stopped()))
        stored.load(source, "second", {"customers": _landed(spark, FILES)})
    assert {n: _rows(stored.store.read(n)) for n in stored.store.tables()} == before

    again = StoredWarehouse(spark, str(tmp_path), buckets=2)
    assert again.load(source, "second", {"customers": _landed(spark, FILES)})
    assert not again.load(source, "third", {"customers": _landed(spark, FILES)})
    read = again.store.read
    history = [(r.customer_id, r.income, r["__START_AT"].day, r["__END_AT"] and r["__END_AT"].day) for r in read("dim_customers").collect()]
    assert sorted(history) == [("c1", 10, 1, 2), ("c1", 10, 3, None), ("c1", 20, 2, 3), ("c2", 5, 1, None)]
    assert read("customers_bad").count() == 1 and read("customers_bronze").count() == 6 and read(LEDGER).count() == 3
    assert [(r.run, r.new_rows, r.table_rows) for r in read(RUNS).where("table_name = 'dim_customers'").orderBy("run").collect()] == [("first", 5, 2), ("second", 1, 4)]
    assert {r.n for r in read(QUALITY_LOG).groupBy("expectation_id").agg(F.sum(F.col("passed") + F.col("failed")).alias("n")).collect()} == {6}


def test_empty_feeds_give_empty_tables(spark, small, tmp_path):
    stored, source = StoredWarehouse(spark, str(tmp_path), buckets=2), Warehouse(spark, small)
    feeds = {name: source.feed(name).limit(0) for name in ("agents", "products", "premium")}
    assert stored.load(source, "empty", feeds) and not stored.load(source, "again", feeds)
    assert [stored.store.read(t).count() for t in ("dim_agents", "dim_products", "fact_premium_transactions", "agents_bronze")] == [0] * 4


def test_malformed_records_are_kept_whole(spark, tmp_path):
    # Made-up lines, some of which have too few or too many fields.
    (tmp_path / "a.csv").write_text('x,y\n1,2\n 3,4,50 \n"quoted, comma",5\nlone\n,\n')
    rows = csv_glob_scan(spark, str(tmp_path), ["x", "y"], rescue=True)
    fits, malformed = split_malformed(rows)
    assert _rows(fits.select("x", "y")) == sorted([("1", "2"), ("quoted, comma", "5"), (None, None)], key=repr)
    assert [r._rescued_data for r in malformed.orderBy("_rescued_data").collect()] == [" 3,4,50 ", "lone"]


def test_two_warehouses_and_a_rebuild(spark, small, tmp_path):
    one = _rows(jobs.full_refresh_rebuild(spark, small, warehouse=str(tmp_path / "one")))
    assert _rows(jobs.full_refresh_rebuild(spark, small, warehouse=str(tmp_path / "one"))) == one
    store = StoredWarehouse(spark, str(tmp_path / "one")).store
    assert store.version() == 2 and store.read("dim_agents").count() == dict(one)["dim_agents"]
    assert StoredWarehouse(spark, str(tmp_path / "two")).store.version() == 0


def test_shared_latest_follows_its_source(spark, tmp_path):
    """The latest rows are picked on reading, so they change with the source and no rows are written for them."""
    store = TableStore(spark, str(tmp_path / "s"))
    change = store.change()
    change.append("t", spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k int, day int, v string"))
    change.share_latest("latest", "t", ["k"], ["day"])
    assert sorted(r.v for r in change.read("latest").collect()) == ["b", "c"]
    change.remove("t", spark.createDataFrame([("b",)], "v string"), F.col("v"))
    change.commit()
    assert sorted(r.v for r in store.read("latest").collect()) == ["a", "c"]


def test_removing_rows_compares_few_others(spark, tmp_path):
    """Only rows that pass the filter are shuffled to compare keys: all that go and hardly any that stay."""
    rows = spark.range(5000).select(F.when(F.col("id") > 0, F.concat(F.lit("k"), "id")).alias("k"), "id")
    gone = rows.where("id % 50 = 1").select("k")
    maybe = _with_maybe(rows, "k", _bits_of(gone)).where("__maybe")
    assert gone.join(maybe, "k", "left_anti").isEmpty() and 100 <= maybe.count() < 110
    change = TableStore(spark, str(tmp_path / "s")).change()
    change.append("t", rows)
    change.remove("t", gone, F.col("k"))
    assert sorted(r.id for r in change.read("t").select("id").collect()) == [i for i in range(5000) if i % 50 != 1]


def test_landed_rows_are_split_without_a_shuffle(spark, tmp_path):
    """Every task writes the fitting rows that it read, so a task's rows stay in a file of their own."""
    stored = StoredWarehouse(spark, str(tmp_path / "w"))
    change = stored.store.change()
    # Made-up records, every tenth of which doesn't fit its header.
    broken = F.when(F.col("id") % 10 == 0, "a,b").alias(RESCUED)
    rows = spark.range(0, 300, 1, 3).select(F.col("id").cast("string").alias("premium_txn_id"), F.lit("f.csv").alias("source_file"), broken)
    fits = stored._without_malformed(change, "premium", rows)
    assert len(fits.inputFiles()) == 3 and fits.count() == 270 and change.read("premium_malformed").count() == 30


def test_loads_split_rows_without_sorting_them(spark, small, tmp_path, monkeypatch):
    """Tasks keep a file open per partition while a load writes, and the session's setting is as before afterwards."""
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", set(), Change._write

    def spy(self, name, *args):
        seen.add(int(spark.conf.get(setting, "0")))
        return write(self, name, *args)

    monkeypatch.setattr(Change, "_write", spy)
    before, source = spark.conf.get(setting, None), Warehouse(spark, small)
    StoredWarehouse(spark, str(tmp_path / "w")).load(source, "first", {"claims": source.feed("claims")})
    assert OPEN_FILES in seen and spark.conf.get(setting, None) == before
