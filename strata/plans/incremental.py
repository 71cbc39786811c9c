"""The stored warehouse, kept up from newly landed files only.

A load takes the landing files that its ledger doesn't list yet, cleanses
only their rows and brings every table up to date in one commit: bronze, good
and bad tables and facts grow, histories are rebuilt for the keys that the new
rows touch, rule counts are logged, and the ledger gains the files. A load that
stops anywhere before its commit has no effect, and the next one starts over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.aggregate import money
from strata.operators.history import SEEN, extended_history, tasks_for
from strata.operators.quality import FLAG
from strata.plans import silver, totals
from strata.plans.audits import rule_counts_by_file
from strata.plans.bronze import to_bronze
from strata.plans.config import (
    REGISTRY_SCHEMA,
    RULES_SCHEMA,
    ConfigError,
    check_required,
    require_entry,
    typed_registry,
    typed_rules,
)
from strata.plans.feeds import BRONZE_TABLES, FEEDS, RULE_TABLES, SILVER_TARGETS, SNAPSHOT_FEEDS
from strata.plans.warehouse import Warehouse
from strata.sources.landing import RESCUED
from strata.sources.store import BUCKET, Change, TableStore, bucket_of
from strata.sources.tables import new_run_dir, unsorted_partitions

GOVERNED_SUFFIX = "_mask"
SEEN_SUFFIX = "_seen"
FILE_KEY = ("source_file", "file_mtime")
LEDGER, RUNS, QUALITY_LOG, WITHDRAWN = "loaded_files", "load_runs", "quality_log", "withdrawn_files"
ERASED = "erased_customers"
RUN_SCHEMA = "run string, table_name string, new_rows bigint, table_rows bigint"


def bare_id(customer_id: Column) -> Column:
    """An id without case and outer white space of any kind; NULL for a blank id."""
    bare = F.regexp_replace(F.lower(customer_id), r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$", "")
    return F.when(bare != "", bare)


def customer_digest(customer_id: Column) -> Column:
    """Digest of the :func:`bare_id`."""
    return F.sha2(bare_id(customer_id), 256)


class StoredWarehouse:
    """Bronze and silver tables of one environment at a fixed address.

    ``buckets`` is how finely histories are rewritten; it is fixed once tables
    exist.
    """

    def __init__(self, spark: SparkSession, root: str, env: str = "dev", buckets: int = 16):
        if env not in ("dev", "prod"):
            raise ValueError(f"env must be dev or prod, not {env!r}")
        self.spark, self.buckets = spark, buckets
        self.store = TableStore(spark, f"{root.rstrip('/')}/{env}")

    def load(self, source: Warehouse, run: str, feeds: Mapping[str, DataFrame] | None = None, anew: bool = False,
             keep_totals: bool = False) -> bool:
        """Takes in new files of the feeds; False if there are none.

        ``feeds`` may narrow each feed to some of its files. ``run`` labels the
        load in the log of runs. With ``anew``, every table is rebuilt from all
        files, and readers switch to the result at once. ``keep_totals`` begins
        the stored premium totals; from then on every load keeps them up.
        """
        change = self.store.change()
        if anew:
            change.tables = {name: t for name, t in change.tables.items() if name in (WITHDRAWN, ERASED)}
        feeds = feeds or {name: source.feed(name) for name in FEEDS}
        files, new_rows = self._list_new_files(change, feeds)
        missing = {name for name in feeds if SILVER_TARGETS[name] not in change.tables}  # empty feeds get empty tables
        if not new_rows and not missing:
            return False

        def load(name: str) -> list:
            new = feeds[name].join(files.where(F.col("feed") == name).select(*FILE_KEY), [*FILE_KEY], "left_semi")
            if name == "customers" and ERASED in change.tables:
                new = new.withColumn("digest", customer_digest(F.col("customer_id"))).join(change.read(ERASED), "digest", "left_anti").drop("digest")
            return self._load_feed(change, source, name, self._without_malformed(change, name, new))

        def count(target: str) -> int:
            table = change.read(target)
            return 0 if table is None else table.count()

        with unsorted_partitions(self.spark), ThreadPoolExecutor(len(SILVER_TARGETS)) as pool:  # the feeds' jobs share the executors
            names = sorted(missing | new_rows.keys())
            loaded = dict(zip(names, pool.map(load, names)))
            if keep_totals or totals.REGION.name in self.store.tables():
                list(pool.map(lambda total: self._update_total(change, total, loaded.get("premium", []), run), totals.TOTALS))
            sizes = list(pool.map(count, SILVER_TARGETS.values()))
        counted = [(run, t, new_rows.get(name, 0), size) for (name, t), size in zip(SILVER_TARGETS.items(), sizes)]
        change.append(RUNS, self.spark.createDataFrame(counted, RUN_SCHEMA).coalesce(1))
        for name in (LEDGER, RUNS, QUALITY_LOG):
            change.fold(name)
        change.commit()
        return True

    def _list_new_files(self, change: Change, feeds: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, int]]:
        """Adds the files to the ledger; returns them and how many rows each feed has in them."""
        parts = [df.select(F.lit(name).alias("feed"), *FILE_KEY) for name, df in feeds.items()]
        files = parts[0]
        for p in parts[1:]:
            files = files.unionByName(p)
        files = files.groupBy("feed", *FILE_KEY).agg(F.count("*").alias("rows"))
        known = change.read(LEDGER)
        if known is not None:
            files = files.join(known, ["feed", *FILE_KEY], "left_anti")
        withdrawn = change.read(WITHDRAWN)
        if withdrawn is not None:
            files = files.join(withdrawn.select(F.lit("premium").alias("feed"), "source_file"), ["feed", "source_file"], "left_anti")
        added = change.write(LEDGER, files.coalesce(1))
        change.add(LEDGER, added, files.schema)
        new = self.store.read_parts(added, files.schema)
        return new, {r.feed: r.rows for r in new.groupBy("feed").agg(F.sum("rows").alias("rows")).collect()}

    def _without_malformed(self, change: Change, name: str, rows: DataFrame) -> DataFrame:
        """Stores records that don't fit the header in ``<feed>_malformed`` and returns the others."""
        if RESCUED not in rows.columns:
            return rows
        parts = change.write(f"{name}_landed", rows, {"fits": F.col(RESCUED).isNull()}, shuffle=False)
        fits, malformed = ([p for p in parts if p["values"]["fits"] == value] for value in ("true", "false"))
        change.add(f"{name}_malformed", malformed, T.StructType([rows.schema["source_file"], rows.schema[RESCUED]]))
        return self.store.read_parts(fits, rows.drop(RESCUED).schema)

    def _load_feed(self, change: Change, source: Warehouse, name: str, feed: DataFrame) -> list:
        """Brings one feed's tables up to date; returns the parts with its new good rows."""
        rows = to_bronze(feed, FEEDS[name])
        bronze = self.store.read_parts(change.append(BRONZE_TABLES[name], rows), rows.schema)
        change.fold(BRONZE_TABLES[name])
        target = SILVER_TARGETS[name]
        if name not in RULE_TABLES:
            if require_entry(source.registry_entries, target).mode == 2:
                raise ConfigError(f"{target}: type-2 history is not supported for {name}")
            order = [c for c in silver.PRODUCT_COLUMNS if c != "product_id"]
            clean = silver.clean_products(bronze, keep_lineage=True)
            change.merge("products_latest", clean, ["product_id"], [*FILE_KEY[::-1], *order], buckets=1)
            change.replace(target, silver.products_dimension(silver.clean_products(change.read(BRONZE_TABLES[name]))))
            return []

        rules = source.rule_list(name)
        flagged = silver.flag_rows(silver.CLEANERS[name](bronze, keep_lineage=True), name, rules)
        history = name in SNAPSHOT_FEEDS
        entry = require_entry(source.registry_entries, target, mode=2 if history else None)
        parts = change.write(f"{name}_checked", flagged, {FLAG: F.col(FLAG)}, shuffle=False)
        schema = flagged.drop(FLAG).schema
        good = [p for p in parts if p["values"][FLAG] == "false"]
        change.add(f"{name}_good", good, schema)
        change.add(f"{name}_bad", [p for p in parts if p["values"][FLAG] == "true"], schema)
        change.add(f"{name}_unrouted", [p for p in parts if p["values"][FLAG] not in ("true", "false")], schema)
        self._log_rules(change, source, name, self.store.read_parts(parts, schema))

        columns = T.StructType([schema[c] for c in silver.CLEAN_COLUMNS[name]])
        if history:
            self._extend_history(change, target, entry.keys, f"{name}_good", good, columns)
        else:
            change.add(target, good, columns)  # the fact is the good rows without their lineage
        change.fold(f"{name}_good")
        if name == "premium":
            change.share_latest("premium_latest", "premium_good", entry.keys, FILE_KEY[::-1])
        return good

    def _update_total(self, change: Change, total: totals.Total, new: list, run: str) -> None:
        """Adds what this change did to the premium facts and the total's dimension; a new total starts from all facts."""
        fact = change.tables.get(SILVER_TARGETS["premium"])
        if fact is None or total.dimension not in change.tables:
            return
        known = total.name in change.tables
        rows = self.store.read_parts(new if known else fact["parts"], T.StructType.fromJson(fact["schema"]))
        before = self.store.tables(change.base).get(total.dimension)
        corrected = known and before != change.tables[total.dimension]
        old = self.store.rows_of(before) if corrected else None
        totals.update(change, total, totals.summed_facts(rows, total), old, run)

    def _extend_history(self, change: Change, target: str, keys, source: str, new: list, columns: T.StructType) -> None:
        """Brings the history of the keys in the new rows up to date; only their buckets are read and written.

        ``<target>_seen`` shares the target's parts and also has the days on which each version was seen.
        """
        held = f"{target}{SEEN_SUFFIX}"
        if change.parts(target) and held not in change.tables:  # stored without these days: start from all good rows
            new = change.parts(source)
            change.add(target, [], columns, instead_of=lambda p: True)
        rows, bucket = self.store.read_parts(new, columns), bucket_of(keys, self.buckets)
        buckets = {str(r.b) for r in rows.select(bucket.alias("b")).distinct().collect()} if new else set()
        old = [p for p in change.parts(held) if p["values"][BUCKET] in buckets]
        previous = self.store.read_parts(old, T.StructType.fromJson(change.tables[held]["schema"])) if old else None
        tasks = tasks_for(sum(p["bytes"] for p in [*new, *old]), self.buckets)
        extended = extended_history(rows, keys, silver.SEQUENCE_BY, previous, tasks)
        parts = change.write(target, extended, {BUCKET: bucket}, shuffle=False) if buckets else []
        for name, schema in ((target, extended.drop(SEEN).schema), (held, extended.schema)):
            change.add(name, parts, schema, instead_of=lambda p: p["values"][BUCKET] in buckets)

    def _log_rules(self, change: Change, source: Warehouse, name: str, rows: DataFrame) -> None:
        """Counts per file and rule how many of the new rows pass and fail."""
        rules = source.rules.where(F.col("table_name") == RULE_TABLES[name])
        texts = {r.expectation_id: r.expectation_value for r in rules.collect()}
        if texts:
            names = rules.select("expectation_id", "table_name", "expectation_name")
            change.append(QUALITY_LOG, rule_counts_by_file(rows, names, texts).coalesce(1))

    def withdraw_premium(self, source: Warehouse, files: DataFrame, run: str) -> DataFrame:
        """Takes billing files back out, as if they had never landed; later loads skip them, rebuilds too.

        ``files`` has one column, ``source_file``. Returns every file withdrawn so far with its rows, those of them
        that were in the fact, and the paid premium these held. ``run`` labels the change in the log of totals.
        """
        change = self.store.change()
        bronze, good = (change.read(name) for name in (BRONZE_TABLES["premium"], "premium_good"))
        known = change.read(WITHDRAWN)
        files = files.select("source_file").distinct()
        if known is not None:
            files = files.join(known, "source_file", "left_anti")
        facts = good.join(files, "source_file", "left_semi")
        paid = F.coalesce(money(F.sum(F.when(F.col("paid_flag"), F.col("premium_amount")))), F.lit(0.0)).alias("paid_premium")
        held = facts.groupBy("source_file").agg(F.count("*").alias("fact_rows"), paid)
        rows = bronze.join(files, "source_file", "left_semi").groupBy("source_file").agg(F.count("*").alias("rows"))
        report = rows.join(held, "source_file", "left").na.fill(0, ["fact_rows", "paid_premium"]).coalesce(1)
        added = self.store.read_parts(change.append(WITHDRAWN, report), report.schema)
        if added.isEmpty():
            return self.store.read(WITHDRAWN) if known is not None else added

        gone = added.select("source_file")
        for total in totals.TOTALS:
            if total.name in change.tables:
                totals.update(change, total, totals.summed_facts(facts, total, sign=-1), None, run)
        for name in (BRONZE_TABLES["premium"], "premium_good", "premium_bad", "premium_unrouted", "premium_malformed", QUALITY_LOG):
            change.remove(name, gone, F.col("source_file"))
        keys = require_entry(source.registry_entries, SILVER_TARGETS["premium"]).keys
        change.share_latest("premium_latest", "premium_good", keys, FILE_KEY[::-1])
        change.commit()
        return self.store.read(WITHDRAWN)

    def set_config(self, registry: DataFrame, rules: DataFrame) -> None:
        """Stores the typed registry and rule catalogue, rejecting a NULL in a required column."""
        change = self.store.change()
        for name, df, schema in (("table_registry", typed_registry(registry), REGISTRY_SCHEMA), ("quality_rules", typed_rules(rules), RULES_SCHEMA)):
            check_required(df, schema, name)
            change.replace(name, df.coalesce(1))
        change.commit()

    def promote(self) -> dict[str, str]:
        """Copies every silver target that changed to its governed table; the folder of each copy by name."""
        change, copies = self.store.change(), {}
        for target in filter(change.tables.__contains__, SILVER_TARGETS.values()):
            name, origin = f"{target}{GOVERNED_SUFFIX}", {"copy_of": sorted(p["path"] for p in change.parts(target))}
            if [p["values"] for p in change.parts(name)] != [origin]:
                change.replace(name, change.read(target))
                change.parts(name)[0]["values"] = origin
            copies[name] = f"{self.store.root}/{change.parts(name)[0]['path']}"
        change.commit()
        return copies


def load_by_month(stored: StoredWarehouse, source: Warehouse, names: Sequence[str], keep_totals: bool = False) -> None:
    """One load per calendar month in which files of the named feeds landed, in time order."""
    month = F.trunc("file_mtime", "month")
    landed: set[dt.date] = set()
    for name in names:
        landed |= {r.m for r in source.feed(name).select(month.alias("m")).distinct().collect()}
    for m in sorted(landed):
        stored.load(source, m.isoformat(), {name: source.feed(name).where(month == F.lit(m)) for name in names}, keep_totals=keep_totals)


def silver_incremental_refresh(spark: SparkSession, root: str, warehouse: str | None = None, env: str = "dev") -> DataFrame:
    """Loads the feeds month by month as their files landed, each time on top of what is stored.

    One row per month and silver target: the rows that landed for it and the
    target's size after the load. ``warehouse`` is the folder of the stored
    tables; a later call or session that names it goes on from there. Without
    it, a new folder under the shared job folder is used.
    """
    source = Warehouse(spark, root)
    stored = StoredWarehouse(spark, warehouse or new_run_dir(spark, "warehouse"), env)
    load_by_month(stored, source, tuple(FEEDS))
    runs = stored.store.read(RUNS)
    if runs is None:
        return spark.createDataFrame([], "run_month date, table_name string, new_rows bigint, table_rows bigint")
    return runs.select(F.col("run").cast("date").alias("run_month"), "table_name", "new_rows", "table_rows")


def region_premium_change_log(spark: SparkSession, root: str, warehouse: str | None = None, env: str = "dev") -> DataFrame:
    """Loads the feeds month by month and logs every figure of the regional premium report that a load changed.

    The report's totals are stored and changed by differences only. A figure
    is NULL before it first appears and after it is gone. A later session that
    names the same ``warehouse`` goes on from the stored totals.
    """
    source = Warehouse(spark, root)
    stored = StoredWarehouse(spark, warehouse or new_run_dir(spark, "warehouse"), env)
    load_by_month(stored, source, ("agents", "customers", "policies", "premium"), keep_totals=True)
    log = stored.store.read(totals.CHANGES)
    if log is None:
        return spark.createDataFrame([], "run_month date, payment_date date, region string, previous_premium double, daily_premium double")
    return log.select(F.col("run").cast("date").alias("run_month"), "payment_date", "region", "previous_premium", "daily_premium")


def malformed_rows(stored: StoredWarehouse, source: Warehouse, name: str, landed: DataFrame) -> DataFrame:
    """Loads the landed files of one feed; the records in them that don't fit the header, whole, with their file.

    ``landed`` comes from a scan that rescues such records.
    """
    stored.load(source, "landing", {name: landed})
    found = stored.store.read(f"{name}_malformed")
    return found if found is not None else landed.select("source_file", RESCUED).limit(0)
