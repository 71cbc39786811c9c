"""Warehouse jobs that write tables: ingest, silver load, promote, publish.

Every job writes under a caller-given root (normally inside the cluster's
shared ``spark.checkpoint.dir``); namespaces are ``<env>_<layer>`` folders and
catalog databases, so dev and prod never share an object. Writes are plain
Parquet; a job never overwrites a table it reads in the same step.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import FLAG
from strata.plans.audits import repeated_files, rule_counts_by_file
from strata.plans.bronze import bronze_counts
from strata.plans.config import (
    ConfigError,
    require_entry,
    rules_per_target,
    typed_registry,
)
from strata.plans.erasure import erase, without_policy
from strata.plans.feeds import BRONZE_TABLES, FEEDS, RULE_TABLES, SILVER_TARGETS
from strata.plans import silver as silver_layer
from strata.plans.incremental import GOVERNED_SUFFIX, StoredWarehouse
from strata.plans.gold_views import GOLD_VIEWS
from strata.plans.governance import DEFAULT_GROUP, REDACTED, VISIBLE_REGION
from strata.plans.silver import CLEAN_COLUMNS
from strata.plans.warehouse import Warehouse
from strata.sources import fs
from strata.sources.tables import compact_and_cluster, partitioned_write, work_root

LAYERS = ("bronze", "silver", "governed", "gold")
#: Size of one file of a rewritten fact table. A task sorts its file's rows, which take over ten times as much memory.
FILE_BYTES = 64 << 20
HISTORY_TARGETS = {"dim_agents": "agents", "dim_customers": "customers", "dim_policies": "policies"}


@dataclass(frozen=True)
class Layout:
    """Folder and catalog names of one environment under ``root``."""

    root: str
    env: str = "dev"
    suffix: str = ""  # of the database names, for warehouses that share a catalog

    def __post_init__(self):
        if self.env not in ("dev", "prod"):
            raise ValueError(f"env must be dev or prod, not {self.env!r}")

    def folder(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{self.env}_{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.folder(layer)}/{name}"

    def database(self, layer: str) -> str:
        return f"{self.env}_{layer}{self.suffix}"


def warehouse_layout(spark: SparkSession, feeds_root: str, env: str = "dev", warehouse: str | None = None) -> Layout:
    """The lasting layout at ``warehouse``.

    Without it, the application keeps one layout per feed folder under the
    shared job folder.
    """
    if warehouse:
        return Layout(warehouse, env)
    tag = hashlib.sha1(feeds_root.rstrip("/").encode()).hexdigest()[:12]
    return Layout(f"{work_root(spark)}/warehouse-{tag}", env)


def run_layout(spark: SparkSession, name: str, env: str = "dev") -> Layout:
    """A fresh layout used by a single run."""
    return Layout(f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}", env)


# -- bronze ------------------------------------------------------------------
def ingest_bronze(w: Warehouse, layout: Layout, incremental: bool = True) -> dict[str, DataFrame]:
    """Append each feed's rows to its bronze table.

    With ``incremental`` only rows of landing files not yet in the table are
    appended (an anti-join on the distinct ingested file names, a small set),
    so a rerun without new files adds nothing.
    """
    spark = w.spark
    out = {}
    for name in FEEDS:
        target = layout.path("bronze", BRONZE_TABLES[name])
        rows = w.bronze(name)
        if incremental and fs.exists(spark, target):
            seen = spark.read.parquet(target).select("source_file").distinct()
            rows = rows.join(seen, "source_file", "left_anti")
        rows.write.mode("append").parquet(target)
        out[name] = spark.read.parquet(target)
    return out


def bronze_tables(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(layout.path("bronze", BRONZE_TABLES[n])) for n in FEEDS}


def bronze_feeds_load(spark: SparkSession, root: str) -> DataFrame:
    """Whole bronze job: write six bronze tables, report rows per feed and date."""
    layout = run_layout(spark, "bronze")
    tables = ingest_bronze(Warehouse(spark, root), layout, incremental=False)
    return bronze_counts(tables)


# -- silver ------------------------------------------------------------------
def _from_bronze(spark: SparkSession, root: str, layout: Layout) -> Warehouse:
    """A warehouse whose bronze layer is the written bronze tables."""
    return Warehouse(spark, root, bronze=bronze_tables(spark, layout))


def load_silver(w: Warehouse, layout: Layout) -> dict[str, DataFrame]:
    """Write flagged, good and bad tables per feed and the six silver targets.

    The flagged set is written once, partitioned by the flag; good and bad
    tables are read from their partitions (the other partition is pruned),
    so cleansing runs once. Targets are loaded with the keys and history type
    the registry names for them.
    """
    spark = w.spark
    entries = w.registry_entries
    good = {}
    for name in RULE_TABLES:
        flagged_path = layout.path("silver", f"{name}_flagged")
        flagged_df = w.flagged(name)
        partitioned_write(flagged_df, flagged_path, [FLAG])
        # An explicit schema keeps the partition column boolean.
        flagged = spark.read.schema(flagged_df.schema).parquet(flagged_path)
        cols = list(CLEAN_COLUMNS[name])
        flagged.where(~F.col(FLAG)).select(*cols).write.mode("overwrite").parquet(layout.path("silver", f"{name}_good"))
        flagged.where(F.col(FLAG)).select(*cols).write.mode("overwrite").parquet(layout.path("silver", f"{name}_bad"))
        good[name] = spark.read.parquet(layout.path("silver", f"{name}_good"))

    targets = {}
    for target, name in HISTORY_TARGETS.items():
        entry = require_entry(entries, target, mode=2)
        path = layout.path("silver", target)
        silver_layer.history(good[name], entry.keys).write.mode("overwrite").parquet(path)
        targets[target] = spark.read.parquet(path)

    entry = require_entry(entries, "dim_products")
    if entry.mode == 2:
        raise ConfigError("dim_products: type-2 history is not supported for the product catalogue")
    path = layout.path("silver", "dim_products")
    silver_layer.products_dimension(w.clean("products")).orderBy("product_id").write.mode("overwrite").parquet(path)
    targets["dim_products"] = spark.read.parquet(path)

    for target, name, key in (("fact_claims", "claims", "claim_id"), ("fact_premium_transactions", "premium", "premium_txn_id")):
        require_entry(entries, target)
        path = layout.path("silver", target)
        targets[target] = compact_and_cluster(good[name], path, key, _files_for(spark, layout.path("silver", f"{name}_good")))
    return targets


def _files_for(spark: SparkSession, path: str) -> int:
    """Files of about :data:`FILE_BYTES` each for a rewrite of the table at ``path``."""
    return max(1, -(-fs.size_of(spark, path) // FILE_BYTES))


def log_quality(w: Warehouse, layout: Layout) -> DataFrame:
    """Add the rule counts of landing files that the log doesn't hold yet.

    The log only grows: later loads leave earlier entries as they are, and
    loading a file again adds nothing.
    """
    path = layout.path("silver", "quality_log")
    names = w.rules.select("expectation_id", "table_name", "expectation_name")
    texts = {}
    for r in w.rules.select("table_name", "expectation_id", "expectation_value").collect():
        texts.setdefault(r.table_name, {})[r.expectation_id] = r.expectation_value
    parts = [
        rule_counts_by_file(w.flagged(name, keep_lineage=True), names, texts[table])
        for name, table in RULE_TABLES.items()
        if table in texts
    ]
    if parts:
        counts = _union(parts)
        if fs.exists(w.spark, f"{path}/_SUCCESS"):
            logged = w.spark.read.parquet(path).select("expectation_id", "source_file")
            counts = counts.join(logged, ["expectation_id", "source_file"], "left_anti").select(*counts.columns)
        counts.write.mode("append").parquet(path)
    return w.spark.read.parquet(path)


def quality_metrics_log(spark: SparkSession, root: str) -> DataFrame:
    """The rule counts of every landing file, stored and read back."""
    return log_quality(Warehouse(spark, root), run_layout(spark, "quality"))


def silver_tables(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(layout.path("silver", t)) for t in SILVER_TARGETS.values()}


def metadata_driven_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every registered silver target per its registry row; report rows."""
    w = Warehouse(spark, root)
    entries = w.registry_entries
    for target in SILVER_TARGETS.values():
        require_entry(entries, target)
    layout = run_layout(spark, "silver")
    targets = load_silver(w, layout)
    reg = typed_registry(w.registry).select(
        "table_name", F.upper(F.trim("scd_type")).alias("__t"), "keys"
    )
    counts = _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t, df in targets.items()]
    )
    mode = F.when(F.col("__t").isin("SCD2", "2"), 2).when(F.col("__t").isin("SCD1", "1"), 1).otherwise(0)
    return reg.join(counts, "table_name", "left").select(
        "table_name", mode.cast("int").alias("scd_mode"), "keys", F.col("rows").cast("bigint")
    )


# -- governed copies -------------------------------------------------------
def promote(spark: SparkSession, layout: Layout, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Copy each silver target in full to ``<name>_mask``, replacing data and
    schema; a map-only copy with no shuffle."""
    out = {}
    for name, df in silver.items():
        path = layout.path("governed", f"{name}{GOVERNED_SUFFIX}")
        df.write.mode("overwrite").parquet(path)
        out[f"{name}{GOVERNED_SUFFIX}"] = spark.read.parquet(path)
    return out


def promote_governed_copies(spark: SparkSession, root: str) -> DataFrame:
    """Whole promote job over a fresh silver load; rows per copy."""
    layout = run_layout(spark, "promote")
    silver = silver_from_feeds(spark, root)
    copies = promote(spark, layout, silver)
    return _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in copies.items()])


def silver_from_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return Warehouse(spark, root).silver_tables()


# -- catalog and gold views ------------------------------------------------
def register_tables(spark: SparkSession, layout: Layout, layer: str, tables: dict[str, str]) -> None:
    """Register Parquet folders as external tables of ``<env>_<layer>``."""
    db = layout.database(layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{layout.folder(layer)}.db'")
    for name, path in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
        spark.sql(f"CREATE TABLE {db}.{name} USING parquet LOCATION '{path}'")


def governed_names(layout: Layout) -> dict[str, str]:
    """Placeholder names of the gold SQL bound to governed tables; agents and
    customers are read through the views that carry the policies."""
    db = layout.database("governed")
    return {
        "agents": f"{db}.dim_agents_secure",
        "customers": f"{db}.dim_customers_secure",
        "policies": f"{db}.dim_policies{GOVERNED_SUFFIX}",
        "products": f"{db}.dim_products{GOVERNED_SUFFIX}",
        "claims": f"{db}.fact_claims{GOVERNED_SUFFIX}",
        "premium": f"{db}.fact_premium_transactions{GOVERNED_SUFFIX}",
    }


MEMBERS_SCHEMA = "user_name string, group_name string"


def publisher_only(spark: SparkSession, group: str = DEFAULT_GROUP) -> DataFrame:
    """Memberships with the current account as the only member of ``group``."""
    return spark.range(1).select(F.current_user().alias("user_name"), F.lit(group).alias("group_name"))


def publish_secure_views(
    spark: SparkSession, layout: Layout, memberships: DataFrame | None = None, group: str = DEFAULT_GROUP
) -> list[str]:
    """Bind the masks and the row filter to the governed copies as views.

    ``<env>_governed.dim_agents_secure`` and ``dim_customers_secure`` read the
    ``*_mask`` copies and decide per reader: a session user listed in the
    membership table under ``group`` sees every row and real values; anyone
    else sees West agents only, redacted agent emails and income -1. The
    membership test is an uncorrelated scalar subquery, evaluated once per
    query. By default the group has one member, the account that publishes.
    Readers given only these views get the policies on every read
    path; the copies' files remain readable by whoever can list them.
    """
    db = layout.database("governed")
    members = memberships if memberships is not None else publisher_only(spark, group)
    path = layout.path("governed", "group_members")
    members.select("user_name", "group_name").write.mode("overwrite").parquet(path)
    register_tables(spark, layout, "governed", {"group_members": path})
    safe_group = group.replace("'", "''")
    member = (
        f"((SELECT count(*) FROM {db}.group_members WHERE user_name = current_user() "
        f"AND group_name = '{safe_group}') > 0)"
    )
    agents = spark.table(f"{db}.dim_agents{GOVERNED_SUFFIX}").columns
    customers = spark.table(f"{db}.dim_customers{GOVERNED_SUFFIX}").columns
    agent_cols = ", ".join(
        f"CASE WHEN {member} THEN email ELSE '{REDACTED}' END AS email" if c == "email" else f"`{c}`" for c in agents
    )
    customer_cols = ", ".join(
        f"CASE WHEN {member} THEN income ELSE CAST(-1 AS INT) END AS income" if c == "income" else f"`{c}`" for c in customers
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {db}.dim_agents_secure AS SELECT {agent_cols} FROM {db}.dim_agents{GOVERNED_SUFFIX} "
        f"WHERE {member} OR region = '{VISIBLE_REGION}'"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {db}.dim_customers_secure AS SELECT {customer_cols} FROM {db}.dim_customers{GOVERNED_SUFFIX}"
    )
    return [f"{db}.dim_agents_secure", f"{db}.dim_customers_secure"]


def publish_views(spark: SparkSession, layout: Layout, views: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Create or replace each view with its comment; a failure is reported
    and the remaining views are still created."""
    views = views or GOLD_VIEWS
    db = layout.database("gold")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{layout.folder('gold')}.db'")
    names = governed_names(layout)
    status = []
    for view, (sql, comment) in views.items():
        try:
            body = sql.format(**names)
            safe = comment.replace("'", "\\'")
            spark.sql(f"CREATE OR REPLACE VIEW {db}.{view} COMMENT '{safe}' AS {body}")
            spark.sql(f"ALTER VIEW {db}.{view} SET TBLPROPERTIES ('comment' = '{safe}')")
            spark.table(f"{db}.{view}").schema  # resolves the view now
            status.append((view, True))
        except Exception:  # a broken view must not stop the others
            status.append((view, False))
    return spark.createDataFrame(status, "view_name string, created boolean")


def publish_gold_views(spark: SparkSession, root: str) -> DataFrame:
    """Whole gold job: silver load, governed copies, then the nine views."""
    layout = run_layout(spark, "gold")
    silver = silver_from_feeds(spark, root)
    copies = promote(spark, layout, silver)
    register_tables(spark, layout, "governed", {n: layout.path("governed", n) for n in copies})
    publish_secure_views(spark, layout)
    return publish_views(spark, layout)


def gold_access_audit(spark: SparkSession, root: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """What readers outside ``group`` lose in each published gold view.

    The views are read twice, with the current account inside and outside the
    group, and both results are stored and compared row by row. A view that
    reads neither agents nor customers is the same for everyone.
    """
    run = run_layout(spark, "access")
    layout = Layout(run.root, run.env, suffix=f"_audit_{uuid.uuid4().hex[:8]}")  # published views stay as they are
    try:
        return _compare_readers(spark, root, layout, group)
    finally:
        for layer in ("gold", "governed"):
            spark.sql(f"DROP DATABASE IF EXISTS {layout.database(layer)} CASCADE")


def _compare_readers(spark: SparkSession, root: str, layout: Layout, group: str) -> DataFrame:
    copies = promote(spark, layout, silver_from_feeds(spark, root))
    register_tables(spark, layout, "governed", {n: layout.path("governed", n) for n in copies})
    governed = {v for v, (sql, _) in GOLD_VIEWS.items() if "{agents}" in sql or "{customers}" in sql}
    seen = {}
    for reader, members in (("member", publisher_only(spark, group)), ("outsider", spark.createDataFrame([], MEMBERS_SCHEMA))):
        publish_secure_views(spark, layout, members, group)
        failed = [r.view_name for r in publish_views(spark, layout).where(~F.col("created")).collect()]
        if failed:
            raise RuntimeError(f"gold views failed: {failed}")
        for view in GOLD_VIEWS if reader == "member" else sorted(governed):
            path = layout.path("gold", f"read_by_{reader}/{view}")
            spark.table(f"{layout.database('gold')}.{view}").write.parquet(path)
            seen[reader, view] = spark.read.parquet(path)
    rows = F.count(F.lit(1))
    parts = []
    for view in GOLD_VIEWS:
        inside = seen["member", view]
        outside = seen.get(("outsider", view), inside)
        changed = inside.exceptAll(outside).agg(rows.alias("changed_rows")) if view in governed else spark.range(1).select(F.lit(0).cast("bigint").alias("changed_rows"))
        counts = inside.agg(rows.alias("member_rows")).crossJoin(outside.agg(rows.alias("non_member_rows"))).crossJoin(changed)
        parts.append(counts.select(F.lit(view).alias("view_name"), "member_rows", "non_member_rows", "changed_rows"))
    return _union(parts)


# -- whole refresh ---------------------------------------------------------
def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_rows(items: list[tuple[str, str, DataFrame]]) -> DataFrame:
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("object_name"), "rows"
            )
            for layer, name, df in items
        ]
    )


def refresh(spark: SparkSession, root: str, layout: Layout, memberships: DataFrame | None = None) -> DataFrame:
    """Config, bronze and silver, promote, policies, gold views, strictly in order.

    An exception in a stage stops the later ones. Only new landing files are
    read and cleansed, on top of the stored tables; a rerun without new files
    changes no counts.
    """
    stored = StoredWarehouse(spark, layout.root, layout.env)
    source = _configured(stored, Warehouse(spark, root))
    stored.load(source, dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds"))
    copies = stored.promote()
    register_tables(spark, layout, "governed", copies)
    publish_secure_views(spark, layout, memberships)
    views = publish_views(spark, layout)
    failed = [r["view_name"] for r in views.where(~F.col("created")).collect()]
    if failed:
        raise RuntimeError(f"gold views failed: {failed}")
    items = [("bronze", n, stored.store.read(n)) for n in BRONZE_TABLES.values()]
    items += [("silver", n, stored.store.read(n)) for n in SILVER_TARGETS.values()]
    items += [("governed", n, stored.store.read(n)) for n in copies]
    items += [("gold", v, spark.table(f"{layout.database('gold')}.{v}")) for v in GOLD_VIEWS]
    return _count_rows(items)


def _configured(stored: StoredWarehouse, source: Warehouse) -> Warehouse:
    """The same feeds, with registry and rules read from the environment's stored copy."""
    stored.set_config(source.registry, source.rules)
    rules, registry = stored.store.read("quality_rules"), stored.store.read("table_registry")
    return Warehouse(source.spark, source.root, rules=rules, registry=registry)


def warehouse_daily_refresh(spark: SparkSession, root: str, env: str = "dev", warehouse: str | None = None) -> DataFrame:
    """Daily entry point over the stored warehouse, which later sessions continue if they name its folder."""
    return refresh(spark, root, warehouse_layout(spark, root, env, warehouse))


def full_refresh_rebuild(spark: SparkSession, root: str, env: str = "dev", warehouse: str | None = None) -> DataFrame:
    """Rebuild bronze and silver from every landing file; rows per silver target.

    Readers keep the previous tables until the rebuild is complete, then switch
    to it at once. Earlier versions are never rewritten.
    """
    stored = StoredWarehouse(spark, warehouse_layout(spark, root, env, warehouse).root, env)
    stored.load(Warehouse(spark, root), "rebuild", anew=True)
    rows = F.count(F.lit(1)).cast("bigint").alias("rows")
    return _union([stored.store.read(t).agg(rows).select(F.lit(t).alias("table_name"), "rows") for t in SILVER_TARGETS.values()])


def withdraw_repeated_files(
    spark: SparkSession, root: str, env: str = "dev", warehouse: str | None = None, files: DataFrame | None = None
) -> DataFrame:
    """Take billing files back out of the stored warehouse, by default all that only repeat earlier ones.

    One row per withdrawn file with the rows it had, those in the fact and
    their paid premium. Without ``warehouse`` a fresh one is loaded first and
    no published view is touched; with it, the gold views read the corrected
    fact from then on.
    """
    layout = Layout(warehouse, env) if warehouse else run_layout(spark, "withdrawal", env)
    source, stored = Warehouse(spark, root), StoredWarehouse(spark, layout.root, env)
    today = dt.datetime.now(dt.timezone.utc).date().isoformat()
    stored.load(source, today, {"premium": source.feed("premium")})
    withdrawn = stored.withdraw_premium(source, files if files is not None else repeated_files(source.feed("premium")), today)
    copies = stored.promote()
    if warehouse and spark.catalog.databaseExists(layout.database("governed")):
        register_tables(spark, layout, "governed", copies)
    return withdrawn.select("source_file", "rows", "fact_rows", "paid_premium")


def erase_customers(
    spark: SparkSession, root: str, env: str = "dev", warehouse: str | None = None, customers: DataFrame | None = None
) -> DataFrame:
    """Erase customers from every stored customer table, by default those who never had a policy.

    One row per table with its rows before and after. Without ``warehouse`` a
    fresh one is loaded first.
    """
    layout = Layout(warehouse, env) if warehouse else run_layout(spark, "erasure", env)
    source, stored = Warehouse(spark, root), StoredWarehouse(spark, layout.root, env)
    stored.load(source, dt.datetime.now(dt.timezone.utc).date().isoformat(), {"customers": source.feed("customers")})
    ids = customers if customers is not None else without_policy(source.feed("customers"), source.feed("policies"))
    sizes = erase(stored, ids)
    if warehouse and spark.catalog.databaseExists(layout.database("governed")):
        register_tables(spark, layout, "governed", stored.promote())
    return spark.createDataFrame([(n, *s) for n, s in sizes.items()], "table_name string, rows_before bigint, rows_after bigint")


# -- config ------------------------------------------------------------------
def config_tables_load(spark: SparkSession, root: str, env: str = "dev", warehouse: str | None = None) -> DataFrame:
    """Store both config tables as the one copy of ``env`` and summarise rules per target."""
    w = _configured(StoredWarehouse(spark, warehouse_layout(spark, root, env, warehouse).root, env), Warehouse(spark, root))
    return rules_per_target(w.registry, w.rules)


# -- maintenance -------------------------------------------------------------
def compact_premium_fact(spark: SparkSession, root: str, n_files: int = 8) -> DataFrame:
    """Rewrite the premium fact into at most ``n_files`` files, range
    partitioned and sorted by transaction id, at a new location."""
    path = run_layout(spark, "compact").path("silver", "fact_premium_transactions")
    return compact_and_cluster(Warehouse(spark, root).premium, path, "premium_txn_id", n_files)


__all__ = [
    "Layout",
    "bronze_feeds_load",
    "compact_premium_fact",
    "config_tables_load",
    "erase_customers",
    "full_refresh_rebuild",
    "gold_access_audit",
    "metadata_driven_load",
    "promote_governed_copies",
    "publish_gold_views",
    "quality_metrics_log",
    "warehouse_daily_refresh",
    "withdraw_repeated_files",
]
