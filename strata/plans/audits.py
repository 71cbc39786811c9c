"""Operational audits of the landing feeds and the silver run.

Each audit is one or two aggregations over the feeds or flagged sets; none
compares rows pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import parse_bool, parse_date, parse_double, parse_int, path_date
from strata.operators.history import START, END
from strata.operators.quality import FLAG, Rule, all_rules, expectation_metrics, route_counts
from strata.plans.feeds import FEEDS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_files(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Landing files of the snapshot feeds with their folder date, rows and
    landing times (first and last file_mtime)."""
    parts = [
        df.select(F.lit(name).alias("feed"), "source_file", "file_mtime") for name, df in feeds.items()
    ]
    return (
        _union(parts)
        .groupBy("feed", "source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("file_mtime").alias("first_mtime"),
            F.max("file_mtime").alias("landed_at"),
        )
        .withColumn("path_date", path_date("source_file"))
    )


def snapshot_date_from_path(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every snapshot landing file with the drop date read from its path;
    misnamed folders show a NULL date."""
    return snapshot_files(feeds).select("feed", "source_file", "path_date", "rows")


def repeated_files(feed: DataFrame) -> DataFrame:
    """Landing files that hold nothing new: each of their rows equals a row of a file that landed earlier.

    Rows are compared as delivered, NULL equal to NULL. Rows repeated within a
    file are reduced to one before the window, which so holds each row at
    most once per file.
    """
    row = [c for c in feed.columns if c not in ("source_file", "file_mtime")]
    landed = feed.groupBy("source_file").agg(F.max("file_mtime").alias("__landed"))
    rows = feed.select(*row, "source_file").distinct().join(landed, "source_file")
    first = rows.withColumn("__first", F.min("__landed").over(Window.partitionBy(*row)))
    return first.groupBy("source_file").agg(F.bool_and(F.col("__first") < F.col("__landed")).alias("__repeat")).where("__repeat").select("source_file")


def late_arrival_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Snapshot files that landed after a file of a later drop date.

    Files are reduced to one row each, then to the earliest landing per
    (feed, drop date); a suffix minimum over the few drop dates of a feed
    says when the first later drop landed.
    """
    files = snapshot_files(feeds)
    per_date = (
        files.where(F.col("path_date").isNotNull())
        .groupBy("feed", "path_date")
        .agg(F.min("first_mtime").alias("__first"))
    )
    later = Window.partitionBy("feed").orderBy(F.desc("path_date")).rowsBetween(Window.unboundedPreceding, -1)
    per_date = per_date.withColumn("__later_first", F.min("__first").over(later))
    return (
        files.join(per_date, ["feed", "path_date"])
        .where(F.col("__later_first") < F.col("landed_at"))
        .select("feed", "source_file", "path_date", F.col("landed_at").cast("timestamp").alias("landed_at"), "rows")
    )


# Typed silver columns of the feeds with their parsers.
TYPED_COLUMNS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "customers": {"income": parse_int},
    "agents": {"start_date": parse_date},
    "policies": {"premium": parse_double},
    "claims": {"claim_date": parse_date, "amount": parse_int},
    "premium": {
        "due_date": parse_date,
        "payment_date": parse_date,
        "snapshot_date": parse_date,
        "premium_amount": parse_double,
        "paid_flag": parse_bool,
    },
}


def parse_failure_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed file and typed column: non-NULL raw values that do not parse,
    with the smallest failing value as an example.

    Each feed is scanned once: its typed columns become an array of
    (column, value, failed) structs that is exploded and aggregated.
    """
    parts = []
    for name, df in feeds.items():
        typed = TYPED_COLUMNS.get(name)
        if not typed:
            continue
        checks = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).alias("value"),
                    (F.col(c).isNotNull() & fn(F.col(c)).isNull()).alias("failed"),
                )
                for c, fn in typed.items()
            ]
        )
        parts.append(
            df.select(F.lit(name).alias("feed"), "source_file", F.explode(checks).alias("__c"))
            .where(F.col("__c.failed"))
            .select("feed", "source_file", F.col("__c.column_name").alias("column_name"), F.col("__c.value").alias("value"))
        )
    return (
        _union(parts)
        .groupBy("feed", "source_file", "column_name")
        .agg(F.count(F.lit(1)).alias("failures"), F.min("value").alias("example"))
    )


# Business columns and the id of the fact feeds.
FACT_IDS = {"claims": "claim_id", "premium": "premium_txn_id"}


def duplicate_fact_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact feed: rows, distinct business rows, repeats and ids carried by
    two or more differing rows. Grouping treats NULLs as equal.

    Few rows repeat, so they are dealt out before they are grouped: combining
    them in the scan's tasks would hold nearly all rows of a split in memory,
    which are many times its stored size.
    """
    parts = []
    for name, id_col in FACT_IDS.items():
        df = feeds[name]
        cols = list(FEEDS[name].columns)
        distinct = df.select(*cols).repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        per_id = distinct.groupBy(id_col).agg(F.count(F.lit(1)).alias("__v"), F.sum("__n").alias("__n"))
        parts.append(
            per_id.agg(
                F.sum("__n").alias("rows"),
                F.sum("__v").alias("distinct_rows"),
                F.count_if(F.col(id_col).isNotNull() & (F.col("__v") >= 2)).alias("conflicting_ids"),
            ).select(
                F.lit(name).alias("feed"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
                (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("repeated_rows"),
                F.col("conflicting_ids").cast("bigint"),
            )
        )
    return _union(parts)


def unrouted_rows(flagged: Mapping[str, DataFrame], feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per silver table: flagged rows whose flag is NULL (in neither the good
    nor the bad table) and input rows dropped for a NULL id."""
    parts = []
    for name, df in flagged.items():
        lost = df.select(F.col(FLAG).isNull().cast("bigint").alias("lost"), F.lit(0).cast("bigint").alias("dropped"))
        counted = [lost]
        if name in FACT_IDS:
            counted.append(
                feeds[name].select(
                    F.lit(0).cast("bigint").alias("lost"),
                    F.col(FACT_IDS[name]).isNull().cast("bigint").alias("dropped"),
                )
            )
        parts.append(
            _union(counted).agg(
                F.coalesce(F.sum("lost"), F.lit(0)).cast("bigint").alias("lost"),
                F.coalesce(F.sum("dropped"), F.lit(0)).cast("bigint").alias("dropped_null_key"),
            ).select(F.lit(name).alias("table_name"), "lost", "dropped_null_key")
        )
    return _union(parts)


def dimension_change_counts(histories: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Versions opened per dimension and start date, split into first versions
    of a key and changes, with how many of them are still open."""
    parts = []
    for name, dim in histories.items():
        first = F.min(START).over(Window.partitionBy(keys[name]))
        parts.append(
            dim.select(F.col(START).alias("start_date"), (F.col(START) == first).alias("__new"), F.col(END).isNull().alias("__open"))
            .groupBy("start_date")
            .agg(
                F.count_if("__new").alias("new_keys"),
                F.count_if(~F.col("__new")).alias("changed_keys"),
                F.count_if("__open").alias("open_versions"),
            )
            .select(F.lit(name).alias("dimension"), "start_date", "new_keys", "changed_keys", "open_versions")
        )
    return _union(parts)


def quality_metrics(flagged: Mapping[str, DataFrame], rules: Mapping[str, list[Rule]]) -> DataFrame:
    """Per catalogue rule: rows of its flagged set passing and failing it."""
    parts = []
    for table, rs in rules.items():
        if not rs or table not in flagged:
            continue
        parts.append(
            expectation_metrics(flagged[table], rs).select(F.lit(table).alias("table_name"), "expectation_name", "passed", "failed")
        )
    return _union(parts)


def rule_counts_by_file(flagged: DataFrame, rules: DataFrame, predicates: Mapping[int, str]) -> DataFrame:
    """Per rule and landing file: rows that pass and fail it (false or NULL).

    ``flagged`` carries ``source_file``; ``predicates`` maps rule ids to their
    conditions, and ``rules`` holds the ids with their names. All rules are
    evaluated in one scan.
    """
    passed = [F.count_if(F.coalesce(F.expr(f"({text})"), F.lit(False))).alias(f"__p{i}") for i, text in predicates.items()]
    wide = flagged.groupBy("source_file").agg(F.count(F.lit(1)).alias("__rows"), *passed)
    long = F.explode(F.array(*[F.struct(F.lit(i).alias("expectation_id"), F.col(f"__p{i}").alias("passed")) for i in predicates]))
    counts = wide.select("source_file", "__rows", long.alias("__c")).select("source_file", "__rows", "__c.*")
    return counts.join(F.broadcast(rules), "expectation_id").select(
        F.col("expectation_id").cast("int"), "table_name", "expectation_name", "source_file", "passed", (F.col("__rows") - F.col("passed")).alias("failed")
    )


def rule_catalogue_validation(flagged: Mapping[str, DataFrame], rules: Mapping[str, list[Rule]]) -> DataFrame:
    """Per catalogue table: rows, and good, bad and unroutable rows when its
    rules are each evaluated and combined with AND."""
    parts = []
    for table, rs in rules.items():
        if table not in flagged:
            continue
        parts.append(
            route_counts(flagged[table], all_rules(rs)).select(
                F.lit(table).alias("table_name"),
                F.col("rows").cast("bigint"),
                F.col("good").cast("bigint"),
                F.col("bad").cast("bigint"),
                F.col("unrouted").cast("bigint"),
            )
        )
    return _union(parts)


def payment_count_p95(premium: DataFrame, p: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Approximate ``p`` quantile of paid row counts per agent and the number
    of agents. ``percentile_approx`` merges bounded sketches, so memory does
    not grow with the number of agents; the rank error is at most N/accuracy."""
    per_agent = premium.where(F.col("paid_flag")).groupBy("agent_id").agg(F.count(F.lit(1)).alias("n"))
    return per_agent.agg(
        F.percentile_approx("n", p, accuracy).cast("bigint").alias("p95"),
        F.count(F.lit(1)).cast("bigint").alias("agents"),
    )
