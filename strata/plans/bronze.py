"""Bronze: raw feed rows with lineage, embedded JSON parsed, drop dates read.

Nothing is dropped or trimmed here; every input row becomes one bronze row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import json_map, json_string_array, parse_date_strict, path_date
from strata.plans.feeds import FEEDS, FeedSpec
from strata.sources.landing import audit_columns


def to_bronze(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Turn a delivered feed (text columns plus lineage) into bronze rows.

    JSON columns parse to maps or text arrays (bad JSON is NULL, never an
    error); ``snapshot_date`` becomes a date from the landing path or the
    column, per the feed spec. Lineage columns and an ingestion timestamp
    follow the business columns.
    """
    def bronze_col(c: str):
        if c == "snapshot_date":
            if spec.snapshot == "path":
                return path_date("source_file").alias(c)
            if spec.snapshot == "column":
                return parse_date_strict(c).alias(c)
            return F.lit(None).cast("date").alias(c)
        kind = spec.json.get(c)
        if kind == "map":
            return json_map(c).alias(c)
        if kind == "array":
            return json_string_array(c).alias(c)
        return F.col(c)

    select = [bronze_col(c) for c in spec.columns]
    return audit_columns(feed.select(*select, F.col("source_file"), F.col("file_mtime")))


def bronze_output_columns(name: str) -> list[str]:
    """Business columns of a bronze table followed by ``source_file``."""
    spec = FEEDS[name]
    cols = list(spec.columns)
    if spec.snapshot is None and "snapshot_date" in cols:
        cols.remove("snapshot_date")
    return cols + ["source_file"]


def bronze_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and snapshot date (NULL dates included) over bronze tables."""
    parts = []
    for name, df in tables.items():
        snap = F.col("snapshot_date") if "snapshot_date" in df.columns else F.lit(None).cast("date")
        parts.append(df.select(F.lit(name).alias("feed"), snap.alias("snapshot_date")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("feed", "snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
