"""Table sinks on plain Parquet folders.

Writes go to paths given by the caller (normally under the cluster's shared
checkpoint folder or a warehouse root), never to a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the cluster's ``spark.checkpoint.dir``.

    On a local master with no such setting, a fresh temporary folder is
    named once per session; on a cluster the setting is required.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's tables under the shared folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table's data and schema; return a reader of the result."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


#: Files that a task may write at once without sorting its rows by partition first.
OPEN_FILES = 20


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, tasks that write partitioned tables keep a file open for each partition.

    Otherwise they first sort all their rows by partition, which takes many
    times the stored size in memory and spills. With more than
    :data:`OPEN_FILES` partitions, the remaining rows are still sorted.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def partitioned_write(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite") -> None:
    """Write partitioned by ``cols`` (e.g. the quarantine flag), so readers of
    one route prune the other partition's files."""
    df.write.mode(mode).partitionBy(*cols).parquet(path)


def append_evolving(df: DataFrame, path: str) -> None:
    """Append rows whose layout may have gained columns.

    Parquet files keep their own schema; :func:`read_evolving` merges them,
    so older files read back with NULL in the new columns.
    """
    df.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose files carry different, additive schemas."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def compact_and_cluster(df: DataFrame, path: str, key: str, n_files: int = 8) -> DataFrame:
    """Rewrite ``df`` into at most ``n_files`` files ordered by ``key``.

    Range partitioning gives files with disjoint key ranges (NULL keys land in
    the first range) and a local sort orders each file. The caller writes to a
    new location and switches readers to it afterwards.
    """
    (
        df.repartitionByRange(n_files, F.col(key).asc_nulls_first())
        .sortWithinPartitions(F.col(key).asc_nulls_first())
        .write.mode("overwrite")
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def export_dated_csv(df: DataFrame, root: str, date_col: str, feed: str) -> None:
    """Write header CSV under ``<root>/<feed>/yyyy/MM/dd/`` by ``date_col``.

    Fields with commas, quotes or line breaks are quoted with doubled quotes;
    leading and trailing spaces are kept. One distributed write partitions the
    rows by year, month and day into a staging folder created by this call;
    each day folder is then renamed into the dated layout (a metadata
    operation) and the emptied staging folder is removed. Rows without a date
    have no folder and are not written.
    """
    from strata.sources import fs

    base = root.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex[:12]}"
    parts = {"__y": "yyyy", "__m": "MM", "__d": "dd"}
    out = df.where(F.col(date_col).isNotNull())
    out = out.withColumns({k: F.date_format(F.col(date_col), v) for k, v in parts.items()}).drop(date_col)
    (
        out.write.partitionBy(*parts)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(staging)
    )
    spark = df.sparkSession
    for y in fs.list_names(spark, staging):
        if not y.startswith("__y="):
            continue
        for m in fs.list_names(spark, f"{staging}/{y}"):
            for d in fs.list_names(spark, f"{staging}/{y}/{m}"):
                target = f"{base}/{feed}/{y[4:]}/{m[4:]}/{d[4:]}"
                fs.move(spark, f"{staging}/{y}/{m}/{d}", target)
    fs.remove_own(spark, staging)
