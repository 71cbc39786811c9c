"""Intermediate tables in the folder that every machine of the cluster can read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from strata.sources.fs import remove_own


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session, or the warehouse where none is set."""
    return spark.sparkContext.getCheckpointDir() or f"{spark.conf.get('spark.sql.warehouse.dir')}/intermediate"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes df once as Parquet and reads it back.

    Later steps neither repeat the work nor depend on the executors that did
    it, and the planner knows the table's size when it chooses a join.
    """
    return _written(df, f"{shared_folder(df.sparkSession)}/{label}-{uuid4().hex}")


class Intermediate:
    """A table that an iteration rewrites; the version before the current one is removed."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.base = spark, f"{shared_folder(spark)}/{label}-{uuid4().hex}"
        self.version = 0

    def replace(self, df: DataFrame) -> DataFrame:
        """Stores df, which may read the current version, as the next one."""
        self.version += 1
        out = _written(df, f"{self.base}/{self.version}")
        if self.version > 1:
            remove_own(self.spark, f"{self.base}/{self.version - 1}")
        return out
