"""Incremental type-2 history from a stream of snapshot files.

Start and end of a version are too little state for late data: A on days 1 and
3 is one version, yet a late B on day 2 must split it in three. So every
version keeps the days on which it was seen. Each micro-batch

1. stores its good rows in a good-records table, in a folder named by batch id
   (a replay rewrites the same folder, so it is harmless);
2. lets them wait there until the waiting rows take as much room as the
   versions. Then it extends the history of only the keys that these rows touch,
   from their versions and the rows; earlier good records aren't read again.
   Only the buckets holding touched keys are rewritten, into
   ``dim/v=<batch id>/__bucket=<b>``;
3. commits by writing a marker that holds the bucket-to-version manifest and the
   batches whose rows wait.

Readers merge the waiting rows with the versions, so they always see all
batches. No batch overwrites its input: the previous state is the latest commit
before the batch, and a replayed batch rewrites only its own folders. As the
versions are rewritten only after as many new rows, a row is shuffled a few
times in all, however many batches bring the rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.history import END, SEEN, START, extended_history, hash_of, tasks_for
from strata.sources import fs
from strata.streaming.ingest import CATCH_UP, Trigger

BUCKETS = 64


def _committed(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n) for n in fs.list_names(spark, f"{root}/_commits") if n.isdigit())


def _state(spark: SparkSession, root: str, before: int | None = None) -> tuple[dict[int, int], dict]:
    """The latest commit (before a batch): bucket -> batch id holding its versions, and how to merge the waiting batches."""
    ids = [i for i in _committed(spark, root) if before is None or i < before]
    if not ids:
        return {}, {}
    marker = json.loads(fs.read_text(spark, f"{root}/_commits/{ids[-1]}"))
    waiting = marker.pop("waiting", {})
    return {int(k): int(v) for k, v in marker.items()}, waiting


def _paths(root: str, manifest: dict[int, int]) -> list[str]:
    return [f"{root}/dim/v={v}/__bucket={b}" for b, v in sorted(manifest.items())]


def _good(root: str, batches: Sequence[int]) -> list[str]:
    return [f"{root}/good/batch={i}" for i in batches]


def _bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    return sum(fs.size_of(spark, p) for p in paths)


def current_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The latest committed dimension (optionally the latest before a batch)."""
    manifest, waiting = _state(spark, root, before)
    if not manifest:
        return None
    paths = _paths(root, manifest)
    versions = spark.read.parquet(*paths)
    if waiting:
        good = _good(root, waiting["batches"])
        new = spark.read.schema(versions.drop(START, END, SEEN).schema).parquet(*good)
        tasks = tasks_for(_bytes(spark, [*paths, *good]), waiting["buckets"])
        versions = extended_history(new, waiting["keys"], waiting["sequence_by"], versions, tasks)
    return versions.drop(SEEN)


class IncrementalHistory:
    """``foreachBatch`` handler maintaining a type-2 history under ``root``."""

    def __init__(self, root: str, keys: Sequence[str], sequence_by: str, buckets: int = BUCKETS):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.sequence_by = sequence_by
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{self.root}/good/batch={batch_id}")
        manifest, waiting = _state(spark, self.root, before=batch_id)
        batches = [*waiting.get("batches", []), batch_id]
        good, reader = _good(self.root, batches), spark.read.schema(batch.schema)
        size, held = _bytes(spark, good), _bytes(spark, _paths(self.root, manifest))
        if manifest and SEEN not in spark.read.parquet(_paths(self.root, manifest)[0]).columns:
            # The dimension was stored without the days on which versions were seen: start from all good records.
            good, reader = [f"{self.root}/good"], reader.option("recursiveFileLookup", "true")
            manifest, size, held = {}, _bytes(spark, good), 0
        if size < held:
            self._commit(spark, batch_id, manifest, {"batches": batches, "keys": self.keys, "sequence_by": self.sequence_by, "buckets": self.buckets})
            return
        new, bucket = reader.parquet(*good), hash_of(self.keys, self.buckets)
        buckets = {r.b for r in new.where(F.col(self.sequence_by).isNotNull()).select(bucket.alias("b")).distinct().collect()}
        if not buckets:  # no dated good rows: the last committed dimension stays
            return
        paths = _paths(self.root, {b: v for b, v in manifest.items() if b in buckets})
        extended = extended_history(
            new, self.keys, self.sequence_by, spark.read.parquet(*paths) if paths else None, tasks_for(size + _bytes(spark, paths), self.buckets)
        )
        extended.withColumn("__bucket", bucket).write.mode("overwrite").partitionBy("__bucket").parquet(f"{self.root}/dim/v={batch_id}")
        self._commit(spark, batch_id, manifest | dict.fromkeys(buckets, batch_id))

    def _commit(self, spark: SparkSession, batch_id: int, manifest: dict[int, int], waiting: dict | None = None) -> None:
        marker = f"{self.root}/_commits/{batch_id}"
        if not fs.exists(spark, marker):
            state = {str(k): v for k, v in sorted(manifest.items())} | ({"waiting": waiting} if waiting else {})
            fs.write_text(spark, marker, json.dumps(state))


def history_stream(good_rows: DataFrame, root: str, keys: Sequence[str], sequence_by: str, checkpoint: str,
                   trigger: Trigger = CATCH_UP, buckets: int = BUCKETS) -> StreamingQuery:
    """Run :class:`IncrementalHistory` over a stream of good snapshot rows.

    ``buckets`` sets the rewrite granularity: more buckets mean smaller
    rewrites per batch and more folders; size it to the dimension.
    """
    handler = IncrementalHistory(root, keys, sequence_by, buckets)
    writer = good_rows.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()
