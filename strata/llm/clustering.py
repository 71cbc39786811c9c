"""Exact k-means whose bounds follow the geometry of moving centroids.

Every vector keeps an upper bound on the distance to its own centroid and a
lower bound on the distance to all others. When centroids move, the lower bound
of a cluster's vectors loosens by what a sphere around the whole cluster allows,
which is less than the full drift unless the sphere lies in the direction of
the move. Vectors whose bounds cross are compared with all centroids in exact
integers, so the result equals that of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import Intermediate

#: Relative slack that covers the rounding of floating-point bounds.
SLACK = 1e-9

#: Components up to this size keep squared distances within 64 bits at up to 64 dimensions.
LARGEST = 1 << 27


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row per vector."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much the lower bounds of each cluster's vectors must fall.

    Let m be the middle of a centroid's move from p to q, and t the part of
    x - m that points along the move. Then |x - p| - |x - q| is
    2 t |q - p| / (|x - p| + |x - q|), at most |q - p| times the cosine of the
    angle at m between x and the move. A cluster lies in a sphere around its old
    centroid; seen from m, the sphere's nearest edge to the move has the greatest cosine.
    """
    before, after = before.astype(float), after.astype(float)
    move = after - before
    drift = np.sqrt((move**2).sum(axis=1))
    out = np.zeros(len(before))
    for own, (centre, reach) in enumerate(zip(before, radius)):
        for other in np.flatnonzero(drift):
            if other == own:
                continue
            seen = centre - (before[other] + after[other]) / 2
            away = np.sqrt((seen**2).sum())
            share = 1.0
            if away > reach:
                angle = np.arccos(np.clip(seen @ move[other] / (away * drift[other]), -1, 1)) - np.arcsin(reach / away)
                share = np.cos(np.clip(angle, 0, np.pi / 2))
            out[own] = max(out[own], drift[other] * share)
    return out * (1 + SLACK)


def _assigned(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, looser: np.ndarray, exact: bool = False) -> DataFrame:
    """The state after its bounds followed the last move and ambiguous vectors were compared anew."""
    names = state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            cluster = batch.column(2).to_numpy().copy()
            upper, lower = (batch.column(k).to_numpy().copy() for k in (4, 5))
            previous, known = cluster.copy(), cluster >= 0
            upper[known] += drift[cluster[known]]
            lower[known] -= looser[cluster[known]]
            open_rows = np.flatnonzero(exact | ~known | (upper * (1 + SLACK) >= lower))
            if len(open_rows):
                found = squared_distances(vectors[open_rows], centroids)
                best, rows = found.argmin(axis=1), np.arange(len(open_rows))
                cluster[open_rows], nearest = best, found[rows, best]
                upper[open_rows] = np.sqrt(nearest) * (1 + SLACK)
                if len(centroids) > 1:
                    found[rows, best] = np.iinfo(np.int64).max
                    lower[open_rows] = np.sqrt(found.min(axis=1)) * (1 - SLACK)
                else:
                    lower[open_rows] = np.inf
            distance = nearest if exact else np.zeros(len(batch), np.int64)
            columns = [batch.column(0), batch.column(1), *map(pa.array, (cluster, previous, upper, lower, distance))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return state.mapInArrow(assign, state.schema)


def _moved(state: DataFrame, sums: np.ndarray, counts: np.ndarray) -> None:
    """Brings the clusters' sums and sizes up to date with the vectors that changed their cluster."""
    changes = F.explode(F.array(F.struct(F.col("cluster").alias("c"), F.lit(1).alias("n")), F.struct(F.col("previous").alias("c"), F.lit(-1).alias("n"))))
    changed = state.where("cluster != previous").select("vector", changes.alias("change")).where("change.c >= 0")
    parts = changed.select("change.*", F.posexplode("vector").alias("at", "value")).groupBy("c", "at")
    for c, at, total, count in parts.agg(F.sum(F.col("n") * F.col("value")), F.sum("n")).collect():
        sums[c, at] += total
        counts[c] += count if at == 0 else 0


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]], rounds: int = 10) -> tuple[DataFrame, list[list[int]]]:
    """Assigns every vector to a centroid after ``rounds`` rounds, and the final centroids.

    vectors has an id and an array of longs, all of one length and no component
    beyond 2**27; the result has the id, ``cluster`` and the squared
    ``distance``. In a round every vector goes to its nearest centroid (the first
    of equally near ones), then centroids move to the rounded-down means of
    their vectors; one without vectors stays. Rounds end early once no centroid
    moves. Repeated rows count each time. Without vectors or centroids, the
    result is empty.
    """
    key, vector = vectors.columns
    state = vectors.select(
        F.col(key).alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
        F.lit(-1).alias("cluster"),
        F.lit(-1).alias("previous"),
        F.lit(0.0).alias("upper"),
        F.lit(0.0).alias("lower"),
        F.lit(0).cast("long").alias("distance"),
    )
    if not centroids:
        return state.limit(0).select(F.col("id").alias(key), "cluster", "distance"), []
    now = np.array(centroids, np.int64)
    sums, counts = np.zeros_like(now, dtype=object), np.zeros(len(now), np.int64)
    drift, looser = np.zeros(len(now)), np.zeros(len(now))
    tables = Intermediate(vectors.sparkSession, "clusters")
    state = tables.replace(state)
    if state.where(F.exists("vector", lambda x: F.abs(x) > LARGEST)).limit(1).count():
        raise ValueError("vectors have components beyond 2**27")
    for _ in range(rounds):
        state = tables.replace(_assigned(state, now, drift, looser))
        _moved(state, sums, counts)
        radius = np.zeros(len(now))
        for c, reach in state.groupBy("cluster").agg(F.max("upper")).collect():
            radius[c] = reach
        after = now.copy()
        for c in np.flatnonzero(counts):
            after[c] = [int(total) // int(counts[c]) for total in sums[c]]
        drift = np.sqrt(((after - now).astype(float) ** 2).sum(axis=1)) * (1 + SLACK)
        if not drift.any():
            break
        looser, now = loosening(now, after, radius), after
    state = tables.replace(_assigned(state, now, drift, looser, exact=True))
    return state.select(F.col("id").alias(key), "cluster", "distance"), now.tolist()
