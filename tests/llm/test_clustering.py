"""Clusters with bounds against a full search in every round."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.clustering import cluster_vectors, loosening


def full_search(vectors, centroids, rounds):
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for v in vectors:
            groups[near(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return [near(v)[::-1] for v in vectors], centroids


@pytest.mark.parametrize("seed", range(4))
def test_equals_full_search(spark, seed):
    rng = random.Random(seed)
    spots = [[rng.randint(-900, 900) for _ in range(3)] for _ in range(5)]
    vectors = [[x + rng.randint(-250, 250) for x in rng.choice(spots)] for _ in range(300)]
    vectors += vectors[:20] + [[0, 0, 0], [2, 0, 0]]
    centroids = vectors[:4] + [vectors[0], [10**6] * 3]  # the last two stay empty at first
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, distance array<long>")
    got, final = cluster_vectors(df, centroids, rounds=6)
    want, centres = full_search(vectors, centroids, 6)
    assert [(r.cluster, r.distance) for r in got.orderBy("id").collect()] == want and final == centres


def test_bounds_hold():
    rng = np.random.default_rng(3)
    total = used = 0
    for _ in range(200):
        before = rng.normal(0, 5, (4, 6))
        after = before + rng.normal(0, 1, (4, 6))
        radius = rng.uniform(0, 4, 4)
        fall = loosening(before, after, radius)
        drift = np.sqrt(((after - before) ** 2).sum(axis=1))
        for own in range(4):
            off = rng.normal(0, 1, (200, 6))
            x = before[own] + off / np.sqrt((off**2).sum(axis=1, keepdims=True)) * radius[own] * rng.uniform(0, 1, (200, 1))
            for other in set(range(4)) - {own}:
                closer = np.sqrt(((x - before[other]) ** 2).sum(axis=1)) - np.sqrt(((x - after[other]) ** 2).sum(axis=1))
                assert closer.max() <= fall[own] + 1e-9
            used, total = used + fall[own], total + np.delete(drift, own).max()
    assert used < 0.8 * total


def test_odd_input(spark):
    rows = [(1, [5, 5]), (1, [5, 5]), (None, [9, 1])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got, final = cluster_vectors(df, [[5, 5]], 10)
    assert sorted((r.cluster, r.distance) for r in got.collect()) == [(0, 5), (0, 5), (0, 13)] and final == [[6, 3]]
    assert cluster_vectors(df, [])[0].count() == 0
    assert cluster_vectors(df.limit(0), [[1, 2]])[0].count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(df.select("id", F.array(F.lit(1 << 40)).alias("v")), [[1]])
