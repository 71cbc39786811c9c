"""Groups of documents with similar sets of word pairs against a comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm.minhash import CHECKED, least_matches, minhash_duplicates, shingle_set, signatures, similar


def pairs_of(text):
    words = (text or "").lower().split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset((w,) for w in words)


def all_pairs(rows, percent):
    sets = [pairs_of(text) for _, text in rows]
    root = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= percent * len(x | y) and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    lowest = {r: min(rows[k][0] for k in range(len(rows)) if root[k] == r) for r in root}
    return [(rows[k][0], len(sets[k]), lowest[root[k]], rows[k][0] == lowest[root[k]]) for k in range(len(rows))]


def test_equals_all_pairs(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([1, 2, 9, 60, 200]))]
        for _ in range(rng.choice([1, 2, 12])):  # later copies may be far from the first, but close to each other
            texts.append(" ".join(words))
            for k in rng.sample(range(len(words)), len(words) // 14):
                words[k] = f"w{rng.randint(0, 500)}"
    texts += ["", "  \n", "w1 W2 w3", "W1 w2  w3", texts[0]]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash"))
    want = all_pairs(rows, 80)
    assert sorted(map(tuple, minhash_duplicates(docs).collect())) == want
    assert sorted(map(tuple, minhash_duplicates(docs, block=3).collect())) == want


def test_odd_rows(spark):
    rows = [(None, "same words here"), (7, "same words here"), (7, "same words here"), (None, "alone"), (None, None), (8, None)]
    got = minhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (None, 1, None, True), (None, 0, None, True), (8, 0, 8, True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert minhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_similarity():
    a = shingle_set(" ".join(f"a{k}" for k in range(40_001)).encode())
    b = shingle_set(" ".join(f"a{k}" for k in range(4_000, 44_001)).encode())
    both = signatures([a, b, a[:0]])
    assert abs((both[0] == both[1]).mean() - 36 / 44) < 0.07
    assert similar(a, b, 81) and not similar(a, b, 82)
    least = least_matches(80, 1e-6)
    assert len(least) == CHECKED // 32 and np.all(np.diff(least) > 0) and least[-1] / CHECKED > 0.6
