"""Fingerprints, BK-tree links and groups against brute force."""

import random

from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.simhash import fingerprint, near_duplicates, near_links, without_near_duplicates


def groups(nodes, pairs):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_links_connect_all_near_pairs(spark):
    rng = random.Random(5)
    values = {0, -1, 1 << 62}
    for _ in range(40):
        centre = rng.getrandbits(64) - (1 << 63)
        for _ in range(rng.choice([1, 2, 9])):
            values.add(centre)
            centre ^= sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4)))
            centre = ~centre if rng.random() < 0.05 else centre
    values = sorted(values)
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3]
    found = near_links(spark.createDataFrame([(v,) for v in values], "value long"), 3, tree_size=3)
    pairs = [tuple(r) for r in found.collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 3 for a, b in pairs)
    assert groups(values, pairs) == groups(values, near)
    roots = {r.node: r.root for r in connected_components(found).collect()}
    assert {v: roots.get(v, v) for v in values} == groups(values, near)


def test_long_chain(spark):
    edges = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(k, 0) for k in range(1, 301)}


def test_fingerprint_ignores_ascii_case_and_spacing():
    assert fingerprint(b"One  two\nTHREE four", 3) == fingerprint(b"one two three FOUR", 3)
    assert fingerprint("É a b".encode(), 3) != fingerprint("é a b".encode(), 3)
    assert fingerprint(b" \t ", 3) == 0 and fingerprint(b"one", 3) != 0
    assert fingerprint(b"w " * 200_000, 3) == fingerprint(b"w w w", 3)


def test_documents(spark):
    words = [f"w{k}" for k in range(400)]
    near = " ".join(words[:200] + ["changed"] + words[201:])
    rows = [(5, " ".join(words)), (3, near), (3, near), (9, None), (8, ""), (7, "something else"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 7), (None, None)}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(docs.where("doc_id in (7, 8) or doc_id is null").collect() + docs.where("doc_id = 3").take(1), key=str)
    assert near_duplicates(docs.limit(0)).count() == 0 and without_near_duplicates(docs.limit(0)).count() == 0
