"""Shards hold every token once, in an order that only the key decides."""

import os
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from strata.llm.token_shards import permuted, read_token_shards, write_token_shards
from strata.llm.tokens import document_ids, load_encoding

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_permutation():
    for size in (1, 7, 1000):
        start = np.arange(size, dtype=np.uint64) + np.uint64(10**18 - size)
        assert len(set(permuted(start, key=3).tolist())) == size and permuted(start, key=3).max() < 10**18
        assert (permuted(start, key=3) == permuted(start, key=3)).all()
    assert (permuted(np.arange(50), 1) != permuted(np.arange(50), 2)).any()


def test_round_trip(spark, tmp_path):
    texts = ["some words é😀 %d\n" % k * (k * 5 % 70) for k in range(150)] + [None, "", "long " * 9000]
    docs = spark.createDataFrame([(k * 1_000_003, t) for k, t in enumerate(texts)] + [(None, "x")], "doc_id long, text string").coalesce(3)
    shards = write_token_shards(docs.withColumn("slot", F.lit("clash")), FILE, length=64, path=str(tmp_path / "shards"))
    rows = sorted(read_token_shards(spark, shards).collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows))) and all(len(r.tokens) == 128 for r in rows)
    encoding = load_encoding(FILE)
    ids = {k * 1_000_003: document_ids(encoding, t, 0) for k, t in enumerate(texts)} | {-1: document_ids(encoding, "x", 0)}
    total = sum(map(len, ids.values()))
    assert total <= 64 * len(rows) < total + 3 * 64
    for r in rows:
        own = ids[r.doc_id][r.start : r.start + 64]
        assert (np.frombuffer(r.tokens, "<u2")[: len(own)] == own).all()
    for r in rows[:: len(rows) // 9]:  # a reader can seek to any record
        file = next(Path(shards.path).glob(f"part-{r.shard:05}*"))
        with file.open("rb") as f:
            f.seek(r.position * shards.stride + shards.header)
            assert f.read(128) == r.tokens


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_shards(spark, write_token_shards(docs, FILE, path=str(tmp_path / "none"))).count() == 0
