"""Packed sequences: every token once, no gaps, little padding."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.packing import pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash"))


def test_round_trip(spark):
    texts = ["word %d " % k * (k * 7 % 90) for k in range(300)] + ["long text " * 3000, "", None, "<|endoftext|>", "é😀 \n\n x"]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, "no id")]
    got = pack(_docs(spark, rows).coalesce(2), FILE, length=256, open_windows=4).toPandas()
    reader = Tokenizer.from_file(FILE)
    reader.encode_special_tokens = True
    for doc_id, text in rows:
        own = got[got.doc_id.isna() if doc_id is None else got.doc_id == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(t, "<u4") for t in own.tokens])
        assert ids.tolist() == [*reader.encode(text or "", add_special_tokens=False).ids, 0]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    padding = total = 0
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        used = int(pieces.length.sum())
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all() and used <= 256
        total += used
        padding += 0 if used & (used - 1) == 0 else 256 - used
    assert padding < 0.05 * total


def test_empty_and_repeated_rows(spark):
    assert pack(_docs(spark, [(1, "a")]).limit(0), FILE).count() == 0
    assert pack(_docs(spark, [(1, "same text"), (1, "same text")]), FILE).agg(F.sum("length")).first()[0] == 6
