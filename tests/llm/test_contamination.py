"""Benchmark windows in documents against a plain search."""

import random
import re

from pyspark.sql import functions as F

from strata.llm import contamination
from strata.llm.contamination import contamination_report, without_benchmark_passages

WORD = r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for k in range(max(len(w) - 9, 1) if w else 0):
            part = w[k : k + 10]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item_id)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def _tables(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "Éa", "éa", "b1", "c", "d", "long", "rare", "word"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, text(rng.choice([9, 10, 12, 25]))) for k in range(12)]
    items += [(20, "single!"), (21, "two words"), (22, "..."), (23, None), (None, "no item id"), (3, items[5][1])]
    docs = [(k, text(30) + ", " + items[k % 12][1].upper() * (k % 2) + "; " + text(5)) for k in range(30)]
    docs += [(90, "A single two Words no item id"), (91, None), (92, ""), (None, items[1][1] * 2), (0, docs[0][1]), (1, docs[1][1]), (1, docs[1][1])]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash")), spark.createDataFrame(items, "item_id long, text string")


def test_equals_plain_search(spark, monkeypatch):
    docs, items, left, right = _tables(spark)
    want = sorted(((d, *searched(t, items)) for d, t in docs), key=str)
    assert sorted((tuple(r) for r in contamination_report(left, right).collect()), key=str) == want
    monkeypatch.setattr(contamination, "WINDOWS_PER_PASS", 40)
    assert sorted((tuple(r) for r in contamination_report(left, right).collect()), key=str) == want


def test_clean_documents_stay(spark):
    docs, items, left, right = _tables(spark)
    kept = without_benchmark_passages(left, right)
    assert kept.columns == left.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d) for d, t in docs if not searched(t, items)[1])
    assert without_benchmark_passages(left, right.limit(0)).count() == len(docs)
    assert without_benchmark_passages(left.limit(0), right).count() == 0
