"""Scores against a plain recursion over the tree, and against what the text was drawn from."""

import math
import random
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import functions as F

from strata.llm.context_tree import DEPTH, END, score_texts


def _counts(texts):
    found = {b"": np.zeros(256)}
    for text in texts:
        text = END * DEPTH + text
        for at in range(DEPTH, len(text)):
            for d in range(DEPTH + 1):
                found.setdefault(text[at - d : at], np.zeros(256))[text[at]] += 1
    return found


def test_mixture_equals_recursion(spark):
    """Probability of the next byte as the ratio of weighted probabilities with and without it."""
    learned = ["abab abba bbab", "ab a", "abba abba"]
    full = {c: n for c, n in _counts([t.encode() + END for t in learned]).items() if not c or n.sum() >= 2}
    kids = {name: [c for c in full if len(c) == len(name) + 1 and c[1:] == name] for name in full}
    log_kt = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def probability(context, byte):
        path = [context[len(context) - d :] for d in range(DEPTH + 1)]
        path = [p for p in path if p in full]
        total = 0.0
        for bit in range(8):
            low = byte >> (8 - bit) << (8 - bit)
            width = 256 >> bit
            split = lambda n: np.array([n[low : low + width // 2].sum(), n[low + width // 2 : low + width].sum()])
            one = byte >> (7 - bit) & 1

            @lru_cache(None)
            def weighted(name, more):
                n = split(full[name]) + more * (name in path) * np.eye(2)[one]
                if not kids[name]:
                    return log_kt(*n)
                rest = split(full[name]) - sum(split(full[c]) for c in kids[name]) + more * (name == path[-1]) * np.eye(2)[one]
                return np.logaddexp(log_kt(*n), log_kt(*rest) + sum(weighted(c, more) for c in kids[name])) - math.log(2)

            total += weighted(b"", 1) - weighted(b"", 0)
        return total / math.log(10)

    new = ["abba", "a", "zz b", ""]
    docs = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    training = spark.createDataFrame(list(enumerate(learned)), "doc_id long, text string")
    for head in (0, 5, 1000):
        got = {r.doc_id: r.score for r in score_texts(docs, training, min_count=2, head_grams=head).collect()}
        for k, text in enumerate(new):
            history = END * DEPTH + text.encode() + END
            want = sum(probability(history[at - DEPTH : at], history[at]) for at in range(DEPTH, len(history)))
            assert abs(got[k] - want) < 1e-3


def test_rare_words_are_learned_in_a_large_corpus(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices(["sun", "moon", "star", "tree", "river"], k=4000))) for k in range(100)]
    rows += [(100 + k, "qxjzvk") for k in range(20)]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    seen = score_texts(spark.createDataFrame([(1, "qxjzvk")], "doc_id long, text string"), training).first()
    assert seen.bits_per_byte < 3


def test_documents(spark):
    rng = random.Random(7)
    parts = ["ba", "lo", "mi", "ter", "sun", "ka", "pro", "vi", "den", "gul"]
    rows = [(k, " ".join("".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(200)).title()) for k in range(300)]
    docs = spark.createDataFrame([*rows, (None, None), (1000, ""), (5, rows[5][1])], "doc_id long, text string").withColumn("score", F.lit("clash"))
    training = docs.where("doc_id % 5 != 0")
    got = score_texts(docs, training, head_share=0.01).collect()
    once = score_texts(docs, F.col("doc_id") % 5 != 0, head_share=0.01).collect()
    key = lambda r: (str(r.doc_id), r.n_tokens, round(r.score, 2), r.n_known)
    assert sorted(map(key, once)) == sorted(map(key, got))
    counts = Counter(w for k, t in rows if k % 5 for w in [*t.lower().split(), END])
    total = sum(counts.values())
    assert len(got) == 303
    for r in got:
        tokens = [*(dict(rows).get(r.doc_id) or "").lower().split(), END]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert abs(r.base_score - sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)) < 1e-6
    held_out = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0 and r.n_tokens > 1]
    # A word of k of the ten parts has a chance of 1 / (5 * 10**k).
    chance = sum(math.log10(5) + sum(w.count(p) for p in parts) for r in held_out for w in dict(rows)[r.doc_id].lower().split())
    assert -1.1 * chance < sum(r.score for r in held_out) < -0.9 * chance
    assert score_texts(docs.limit(0), docs.limit(0)).count() == 0
