"""Segments against a search over all intervals, and accuracy on held-out rows."""

import random

from pyspark.sql import functions as F

from strata.llm.toxicity import fit_toxicity, score_toxicity, toxic_segments


def maximal_segments(scores, offset=0):
    """The best interval, then the same on either side of it."""
    spans = [(sum(scores[a:b]), -(b - a), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, size, start, end = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    start = -start
    return maximal_segments(scores[:start], offset) + [(start + offset, end + offset, total)] + maximal_segments(scores[end:], offset + end)


def test_segments():
    rng = random.Random(1)
    weights = {b"bad": 1.1, b"worse": 2.3}
    for _ in range(300):
        words = rng.choices([b"bad", b"worse", b"fine"], [1, 1, 6], k=rng.randint(0, 25))
        want = maximal_segments([weights.get(w, -0.25) for w in words])
        got = toxic_segments(words, weights)
        assert [(a, b, round(s, 6)) for a, b, s in got] == [(a, b, round(s, 6)) for a, b, s in want]


def test_long_texts_take_linear_time():
    weights = {b"up": 1.0, b"down": -1.5, b"top": 0.4}
    words = [b"up", b"down", b"top", b"down"] * 250_000
    assert len(toxic_segments(words, weights)) == 500_000
    assert len(toxic_segments([b"up", b"x", b"x", b"x", b"x", b"x"] * 100_000, weights, gap=0.25)) == 100_000


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = []
    for k in range(900):
        words = [f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randint(20, 200))]
        if k % 6 == 0:  # made-up insults
            words[5:5] = rng.sample(["Grubface", "mudbrain,", "oafling"], 2)
        rows.append((k, " ".join(words), int(k % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").where("doc_id % 7 != 0"))
    docs = table.drop("toxic").unionAll(spark.createDataFrame([(None, "x"), (7000, None)], "doc_id long, text string"))
    scored = score_toxicity(docs.withColumn("score", F.lit("clash")), model).collect()
    assert len(scored) == 902 and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 7 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 6 == 0) for r in held_out) >= 0.98 * len(held_out)


def test_segments_with_negative_words():
    rng = random.Random(3)
    weights = {b"bad": 1.1, b"worse": 2.3, b"kind": -0.713}
    for _ in range(300):
        words = rng.choices([b"bad", b"worse", b"kind", b"fine"], [2, 1, 3, 3], k=rng.randint(0, 25))
        want = maximal_segments([weights.get(w, -0.25) for w in words])
        assert [(a, b, round(s, 6)) for a, b, s in toxic_segments(words, weights)] == [(a, b, round(s, 6)) for a, b, s in want]


def test_rare_insults_count(spark):
    rng = random.Random(5)
    rows = []
    for k in range(900):
        words = rng.choices([f"w{j}" for j in range(300)], k=40)
        if k % 9 == 0:  # made-up insults, the second in six documents only
            words[5:5] = ["oafling"] * 2 if k >= 54 else ["grubface"] * 2
        rows.append((k, " ".join(words), int(k % 9 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    plain = " ".join(f"w{j}" for j in range(20))
    docs = spark.createDataFrame([(1, f"{plain} grubface grubface {plain}"), (2, f"{plain} {plain}")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert scores[1] >= 0.5 > scores[2]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).first().score == 0.0
    assert score_toxicity(docs.limit(0), model).count() == 0
