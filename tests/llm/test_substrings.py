"""Removed passages against a search over all windows."""

import random

from pyspark.sql import functions as F

from strata.llm.substrings import without_repeats


def brute_force(rows, window):
    """rows: (doc_id, text) with distinct ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words, gone = (text or "").split(), set()
        for at in range(len(words) - window + 1):
            part = tuple(words[at : at + window])
            if part in seen:
                gone |= set(range(at, at + window))
            seen.add(part)
        out[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(4)
    passages = [[rng.choice("ab cd é xyz".split()) + str(rng.randint(0, 3)) for _ in range(12)] for _ in range(6)]
    rows = [(k, "  ".join(w for _ in range(rng.randint(0, 4)) for w in [*rng.choice(passages), f"n{rng.random()}"])) for k in rng.sample(range(-50, 200), 120)]
    rows += [(500, "a " * 3000), (501, None), (502, ""), (None, rows[0][1]), (503, "b a " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    want = brute_force(rows, 5)
    assert {r.doc_id: tuple(r)[1:] for r in without_repeats(docs.repartition(5), 5).collect()} == want
    twice = without_repeats(docs.unionAll(docs), 5).collect()
    assert len(twice) == 2 * len(rows) and all(tuple(r)[1:] == want[r.doc_id] for r in twice)
    assert without_repeats(docs.limit(0), 5).count() == 0


def test_copies_of_a_row_in_one_partition(spark):
    rows = [(1, " ".join(f"w{k}" for k in range(30))), (2, "x y z x y z q"), (3, "w3 w4 w5 w6 own")]
    docs = spark.createDataFrame([*rows, *rows], "doc_id long, text string").coalesce(1)
    want = brute_force(rows, 3)
    got = without_repeats(docs, 3).collect()
    assert len(got) == 6 and all(tuple(r)[1:] == want[r.doc_id] for r in got)
