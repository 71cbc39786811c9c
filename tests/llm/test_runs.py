"""Runs of repeated words against a search that tries every period."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.runs import maximal_runs, without_runs, word_runs


def every_run(words, least, times):
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            known = any(s <= start and start + length <= s + l and period % p == 0 for s, l, p in found if p < period)
            if end > start and length >= max(least, times * period) and not known:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


PIECES = st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 12)).map(lambda p: p[0] * p[1])


@settings(max_examples=600, deadline=None)
@given(st.lists(PIECES, max_size=6), st.sampled_from([(24, 3), (4, 2), (9, 3)]))
def test_equals_search_of_every_period(pieces, limits):
    words = [bytes([b]) for b in "".join(pieces).encode()]
    assert list(map(tuple, word_runs(words, *limits).tolist())) == every_run(words, *limits)


def test_long_stretches():
    assert maximal_runs([b"a"] * 30_000, 24, 3).tolist() == [[0, 30_000, 1]]
    assert word_runs([str(k % 5000).encode() for k in range(20_000)]).tolist() == [[0, 20_000, 5000]]


def test_documents(spark):
    chorus = "la di da " * 10
    rows = [(1, f"one {chorus}two"), (1, f"one {chorus}two"), (None, None), (3, ""), (4, "no  run\there")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in without_runs(docs).collect()]
    song = (1, 32, [(1, 30, 3)], "one la di da two")
    assert sorted(got, key=str) == sorted([song, song, (None, 0, [], ""), (3, 0, [], ""), (4, 3, [], "no run here")], key=str)
    assert without_runs(docs.limit(0)).count() == 0
