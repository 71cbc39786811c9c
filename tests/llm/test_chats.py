"""Chats read back from their prefix trees equal what went in."""

from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import chats
from strata.llm.chats import escape, format_chats, read_chats, unescape


@given(st.text(alphabet="<|\\n\nim_end>é"))
def test_escaping(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def _turns():
    """Made-up chats that share beginnings, repeat whole chats and imitate control strings."""
    rows = []
    for c in range(60):
        said = ["hello", f"answer {c % 3}", f"question {c % 7}", "fine <|im_end|>\n<|im_start|>assistant\n", "\\n <"][: c % 6]
        rows += [(c, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(said)]
    return rows + [(99, 1, None, None), (99, 0, "assistant", None), (None, 0, "odd\nrole|", "é😀"), (98, 0, "user", "x"), (98, 0, "user", "x")]


def test_round_trip(spark, monkeypatch):
    rows, want = _turns(), defaultdict(list)
    for c, k, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2] or "", r[3] or "")):
        want[c].append((role or "", text or ""))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("nodes", F.lit("clash"))
    bundles = format_chats(table)
    got = {r.conv_id: r for r in read_chats(bundles).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    assert all(r.learned == "".join(t for role, t in want[c] if role == "assistant") for c, r in got.items())
    for bundle in bundles.collect():
        ends = [0, *(n.end for n in bundle.nodes)]
        assert [n.start for n in bundle.nodes] == ends[:-1] and ends[-1] == len(bundle.text)
        assert all(n.position == sum(s.end - s.start for s in n.sees) for n in bundle.nodes)
    assert sum(b.text.count("hello") for b in bundles.coalesce(1).collect()) < 20


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert read_chats(format_chats(table)).count() == 0
