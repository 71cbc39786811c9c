"""Text measures against plain counting, and ranges that follow the corpus."""

import re
from collections import Counter

from pyspark.sql import functions as F

from strata.llm.quality import good_documents, quality_report

SCHEMA = "doc_id long, text string, lang string, source string"


def measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [s for s in text.split("\n") if s.strip("\x20\x09\x0a\x0b\x0c\x0d")]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x x x x x", "é😀 # |\n\nsame\nsame \nsame\n", "   a\x1fb c\r\nd", "w " * 5000]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:6] for r in quality_report(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {k: measures(t) for k, t in enumerate(texts)}


def test_outliers_go_and_ordinary_rows_stay(spark):
    plain = [(k, " ".join(f"word{(k * 31 + j * j) % 997}" for j in range(60 + k)), "en", f"s{k % 2}") for k in range(60)]
    noisy = [(900, " ".join(f"a{j}$$%%" for j in range(80)), "en", "s0"), (901, "again and again " * 40, "en", None), (902, None, None, "s1")]
    docs = spark.createDataFrame(plain + plain[:1] + noisy, SCHEMA).withColumn("kept", F.lit("clash"))
    good = good_documents(docs)
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == sorted([0, *range(60)])
    assert good_documents(docs.limit(0)).count() == 0


def test_source_with_much_junk_is_judged_by_its_language(spark):
    plain = [(k, " ".join(f"word{(k * 31 + j * j) % 997}" for j in range(60 + k % 50)), "en", f"s{k % 5}") for k in range(300)]
    junk = [(1000 + k, " ".join(f"a{k}b{j}$$%%" for j in range(80)), "en", "s0") for k in range(40)]  # made up: 40 % of s0
    good = good_documents(spark.createDataFrame(plain + junk, SCHEMA))
    assert sorted(r.doc_id for r in good.collect()) == list(range(300))
