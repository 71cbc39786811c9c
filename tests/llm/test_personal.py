"""Anchor-based search for personal data against plain regular expressions."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.personal import find_personal_data, passes_luhn, personal_spans, redact, redacted_text

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def by_regex(text):
    """Every kind searched over the whole text, one regular expression each."""
    count = lambda s: len(re.sub("[^0-9]", "", s))
    found = [("email", m) for m in re.finditer(EMAIL, text)]
    found += [("ip", m) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in re.finditer(CARD, text) if 12 <= count(m[0]) <= 19 and passes_luhn(re.sub("[ -]", "", m[0]))]
    found += [("phone", m) for m in re.finditer(PHONE, text) if 9 <= count(m[0]) <= 15]
    return sorted((m.start(), ("email", "ip", "card", "phone").index(k), m.end()) for k, m in found)


def by_anchor(text):
    kinds = ("email", "ip", "card", "phone")
    return [(s, kinds.index(k), e) for k, s, e in personal_spans(text) if k in kinds]


#: Made-up fragments that meet in odd ways.
PARTS = ["a", "b.c", "@", "x@y.z", ".", "-", " ", "+", "1", "255", "256", "0001", "4111 1111", "4111-1111-1111-1111", "(", ")", "é", "😀", "\n", "1.2.3.4", "+1 (739) 555-3368", "٣"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_equals_regular_expressions(text):
    assert by_anchor(text) == by_regex(text)


def test_long_runs_take_linear_time():
    assert by_anchor("a" * 300_000 + "@") == [] and by_anchor("@a" * 100_000) == []
    assert by_anchor("1 " * 200_000) == [] and by_anchor("+1" + "-" * 300_000) == []
    assert len(by_anchor("1." * 200_000)) == 50_000


def test_added_kinds():
    # Made-up credentials and a published example account number.
    text = "see https://ann:pw1@host.example/x, IBAN: GB82 WEST 1234 5698 7654 32 END"
    found = {k: text[s:e] for k, s, e in personal_spans(text)}
    assert found["login"] == "https://ann:pw1@host.example"
    assert found["account"] == "GB82 WEST 1234 5698 7654 32"


def test_redaction():
    assert redacted_text("mail ann@example.com or 10.0.0.1.") == "mail [EMAIL] or [IP]."
    assert redacted_text("nothing here") == "nothing here"
    assert redacted_text("") == "" and redacted_text(None) is None


def test_columns(spark):
    rows = [(1, "ann@example.com"), (1, "ann@example.com"), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kind", F.lit(1))
    got = docs.select("*", find_personal_data("text").alias("found"), redact("text").alias("clean")).collect()
    assert sorted((str(r.clean), len(r.found)) for r in got) == [("", 0), ("None", 0), ("[EMAIL]", 1), ("[EMAIL]", 1)]
    assert docs.limit(0).select(find_personal_data("text")).count() == 0


@pytest.mark.parametrize("number, valid", [("4111111111111111", True), ("4111111111111112", False)])
def test_luhn(number, valid):
    assert passes_luhn(number) == valid
