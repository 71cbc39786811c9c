"""Finds personal data around anchors and replaces it.

One Aho-Corasick pass per text finds at-signs, plus signs, URL schemes, account
cues and digits. Around each anchor a small parser for that kind expands to the
boundaries and validates what lies between, so text without anchors is read once
and never parsed.
"""

from __future__ import annotations

import re
from functools import lru_cache
from string import ascii_letters, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of spans; spans with equal starts are ordered like this.
KINDS = ("email", "ip", "card", "phone", "login", "account")

#: Anchor strings and the parser that each one calls.
ANCHORS = {"@": "email", "+": "phone", "://": "login", "IBAN": "account", "Iban": "account", "iban": "account"} | {
    d: "number" for d in digits
}

LOCAL_PART = frozenset(ascii_letters + digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_AND_HOST = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/\"'<>]+")
ACCOUNT = re.compile(r"(?:[^A-Za-z0-9]{1,3})([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")

SPAN_TYPE = "array<struct<kind:string,start:long,end:long>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, parser in ANCHORS.items():
        found.add_word(anchor, (parser, len(anchor)))
    found.make_automaton()
    return found


def passes_luhn(number: str) -> bool:
    """Check digit of payment cards: every second digit from the right counts double."""
    values = [int(d) for d in reversed(number)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Check digits of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


class _Scan:
    """Parsers over one text; each kind goes on where its last match ended."""

    def __init__(self, text: str):
        self.text = text
        self.spans: list[tuple[int, int, int]] = []
        self.after = dict.fromkeys((*KINDS, "dotted"), 0)

    def _keep(self, kind: str, start: int, end: int) -> None:
        self.spans.append((start, KINDS.index(kind), end))

    def email(self, at: int) -> None:
        start, floor = at, self.after["email"]
        while start > floor and self.text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(self.text, at + 1)):
            self._keep("email", start, domain.end())
            self.after["email"] = domain.end()

    def number(self, at: int) -> None:
        if at >= self.after["dotted"]:
            chain = DOTTED.match(self.text, at)
            self.after["dotted"] = chain.end()
            parts = chain[0].split(".")
            start = at
            for k in range(0, len(parts) - 3, 4):
                address = parts[k : k + 4]
                end = start + sum(map(len, address)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in address):
                    self._keep("ip", start, end)
                start = end + 1
        if at >= self.after["card"] and (chain := SPACED.match(self.text, at)):
            self.after["card"] = chain.end()
            if chain.end() - at >= 12:
                number = chain[0].replace(" ", "").replace("-", "")
                if 12 <= len(number) <= 19 and passes_luhn(number):
                    self._keep("card", at, chain.end())

    def phone(self, at: int) -> None:
        if found := PHONE.match(self.text, at):
            if 9 <= sum(c in digits for c in found[0]) <= 15:
                self._keep("phone", at, found.end())

    def login(self, at: int) -> None:
        if found := USER_AND_HOST.match(self.text, at):
            start = at
            while start > self.after["login"] and self.text[start - 1] in ascii_letters:
                start -= 1
            if start < at:
                self._keep("login", start, found.end())
                self.after["login"] = found.end()

    def account(self, at: int) -> None:
        if found := ACCOUNT.match(self.text, at + 4):
            number = found[1]
            while len(number) >= 15:  # a following capital word may have been taken along
                if passes_mod_97(number.replace(" ", "")):
                    self._keep("account", found.start(1), found.start(1) + len(number))
                    return
                number = number[:-1].rstrip()


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every find, by start; positions count code points, end is exclusive."""
    scan = _Scan(text or "")
    for last, (parser, size) in _anchors().iter(scan.text):
        getattr(scan, parser)(last - size + 1)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(scan.spans)]


def redacted_text(text: str | None) -> str | None:
    """The text with every find replaced by its kind in brackets; overlapping finds become one."""
    spans = personal_spans(text)
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(text: Column | str) -> Column:
    """Spans of personal data in a text column, as an array of (kind, start, end) by start.

    Emails, IP addresses, payment cards and phone numbers are matched leftmost
    and without overlap per kind; URLs that carry a password and bank accounts
    after an IBAN cue come on top. Null and empty texts give an empty array.
    """

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        found = ([{"kind": k, "start": s, "end": e} for k, s, e in personal_spans(t.as_py())] for t in texts)
        return pa.array(found, _ARROW_SPANS)

    return spans(text)


def redact(text: Column | str) -> Column:
    """A text column with personal data replaced by its kind in brackets; null stays null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array((redacted_text(t.as_py()) for t in texts), pa.string())

    return redacted(text)
