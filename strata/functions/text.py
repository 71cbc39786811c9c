"""Text cleansing as native Column expressions.

The name helpers replace row-at-a-time Python functions with array
expressions (split, filter, transform), which Spark evaluates in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Honorifics removed from names, lower case. Given names drop the first list,
# surnames the second; a full name drops both.
GIVEN_NAME_TITLES = ("mr", "mrs", "mr.", "mrs.")
SURNAME_TITLES = ("md", "phd", "dds")
FULL_NAME_TITLES = ("mr.", "mrs.", "mr", "mrs", "dds", "phd", "md")

# Unicode white space plus the ASCII separators 0x1C-0x1F.
_WS = r"[\s\x1c-\x1f]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters only; tabs stay."""
    return F.trim(_col(c))


def strip_ws(c: str | Column) -> Column:
    """Remove all leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def title_case(c: str | Column) -> Column:
    """Upper-case the first character and each one after a space, lower the rest."""
    return F.initcap(_col(c))


def capitalize_tokens(tokens: Column) -> Column:
    """Capitalise every element of a text array (first upper, rest lower)."""
    return F.transform(tokens, lambda t: F.initcap(t))


def _drop(tokens: Column, words: Iterable[str]) -> Column:
    banned = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(banned, F.lower(t)))


def _ws_tokens(c: str | Column) -> Column:
    parts = F.split(strip_ws(c), r"(?U)\s+")
    return F.filter(parts, lambda t: t != "")


def clean_first_name(c: str | Column, titles: Iterable[str] = GIVEN_NAME_TITLES) -> Column:
    """First white-space token that is not a title, capitalised; NULL if none."""
    tokens = capitalize_tokens(_drop(_ws_tokens(c), titles))
    return F.get(tokens, 0)


def clean_last_name(c: str | Column, titles: Iterable[str] = SURNAME_TITLES) -> Column:
    """Last white-space token that is not a title, capitalised; NULL if none."""
    tokens = capitalize_tokens(_drop(_ws_tokens(c), titles))
    return F.try_element_at(tokens, F.lit(-1))


def full_name_tokens(c: str | Column, titles: Iterable[str] = FULL_NAME_TITLES) -> Column:
    """A full name as capitalised tokens without titles.

    Outer white space is removed, the text is lower-cased and split on single
    spaces, so a double space leaves an empty token in place.
    """
    parts = F.split(F.lower(strip_ws(c)), " ")
    return capitalize_tokens(_drop(parts, titles))


def split_full_name(c: str | Column, titles: Iterable[str] = FULL_NAME_TITLES) -> tuple[Column, Column]:
    """(first_name, last_name) of a full name.

    The last token is the surname and the others, joined by single spaces, the
    given names. Fewer than two tokens give two NULLs.
    """
    tokens = full_name_tokens(c, titles)
    n = F.size(tokens)
    last = F.when(n >= 2, F.element_at(tokens, -1))
    first = F.when(n >= 2, F.array_join(F.slice(tokens, F.lit(1), n - 1), " "))
    return first, last


def normalize_address(c: str | Column) -> Column:
    """``street, town, state zip`` tidied.

    Trims outer spaces and splits on commas. Fewer than three parts give NULL;
    otherwise parts one and two are title-cased, part three upper-cased, and
    they are joined by commas with inner spaces kept. Further parts are dropped.
    """
    parts = F.split(trim_spaces(c), ",")
    return F.when(
        F.size(parts) >= 3,
        F.concat_ws(
            ",",
            F.initcap(F.get(parts, 0)),
            F.initcap(F.get(parts, 1)),
            F.upper(F.get(parts, 2)),
        ),
    )
