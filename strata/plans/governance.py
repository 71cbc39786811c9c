"""Column masks and row filters for governed copies.

Apache Spark has no catalog-enforced masks, so governance here is a
transform applied on every read path of a governed table: callers pass the
reader's groups, membership folds to a literal, and Catalyst removes the
branch that does not apply. It is not a security boundary: anyone who can
read the underlying files bypasses it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDACTED = "*** REDACTED ***"
DEFAULT_GROUP = "viewers"
VISIBLE_REGION = "West"


def is_member(groups: Iterable[str], group: str = DEFAULT_GROUP) -> bool:
    return group in set(groups)


def mask_email(c: Column, member: bool) -> Column:
    """The email for members; otherwise a fixed redaction text, also for NULL."""
    return c if member else F.lit(REDACTED)


def mask_income(c: Column, member: bool) -> Column:
    """The income for members; otherwise -1 of the column's integer type."""
    return c if member else F.lit(-1).cast("int")


def region_row_filter(region: Column, member: bool) -> Column:
    """Members see every row; others only rows whose region is exactly West."""
    return F.lit(True) if member else (region == F.lit(VISIBLE_REGION))


def apply_policies(
    df: DataFrame,
    masks: Mapping[str, Callable[[Column, bool], Column]],
    row_filter: tuple[str, Callable[[Column, bool], Column]] | None,
    groups: Iterable[str],
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Filter on true values first, then project the masked columns."""
    member = is_member(groups, group)
    out = df
    if row_filter is not None:
        col, fn = row_filter
        out = out.where(fn(F.col(col), member))
    return out.select(*[masks[c](F.col(c), member).alias(c) if c in masks else F.col(c) for c in out.columns])


def governed_agents(agents: DataFrame, groups: Iterable[str] = (), group: str = DEFAULT_GROUP) -> DataFrame:
    """Agents as a reader with ``groups`` sees them: non-members get West rows
    with emails redacted."""
    return apply_policies(agents, {"email": mask_email}, ("region", region_row_filter), groups, group)


def governed_customers(customers: DataFrame, groups: Iterable[str] = (), group: str = DEFAULT_GROUP) -> DataFrame:
    """Customers as a reader with ``groups`` sees them: income masked to -1
    for non-members."""
    return apply_policies(customers, {"income": mask_income}, None, groups, group)
