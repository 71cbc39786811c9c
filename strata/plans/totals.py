"""Stored premium totals, kept up by signed changes.

A total sums premium by what a dimension said at the transaction's snapshot
date: the region of the agent, or the holder of the policy. When a load brings
new facts or corrects a history, only the difference is computed: new facts
against the new history, and earlier facts against the versions that came or
went. Facts are kept summed per key and day, split by a hash of the key, so
a correction reads the buckets of the corrected keys only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.aggregate import money
from strata.operators.history import END, START, current_rows
from strata.operators.temporal import in_version
from strata.sources.store import BUCKET, Change, bucket_of

CHANGES = "premium_by_region_changes"

#: What a total adds up: rows, rows with an amount, and the amounts. Decimals make a change that is
#: taken back leave no trace; amounts too large for them are added up as doubles.
MEASURES = {"rows": "bigint", "amounts": "bigint", "exact": "decimal(38,6)", "huge": "double"}


@dataclass(frozen=True)
class Total:
    """Premium by ``attribute`` of ``dimension`` and by the columns ``by`` of the facts."""

    name: str
    dimension: str
    key: str
    attribute: str
    by: tuple[str, ...] = ()
    paid_only: bool = False
    buckets: int = 16

    @property
    def groups(self) -> list[str]:
        return [*self.by, self.attribute]


REGION = Total("premium_by_region", "dim_agents", "agent_id", "region", by=("payment_date",), paid_only=True, buckets=1)
HOLDER = Total("premium_by_holder", "dim_policies", "policy_id", "customer_id")
TOTALS = (REGION, HOLDER)


def figure(prefix: str = "") -> F.Column:
    """The rounded total, NULL without any amount."""
    total = F.col(f"{prefix}exact").cast("double") + F.col(f"{prefix}huge")
    return F.when(F.col(f"{prefix}amounts") > 0, money(total))


def _sums(sign: str | None = None) -> list[F.Column]:
    return [F.sum(F.col(m) * F.col(sign) if sign else F.col(m)).cast(t).alias(m) for m, t in MEASURES.items()]


def summed_facts(facts: DataFrame, total: Total, sign: int = 1) -> DataFrame:
    """Premium facts summed per key and day; a ``sign`` of -1 takes them back."""
    rows = facts.where("paid_flag") if total.paid_only else facts
    amount = F.col("premium_amount")
    exact = amount.try_cast("decimal(20,6)")
    measures = {
        "rows": F.lit(sign),
        "amounts": F.when(amount.isNull(), 0).otherwise(sign),
        "exact": F.coalesce(exact * sign, F.lit(0)),
        "huge": F.when(exact.isNull() & amount.isNotNull(), amount * sign).otherwise(0.0),
    }
    known = rows.where(F.col(total.key).isNotNull() & F.col("snapshot_date").isNotNull())
    return known.withColumns(measures).groupBy(total.key, "snapshot_date", *total.by).agg(*_sums())


def update(change: Change, total: Total, facts: DataFrame, old_versions: DataFrame | None, run: str) -> None:
    """Brings a total up to date with new facts (from :func:`summed_facts`) and the dimension's new versions.

    ``old_versions`` is the dimension as the total last saw it, None if the total is new or the dimension is the same.
    """
    store, by_key = change.store, {BUCKET: bucket_of([total.key], total.buckets)}
    columns = [total.key, total.attribute, START, END]
    versions = change.read(total.dimension).select(*columns)
    facts_table, schema = f"{total.name}_facts", facts.schema
    earlier = change.parts(facts_table)
    new = change.write(facts_table, facts, by_key)
    came = versions.withColumn("sign", F.lit(1))
    signed = _placed(store.read_parts(new, schema), came, total)
    if earlier and old_versions is not None:
        both = came.unionByName(old_versions.select(*columns).withColumn("sign", F.lit(-1)))
        changed = both.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign != 0")
        moved = change.write(f"{total.name}_versions", changed, by_key)
        touched = {p["values"][BUCKET] for p in moved}
        known = store.read_parts([p for p in earlier if p["values"][BUCKET] in touched], schema)
        signed = signed.unionByName(_placed(known, store.read_parts(moved, changed.schema), total))
    change.add(facts_table, new, schema)
    change.fold(facts_table, by_key)
    _add_up(change, total, signed.groupBy(*total.groups).agg(*_sums()), run)


def _placed(facts: DataFrame, versions: DataFrame, total: Total) -> DataFrame:
    """Facts times the versions valid at their snapshot date, both ends included, with their sign."""
    f, v = facts.alias("f"), versions.alias("v")
    at = in_version(F.col("f.snapshot_date"), F.col(f"v.{START}"), F.col(f"v.{END}"), closed="both")
    found = f.join(v, (F.col(f"f.{total.key}") == F.col(f"v.{total.key}")) & at)
    groups = [F.col(f"f.{c}") for c in total.by] + [F.col(f"v.{total.attribute}")]
    return found.select(*groups, "sign", *[f"f.{m}" for m in MEASURES]).groupBy(*total.groups).agg(*_sums("sign"))


def _add_up(change: Change, total: Total, delta: DataFrame, run: str) -> None:
    """Adds signed sums to the stored totals, rewriting the touched buckets, and logs changed regional figures."""
    store, by_group = change.store, {BUCKET: bucket_of(total.groups, total.buckets)}
    added = change.write(f"{total.name}_delta", delta, by_group)
    touched = {p["values"][BUCKET] for p in added}
    old = store.read_parts([p for p in change.parts(total.name) if p["values"][BUCKET] in touched], delta.schema)
    was = [F.sum(F.when(F.col("old"), F.col(m)).otherwise(0)).cast(t).alias(f"old_{m}") for m, t in MEASURES.items()]
    both = old.withColumn("old", F.lit(True)).unionByName(store.read_parts(added, delta.schema).withColumn("old", F.lit(False)))
    merged = both.groupBy(*total.groups).agg(*_sums(), *was)
    parts = change.write(total.name, merged, {"held": F.col("rows") != 0} | by_group)
    held = [p for p in parts if p["values"]["held"] == "true"]
    change.add(total.name, held, delta.schema, instead_of=lambda p: p["values"][BUCKET] in touched)
    if total is REGION:
        entries = store.read_parts(parts, merged.schema).select(
            F.lit(run).alias("run"), *total.groups, figure("old_").alias("previous_premium"), figure().alias("daily_premium")
        )
        change.append(CHANGES, entries.where(~F.col("previous_premium").eqNullSafe(F.col("daily_premium"))).coalesce(1))
        change.fold(CHANGES)


def daily_premium_by_region(totals: DataFrame) -> DataFrame:
    """The regional report from its stored totals."""
    return totals.select("payment_date", "region", figure().alias("daily_premium"))


def top_customers_by_premium(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer report from the stored totals per policy holder, with current names.

    Holders that are no current customer form one row without a name.
    """
    names = current_rows(customers).select("customer_id", "first_name", "last_name")
    holders = totals.withColumnRenamed("customer_id", "holder")
    named = holders.join(names, F.col("holder") == F.col("customer_id"), "left")
    return named.groupBy("customer_id", "first_name", "last_name").agg(*_sums()).select(
        "customer_id", "first_name", "last_name", figure().alias("paid_premium")
    )
