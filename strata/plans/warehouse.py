"""One warehouse over a folder of delivered feed tables.

:class:`Warehouse` builds each layer lazily as DataFrames: nothing runs until
a result is read or written, and Catalyst sees the whole chain from the feed
scan to the gold aggregate, pushing filters and pruning columns across it.
Only the rule catalogue and registry rows (a few dozen) are fetched eagerly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators.history import current_rows
from strata.operators.quality import FLAG, Rule, bad_records, good_records
from strata.plans import silver
from strata.plans.bronze import to_bronze
from strata.plans.config import RegistryEntry, registry_entries, require_entry, typed_rules
from strata.plans.feeds import FEEDS, REGISTRY_TABLE, RULE_TABLES, RULES_TABLE, SILVER_TARGETS
from strata.sources.landing import read_feed_table


class Warehouse:
    """Lazy bronze, silver and governed layers over ``root``.

    ``root`` holds one Parquet table per feed (``agent_feed.parquet`` ...) plus
    ``table_registry`` and ``quality_rules``. ``feeds`` may replace any feed
    with another DataFrame of the same shape (for example a CSV landing scan
    or a stream's micro-batch).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, feeds: dict[str, DataFrame] | None = None,
                 rules: DataFrame | None = None, registry: DataFrame | None = None,
                 bronze: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._feeds = dict(feeds or {})
        self._rules_df = rules
        self._registry_df = registry
        self._bronze = dict(bronze or {})
        self._flagged: dict[tuple[str, bool, bool], DataFrame] = {}

    # -- inputs -----------------------------------------------------------
    def feed(self, name: str) -> DataFrame:
        if name not in self._feeds:
            self._feeds[name] = read_feed_table(self.spark, self.root, FEEDS[name].table)
        return self._feeds[name]

    @cached_property
    def rules(self) -> DataFrame:
        if self._rules_df is not None:
            return typed_rules(self._rules_df)
        return typed_rules(read_feed_table(self.spark, self.root, RULES_TABLE))

    @cached_property
    def registry(self) -> DataFrame:
        if self._registry_df is not None:
            return self._registry_df
        return read_feed_table(self.spark, self.root, REGISTRY_TABLE)

    @cached_property
    def registry_entries(self) -> dict[str, RegistryEntry]:
        return registry_entries(self.registry)

    @cached_property
    def _catalogue(self) -> dict[str, list[Rule]]:
        """Every catalogue rule (a few dozen rows), fetched in one job."""
        out: dict[str, list[Rule]] = {}
        rows = self.rules.select("table_name", "expectation_id", "expectation_name", "expectation_value").collect()
        for r in sorted(rows, key=lambda r: (r["table_name"] or "", r["expectation_id"])):
            out.setdefault(r["table_name"], []).append(Rule(r["expectation_name"], r["expectation_value"]))
        return out

    def rule_list(self, name: str) -> list[Rule]:
        """Catalogue rules of one feed, in id order."""
        if name not in RULE_TABLES:
            return []
        return list(self._catalogue.get(RULE_TABLES[name], []))

    # -- bronze -----------------------------------------------------------
    def bronze(self, name: str) -> DataFrame:
        """Bronze rows of a feed: a given bronze table, else derived from the feed."""
        if name in self._bronze:
            return self._bronze[name]
        return to_bronze(self.feed(name), FEEDS[name])

    # -- silver -----------------------------------------------------------
    def clean(self, name: str, keep_lineage: bool = False) -> DataFrame:
        return silver.CLEANERS[name](self.bronze(name), keep_lineage=keep_lineage)

    def flagged(self, name: str, strict: bool = False, keep_lineage: bool = False) -> DataFrame:
        """Cleansed rows of a feed with ``is_quarantined``."""
        key = (name, strict, keep_lineage)
        if key not in self._flagged:
            self._flagged[key] = silver.flag_rows(self.clean(name, keep_lineage), name, self.rule_list(name), strict)
        return self._flagged[key]

    def good(self, name: str) -> DataFrame:
        return good_records(self.flagged(name))

    def bad(self, name: str) -> DataFrame:
        return bad_records(self.flagged(name))

    def history(self, name: str) -> DataFrame:
        """Type-2 history on the keys the registry stores for the target."""
        entry = require_entry(self.registry_entries, SILVER_TARGETS[name], mode=2)
        return silver.history(self.good(name), entry.keys)

    @cached_property
    def agents(self) -> DataFrame:
        return self.history("agents")

    @cached_property
    def customers(self) -> DataFrame:
        return self.history("customers")

    @cached_property
    def policies(self) -> DataFrame:
        return self.history("policies")

    @cached_property
    def products(self) -> DataFrame:
        entry = require_entry(self.registry_entries, SILVER_TARGETS["products"])
        if entry.mode == 2:
            raise ValueError("dim_products is registered as type 2; it loads as a static dimension")
        return silver.products_dimension(self.clean("products"))

    @cached_property
    def claims(self) -> DataFrame:
        require_entry(self.registry_entries, SILVER_TARGETS["claims"])
        return self.good("claims")

    @cached_property
    def premium(self) -> DataFrame:
        require_entry(self.registry_entries, SILVER_TARGETS["premium"])
        return self.good("premium")

    def silver_tables(self) -> dict[str, DataFrame]:
        """The six silver targets by registry name."""
        return {
            "dim_agents": self.agents,
            "dim_customers": self.customers,
            "dim_policies": self.policies,
            "dim_products": self.products,
            "fact_claims": self.claims,
            "fact_premium_transactions": self.premium,
        }

    def current(self, name: str) -> DataFrame:
        return current_rows(getattr(self, name))


__all__ = ["Warehouse", "FLAG"]
