"""Silver: cleanse bronze rows into typed columns, flag them against the rule
catalogue, split good from bad, and load history dimensions and facts.

Cleansing is one projection per feed built from native expressions, so it
fuses with the scan in one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    clean_first_name,
    clean_last_name,
    map_string_array,
    normalize_address,
    parse_bool,
    parse_date,
    parse_double,
    parse_int,
    split_full_name,
    title_case,
    trim_spaces,
)
from strata.operators.history import scd2_history, static_dimension
from strata.operators.quality import FLAG, Rule, all_rules, joined_rule_text, quarantine_flag, strict_flag

# Columns of each cleansed (flagged) set, before the flag.
AGENT_COLUMNS = (
    "agent_id", "email", "region", "start_date", "snapshot_date",
    "first_name", "last_name", "languages", "certifications",
)
CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "address", "income", "snapshot_date",
    "contact_methods", "preferred_language", "newsletter_opt_in",
)
POLICY_COLUMNS = ("policy_id", "customer_id", "product_id", "premium", "snapshot_date", "agent_id", "coverages")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_product")
CLAIM_COLUMNS = ("claim_id", "policy_id", "claim_date", "amount", "agent_id")
PREMIUM_COLUMNS = (
    "premium_txn_id", "policy_id", "due_date", "premium_amount", "paid_flag",
    "payment_date", "snapshot_date", "agent_id",
)

CLEAN_COLUMNS = {
    "agents": AGENT_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
    "policies": POLICY_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "claims": CLAIM_COLUMNS,
    "premium": PREMIUM_COLUMNS,
}

LINEAGE = ("source_file", "file_mtime")


def _lineage(df: DataFrame, keep: bool) -> list[Column]:
    return [F.col(c) for c in LINEAGE if keep and c in df.columns]


def clean_agents(bronze: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typed agent rows: trimmed id and region (region title-cased), lower-case
    email, name split into given names and surname without titles, start date,
    and the language and certification arrays from ``metadata``."""
    first, last = split_full_name("name")
    return bronze.select(
        trim_spaces("agent_id").alias("agent_id"),
        F.lower(trim_spaces("email")).alias("email"),
        title_case(trim_spaces("region")).alias("region"),
        parse_date("start_date").alias("start_date"),
        F.col("snapshot_date"),
        first.alias("first_name"),
        last.alias("last_name"),
        map_string_array("metadata", "languages").alias("languages"),
        map_string_array("metadata", "certifications").alias("certifications"),
        *_lineage(bronze, keep_lineage),
    )


def clean_customers(bronze: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typed customer rows: names without titles, lower-case email, tidied
    address, integer income and the three preference fields."""
    prefs = F.col("preferences")
    return bronze.select(
        trim_spaces("customer_id").alias("customer_id"),
        clean_first_name("first_name").alias("first_name"),
        clean_last_name("last_name").alias("last_name"),
        F.lower(trim_spaces("email")).alias("email"),
        normalize_address("address").alias("address"),
        parse_int("income").alias("income"),
        F.col("snapshot_date"),
        map_string_array(prefs, "contact_methods").alias("contact_methods"),
        trim_spaces(F.element_at(prefs, F.lit("preferred_language"))).alias("preferred_language"),
        parse_bool(F.element_at(prefs, F.lit("newsletter_opt_in"))).alias("newsletter_opt_in"),
        *_lineage(bronze, keep_lineage),
    )


def clean_policies(bronze: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typed policy rows: trimmed ids, double premium, coverages array."""
    return bronze.select(
        trim_spaces("policy_id").alias("policy_id"),
        trim_spaces("customer_id").alias("customer_id"),
        trim_spaces("product_id").alias("product_id"),
        parse_double("premium").alias("premium"),
        F.col("snapshot_date"),
        trim_spaces("agent_id").alias("agent_id"),
        F.col("coverages"),
        *_lineage(bronze, keep_lineage),
    )


def clean_products(bronze: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Product rows with an id: trimmed id, trimmed and title-cased name and
    category, sub-product as delivered."""
    return bronze.where(F.col("product_id").isNotNull()).select(
        trim_spaces("product_id").alias("product_id"),
        title_case(trim_spaces("product_name")).alias("product_name"),
        title_case(trim_spaces("category")).alias("category"),
        F.col("sub_product"),
        *_lineage(bronze, keep_lineage),
    )


def clean_claims(bronze: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Claim rows with an id: trimmed ids, claim date, integer amount."""
    return bronze.where(F.col("claim_id").isNotNull()).select(
        trim_spaces("claim_id").alias("claim_id"),
        trim_spaces("policy_id").alias("policy_id"),
        parse_date("claim_date").alias("claim_date"),
        parse_int("amount").alias("amount"),
        trim_spaces("agent_id").alias("agent_id"),
        *_lineage(bronze, keep_lineage),
    )


def clean_premium(bronze: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Premium rows with a transaction id: trimmed ids, dates, double amount,
    boolean paid flag; ``snapshot_date`` as bronze read it."""
    return bronze.where(F.col("premium_txn_id").isNotNull()).select(
        trim_spaces("premium_txn_id").alias("premium_txn_id"),
        trim_spaces("policy_id").alias("policy_id"),
        parse_date("due_date").alias("due_date"),
        parse_double("premium_amount").alias("premium_amount"),
        parse_bool("paid_flag").alias("paid_flag"),
        parse_date("payment_date").alias("payment_date"),
        F.col("snapshot_date"),
        trim_spaces("agent_id").alias("agent_id"),
        *_lineage(bronze, keep_lineage),
    )


CLEANERS = {
    "agents": clean_agents,
    "customers": clean_customers,
    "policies": clean_policies,
    "products": clean_products,
    "claims": clean_claims,
    "premium": clean_premium,
}

# How each feed combines its catalogue rules into the routing condition:
# premium rule texts are joined as one predicate (a rule with a top-level OR
# lets paid, dated rows bypass the others); the rest are ANDed one by one.
ROUTING = {"premium": "joined_text"}


def routing_condition(name: str, rules: Sequence[Rule], mode: str | None = None) -> Column:
    """The condition a feed's rows must meet to be good."""
    mode = mode or ROUTING.get(name, "each")
    if mode == "joined_text":
        return joined_rule_text(rules)
    if mode == "each":
        return all_rules(rules)
    raise ValueError(f"unknown routing mode {mode!r}")


def flag_rows(clean: DataFrame, name: str, rules: Sequence[Rule], strict: bool = False) -> DataFrame:
    """Add ``is_quarantined`` to cleansed rows.

    Default routing keeps SQL three-valued logic: a NULL condition gives a
    NULL flag and the row reaches neither table. ``strict`` fails rows on
    any false or NULL rule, so every row is routed.
    """
    if strict:
        return strict_flag(clean, rules)
    return quarantine_flag(clean, routing_condition(name, rules))


# History tracking: keys come from the registry; the sequence column is the
# snapshot date; everything else is tracked.
SEQUENCE_BY = "snapshot_date"


def history(good: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type-2 history of good snapshot rows on ``keys``."""
    cols = [c for c in good.columns if c not in LINEAGE and c != FLAG]
    return scd2_history(good.select(*cols), keys, SEQUENCE_BY)


def products_dimension(clean: DataFrame) -> DataFrame:
    """One row per distinct (product_id, product_name, category)."""
    return static_dimension(
        clean.select(*PRODUCT_COLUMNS), ["product_id", "product_name", "category"], pick=["sub_product"]
    )
