"""The six landing feeds of the insurance warehouse and their config tables."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedSpec:
    """How one landing feed becomes a bronze table.

    ``json`` maps a column to the type its JSON text parses to (``map`` or
    ``array``). ``snapshot`` says where ``snapshot_date`` comes from: the
    dated landing folder (``path``), the file's own column read strictly
    (``column``) or nowhere (``None``).
    """

    name: str
    table: str
    columns: tuple[str, ...]
    json: dict[str, str] = field(default_factory=dict)
    snapshot: str | None = None
    multiline: bool = False
    key: str | None = None


FEEDS: dict[str, FeedSpec] = {
    "agents": FeedSpec(
        "agents",
        "agent_feed",
        ("agent_id", "name", "email", "region", "start_date", "snapshot_date", "metadata"),
        json={"metadata": "map"},
        snapshot="path",
        multiline=True,
        key="agent_id",
    ),
    "customers": FeedSpec(
        "customers",
        "customer_feed",
        ("customer_id", "first_name", "last_name", "email", "address", "income", "snapshot_date", "preferences"),
        json={"preferences": "map"},
        snapshot="path",
        multiline=True,
        key="customer_id",
    ),
    "policies": FeedSpec(
        "policies",
        "policy_feed",
        ("policy_id", "customer_id", "product_id", "premium", "snapshot_date", "agent_id", "coverages"),
        json={"coverages": "array"},
        snapshot="path",
        multiline=True,
        key="policy_id",
    ),
    "products": FeedSpec(
        "products", "product_feed", ("product_id", "product_name", "category", "sub_product"), key="product_id"
    ),
    "claims": FeedSpec(
        "claims", "claim_feed", ("claim_id", "policy_id", "claim_date", "amount", "agent_id"), key="claim_id"
    ),
    "premium": FeedSpec(
        "premium",
        "premium_feed",
        (
            "premium_txn_id",
            "policy_id",
            "due_date",
            "premium_amount",
            "paid_flag",
            "payment_date",
            "snapshot_date",
            "agent_id",
        ),
        snapshot="column",
        key="premium_txn_id",
    ),
}

SNAPSHOT_FEEDS = ("agents", "customers", "policies")

# Bronze table names per feed.
BRONZE_TABLES = {
    "agents": "agents_bronze",
    "customers": "customers_bronze",
    "policies": "policies_bronze",
    "products": "products_bronze",
    "claims": "claims_bronze",
    "premium": "premium_transactions_bronze",
}

# Silver targets per feed, as named in the table registry.
SILVER_TARGETS = {
    "agents": "dim_agents",
    "customers": "dim_customers",
    "policies": "dim_policies",
    "products": "dim_products",
    "claims": "fact_claims",
    "premium": "fact_premium_transactions",
}

# Rule catalogue table names per feed (products have no rules).
RULE_TABLES = {
    "agents": "agents",
    "customers": "customers",
    "policies": "policies",
    "claims": "claims",
    "premium": "premium",
}

REGISTRY_TABLE = "table_registry"
RULES_TABLE = "quality_rules"
