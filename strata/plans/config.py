"""Config as data: the table registry and the quality-rule catalogue.

The registry names each silver target with its business keys and history
type; the catalogue holds the SQL predicates each feed must meet. Both are a
few dozen rows, typed with fixed schemas and read once per run.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("layer", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("keys", T.ArrayType(T.StringType(), True), False),
        T.StructField("scd_type", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("expectation_id", T.IntegerType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("expectation_name", T.StringType(), False),
        T.StructField("expectation_value", T.StringType(), False),
    ]
)

# Rule catalogue table names and the registry targets they check.
RULE_TARGETS = {
    "customers": "dim_customers",
    "agents": "dim_agents",
    "policies": "dim_policies",
    "claims": "fact_claims",
    "premium": "fact_premium_transactions",
}


class ConfigError(ValueError):
    """A registry or rule row is missing, incomplete or unsupported."""


def keys_array(c: str = "keys") -> F.Column:
    """Business keys as ``array<string>`` from an array or JSON text column."""
    return F.col(c)


def scd_mode(scd_type: str | None) -> int:
    """2 for SCD2/2, 1 for SCD1/1 (any case), otherwise 0 (NULL included)."""
    t = (scd_type or "").strip().upper()
    if t in ("SCD2", "2"):
        return 2
    if t in ("SCD1", "1"):
        return 1
    return 0


def scd_mode_col(c: str = "scd_type") -> F.Column:
    t = F.upper(F.trim(F.col(c)))
    return F.when(t.isin("SCD2", "2"), 2).when(t.isin("SCD1", "1"), 1).otherwise(0).cast("int")


def typed_registry(df: DataFrame) -> DataFrame:
    """The registry with fixed column types; keys given as JSON text are parsed."""
    keys = F.col("keys")
    if isinstance(df.schema["keys"].dataType, T.StringType):
        keys = F.from_json(keys, "array<string>")
    return df.select(
        F.col("table_name").cast("string"),
        F.col("layer").cast("string"),
        F.col("type").cast("string"),
        keys.alias("keys"),
        F.col("scd_type").cast("string"),
        F.col("description").cast("string"),
    )


def typed_rules(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("expectation_id").cast("int"),
        F.col("table_name").cast("string"),
        F.col("expectation_name").cast("string"),
        F.col("expectation_value").cast("string"),
    )


def check_required(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Raise when a required (non-nullable) config column holds a NULL."""
    required = [f.name for f in schema.fields if not f.nullable]
    bad = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    missing = [c for c in required if bad[c]]
    if missing:
        raise ConfigError(f"{what}: NULL in required column(s) {missing}")


@dataclass(frozen=True)
class RegistryEntry:
    table_name: str
    type: str
    keys: tuple[str, ...]
    scd_type: str | None

    @property
    def mode(self) -> int:
        return scd_mode(self.scd_type)


def registry_entries(registry: DataFrame) -> dict[str, RegistryEntry]:
    """All registry rows (a handful) keyed by table name."""
    out = {}
    for r in typed_registry(registry).collect():
        keys = r["keys"]
        if isinstance(keys, str):
            keys = json.loads(keys)
        out[r["table_name"]] = RegistryEntry(r["table_name"], r["type"], tuple(keys or ()), r["scd_type"])
    return out


def require_entry(entries: dict[str, RegistryEntry], table: str, mode: int | None = None) -> RegistryEntry:
    """The registry row of ``table``; raise if missing or of another history type."""
    if table not in entries:
        raise ConfigError(f"no registry row for {table}")
    e = entries[table]
    if mode is not None and e.mode != mode:
        raise ConfigError(f"{table}: registry history type {e.scd_type!r} is not supported here (need {mode})")
    if not e.keys:
        raise ConfigError(f"{table}: registry row has no keys")
    return e


def rules_per_target(registry: DataFrame, rules: DataFrame) -> DataFrame:
    """Registry rows with the number of catalogue rules filed for each."""
    mapping = F.create_map(*[x for k, v in RULE_TARGETS.items() for x in (F.lit(k), F.lit(v))])
    counts = (
        typed_rules(rules)
        .select(F.element_at(mapping, F.col("table_name")).alias("table_name"))
        .where(F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("n_rules"))
    )
    reg = typed_registry(registry)
    return reg.join(counts, "table_name", "left").select(
        "table_name", "layer", "type", "keys", "scd_type", F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules")
    )
