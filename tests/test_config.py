"""Registry and rule catalogue handling."""

import pytest

from strata.plans.config import ConfigError, check_required, registry_entries, require_entry, scd_mode, typed_registry
from strata.plans.config import REGISTRY_SCHEMA
from strata.plans.warehouse import Warehouse


def test_scd_mode_mapping():
    assert [scd_mode(x) for x in ("SCD2", "scd2", "2", " SCD1 ", "1", None, "", "SCD3")] == [2, 2, 2, 1, 1, 0, 0, 0]


def test_keys_as_json_text(spark):
    reg = spark.createDataFrame(
        [("dim_agents", "silver", "dimension", '["agent_id"]', "SCD2", None),
         ("fact_claims", "silver", "fact", '["claim_id", "policy_id"]', None, None)],
        "table_name string, layer string, type string, keys string, scd_type string, description string",
    )
    entries = registry_entries(reg)
    assert entries["dim_agents"].keys == ("agent_id",) and entries["dim_agents"].mode == 2
    assert entries["fact_claims"].keys == ("claim_id", "policy_id") and entries["fact_claims"].mode == 0
    assert dict(typed_registry(reg).dtypes)["keys"] == "array<string>"


def test_missing_or_unsupported_entries_fail(spark):
    reg = spark.createDataFrame(
        [("dim_agents", "silver", "dimension", ["agent_id"], "SCD1", None)],
        "table_name string, layer string, type string, keys array<string>, scd_type string, description string",
    )
    entries = registry_entries(reg)
    with pytest.raises(ConfigError):
        require_entry(entries, "dim_customers")
    with pytest.raises(ConfigError):
        require_entry(entries, "dim_agents", mode=2)


def test_history_load_reads_the_registry(spark, small):
    reg = spark.createDataFrame(
        [("dim_agents", "silver", "dimension", ["agent_id"], "SCD1", None)],
        "table_name string, layer string, type string, keys array<string>, scd_type string, description string",
    )
    w = Warehouse(spark, small, registry=reg)
    with pytest.raises(ConfigError):
        w.history("agents")


def test_required_config_columns(spark):
    reg = spark.createDataFrame(
        [("dim_agents", None, "dimension", ["agent_id"], "SCD2", None)],
        "table_name string, layer string, type string, keys array<string>, scd_type string, description string",
    )
    with pytest.raises(ConfigError):
        check_required(typed_registry(reg), REGISTRY_SCHEMA, "table_registry")
