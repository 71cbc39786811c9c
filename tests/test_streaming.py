"""Streams over small hand-made landing folders: restarts, late files, dedup."""

import datetime as dt
import os
from pathlib import Path

from strata.operators.history import scd2_history
from strata.plans.silver import CLEAN_COLUMNS
from strata.streaming.history import IncrementalHistory, current_version
from strata.plans.warehouse import Warehouse

POLICY_HEADER = "policy_id,customer_id,product_id,premium,snapshot_date,agent_id,coverages"
RULES = [
    (7, "policies", "valid_policy_id", "policy_id IS NOT NULL"),
    (8, "policies", "valid_agent_id", "agent_id IS NOT NULL"),
    (9, "policies", "valid_customer_id", "customer_id IS NOT NULL"),
    (10, "policies", "valid_product_id", "product_id IS NOT NULL"),
    (11, "policies", "valid_snapshot", "snapshot_date IS NOT NULL"),
    (12, "policies", "positive_premium", "premium > 0"),
]


def _land(root, rel, lines, mtime):
    """Write one landing CSV (made-up rows for the test) with a given landing time."""
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    ts = dt.datetime(*mtime).timestamp()
    os.utime(path, (ts, ts))


def _policy(pid, premium, cover='"[""fire""]"'):
    return f"{pid},C1,PR1,{premium},x,A1,{cover}"


def test_history_batches_with_missing_keys_equal_a_rebuild(spark, tmp_path):
    """A NULL key is a key of its own, blank text another; late and replayed batches change nothing else."""
    day = lambda d: dt.date(2024, 1, d)
    batches = [
        [(None, "x", day(1)), ("", "x", day(1)), ("a", "x", day(1))],
        [(None, "x", day(3)), ("a", "x", day(3)), ("b", "y", day(3))],
        [],
        [(None, "y", day(2)), ("a", None, day(2)), ("a", None, day(2))],
    ]
    keep = IncrementalHistory(str(tmp_path / "dim"), ["id"], "day", buckets=3)
    seen = []
    for number, rows in enumerate(batches):
        seen += rows
        for _ in range(2):  # the second call is a replay
            keep(spark.createDataFrame(rows, "id string, value string, day date"), number)
        got = current_version(spark, keep.root)
        want = scd2_history(spark.createDataFrame(seen, "id string, value string, day date"), ["id"], "day")
        assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def test_history_continues_a_dimension_stored_without_days(spark, tmp_path):
    """Then the earlier good records tell when versions were seen."""
    schema, day = "id string, value string, day date", lambda d: dt.date(2024, 1, d)
    known, late = [("a", "x", day(1)), ("a", "x", day(3)), ("b", "y", day(1))], [("a", "z", day(2))]
    root, earlier = str(tmp_path / "dim"), spark.createDataFrame(known, schema)
    earlier.write.parquet(f"{root}/good/batch=0/__bucket=0")
    scd2_history(earlier, ["id"], "day").write.parquet(f"{root}/dim/v=0/__bucket=0")
    (tmp_path / "dim/_commits").mkdir()
    (tmp_path / "dim/_commits/0").write_text('{"0": 0}')
    IncrementalHistory(root, ["id"], "day", buckets=1)(spark.createDataFrame(late, schema), 1)
    want = scd2_history(spark.createDataFrame(known + late, schema), ["id"], "day")
    assert sorted(map(repr, current_version(spark, root).select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def test_small_history_batches_wait_for_each_other(spark, tmp_path):
    """Versions are rewritten a few times, not in every batch, and readers see every batch all the same."""
    schema, root = "id string, value string, day date", str(tmp_path / "dim")
    rows = [[(f"k{i}", f"v{(i * n) % 7}", dt.date(2024, 1, 1 + n % 9)) for i in range(40)] for n in range(12)]
    keep, seen = IncrementalHistory(root, ["id"], "day", buckets=1), []
    for number, batch in enumerate(rows):
        keep(spark.createDataFrame(batch, schema).coalesce(1), number)
        seen += batch
        if number % 4 == 3:
            want = scd2_history(spark.createDataFrame(seen, schema), ["id"], "day")
            assert sorted(map(repr, current_version(spark, root).select(*want.columns).collect())) == sorted(map(repr, want.collect()))
    assert 1 < len(list((tmp_path / "dim/dim").iterdir())) <= 6
