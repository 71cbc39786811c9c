"""Erasing people's personal data from the stored customer tables, history included.

What is kept of an erased customer is a digest of the id, so that later loads
leave the customer's rows out.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.incremental import ERASED, GOVERNED_SUFFIX, SEEN_SUFFIX, StoredWarehouse, bare_id, customer_digest
from strata.sources import fs

MASKED = f"dim_customers{GOVERNED_SUFFIX}"
TABLES = ("customers_bronze", "customers_good", "customers_bad", "customers_unrouted", "dim_customers", MASKED)

#: Reported name of each stored set and the tables it consists of.
REPORTED = {
    "customers_bronze": ("customers_bronze",),
    "customers_clean_quarantine_rules": ("customers_good", "customers_bad", "customers_unrouted"),
    "customers_clean_good_records": ("customers_good",),
    "customers_clean_bad_records": ("customers_bad",),
    "dim_customers": ("dim_customers",),
    MASKED: (MASKED,),
}


def without_policy(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Ids of delivered customers that no delivered policy names."""
    bare = bare_id(F.col("customer_id")).alias("bare")  # unlike digests, ids are short and compress well in a shuffle
    insured = policies.select(bare).where(F.col("bare").isNotNull()).distinct()
    return customers.select("customer_id", bare).join(insured, "bare", "left_anti").select("customer_id").distinct()


def erase(stored: StoredWarehouse, customers: DataFrame) -> dict[str, tuple[int, int]]:
    """Removes every row of the customers (column ``customer_id``); rows before and after by table.

    Ids are compared without case and outer white space; rows without an id
    stay. Folders of earlier versions that held such rows are deleted if this
    session wrote them, so those versions' customer tables can't be read any
    more. Folders that an earlier session wrote are listed under ``_to_delete``
    in the store, for the storage's owner to delete.
    """
    store = stored.store
    stored.promote()
    before = _sizes(stored)
    change = store.change()
    ids = customers.select(customer_digest(F.col("customer_id")).alias("digest")).where(F.col("digest").isNotNull()).distinct()
    known = change.read(ERASED)
    if known is not None:
        ids = ids.join(known, "digest", "left_anti")
    gone = store.read_parts(change.append(ERASED, ids), ids.schema)
    key: Column = customer_digest(F.col("customer_id"))
    for name in (f"dim_customers{SEEN_SUFFIX}", *TABLES):  # the first has all columns of the parts that it shares
        change.remove(name, gone, key)
    change.commit()
    stored.promote()
    _forget_older_versions(stored)
    after = _sizes(stored)
    return {name: (before[name], after[name]) for name in REPORTED}


def _sizes(stored: StoredWarehouse) -> dict[str, int]:
    sizes = {name: stored.store.read(name).count() for name in TABLES}
    return {name: sum(sizes[t] for t in tables) for name, tables in REPORTED.items()}


def _forget_older_versions(stored: StoredWarehouse) -> None:
    store = stored.store
    current = {p["path"] for table in store.tables().values() for p in table["parts"]}
    earlier = {p["path"] for v in range(1, store.version()) for name in TABLES for p in store.tables(v).get(name, {"parts": []})["parts"]}
    own = {path for path in store.written if path.split("/")[1].startswith(("customers_", "dim_customers"))}
    for path in sorted(own - current):
        fs.remove_own(store.spark, f"{store.root}/{path}")
        store.written.discard(path)
    left = [p for p in sorted(earlier - own - current) if fs.exists(store.spark, f"{store.root}/{p}")]
    if left:
        fs.write_text(store.spark, f"{store.root}/_to_delete/{store.version():012d}", json.dumps(left))
