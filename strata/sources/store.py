"""Stored tables whose versions switch together.

A table is a list of Parquet folders named in a commit file. A change writes
new folders beside the old ones and then one commit file that covers all its
tables, so readers see every table before the change or every table after it.
A change that stops halfway leaves folders that no commit names. One writer at
a time may change a store; a commit onto an outdated version fails.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.history import hash_of, latest_per_key
from strata.sources import fs

#: Partition folders of tables that are split by a hash of their keys.
BUCKET = "__bucket"

#: Size of one file when parts are merged.
FILE_BYTES = 256 << 20

#: 64-bit words of the filter that finds rows to remove: 8 MB of bits, however many keys are to go.
FILTER_WORDS = 1 << 20

#: A folder of a table: its path, size and the values of the columns it was split by.
Part = dict


class StaleChange(RuntimeError):
    """Another change was committed since this one began."""


class TableStore:
    """The tables under ``root``, which every session that names it shares."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.written: set[str] = set()  # folders of parts that this object wrote

    def version(self) -> int:
        """Number of the latest commit, 0 if there is none."""
        return max((int(n) for n in fs.list_names(self.spark, f"{self.root}/_commits") if n.isdigit()), default=0)

    def tables(self, version: int | None = None) -> dict[str, dict]:
        """Schema and parts of every table at a version, by default the latest."""
        version = self.version() if version is None else version
        return json.loads(fs.read_text(self.spark, f"{self.root}/_commits/{version:012d}")) if version else {}

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """A table at a version; None if it doesn't exist there."""
        return self.rows_of(self.tables(version).get(name))

    def rows_of(self, table: dict | None) -> DataFrame | None:
        """Rows of an entry of :meth:`tables`; a merged table has one row per key."""
        if table is None:
            return None
        rows = self.read_parts(table["parts"], T.StructType.fromJson(table["schema"]))
        buckets = [p["values"].get(BUCKET) for p in table["parts"]]
        overlap = len(set(buckets)) < len(buckets)
        return latest_per_key(rows, **table["latest"]) if "latest" in table and (overlap or table.get("repeats")) else rows

    def read_parts(self, parts: Sequence[Part], schema: T.StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p['path']}" for p in parts])

    def change(self) -> Change:
        return Change(self)


class Change:
    """New parts and tables that become visible at once with :meth:`commit`."""

    def __init__(self, store: TableStore):
        self.store = store
        self.base = store.version()
        self.tables = copy.deepcopy(store.tables(self.base))

    def write(self, name: str, rows: DataFrame, by: Mapping[str, Column] | None = None, shuffle: bool = True) -> list[Part]:
        """Writes rows as new parts, one per combination of the ``by`` values; no table holds them yet.

        Without ``shuffle``, every task writes files for the values it has: right
        for few values, or rows that are dealt out by them already.
        """
        parts = self._write(name, rows, by, shuffle)
        self.store.written.update(p["path"] for p in parts)
        return parts

    def _write(self, name: str, rows: DataFrame, by: Mapping[str, Column] | None, shuffle: bool) -> list[Part]:
        spark, folder = self.store.spark, f"data/{name}/{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        if not by:
            rows.write.parquet(path)
            return [{"path": folder, "bytes": fs.size_of(spark, path), "values": {}}]
        rows = rows.withColumns(dict(by))
        (rows.hint("rebalance", *by) if shuffle else rows).write.partitionBy(*by).parquet(path)
        found = [(folder, {})]
        for column in by:
            start = f"{column}="
            found = [
                (f"{at}/{n}", values | {column: n[len(start) :]})
                for at, values in found
                for n in fs.list_names(spark, f"{self.store.root}/{at}")
                if n.startswith(start)
            ]
        return [{"path": at, "bytes": fs.size_of(spark, f"{self.store.root}/{at}"), "values": v} for at, v in found]

    def add(self, name: str, parts: Sequence[Part], schema: T.StructType, instead_of: Callable[[Part], bool] | None = None) -> None:
        """Adds parts to a table, in place of those that ``instead_of`` selects. Tables may share parts."""
        kept = [p for p in self.parts(name) if not (instead_of and instead_of(p))]
        self.tables[name] = self.tables.get(name, {}) | {"schema": schema.jsonValue(), "parts": kept + list(parts)}

    def append(self, name: str, rows: DataFrame) -> list[Part]:
        parts = self.write(name, rows)
        self.add(name, parts, rows.schema)
        return parts

    def replace(self, name: str, rows: DataFrame) -> None:
        """Gives a table new rows and a new schema; rows may come from its current version."""
        self.add(name, self.write(name, rows), rows.schema, instead_of=lambda p: True)

    def parts(self, name: str) -> list[Part]:
        return self.tables.get(name, {"parts": []})["parts"]

    def read(self, name: str) -> DataFrame | None:
        """A table as it will be after the commit."""
        return self.store.rows_of(self.tables.get(name))

    def merge(self, name: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: int = 16) -> None:
        """Keeps one row per key: the one with the greatest ``order`` values among the table's and the new ones.

        Rows that come late but are older change nothing. The new rows become
        parts of their own, which readers merge with the earlier ones, and
        :meth:`fold` merges them for good. So a change costs what its rows cost,
        however large the table is.
        """
        by = {BUCKET: bucket_of(keys, buckets)}
        self.add(name, self.write(name, latest_per_key(rows, keys, order), by), rows.schema)
        self.tables[name]["latest"] = {"keys": list(keys), "order": list(order)}
        self.fold(name, by)

    def share_latest(self, name: str, source: str, keys: Sequence[str], order: Sequence[str]) -> None:
        """Makes a table of the latest row per key of ``source``, as :meth:`merge` would, without writing rows.

        It shares all parts of ``source``, and readers pick the rows. So rows
        removed from ``source`` give way to the latest of those that remain.
        """
        if source in self.tables:
            latest = {"keys": list(keys), "order": list(order)}
            self.tables[name] = copy.deepcopy(self.tables[source]) | {"latest": latest, "repeats": True}

    def fold(self, name: str, by: Mapping[str, Column] | None = None, fan_in: int = 8) -> list[str]:
        """Merges parts of similar size once ``fan_in`` of them have gathered; returns the paths merged.

        The number of parts grows with the logarithm of the table's size, and a
        row is rewritten about as often. Tables that share a merged part share
        the merged one too.
        """
        groups: dict[tuple, list[Part]] = {}
        for part in self.parts(name):
            size_class = (max(part["bytes"], 1).bit_length() + 2) // 3
            groups.setdefault((size_class, json.dumps(part["values"], sort_keys=True)), []).append(part)
        old = [p for group in groups.values() if len(group) >= fan_in for p in group]
        if not old:
            return []
        paths = {p["path"] for p in old}
        schema = T.StructType.fromJson(self.tables[name]["schema"])
        files = 1 + sum(p["bytes"] for p in old) // FILE_BYTES
        if "latest" in self.tables[name]:
            rows = self.store.rows_of(self.tables[name] | {"parts": old})
        else:
            rows = self.store.read_parts(old, schema).coalesce(files)
        merged = self.write(name, rows, by)
        for other in list(self.tables.values()):  # tables may be added meanwhile
            if paths & {p["path"] for p in other["parts"]}:
                other["parts"] = [p for p in other["parts"] if p["path"] not in paths] + merged
        return sorted(paths)

    def remove(self, name: str, gone: DataFrame, key: Column) -> list[str]:
        """Removes the rows whose ``key`` is among the values of ``gone``'s only column; returns the paths replaced.

        Only parts that hold such rows are rewritten. Tables that share a
        rewritten part share the new one too. A filter sorts out most other rows
        first, so only rows that go, and few besides, are shuffled to compare keys.
        """
        parts = self.parts(name)
        if not parts:
            return []
        schema, value = T.StructType.fromJson(self.tables[name]["schema"]), gone.columns[0]
        bits = _bits_of(gone)
        bits = self.store.read_parts(self.write(f"{name}_filter", bits), bits.schema)
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
        keys = _with_maybe(self.store.read_parts(parts, schema).select(key.alias(value), folder), value, bits).where("__maybe")
        hit = [r.folder for r in keys.join(gone, value, "left_semi").select("folder").distinct().collect()]
        replaced = {}
        for part in parts:
            if any(f.endswith(part["path"]) for f in hit):
                rows = _with_maybe(self.store.read_parts([part], schema).withColumn("__key", key), "__key", bits)
                spared = rows.where("__maybe").join(gone.withColumnRenamed(value, "__key"), "__key", "left_anti")
                kept = rows.where(~F.col("__maybe")).select(*schema.names).union(spared.select(*schema.names))
                replaced[part["path"]] = [new | {"values": part["values"]} for new in self.write(name, kept)]
        for table in self.tables.values():
            table["parts"] = [new for p in table["parts"] for new in replaced.get(p["path"], [p])]
        return sorted(replaced)

    def commit(self) -> int:
        """Makes the change visible; raises :class:`StaleChange` if the store has moved on."""
        version = self.base + 1
        target = f"{self.store.root}/_commits/{version:012d}"
        if self.store.version() != self.base:
            raise StaleChange(f"{self.store.root} is at version {self.store.version()}, not {self.base}")
        fs.write_text(self.store.spark, target, json.dumps(self.tables))
        return version


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """Hash bucket of a row by its keys."""
    return hash_of(keys, buckets)


def _place_of(key: str) -> tuple[Column, Column]:
    """Word and bit of a key in a filter."""
    place = F.xxhash64(key)
    return F.pmod(F.shiftright(place, 6), F.lit(FILTER_WORDS)).alias("__word"), F.pmod(place, F.lit(64)).cast("int").alias("__bit")


def _bits_of(keys: DataFrame) -> DataFrame:
    """A filter with the bits of all keys in the only column set."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__bit"))
    return keys.select(*_place_of(keys.columns[0])).groupBy("__word").agg(F.bit_or(bit).alias("__bits"))


def _with_maybe(rows: DataFrame, key: str, bits: DataFrame) -> DataFrame:
    """Adds ``__maybe``, which is false only where the key isn't among those of the filter."""
    word, bit = _place_of(key)
    found = rows.withColumns({"__word": word, "__bit": bit}).join(F.broadcast(bits), "__word", "left")
    return found.withColumn("__maybe", F.coalesce(F.getbit("__bits", "__bit") == 1, F.lit(False)))
