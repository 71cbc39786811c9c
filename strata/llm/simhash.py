"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints within the bit distance agree on some blocks of their bits, so
each fingerprint is sent to one bucket for every choice of blocks that could
agree. A bucket's fingerprints form BK-trees of bounded size, whose edges carry
the Hamming distance between child and parent; a search follows only edges that
the radius allows. A crowded bucket is cut into several trees, and all its
fingerprints search each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components
from strata.llm.storage import stored

#: Seed of the shingle hashes.
SEED = 42

#: Shingles hashed at a time, which bounds the memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of each bit over the hashes of all word shingles; 0 without words. ASCII case is ignored."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, count, CHUNK):
        part = words[at : min(at + CHUNK, count) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little", signed=True)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """64-bit fingerprint of a text column as a long; null and empty texts give 0."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return fingerprints(text)


def bit_distance(a: int, b: int) -> int:
    """Differing bits of two signed 64-bit integers."""
    return ((a ^ b) & 0xFFFF_FFFF_FFFF_FFFF).bit_count()


class BKTree:
    """Fingerprints in a tree; a node's children are keyed by their Hamming distance to it."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = bit_distance(node[0], value)
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Members at most radius bits from value."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            member, children = open_nodes.pop()
            distance = bit_distance(member, value)
            if distance <= radius:
                yield member
            if children:
                open_nodes += [c for d, c in children.items() if distance - radius <= d <= distance + radius]


def _tree_links(members: list[int], visitors: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Enough pairs within the radius to connect all that such pairs connect."""
    tree, leader = BKTree(), {}

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    for value in members:
        leader[value] = value
        for near in tree.within(value, radius):
            if (a := lead(near)) != (b := lead(value)):
                leader[a] = b
                yield value, near
        tree.add(value)
    for value in visitors:
        groups = set()
        for near in tree.within(value, radius):
            if (group := lead(near)) not in groups:
                groups.add(group)
                yield value, near


def near_links(fingerprints: DataFrame, max_bits: int = 3, tree_size: int = 4096) -> DataFrame:
    """Pairs (a, b) of fingerprints at most max_bits apart that connect all such pairs.

    fingerprints has one column of distinct longs. No link between two groups
    is lost, though not every pair within a group is listed.
    """
    blocks = max_bits + 2
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(blocks), 2)]
    value = F.col(fingerprints.columns[0])
    signed = [m - (1 << 64) * (m >> 63) for m in masks]
    routed = fingerprints.select(
        value.alias("value"),
        F.posexplode(F.array(*[value.bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "key"),
    )
    crowded = routed.groupBy("choice", "key").count().where("count > 1")
    trees = F.ceil(F.col("count") / tree_size).cast("int")
    searches = (
        routed.join(crowded, ["choice", "key"])
        .select("choice", "key", "value", trees.alias("trees"), F.explode(F.sequence(F.lit(0), trees - 1)).alias("tree"))
        .withColumn("visits", F.pmod(F.xxhash64("value"), "trees") != F.col("tree"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            split: tuple[list[int], list[int]] = ([], [])
            for r in group:
                split[r[4]].append(r[3])
            found += _tree_links(*split, max_bits)
            if len(found) >= 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return (
        searches.repartition("choice", "key", "tree")
        .sortWithinPartitions("choice", "key", "tree")
        .select("choice", "key", "tree", "value", "visits")
        .mapInArrow(run, "a long, b long")
    )


def _roots(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, root) for every distinct fingerprint."""
    distinct = fingerprints.select("fingerprint").distinct()
    linked = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id for every row of docs.

    Documents whose fingerprints differ in at most max_bits bits are linked;
    component_id is the lowest doc_id that links reach. Repeated rows share a
    component. Texts without words have fingerprint 0 and are linked like any
    others. A component whose doc_ids are all null has a null id.
    """
    marked = stored(docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    members = stored(_roots(marked, max_bits).join(first, "fingerprint"), "fingerprint-groups")
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(members.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of docs from every component, columns unchanged: the one with the lowest doc_id.

    A null doc_id counts as highest. Rows that are equal in all columns are one.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keys = {"__row": F.xxhash64(*columns), "__check": F.hash(*columns)}
    marked = stored(
        docs.select("doc_id", *[c.alias(k) for k, c in keys.items()], simhash("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", *keys)
    first = marked.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    chosen = _roots(marked, max_bits).join(first, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    chosen = stored(chosen.select("first.__row", "first.__check"), "chosen-documents")
    return docs.withColumns(keys).join(chosen, [*keys]).dropDuplicates([*keys]).drop(*keys)
