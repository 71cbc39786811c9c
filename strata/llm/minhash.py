"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

A document is the set of its word shingles. Sets that agree in all MinHash
values of some band share a bucket. Pairs from a bucket are compared on
batches of further signature values; a pair is dropped as soon as the posterior
probability that it is similar enough falls below the chosen miss probability,
and whatever survives is confirmed on the full sets.

Buckets are never expanded into all pairs. First every set meets one leader of
its buckets, which settles most groups of copies. Only buckets that still hold
several groups are searched in full, in blocks of bounded size: a pair is
confirmed in the first bucket that it shares, unless a link already joined it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components
from strata.llm.storage import stored

SEED = 42

#: A pair at a similarity of 0.8 shares none of the bands with probability (1 - 0.8**7)**60 < 1e-6.
BAND_ROWS, BANDS = 7, 60

#: Signature values that verification compares, and how many at a time.
CHECKED, BATCH = 256, 32

#: Shingles hashed at a time, which bounds the memory for very long texts.
CHUNK = 1 << 14

#: Bits of the filter that spares most texts the search for candidates: 16 MB, however large the corpus is.
FILTER_BITS = 27

_RANDOM = np.random.default_rng(SEED)
_FACTORS = _RANDOM.integers(0, 1 << 63, BAND_ROWS * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, size: int = 2) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle. ASCII case is ignored."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    return np.unique(np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - size + 1))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per set; empty sets have the largest value everywhere."""
    out = np.full((len(sets), len(_FACTORS)), np.iinfo(np.uint64).max, np.uint64)
    pieces = [(row, s[at : at + CHUNK]) for row, s in enumerate(sets) for at in range(0, len(s), CHUNK)]
    while pieces:
        taken, size = 0, 0
        while taken < len(pieces) and (not taken or size + len(pieces[taken][1]) <= CHUNK):
            size += len(pieces[taken][1])
            taken += 1
        rows = np.array([row for row, _ in pieces[:taken]])
        flat = np.concatenate([p for _, p in pieces[:taken]])
        starts = np.cumsum([0, *(len(p) for _, p in pieces[: taken - 1])])
        for k, factor in enumerate(_FACTORS):
            out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat(flat * factor, starts))
        del pieces[:taken]
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash per row and band."""
    keys = (values.reshape(len(values), BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(31))) * _BAND_FACTORS[:, 0]


def least_matches(percent: int, miss: float) -> list[int]:
    """Matches needed after each batch of signature values to stay a candidate.

    With a uniform prior, the similarity reaches the threshold t after m of n
    matches with probability P(Binomial(n + 1, t) <= m). The batches share the
    miss probability.
    """
    t, allowed = percent / 100, miss * BATCH / CHECKED
    needed = []
    for n in range(BATCH + 1, CHECKED + 2, BATCH):
        m, below = 0, (1 - t) ** n
        while below < allowed:
            m += 1
            below += comb(n, m) * t**m * (1 - t) ** (n - m)
        needed.append(m)
    return needed


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least percent of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def candidates(rows: np.ndarray, signature: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which rows may be similar enough after each batch of values in turn, and their matches."""
    open_rows, matches = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for k, least in enumerate(needed):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (rows[open_rows, part] == signature[part]).sum(axis=1)
        alive = matches >= least
        open_rows, matches = open_rows[alive], matches[alive]
        if not len(open_rows):
            break
    return open_rows, matches


class _Row(NamedTuple):
    """What a search knows of a set."""

    signature: np.ndarray
    bands: np.ndarray
    members: bytes


class _Search:
    """The sets of one block; every later set is compared with them."""

    def __init__(self, percent: int, needed: list[int]):
        self.percent, self.needed = percent, needed
        self.nodes: list[int] = []
        self.sets: list[bytes] = []
        self.rows = np.empty((64, CHECKED), "<u2")
        self.bands = np.empty((64, BANDS), np.int64)
        self.leader: dict[int, int] = {}

    def group(self, x: int) -> int:
        self.leader.setdefault(x, x)
        while self.leader[x] != x:
            self.leader[x] = self.leader[self.leader[x]]
            x = self.leader[x]
        return x

    def near(self, band: int | None, row: _Row) -> tuple[np.ndarray, np.ndarray]:
        """Members that may be similar enough and share no band before this one, and their signature matches."""
        open_rows, matches = candidates(self.rows[: len(self.nodes)], row.signature, self.needed)
        if band is not None:
            first = (self.bands[open_rows] == row.bands).argmax(axis=1) == band
            open_rows, matches = open_rows[first], matches[first]
        return open_rows, matches

    def links(self, node: int, group: int, band: int | None, row: _Row) -> Iterator[tuple[int, int]]:
        """Links that join the set with groups it doesn't belong to yet."""
        self.leader.setdefault(node, self.group(group))
        open_rows, matches = self.near(band, row)
        own = np.frombuffer(row.members, "<u8")
        for k in open_rows[np.argsort(-matches, kind="stable")].tolist():
            a, b = self.group(node), self.group(self.nodes[k])
            if a != b and similar(own, np.frombuffer(self.sets[k], "<u8"), self.percent):
                self.leader[a] = b
                yield node, self.nodes[k]

    def add(self, node: int, row: _Row) -> None:
        if len(self.nodes) == len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
            self.bands = np.concatenate([self.bands, np.empty_like(self.bands)])
        self.rows[len(self.nodes)], self.bands[len(self.nodes)] = row.signature, row.bands
        self.nodes.append(node)
        self.sets.append(row.members)


def _confirmed(searches: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) found by searches.

    A search has a row per set: bucket, part, whether it only visits the part,
    node, group and the band that the bucket belongs to, if any.
    """
    needed = least_matches(percent, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, search = None, None
        for batch in batches:
            found: list[tuple[int, int]] = []
            columns = [c.to_pylist() for c in batch.columns[:6]]
            signatures, bands, members = batch.columns[6:]
            for k, (bucket, part, visits, node, group, band) in enumerate(zip(*columns)):
                if place != (bucket, part):
                    place, search = (bucket, part), _Search(percent, needed)
                row = _Row(np.frombuffer(signatures[k].as_py(), "<u2"), bands[k].values.to_numpy(), members[k].as_py())
                found += search.links(node, group, band, row)
                if not visits:
                    search.add(node, row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    columns = ["bucket", "part", "visits", "node", "group", "band", "signature", "bands", "members"]
    rows = searches.join(sets, "node").select(*columns)
    placed = rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "visits")
    return placed.mapInArrow(run, "a long, b long")


def _promising(searches: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Only those sets of each bucket that may be similar to a set of another group there.

    A pair counts in the first band it shares. This step compares signatures
    only, so whole sets move to few buckets.
    """
    needed = least_matches(percent, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, search = None, None
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            columns = [c.to_pylist() for c in batch.columns[:6]]
            signatures, bands = batch.columns[6:]
            for k, (bucket, part, visits, node, group, band) in enumerate(zip(*columns)):
                if place != (bucket, part):
                    place, search, groups, sent = (bucket, part), _Search(percent, needed), [], set()
                row = _Row(np.frombuffer(signatures[k].as_py(), "<u2"), bands[k].values.to_numpy(), b"")
                near = {search.nodes[m] for m in search.near(band, row)[0].tolist() if groups[m] != group}
                if near:
                    near.add(node)
                    found += [(*place, n) for n in near - sent]
                    sent |= near
                if not visits:
                    search.add(node, row)
                    groups.append(group)
            if found:
                arrays = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["bucket", "part", "node"])

    columns = ["bucket", "part", "visits", "node", "group", "band", "signature", "bands"]
    rows = searches.join(sets.select("node", "signature", "bands"), "node").select(*columns)
    placed = rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "visits")
    return searches.join(placed.mapInArrow(run, "bucket long, part int, node long"), ["bucket", "part", "node"], "left_semi")


def _leader_searches(shared: DataFrame, block: int) -> DataFrame:
    """Every set visits the lowest set that any of its buckets holds."""
    lowest = shared.groupBy("bucket").agg(F.min("node").alias("low"))
    led = shared.join(lowest, "bucket").groupBy("node").agg(F.min("low").alias("bucket")).where("bucket < node")
    parts = led.groupBy("bucket").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    visits = led.join(parts, "bucket").select(
        "bucket", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), F.lit(True).alias("visits"), "node"
    )
    leaders = parts.select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False), "bucket")
    return visits.unionAll(leaders).withColumns({"group": F.col("node"), "band": F.lit(None).cast("int")})


def _open_searches(shared: DataFrame, roots: DataFrame, block: int) -> DataFrame:
    """Full searches of the buckets whose sets belong to several groups; buckets with equal sets are one."""
    grouped = shared.join(roots, "node", "left").select("bucket", "band", "node", F.coalesce("root", "node").alias("group"))
    same = ["sets", "total", "parity"]
    left = (
        grouped.groupBy("bucket")
        .agg(
            F.first("band").alias("band"),
            F.count("*").alias("sets"),
            F.sum(F.xxhash64("node") % (1 << 31)).alias("total"),
            F.bit_xor(F.xxhash64("node")).alias("parity"),
            F.min("group").alias("first"),
            F.max("group").alias("last"),
        )
        .where("first < last")
        .groupBy(*same)
        .agg(F.min(F.struct("band", "bucket")).alias("place"))
        .select("place.bucket", F.ceil(F.col("sets") / block).cast("int").alias("parts"))
    )
    every = grouped.join(left, "bucket").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return every.withColumn("visits", F.pmod(F.xxhash64("node"), "parts") != F.col("part")).drop("parts")


def _maybe_among(keys: DataFrame) -> Callable[[str], Column]:
    """A test for a column of hashes that holds for all hashes in ``keys`` and, while these are few, for hardly any other."""
    place = F.shiftrightunsigned(keys.columns[0], 64 - FILTER_BITS)
    blocks = keys.groupBy(F.shiftright(place, 15).alias("block")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767).cast("long"))).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for block, part in blocks.toLocalIterator():
        bits[block] = np.frombuffer(part, np.uint8)
    sent = keys.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    @F.arrow_udf("boolean")
    def among(hashes: pa.Array) -> pa.Array:
        at = hashes.to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        return pa.array((sent.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool))

    return among


def _measured(texts: DataFrame, shingle_words: int, keep: list[str], full: bool = False) -> DataFrame:
    """The columns to keep, then the size, hash and bands of each text's set; in full, its signature and members too."""
    kinds = {"n_shingles": "long", "node": "long", "bands": "array<long>"} | ({"signature": "binary", "members": "binary"} if full else {})
    names = [*keep, *kinds]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [shingle_set(t.as_py() or b"", shingle_words) for t in part.column(len(keep))]
                values, members = signatures(sets), [s.astype("<u8").tobytes() for s in sets]
                keys = band_keys(values).view(np.int64)
                columns = [
                    *part.columns[: len(keep)],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh64_intdigest(m, SEED) - (1 << 63) for m in members], pa.int64()),
                    pa.array([keys[k] if len(s) else None for k, s in enumerate(sets)], pa.list_(pa.int64())),
                ]
                if full:
                    columns.append(pa.array([v.tobytes() for v in (values[:, :CHECKED] >> np.uint64(40)).astype("<u2")], pa.binary()))
                    columns.append(pa.array(members, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kept = [f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep]
    return texts.select(*keep, "text").mapInArrow(measure, ", ".join(kept + [f"{c} {t}" for c, t in kinds.items()]))


def minhash_duplicates(docs: DataFrame, shingle_words: int = 2, percent: int = 80, miss: float = 1e-6, block: int = 2048) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs.

    Documents are linked if their sets of word shingles share at least
    ``percent`` of their union; component_id is the lowest doc_id that links
    reach, and kept marks the document that has it. Repeated rows and equal sets
    share a component. Null and empty texts have no shingles and are linked with
    nothing, so each is its own component. A component whose doc_ids are all
    null has a null id, and its rows are kept. percent should be 80 or more;
    below that the bands miss more pairs.
    """

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    marked = stored(_measured(texts, shingle_words, keep=["doc_id", "text_key"]), "shingle-bands")
    banded = marked.select("node", F.posexplode("bands").alias("band", "bucket"))
    crowded = banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = stored(banded.join(crowded.select("bucket"), "bucket").distinct(), "shared-bands")

    # Only texts that share a band are read again for their sets, one for each set.
    chosen = marked.join(shared.select("node").distinct(), "node").groupBy("node").agg(F.min("text_key").alias("text_key"))
    chosen = stored(chosen.select("text_key").distinct(), "candidate-texts")
    again = texts.where(_maybe_among(chosen)("text_key")).join(chosen, "text_key").select("text_key", "text").dropDuplicates(["text_key"])
    sets = stored(_measured(again, shingle_words, keep=[], full=True), "candidate-sets")

    links = stored(_confirmed(_leader_searches(shared, block), sets, percent, miss), "leader-links")
    roots = connected_components(links)
    searches = stored(_open_searches(shared, roots, block), "open-buckets")
    searches = stored(_promising(searches, sets, percent, miss), "promising-sets")
    more = stored(_confirmed(searches, sets, percent, miss), "bucket-links")
    roots = connected_components(links.unionAll(more))

    members = marked.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    members = members.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = members.join(lowest, "root").select("node", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return marked.join(groups, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
