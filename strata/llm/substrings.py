"""Removes passages that already occurred earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. Tasks first
settle repeats among their own documents, so a window that is everywhere reaches
the shuffle once per task; the rest meet by hash and all but the first
occurrence are marked. Marked windows of a document merge into the longest
intervals, and the words inside are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Odd base of the polynomial hash modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Text whose windows are compared before they are sent.
BLOCK_BYTES = 1 << 23

_LAST = (1 << 62) - 1
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, by doubling."""
    out = np.ones(max(count, 1), np.uint64)
    done, step = 1, np.uint64(base)
    while done < count:
        size = min(done, count - done)
        out[done : done + size] = out[:size] * step
        step, done = step * step, done + size
    return out


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Hash of every run of ``window`` words; equal runs have equal hashes wherever they stand."""
    count = len(words) - window + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    text = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    with np.errstate(over="ignore"):
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[text] * _powers(BASE, len(text)), out=sums[1:])
        hashes = (sums[ends[window - 1 :]] - sums[starts[:count]]) * _powers(INVERSE, len(text))[starts[:count]]
        hashes ^= hashes >> np.uint64(32)
        return hashes * np.uint64(BASE)


def _marks(doc: np.ndarray, version: np.ndarray, start: np.ndarray, shards: int) -> pa.RecordBatch:
    """Windows to remove, one row per shard of documents: documents, how many windows each has, their starts."""
    shard = ((doc.astype(np.uint64) * np.uint64(BASE) ^ version.astype(np.uint64)) >> np.uint64(24)) % np.uint64(shards)
    order = np.lexsort((version, doc, shard))
    shard, doc, version, start = shard[order], doc[order], version[order], start[order].astype("<u4")
    rows = []
    for part in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(shard)) + 1):
        if len(part):
            own = slice(part[0], part[-1] + 1)
            d, v = doc[own], version[own]
            begins = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (v[1:] != v[:-1])]))
            sizes = np.diff(begins, append=len(d)).astype("<u4")
            rows.append((int(shard[own][0]), d[begins].tobytes(), v[begins].tobytes(), sizes.tobytes(), start[own].tobytes()))
    columns = list(zip(*rows)) or [[]] * 5
    arrays = [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])]
    return pa.RecordBatch.from_arrays(arrays, names=["shard", "doc", "version", "sizes", "starts"])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, version, starts) of each document of the shards in one partition."""
    found: dict[tuple[int, int], list[bytes]] = {}
    for batch in batches:
        for row in range(len(batch)):
            doc, version, sizes, starts = (np.frombuffer(c[row].as_py(), t) for c, t in zip(batch.columns[1:], ("<i8", "<i4", "<u4", "<u4")))
            for d, v, end, size in zip(doc.tolist(), version.tolist(), np.cumsum(sizes).tolist(), sizes.tolist()):
                found.setdefault((d, v), []).append(starts[end - size : end].tobytes())
    keys = list(found)
    arrays = [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int32()), pa.array([b"".join(found.pop(k)) for k in keys], pa.binary())]
    yield pa.RecordBatch.from_arrays(arrays, names=["doc", "version", "starts"])


def _packed(values: np.ndarray, kind: str) -> bytes:
    """Rising numbers as compressed steps."""
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).astype(kind).tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), kind), dtype=np.int64)


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of documents with about BLOCK_BYTES of text."""
    block = np.cumsum(sizes) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
    yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc, version, starts) of windows whose words also start earlier, one row per document.

    docs has doc, version and text.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Window hashes by shard; repeats within a block are settled here and travel with an empty hash."""
        for batch in batches:
            order = np.lexsort((batch.column(1).to_numpy(), batch.column(0).to_numpy()))
            sizes = np.array([len(batch.column(2)[int(k)].as_py() or b"") for k in order])
            for block in _blocks(sizes):
                chosen = order[block]
                doc, version = (batch.column(k).to_numpy()[chosen] for k in (0, 1))
                hashes = [window_hashes((batch.column(2)[int(k)].as_py() or b"").split(), window) for k in chosen]
                first = np.cumsum([0, *map(len, hashes)])
                flat = np.concatenate(hashes)
                by_hash = np.argsort(flat, kind="stable")
                same = np.zeros(len(flat), bool)
                same[1:] = flat[by_hash[1:]] == flat[by_hash[:-1]]
                firsts, again = np.flatnonzero(~same), np.flatnonzero(same)
                later, origin = by_hash[again], by_hash[firsts[np.searchsorted(firsts, again) - 1]]
                row, source = (np.searchsorted(first, at, side="right") - 1 for at in (later, origin))
                copied = (doc[row] == doc[source]) & (version[row] == version[source]) & (later - first[row] == origin - first[source])
                later, lead = np.sort(later[~copied]), np.sort(by_hash[firsts])  # the same row twice is no repeat
                shard = ((flat[lead] >> np.uint64(40)) % np.uint64(shards)).astype(np.int32)
                by_shard = np.argsort(shard, kind="stable")
                parts = np.split(lead[by_shard], np.searchsorted(shard[by_shard], np.arange(1, shards)))
                owners = _packed(doc, "<i8"), version.astype("<i4").tobytes(), _packed(first, "<u4")
                rows = [(s, *owners, _packed(part, "<u4"), flat[part].tobytes()) for s, part in enumerate(parts) if len(part)]
                if len(later):
                    rows.append((int(doc[0] % shards), *owners, _packed(later, "<u4"), b""))
                columns = list(zip(*rows)) or [[]] * 6
                names = ["shard", "doc", "version", "first", "at", "hash"]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=names)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for row in range(len(batch)):
                _, doc, version, first, at, hashes = (c[row].as_py() for c in batch.columns)
                first, at = _unpacked(first, "<u4"), _unpacked(at, "<u4")
                owner = np.searchsorted(first, at, side="right") - 1
                place = _unpacked(doc, "<i8")[owner], np.frombuffer(version, "<i4")[owner], (at - first[owner]).astype(np.uint32)
                if hashes:
                    parts.append((np.frombuffer(hashes, "<u8"), *place))
                else:
                    yield _marks(*place, shards)
        if parts:
            columns = [list(c) for c in zip(*parts)]
            parts.clear()
            hashes, doc, version, start = (np.concatenate(columns.pop(0)) for _ in range(4))
            order = np.lexsort((start, version, doc, hashes))
            hashes = hashes[order]
            begins = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            lead = order[np.flatnonzero(begins)][np.cumsum(begins) - 1]
            del hashes, begins
            later = order[(doc[order] != doc[lead]) | (version[order] != version[lead]) | (start[order] != start[lead])]
            yield _marks(doc[later], version[later], start[later], shards)

    sent = docs.mapInArrow(scan, "shard int, doc binary, version binary, first binary, at binary, hash binary")
    marks = sent.repartition(shards, "shard").mapInArrow(settle, "shard int, doc binary, version binary, sizes binary, starts binary")
    return marks.repartition(shards, "shard").mapInArrow(_by_document, "doc long, version int, starts binary")


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """doc_id, ``n_words``, ``n_removed`` and the ``kept`` text for every row of docs.

    A word goes if it lies in a window of ``window`` words whose sequence also
    starts earlier: in a document with a smaller doc_id, or before it in the
    same one. Kept words are joined by single spaces. doc_id is an integer; null
    counts as the largest. Rows equal in doc_id and text are one document and
    share its result; rows that only share the doc_id are ordered by a hash of
    their texts.
    """
    keyed = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        F.hash("text").alias("version"),
        F.col("text").cast("binary").alias("text"),
    )
    marks = repeated_windows(keyed.select("doc", "version", "text"), window)
    joined = keyed.join(marks, ["doc", "version"], "left").select("doc_id", "text", "starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                gone = 0
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int32)
                    begins = np.unique(np.frombuffer(starts.as_py(), "<u4"))
                    change[begins] += 1
                    change[begins + window] -= 1
                    stays = np.cumsum(change[:-1]) == 0
                    gone = len(words) - int(stays.sum())
                    kept = [words[k] for k in np.flatnonzero(stays)]
                rows.append((len(words), gone, b" ".join(kept if gone else words).decode()))
            columns = list(zip(*rows)) or [[]] * 3
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
