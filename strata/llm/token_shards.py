"""Writes token sequences in shuffled training order to shards with a fixed stride.

A keyed Feistel permutation gives every sequence its place in the training
order. The permuted numbers are spread evenly, so equal ranges of them make
shards of nearly equal size without a counting pass. Each range is sorted and
written by one task; records have one length, so a reader can seek to any step
and go on from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import shared_folder
from strata.llm.tokens import document_ids, load_encoding

#: Sequences are numbered below this: so many per partition, for up to a hundred million partitions.
NUMBERS, PER_PARTITION = 10**18, 10**10

#: Bits of each half of the permuted numbers; both halves together cover NUMBERS.
HALF_BITS = 30

#: A record's fields before its tokens: position in the shard, first doc_id and where that starts, 5 digits each.
FIELDS, DIGITS, DIGIT_BITS = 3, 5, 13

#: Ends each record; no token id has a byte like that in its upper half.
MARK = "\xff\xff"


def _feistel(numbers: np.ndarray, key: int) -> np.ndarray:
    mask = np.uint64((1 << HALF_BITS) - 1)
    left, right = numbers >> np.uint64(HALF_BITS), numbers & mask
    with np.errstate(over="ignore"):
        for turn in range(6):
            mixed = (right + np.uint64((key * 6 + turn + 1) % (1 << 63))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
    return (left << np.uint64(HALF_BITS)) | right


def permuted(numbers: np.ndarray, key: int, size: int = NUMBERS) -> np.ndarray:
    """A keyed permutation of range(size): results outside are permuted again until they fall inside."""
    out = _feistel(numbers.astype(np.uint64), key)
    while (outside := out >= size).any():
        out[outside] = _feistel(out[outside], key)
    return out


@dataclass(frozen=True)
class TokenShards:
    """A folder of shards; ``length`` tokens of two bytes in each record."""

    path: str
    length: int

    @property
    def stride(self) -> int:
        """Bytes from one record to the next; the tokens start ``header`` bytes in."""
        return self.header + 2 * self.length + len(MARK)

    @property
    def header(self) -> int:
        return 2 * FIELDS * DIGITS


def write_token_shards(docs: DataFrame, tokenizer_file: str, length: int = 1024, key: int = 1, end_id: int = 0, path: str | None = None) -> TokenShards:
    """Tokenises docs (doc_id an integer, text), cuts sequences and writes them in permuted order.

    Each document is its ids followed by end_id; null texts are empty. A
    partition's documents follow each other without gaps, and its last sequence
    is filled up with end_id. There is one shard for each shuffle partition of
    the session. ``path`` is a new folder; by default one in the shared folder.
    A null doc_id is stored as -1.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = TokenShards(path or f"{shared_folder(spark)}/token-shards-{uuid4().hex}", length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_file)
        number = TaskContext.get().partitionId() * PER_PARTITION
        rest = np.empty(0, "<u2")
        owners = np.empty((0, 2), np.int64)  # document and place of each token that is left

        def batch_of(ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            order = permuted(np.arange(number, number + len(first), dtype=np.uint64), key).astype(np.int64)
            number += len(first)
            arrays = [pa.array(order), pa.array(first[:, 0]), pa.array(first[:, 1]), pa.array([r.tobytes() for r in ids.reshape(-1, length)], pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, names=["place", "doc_id", "start", "tokens"])

        for batch in batches:
            names = [-1 if d is None else d for d in batch.column(0).to_pylist()]
            for at in range(0, len(names), 512):
                pieces = [document_ids(encoding, t.as_py(), end_id, "<u2") for t in batch.column(1)[at : at + 512]]
                ends = np.cumsum([len(rest), *map(len, pieces)])
                ids = np.concatenate([rest, *pieces])
                full = len(ids) // length * length
                heads = np.arange(0, full + 1, length)
                owner = np.searchsorted(ends, heads, side="right")
                first = np.empty((len(heads), 2), np.int64)
                for k, (head, own) in enumerate(zip(heads, owner)):
                    if own == 0:
                        first[k] = owners[0]
                    elif own <= len(pieces):
                        first[k] = names[at + own - 1], head - ends[own - 1]
                yield batch_of(ids[:full], first[:-1])
                rest, owners = ids[full:], first[-1:]
        if len(rest):
            yield batch_of(np.concatenate([rest, np.full(length - len(rest), end_id, "<u2")]), owners)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            fields = np.column_stack([np.arange(position, position + len(batch)), batch.column(0).to_numpy(), batch.column(1).to_numpy()]) + 1
            digits = (fields[:, :, None] >> (DIGIT_BITS * np.arange(DIGITS))) & ((1 << DIGIT_BITS) - 1)
            heads = digits.astype("<u2").reshape(len(batch), -1)
            position += len(batch)
            yield pa.RecordBatch.from_arrays([pa.array([h.tobytes() + t.as_py() for h, t in zip(heads, batch.column(2))], pa.binary())], names=["record"])

    sequences = docs.select("doc_id", "text").mapInArrow(cut, "place long, doc_id long, start long, tokens binary")
    shard = F.least(F.floor(F.col("place") / (NUMBERS / shards)), F.lit(shards - 1)).cast("int")
    ordered = sequences.repartitionById(shards, shard).sortWithinPartitions("place").select("doc_id", "start", "tokens")
    written = ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    written.write.option("lineSep", MARK).option("encoding", "ISO-8859-1").text(target.path)
    return target


def read_token_shards(spark: SparkSession, shards: TokenShards) -> DataFrame:
    """slot, shard, position, doc_id, start and tokens of every sequence.

    ``slot`` is the place in the whole training order, from 0 without gaps;
    ``position`` times the stride is where the record begins in its shard.
    ``doc_id`` and ``start`` tell which document the first token comes from.
    """
    lines = spark.read.option("lineSep", MARK).option("encoding", "ISO-8859-1").text(shards.path)
    shard = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")

    def fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.as_py() for r in batch.column(1)]
            digits = np.frombuffer(b"".join(r[: shards.header] for r in rows), "<u2").reshape(-1, FIELDS, DIGITS).astype(np.int64)
            values = (digits << (DIGIT_BITS * np.arange(DIGITS))).sum(axis=2) - 1
            arrays = [batch.column(0), *(pa.array(values[:, k]) for k in range(FIELDS)), pa.array([r[shards.header :] for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["shard", "position", "doc_id", "start", "tokens"])

    found = lines.select(shard.alias("shard"), F.col("value").cast("binary")).mapInArrow(fields, "shard int, position long, doc_id long, start long, tokens binary")
    sizes = lines.groupBy(shard.alias("shard")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("shard", before.alias("before"))
    return found.join(F.broadcast(offsets), "shard").select((F.col("before") + F.col("position")).alias("slot"), *found.columns)
