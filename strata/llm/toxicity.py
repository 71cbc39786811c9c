"""Finds toxic passages as maximal scoring segments of word log-odds.

Labelled documents give every word a log-odds weight, which a Dirichlet prior
shrinks towards zero the rarer the word is. Every word also costs a little, so
segments end where toxic words do. One linear scan finds every maximal segment of a document, and
extreme-value statistics tell how likely its best segments are in clean text of
the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ASCII letters become lower case, other ASCII characters but digits become spaces.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

#: What every word takes from a segment, whatever its log-odds.
GAP = 0.25

#: Weight of the prior of a word, in documents.
PSEUDO = 2.0


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class ToxicModel:
    """Weights of all words that were learned, the share of toxic documents and the decay rate of chance scores."""

    weights: dict[bytes, float]
    prior: float
    decay: float


def toxic_segments(words: list[bytes], weights: dict[bytes, float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in one pass over the words.

    Each candidate keeps the running total before and after it; a new one joins
    earlier ones where that raises the score, as in the Ruzzo-Tompa algorithm.
    A link to the nearest earlier segment with a lower total before it skips
    those that can't be joined, so the time grows with the number of words.
    """
    open_segments: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, link
    gain, seen = 0.0, 0
    for at, word in enumerate(words):
        if (weight := weights.get(word)) is None:
            continue
        if weight <= 0:
            gain += weight
            seen += 1
            continue
        before = gain - gap * (at - seen)
        start, end, after = at, at + 1, before + weight
        k = len(open_segments) - 1
        while k >= 0:
            if open_segments[k][2] >= before:
                k = open_segments[k][4]
            elif open_segments[k][3] < after:
                start, _, before, _, link = open_segments[k]
                del open_segments[k:]
                k = link
            else:
                break
        open_segments.append((start, end, before, after, k))
        gain += weight
        seen += 1
    return [(s, e, after - before) for s, e, before, after, _ in open_segments]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 200_000, pseudo: float = PSEUDO) -> ToxicModel:
    """Learns from the documents that labels names.

    labels has doc_id and toxic (0 or 1); rows with nulls are ignored, and a
    repeated doc_id counts as toxic if any of its rows does. One documented
    bound keeps the model small: at most ``max_labels`` labelled documents,
    chosen by hash. Every word in them gets a weight. Odds count the documents
    that hold a word, each distinct text once, and ``pseudo`` more that are
    toxic as often as all documents.
    """
    rated = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    copies = docs.select("doc_id", F.xxhash64("text").alias("copy")).join(rated, "doc_id").groupBy("copy")
    rated = copies.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).drop("copy")
    rated = rated.orderBy(F.xxhash64("doc_id")).limit(max_labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic > 0].update(set(words_of(text.as_py() or b"")))
                seen[toxic > 0][b""] += 1  # documents
            rows = [(w, seen[1][w], seen[0][w]) for w in seen[0].keys() | seen[1].keys()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.binary(), pa.int64(), pa.int64()))], names=["word", "toxic", "clean"])

    known = docs.join(F.broadcast(rated), "doc_id").select(F.col("text").cast("binary"), "toxic")
    counts = known.mapInArrow(count, "word binary, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.persist()
    is_word = F.length("word") > 0
    documents = counts.where(~is_word).first()
    if not documents or not documents.toxic or not documents.clean:
        counts.unpersist()
        return ToxicModel({}, 0.0, 1.0)

    found = counts.where(is_word).toArrow()
    counts.unpersist()
    toxic, clean = (found[c].to_numpy().astype(float) for c in ("toxic", "clean"))
    prior = documents.toxic / (documents.toxic + documents.clean)
    weights = np.log((toxic + pseudo * prior) / (clean + pseudo * (1 - prior))) - math.log(prior / (1 - prior)) - GAP
    chance = clean + pseudo * (1 - prior)
    return ToxicModel(dict(zip(found["word"].to_pylist(), weights.tolist())), prior, _decay(weights, chance / chance.sum()))


def _decay(scores: np.ndarray, chance: np.ndarray) -> float:
    """The rate at which high segment scores become rare in clean text.

    It is the positive root of E[exp(rate * score)] = 1 over clean words.
    """
    if not (scores > 0).any():
        return 1.0
    low, high = 0.0, 50.0
    for _ in range(50):
        rate = (low + high) / 2
        mean = float(chance @ np.exp(np.minimum(rate * scores, 600)))
        low, high = (rate, high) if mean < 1 else (low, rate)
    return max(low, 1e-3)


def toxicity_score(segments: list[tuple[int, int, float]], n_words: int, model: ToxicModel) -> float:
    """Probability that a document with these segments is toxic.

    The chance that clean text of this length reaches the best score follows an
    extreme-value distribution; further segments above chance add to the best.
    """
    if not segments:
        return model.prior * 0.5
    chance_level = math.log(max(n_words, 2)) / model.decay
    ranked = sorted((s for _, _, s in segments), reverse=True)
    total = ranked[0] + sum(max(0.0, s - chance_level) for s in ranked[1:])
    by_chance = -math.expm1(-n_words * math.exp(-model.decay * total))
    return model.prior / (model.prior + (1 - model.prior) * by_chance)


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """doc_id, ``score`` from 0 to 1 and the toxic ``passages`` for every row of docs.

    Passages are (start, end, score) in words. Null, empty and unsuspicious
    texts score below the share of toxic documents.
    """
    passage = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])
    fields = {"doc_id": docs.schema["doc_id"].dataType, "score": T.DoubleType(), "passages": T.ArrayType(passage)}
    schema = T.StructType([T.StructField(*f) for f in fields.items()])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, passages = [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or b"")
                found = toxic_segments(words, model.weights)
                scores.append(toxicity_score(found, len(words), model))
                passages.append([{"start": s, "end": e, "score": x} for s, e, x in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, kind)], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)
