"""Scores texts with context-tree weighting over bytes.

A byte is eight binary decisions. For each decision, every context of up to
``DEPTH`` preceding bytes has a Krichevsky-Trofimov estimate, and the estimates
of all depths are mixed with the weights that the training text gives them.
Contexts need a fixed number of occurrences, so the model grows with the corpus.
It is a table of grams, a byte with the bytes before it, dealt out by the two
nearest of these: each part holds whole branches of the tree, and only the top
of the tree is put together in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Ends a text; it also stands before the first word.
END = b"\n"

#: Bytes of context. With the byte that follows they fit into one integer.
DEPTH = 6

#: Bytes whose grams are handled at a time.
BLOCK = 1 << 22

#: log-gamma of n + 1/2 and of n + 1 for small n.
_SMALL = 4096


def normalised(text: bytes | None) -> bytes:
    """Words in lower case (ASCII letters only), each followed by a space or, the last one, by the end."""
    return b" ".join((text or b"").lower().split()) + END


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by eight."""
    y = x + 8
    shift = sum(np.log(x + k) for k in range(8))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


_TABLES = {add: _log_gamma(np.arange(_SMALL) + add) for add in (0.5, 1.0)}


def _log_gamma_of(count: np.ndarray, add: float) -> np.ndarray:
    out = _TABLES[add][np.minimum(count, _SMALL - 1).astype(np.int64)]
    large = count >= _SMALL
    out[large] = _log_gamma(count[large] + add)
    return out


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma_of(zeros, 0.5) + _log_gamma_of(ones, 0.5) - _log_gamma_of(zeros + ones, 1.0) - np.log(np.pi)


def _weigh(counts: tuple, rest: tuple, longer: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Weighted log probability, share of the own estimate, that estimate, and the one for contexts not kept.

    counts and rest are zeros and ones in a context and in its longer contexts
    that aren't kept, longer the weighted log probability of those that are.
    """
    own = _log_kt(*counts)
    weighted = np.where(inner, np.logaddexp(own, longer + _log_kt(*rest)) - np.log(2), own)
    share = np.where(inner, np.exp(own - np.log(2) - weighted), 1.0)
    return weighted, share, *((ones + 0.5) / (zeros + ones + 1) for zeros, ones in (counts, rest))


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts its gram and the number of its text.

    The nearest byte before it is the highest in the gram, the byte itself the
    lowest. Ends stand before each text.
    """
    flat = np.frombuffer(b"".join(END * DEPTH + t for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    keys = flat.astype(np.int64)
    for back in range(1, DEPTH + 1):
        keys[back:] |= flat[:-back].astype(np.int64) << 8 * (DEPTH + 1 - back)
    return keys[np.arange(len(owner)) + DEPTH * (owner + 1)], owner


class GramTable:
    """Values of grams in hash tables; grams that lose their place in one go to the next, smaller one."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        factors = np.random.default_rng(DEPTH)
        while len(keys):
            factor = factors.integers(1 << 62, 1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            shift = np.uint64(63 - len(keys).bit_length())
            place = keys.view(np.uint64) * factor >> shift
            table, found = np.full(1 << 64 - int(shift), -1), np.zeros(1 << 64 - int(shift), np.float32)
            table[place], found[place] = keys, values
            self.levels.append((factor, shift, table, found))
            lost = table[place] != keys
            keys, values = keys[lost], values[lost]

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each gram, 0 if it has none, and the places of those without."""
        out, left = np.zeros(len(keys), np.float32), np.arange(len(keys))
        for factor, shift, table, found in self.levels:
            wanted = keys[left]
            place = wanted.view(np.uint64) * factor >> shift
            hit = table[place] == wanted
            out[left[hit]] = found[place[hit]]
            left = left[~hit]
        return out, left


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Normalised texts, about BLOCK bytes at a time, and the place of the first."""
    begin, size, block = 0, 0, []
    for text in texts:
        block.append(normalised(text.as_py()))
        size += len(block[-1])
        if size >= BLOCK:
            yield begin, block
            begin, size, block = begin + len(block), 0, []
    if block:
        yield begin, block


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[begins], np.add.reduceat(times[order], begins) if len(begins) else times


class Branches:
    """The tree from contexts of two bytes on, for sorted grams that hold all of some such contexts."""

    def __init__(self, keys: np.ndarray, trained: np.ndarray, min_count: int) -> None:
        self.keys, self.trained = keys, trained
        self.kept = {DEPTH + 1: np.zeros(len(keys), bool)}
        self.inner, self.order, self.nodes = {}, {}, {}
        for d in range(DEPTH, 1, -1):
            context = keys >> 8 * (DEPTH + 1 - d)
            begins = np.flatnonzero(np.diff(context, prepend=-1))
            sizes = np.diff(begins, append=len(keys))
            self.kept[d] = np.repeat(np.add.reduceat(trained, begins) >= min_count, sizes)
            self.inner[d] = np.repeat(np.logical_or.reduceat(self.kept[d + 1], begins), sizes)
            nodes = context << 8 | keys & 255
            self.order[d] = np.argsort(nodes, kind="stable")
            self.nodes[d] = nodes[self.order[d]]

    def level(self, bit: int) -> dict[int, tuple[np.ndarray, ...]]:
        """For one binary decision and each depth: node of each gram, a gram of each node, and what _weigh returns."""
        one = (self.keys >> 7 - bit & 1).astype(bool)
        zeros, ones = np.where(one, 0, self.trained), np.where(one, self.trained, 0)
        found: dict[int, tuple[np.ndarray, ...]] = {}
        for d in range(DEPTH, 1, -1):
            new = np.diff(self.nodes[d] >> 8 - bit, prepend=-1) != 0
            node, some = np.empty(len(new), np.int64), self.order[d][new]
            node[self.order[d]] = np.cumsum(new) - 1
            loose = ~self.kept[d + 1]
            counts, rest = (tuple(np.bincount(node, n * part, len(some)) for n in (zeros, ones)) for part in (1, loose))
            longer = np.zeros(len(some))
            if d < DEPTH:
                _, child, weighted, *_ = found[d + 1]
                longer = np.bincount(node[child], weighted * self.kept[d + 1][child], len(some))
            found[d] = node, some, *_weigh(counts, rest, longer, self.inner[d][some])
        return found

    def sums(self) -> tuple[np.ndarray, ...]:
        """What the top needs, by nearest byte: counts, counts outside kept contexts, weighted log probabilities."""
        nearest = self.keys >> 8 * DEPTH << 8
        trained, loose = (np.bincount(nearest | self.keys & 255, self.trained * part, 1 << 16) for part in (1, ~self.kept[2]))
        below = np.zeros(1 << 16)
        for bit in range(8):
            _, some, weighted, *_ = self.level(bit)[2]
            below += np.bincount(nearest[some] | _node(self.keys[some], bit), weighted * self.kept[2][some], 1 << 16)
        return trained, loose, below

    def log10(self, top: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram."""
        total = np.zeros(len(self.keys))
        for bit in range(8):
            settled, unsettled, rest = top[:, self.keys >> 8 * DEPTH, _node(self.keys, bit)]
            found = self.level(bit)
            for d in range(2, DEPTH + 1):
                node, _, _, share, estimate, leftover = found[d]
                share = np.where(self.kept[d], share[node], 0)
                settled = settled + unsettled * share * estimate[node]
                unsettled = unsettled * (1 - share)
                rest = np.where(self.kept[d], leftover[node], rest)
            one = np.clip(settled + unsettled * rest, 1e-12, 1 - 1e-12)
            total += np.log10(np.where(self.keys >> 7 - bit & 1, one, 1 - one))
        return total


def _node(keys: np.ndarray, bit: int) -> np.ndarray:
    """Number of a binary decision among the 255 of a byte."""
    return 1 << bit | (keys & 255) >> 8 - bit


def tree_top(trained: np.ndarray, loose: np.ndarray, below: np.ndarray, min_count: int) -> np.ndarray:
    """Mixture of the two shortest contexts by nearest byte and decision: settled part, open share, rest estimate."""
    trained, loose, below = (a.reshape(256, 256) for a in (trained, loose, below))
    kept = trained.sum(axis=1, keepdims=True) >= min_count
    inner = (trained - loose).sum(axis=1, keepdims=True) > 0
    top = np.zeros((3, 256, 256))
    for bit in range(8):
        here = slice(1 << bit, 2 << bit)
        counts, rest = (tuple(np.moveaxis(a.reshape(256, 1 << bit, 2, -1).sum(axis=3), 2, 0)) for a in (trained, loose))
        weighted, share, estimate, leftover = _weigh(counts, rest, below[:, here], inner)
        all_counts, others = (tuple((n * part).sum(axis=0) for n in counts) for part in (1, ~kept))
        _, root_share, root_estimate, root_leftover = _weigh(all_counts, others, (weighted * kept).sum(axis=0), kept.any())
        share = np.where(kept, share, 0)
        top[0, :, here] = root_share * root_estimate + (1 - root_share) * share * estimate
        top[1, :, here] = (1 - root_share) * (1 - share)
        top[2, :, here] = np.where(kept, leftover, root_leftover)
    return top


def gram_scores(texts: DataFrame, min_count: int) -> DataFrame:
    """(gram, asked, log10): each gram to score, how often it occurs, and the log10 probability of its last byte.

    texts has a binary column and its use: 1 for texts to score, 2 for texts to
    learn from, 3 for both. A context is kept if at least ``min_count`` learned
    bytes follow it.
    """
    spark = texts.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def packed(keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        shard = (keys >> 8 * DEPTH - 6) * 40503 % 65521 % shards  # by the two nearest bytes
        order = np.argsort(shard, kind="stable")
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(part):
                steps = np.diff(keys[part], prepend=0)
                rows.append((int(shard[part[0]]), *(zstandard.compress(a.tobytes(), 1) for a in (steps, times[part]))))
        columns = list(zip(*rows)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], names=["shard", "keys", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Grams with the use of their text in the two lowest bits."""
        keys, times = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            uses = batch.column(1).to_numpy(zero_copy_only=False)
            for begin, texts in _blocks(batch.column(0)):
                found, owner = grams(texts)
                found, n = np.unique(found << 2 | uses[begin + owner], return_counts=True)
                keys, times = _summed(np.concatenate([keys, found]), np.concatenate([times, n]))
                if len(keys) > BLOCK:
                    yield packed(keys, times)
                    keys, times = keys[:0], times[:0]
        yield packed(keys, times)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with about a million grams each; a context of two bytes is never divided."""
        parts = [[np.frombuffer(zstandard.decompress(c[row].as_py()), np.int64) for c in b.columns[1:]] for b in batches for row in range(len(b))]
        if not parts:
            return
        tagged, times = _summed(np.concatenate([np.cumsum(k) for k, _ in parts]), np.concatenate([t for _, t in parts]))
        keys, place = np.unique(tagged >> 2, return_inverse=True)
        trained, asked = (np.bincount(place, times * (tagged & use > 0), len(keys)).astype(np.int64) for use in (2, 1))
        begins = np.flatnonzero(np.diff(keys >> 8 * (DEPTH - 1), prepend=-1))
        cuts = [*begins[np.flatnonzero(np.diff(begins >> 20, prepend=-1))], len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            yield pa.RecordBatch.from_arrays([pa.array([c[a:b].tobytes()], pa.binary()) for c in (keys, trained, asked)], names=["keys", "trained", "asked"])

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Branches, np.ndarray]]:
        for batch in batches:
            for row in range(len(batch)):
                keys, trained, asked = (np.frombuffer(c[row].as_py(), np.int64) for c in batch.columns)
                yield Branches(keys, trained, min_count), asked

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, 1 << 16))
        for part, _ in branches(batches):
            total += part.sums()
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], names=["place", "trained", "loose", "below"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, asked in branches(batches):
            wanted = asked > 0
            columns = part.keys[wanted], asked[wanted], part.log10(top.value)[wanted].astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "asked", "log10"])

    sent = texts.mapInArrow(count, "shard int, keys binary, times binary").repartition(shards, "shard")
    counted = stored(sent.mapInArrow(merge, "keys binary, trained binary, asked binary"), "gram-counts")
    sums = counted.mapInArrow(summarise, "place long, trained double, loose double, below double").groupBy("place")
    sums = sums.agg(*[F.sum(c).alias(c) for c in ("trained", "loose", "below")]).toArrow()
    whole = np.zeros((3, 1 << 16))
    whole[:, sums["place"].to_numpy()] = [sums[c].to_numpy() for c in ("trained", "loose", "below")]
    top = spark.sparkContext.broadcast(tree_top(*whole, min_count))
    return stored(counted.mapInArrow(score, "gram long, asked long, log10 float"), "gram-scores")


def _frequent(scores: DataFrame, most: int) -> int:
    """The lowest count that at most ``most`` grams reach."""
    sizes = scores.groupBy(F.least("asked", F.lit(1 << 16)).alias("asked")).count().toArrow()
    asked, number = sizes["asked"].to_numpy(), sizes["count"].to_numpy()
    order = np.argsort(-asked)
    fits = np.cumsum(number[order]) <= most
    return int(asked[order][fits][-1]) if fits.any() else 1 << 62


def score_texts(docs: DataFrame, training: DataFrame | Column, head_share: float = 1e-6, min_count: int = 4, head_grams: int = 1 << 20) -> DataFrame:
    """One row per row of docs: n_tokens, n_known, train_tokens, base_score, score and bits per byte.

    ``training`` is another frame of texts or a condition that chooses some of
    docs, which are then read once for both uses. Frames have ``doc_id`` and ``text``. Tokens are words in lower case and
    one end per text; null texts have the end only. ``score`` is the log10
    probability of the tokens, spelled out, under the context tree;
    ``base_score`` that of a smoothed word frequency. Frequent words, at most
    1 / head_share, are sent to every task; all others are joined. So are the
    probabilities of bytes in their contexts, but for the ``head_grams`` most
    frequent. Contexts count from ``min_count`` occurrences on.
    """
    text = F.col("text").cast("binary").alias("text")
    if isinstance(training, Column):
        learned = docs.where(training).select(text)
        used = docs.select(text, F.when(training, 3).otherwise(1).alias("use"))
    else:
        learned = training.select(text)
        used = docs.select(text, F.lit(1).alias("use")).unionAll(learned.withColumn("use", F.lit(2)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch.column(0):
                seen.update((text.as_py() or b"").lower().split())
            seen[END] += len(batch)
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "times"])

    words = stored(learned.mapInArrow(count, "word binary, times long").where("times > 0").groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    size = words.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    frequent = F.col("times") >= max(head_share * size.total, 1)
    head = {bytes(r.word): float(np.log10(r.times + 1)) for r in words.where(frequent).collect()}
    scores = gram_scores(used, min_count)
    often = F.col("asked") >= _frequent(scores, head_grams)
    common = scores.where(often).select("gram", "log10").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast((common["gram"].to_numpy(), common["log10"].to_numpy(), head))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_bytes long, score double, gain double, known long, rare array<binary>, open array<bigint>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, log10, frequent_words = sent.value
        table = GramTable(keys, log10)
        for batch in batches:
            for begin, texts in _blocks(batch.column(1)):
                rows = []
                for text in texts:
                    tokens = [*text.split(), END]
                    gains = [frequent_words.get(t) for t in tokens]
                    hits = [g for g in gains if g is not None]
                    rows.append((len(tokens), len(text), sum(hits), len(hits), [t for t, g in zip(tokens, gains) if g is None]))
                n, size, gain, known, rare = zip(*rows)
                found, owner = grams(texts)
                log10, rest = table(found)
                score = np.bincount(owner, log10, len(texts))
                found, owner = found[rest], owner[rest]
                ends = np.cumsum(np.bincount(owner, minlength=len(texts)), dtype=np.int32)
                left = pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), pa.array(found))
                columns = [batch.column(0)[begin : begin + len(texts)], pa.array(n, pa.int64()), pa.array(size, pa.int64()), pa.array(score, pa.float64()), pa.array(gain, pa.float64()), pa.array(known, pa.int64()), pa.array(rare, pa.list_(pa.binary())), left]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_bytes", "score", "gain", "known", "rare", "open"])

    measured = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(measure, schema)
    measured = stored(measured.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = measured.select("row", F.explode("rare").alias("word")).join(words.where(~frequent), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("times") + 1)).alias("rare_gain"), F.count("*").alias("rare_known"))
    late = measured.select("row", F.explode("open").alias("gram")).join(scores.where(~often), "gram")
    late = late.groupBy("row").agg(F.sum("log10").alias("late_score"))
    score = F.col("score") + F.coalesce("late_score", F.lit(0.0))
    base = F.col("gain") + F.coalesce("rare_gain", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(size.total + size.distinct + 1))
    return measured.join(rare, "row", "left").join(late, "row", "left").select(
        *["doc_id", "n_tokens"],
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size.total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
        (-score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
