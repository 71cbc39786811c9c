"""Finds benchmark passages in documents with a prefix-filtered set join.

Each benchmark window is known by its shingles. A document that holds the window
holds every one of them, so it is enough to look for the rarest: documents join
on that shingle alone, positions that leave no room for the window are dropped,
and what remains is compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: What lies between words: every ASCII character but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words of a shingle; windows with fewer words are one shingle.
SHINGLE = 3

#: Windows that are sent to all executors at a time. More are looked up in further passes.
WINDOWS_PER_PASS = 100_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def benchmark_words(text: Column | str) -> Column:
    """Words in lower case; letters outside ASCII keep their case. Null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _shingles(words: Column, size: int) -> Column:
    """Hashes of every run of size words, none where there are fewer."""
    at = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), at)).otherwise(
        F.array().cast("array<bigint>")
    )


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the items with their rarest shingle: window, items, size, shingle, place.

    Rarity counts the items that hold a shingle; between equals the one with
    more letters comes first.
    """
    items = benchmark.select("item_id", benchmark_words("text").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    cut = items.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at") + 1, F.lit(window)).alias("window")
    )
    windows = stored(
        cut.groupBy("window").agg(F.collect_set("item_id").alias("items")).withColumn("size", F.least(F.lit(SHINGLE), F.size("window"))),
        "benchmark-windows",
    )
    found = reduce(
        DataFrame.unionAll,
        [windows.where(F.col("size") == k).select("*", F.posexplode(_shingles(F.col("window"), k)).alias("place", "shingle")) for k in range(1, SHINGLE + 1)],
    )
    held = found.select("shingle", F.explode_outer("items").alias("item")).groupBy("shingle").agg(F.count_distinct("item").alias("held"))
    letters = F.length(F.array_join(F.slice("window", F.col("place") + 1, F.col("size")), ""))
    order = F.struct("held", (-letters).alias("letters"), "shingle", "place")
    rarest = found.join(held, "shingle").groupBy("window", "items", "size").agg(F.min(order).alias("first"))
    return rarest.select("window", "items", "size", "first.shingle", "first.place")


def text_key(text: Column | str) -> list[Column]:
    """Two hashes that stand for a text in joins."""
    return [F.xxhash64(text).alias("__text_a"), F.hash(text).alias("__text_b")]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For every distinct text that holds a benchmark window: its key, ``n_hit`` words inside, ``items``.

    Only the text of docs is used. Items shorter than the window count as one
    window; items without words never occur. A null item_id still marks words,
    but isn't listed.
    """
    windows = stored(benchmark_windows(benchmark, window), "benchmark-prefixes")
    sizes = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}
    words = docs.select(*text_key("text"), benchmark_words("text").alias("words"))
    keys = ["__text_a", "__text_b"]
    start = F.col("position") - F.col("place")
    passes = []
    for size, count in sizes.items():
        shingled = words.select(*keys, "words", _shingles(F.col("words"), size).alias("shingles"))
        # Outer, because the filter that a plain explode implies would split each text once per word.
        placed = shingled.select(*keys, "words", F.posexplode_outer("shingles").alias("position", "shingle"))
        parts = -(-count // WINDOWS_PER_PASS)
        for part in range(parts):
            some = windows.where((F.col("size") == size) & (F.pmod(F.xxhash64("window"), F.lit(parts)) == part)).drop("size")
            room = (start >= 0) & (start + F.size("window") <= F.size("words"))
            same = F.when(room, F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
            passes.append(
                placed.join(F.broadcast(some), "shingle")
                .where(same)
                .select(*keys, F.struct(start.alias("start"), (start + F.size("window")).alias("end")).alias("span"), "items")
            )
    if not passes:
        return words.limit(0).select(*keys, F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    hits = reduce(DataFrame.unionAll, passes).groupBy(*keys).agg(F.sort_array(F.collect_set("span")).alias("spans"), F.collect_set("items").alias("items"))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(
        "spans",
        nothing,
        lambda done, s: F.struct(
            F.greatest(done.end, s.end).alias("end"),
            (done.words + F.greatest(s.end - F.greatest(done.end, s.start), F.lit(0))).alias("words"),
        ),
    )
    names = F.array_sort(F.array_distinct(F.transform(F.flatten("items"), lambda i: i.cast("string"))))
    return stored(hits.select(*keys, covered.words.alias("n_hit"), names.alias("items")), "benchmark-hits")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit and the sorted item ids found, for each row of docs."""
    found = benchmark_hits(docs, benchmark, window)
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    counted = docs.select("doc_id", n_words.cast("long").alias("n_words"), *text_key("text"))
    joined = counted.join(found, ["__text_a", "__text_b"], "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of docs that hold no benchmark window, columns unchanged."""
    found = benchmark_hits(docs, benchmark, window)
    a, b = text_key(docs["text"])
    return docs.join(found, (a == found["__text_a"]) & (b == found["__text_b"]), "left_anti")
