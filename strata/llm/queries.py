"""The operators applied to whole tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chats import format_chats, read_chats
from strata.llm.clustering import cluster_vectors
from strata.llm.contamination import contamination_report
from strata.llm.context_tree import score_texts
from strata.llm.minhash import minhash_duplicates
from strata.llm.packing import pack
from strata.llm.personal import find_personal_data
from strata.llm.quality import quality_report
from strata.llm.runs import without_runs
from strata.llm.simhash import near_duplicates
from strata.llm.substrings import without_repeats
from strata.llm.token_shards import read_token_shards, write_token_shards
from strata.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack(_table(spark, root, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    base = ("email", "ip", "card", "phone")
    found = _table(spark, root, "documents").select("doc_id", find_personal_data("text").alias("found"))

    def of(kind: str) -> Column:
        return F.filter("found", lambda s: s.kind == kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and whether it is worth keeping."""
    return quality_report(_table(spark, root, "documents")).select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    found = near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many words of them."""
    found = contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10)
    return found.select(
        *["doc_id", "n_words", "n_hit"],
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = fit_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier passages of 20 words or more, and a digest of the rest."""
    kept = without_repeats(_table(spark, root, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token shards in training order; where each sequence lies, and its checksum."""
    shards = write_token_shards(_table(spark, root, "documents"), tokenizer_path())
    found = read_token_shards(spark, shards)
    return found.select(
        *["slot", "shard", "doc_id", "start"],
        (F.col("position") * shards.stride).alias("byte_offset"),
        F.crc32("tokens").alias("tokens_crc32"),
    )


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted prefix tree."""
    chats = read_chats(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model learned from six sevenths of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)


def resembling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share at least 80 % of their word pairs, and which one of each group stays."""
    return minhash_duplicates(_table(spark, root, "documents"), shingle_words=2, percent=80)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: how many, the one with most periods, and digests."""
    found = without_runs(docs, least=24, times=3)

    def better(a: Column, b: Column) -> Column:
        return b.isNull() | (a.length * b.period > b.length * a.period)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    strongest = F.reduce("runs", none, lambda best, r: F.when(better(r, best), r).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("top", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def embedding_clusters(spark: SparkSession, root: str, size: int = 64, clusters: int = 8, rounds: int = 10) -> DataFrame:
    """Clusters of the embeddings by k-means over components in steps of 1/1024.

    Vectors of another size, or with a null or non-finite component, are left
    out. The first centroids are the vectors whose ids have the lowest hashes.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, root, "embeddings").where((F.size("embedding") == size) & finite)
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"))
    seeds = vectors.orderBy(F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters)
    assigned, centroids = cluster_vectors(vectors, [r.vector for r in seeds.select("vector").collect()], rounds)
    digests = [(c, ",".join(map(str, values))) for c, values in enumerate(centroids)]
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.join(spark.createDataFrame(digests, "cluster int, components string"), "cluster")
    inertia = assigned.agg(F.sum("distance").alias("inertia"))
    described = totals.crossJoin(inertia).withColumn("centroid_sha256", F.sha2("components", 256))
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
