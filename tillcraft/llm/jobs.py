"""One function for each job on the corpus tables: (spark, folder of input tables) -> result.

Each applies an operator with its production settings to a whole table and returns
small result columns: ids, counts, verdicts and digests of texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcraft.config import read_input
from tillcraft.llm import (aliases, centroids, forest, lexical, mixing, passages, quality, sharding, simhash, suffixes, tokens,
                           toxicity)

MODEL_CONTEXT = 2048


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: token count, digest of the ids, digest of the decoded text."""
    vocabulary = tokens.read_vocabulary()
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    encoded = tokens.encode(documents, vocabulary).drop("text")
    return (tokens.decode(encoded, vocabulary)
            .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return (quality.judge(documents)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "class_distance", "word_distance"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits a model's context."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    counted = tokens.token_budget(documents, tokens.read_vocabulary(), MODEL_CONTEXT)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > MODEL_CONTEXT).alias("over_limit"), "n_chars_within")


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    documents = read_input(spark, data_dir, "documents")
    return (simhash.near_duplicates(documents, shingle_words=4, max_bits=4)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def remove_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without word passages that occur earlier."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return (passages.remove_repeats(documents, window=20)
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")))


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur in earlier ones."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return (suffixes.remove_repeats(documents, window=50)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return forest.nearest(embeddings, F.col("vec_id") % 50 == 0, k=5)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return aliases.judge(read_input(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out fifth."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_input(spark, data_dir, "labels").where(~toxicity.is_held_out())
    return (toxicity.score(documents, toxicity.fit_on_sample(documents, labels))
            .select("doc_id", toxicity.is_held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in the proportions of a training mix, repeated and shuffled."""
    return mixing.mix(read_input(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum, and its shard after one more is added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = (read_input(spark, data_dir, "documents")
                 .select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")))
    return (sharding.assign(documents, shards=24)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match the words of each benchmark item best."""
    return lexical.rank(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"), k=50)


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector, with the sums of squared distances and a digest of the centroid."""
    members, middles = centroids.cluster(read_input(spark, data_dir, "embeddings"))
    digests = spark.createDataFrame([(number, hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest())
                                     for number, middle in enumerate(middles.tolist())], "cluster int, centroid_sha256 string")
    # One row for each cluster.
    sums = (members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
            .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))).join(digests, "cluster"))
    return (members.join(F.broadcast(sums), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
