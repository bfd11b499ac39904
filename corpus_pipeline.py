"""The corpus pipeline: from raw documents to packed token ids.

``STAGES`` lists the stages in order.  Each function takes (spark, docs, folder of
input tables) and returns a DataFrame; ``run`` writes every stage's result and reads
it back for the next one, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.config import read_input
from tillcraft.llm import mixing, quality, simhash, suffixes, tokens
from tillcraft.llm.batches import written


def keep_sound_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return simhash.first_of_each_component(docs, shingle_words=4, max_bits=4)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings of 50 bytes that earlier documents have too.

    A cut can split a character; what remains of it is dropped, like replacement
    characters that stand for such remains already.  Documents of which nothing is
    left go.
    """
    cut = suffixes.remove_repeats(docs, window=50)
    text = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\ufffd"), F.lit(""))
    return (cut.withColumn("text", text).where("text != ''").withColumn("n_chars", F.length("text").cast("bigint"))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that sources have their target shares, in random order."""
    return mixing.mix(docs).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of every document."""
    encoded = tokens.encode(docs, tokens.read_vocabulary())
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_sound_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_input(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, data_dir), f"corpus-stage-{number}")
    return docs
