"""From raw documents to sampled token sequences, in five stages.

Each stage is written as Parquet and read again by the next, so a lost executor
costs no more than the stage at work.

Every stage but the last returns the columns that it got. Null and empty texts
pass the toxicity stage, count as copies of each other in the next, and stay as
they are in the rest; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import balanced_mix, segmentation, simhash, substring_dedup, toxicity
from marketlake.llm.common import stored
from marketlake.llm.queries import tokenizer_file, training_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, training_labels(spark, sf_dir), threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents have."""
    return substring_dedup.without_repeats(docs, window=13)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return balanced_mix.mixed_documents(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of each text."""
    return segmentation.encode_samples(docs, tokenizer_file("piece_bpe_32k.model"), k=2).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
