"""The corpus operators applied to whole tables, each with the settings used in production.

Every function takes ``(spark, source_dir)``, where the folder holds one Parquet
file per table.
"""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (balanced_mix, embedding_dedup, line_labelling, merkle, neighbour_forest, segmentation,
                            sharding, simhash, substring_dedup, token_counts, toxicity, url_filter, vector_codes)
from marketlake.llm.common import stored

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]
TOKEN_LIMIT = 512


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str) -> Column:
    """Documents whose labels no training sees, so that a model can be measured on them."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return _table(spark, source_dir, "labels").filter(~held_out("doc_id"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the training mix takes from each document, repeats counted."""
    mix = balanced_mix.mix_to_targets(_table(spark, source_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length and repetition figures of each document, and whether its lines are mostly content."""
    docs = _table(spark, source_dir, "documents")
    judged = line_labelling.judge_lines(docs, line_labelling.train(docs, training_labels(spark, source_dir)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"),
                         "content_words")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which web pages the URL rules allow, followed over redirects and canonical links."""
    pages = _table(spark, source_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_pages(pages, rules, url_filter.page_links(pages)).withColumnRenamed("id", "page_id")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle=3, distance=2)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def sampled_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of each document into vocabulary pieces."""
    docs = _table(spark, source_dir, "documents")
    return segmentation.encode_samples(docs, tokenizer_file("piece_bpe_32k.model"), k=2).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of near copies of each embedding, and the one vector kept of each group."""
    found = embedding_dedup.link_vectors(_table(spark, source_dir, "embeddings"), min_cosine=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each document is toxic, from a model trained on the labels that are not held out."""
    scored = toxicity.score_documents(_table(spark, source_dir, "documents"), training_labels(spark, source_dir),
                                      threshold=0.7)
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds the context of a small model."""
    counted = token_counts.count_tokens(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words left of each document once passages of earlier documents are gone, with a digest of them."""
    cut = substring_dedup.remove_repeats(_table(spark, source_dir, "documents"), window=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place of each document, the shards being of near equal size."""
    placed = sharding.assign_shards(_table(spark, source_dir, "documents"), shards=8)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def manifest_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place in the dataset's Merkle manifest, and whether the copy received proves to be the same.

    As a drill, every third document is received with its capitals lower-cased,
    which the proofs have to notice.
    """
    docs = _table(spark, source_dir, "documents")

    def digest(text: Column) -> Column:
        return merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    altered = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    proofs = merkle.prove_rows(docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("part"), digest(F.col("text")).alias("leaf"),
        F.when(altered, digest(lowered)).otherwise(digest(F.col("text"))).alias("received")))
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                         F.sha2(F.concat_ws("", "proof"), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight bytes for each embedding, and what they lose of it, also summed by label."""
    embeddings = _table(spark, source_dir, "embeddings")
    books = vector_codes.train_codebooks(embeddings)
    coded = stored(vector_codes.encode_vectors(embeddings, books, keep=["label"]), "codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    found = neighbour_forest.nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
