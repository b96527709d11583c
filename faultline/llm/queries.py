"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (
    exact_dedup, hard_negatives, length_buckets, licence_scan, main_text, ngram_join, phrase_index, repeat_removal,
    sentencepiece_codec, toxicity, url_filter, vector_codes,
)
from faultline.llm.storage import sized, stored

# Verdicts by host and start of the path.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
# A document counts as toxic from this score on.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stands for its text."""
    return exact_dedup.find_copies(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES).drop("score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of all ids is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    classifier = toxicity.fit(toxicity.labelled_texts(docs, labels, learn=~held_out))
    return toxicity.score(docs.select("doc_id", "text"), classifier).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return licence_scan.find_licences(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of the default SentencePiece vocabulary."""
    return sentencepiece_codec.encode(_table(spark, data_dir, "documents"), sentencepiece_codec.Codec.from_file())


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every document repeats passages of the benchmark."""
    return phrase_index.find_contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components and numbers of links of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"), size=4, percent=85, count_links=True)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once strings of 200 bytes that occur twice or more are gone."""
    return repeat_removal.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negatives_of_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh first gets the next label, as a wrong label would be."""
    vectors = _table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), anchors=F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its tokens."""
    pieces = length_buckets.pack(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, with its error, that of its label, and a digest of the codebooks."""
    whole = vector_codes.whole_vectors(_table(spark, data_dir, "embeddings"))
    books = vector_codes.fit(whole)
    codes = stored(vector_codes.encode(whole, books), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return codes.join(sized(stored(by_label, "label-errors")), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
