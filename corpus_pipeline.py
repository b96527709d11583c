"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, data folder), works on all that the stage before it kept, and is written
before the next one begins, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import exact_dedup, ngram_join, phrase_index, sentencepiece_codec, toxicity
from faultline.llm.queries import TOXIC_SCORE
from faultline.llm.storage import sized, stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is among ``dropped``; rows without an id stay."""
    return docs.join(sized(stored(dropped.select("doc_id").distinct(), "dropped")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxic limit, by a classifier fitted on the labelled ones."""
    classifier = toxicity.fit(toxicity.labelled_texts(docs, _table(spark, data_dir, "labels")))
    scored = toxicity.score(docs.select(F.struct("*").alias("row"), "text"), classifier)
    return scored.filter(F.col("score") < TOXIC_SCORE).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id; of repeated rows, one."""
    copies = stored(exact_dedup.find_copies(docs), "copies")
    named = docs.withColumn("text_sha256", F.sha2(exact_dedup.fold_case(F.col("text")), 256))
    rows = copies.groupBy("doc_id", "text_sha256", "kept").agg(F.count("*").alias("times"))
    marked = stored(rows.filter("NOT kept OR times > 1").withColumnRenamed("text_sha256", "sha")
                    .withColumnRenamed("doc_id", "id"), "copies-marked")
    same = named["doc_id"].eqNullSafe(marked["id"]) & (named["text_sha256"] == marked["sha"])
    once = named.join(sized(marked.select("id", "sha")), same, "left_anti").select(docs.columns)
    repeated = marked.filter("kept")
    if not repeated.limit(1).count():
        return once
    again = named.join(sized(repeated.select("id", "sha")), same, "left_semi")
    return once.union(again.dropDuplicates(["doc_id", "text_sha256"]).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares most five-word shingles."""
    groups = ngram_join.similar_documents(docs, size=5, percent=80)
    return _without(docs, groups.filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return _without(docs, phrase_index.find_contaminated(docs, _table(spark, data_dir, "benchmark")).filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return sentencepiece_codec.encode(docs, sentencepiece_codec.Codec.from_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = _table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
