"""Training-data pipeline: quality, language, near duplicates, packing.

Every stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last one returns packed pieces. Rows
without doc_id cannot be told apart by the stages that decide per document;
they are left out at the first stage. Rows that repeat a doc_id with the same
text are one document, of which one row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import language, packing, quality, sketches
from pricetide.session import staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    columns = docs.columns
    labels = quality.training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.score_texts(docs.where("doc_id IS NOT NULL").withColumnRenamed("score", "score_before"),
                                 quality.fit_on_labels(docs, labels))
    kept = scored.where(F.col("score") >= quality.REJECT_BELOW).drop("score").withColumnRenamed("score_before", "score")
    return kept.select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is known with some certainty."""
    texts = language.document_evidence(docs)
    found = language.identify(texts, *language.fit_letters(texts))
    return docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares at least 80 % of its five-word phrases."""
    found = staged(sketches.near_duplicates(docs, words=5, percent=80), "near-duplicates")
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    once = docs.join(found.where("NOT kept").select("doc_id").union(repeated), "doc_id", "left_anti")
    several = docs.join(found.where("kept").select("doc_id").join(repeated, "doc_id"), "doc_id", "left_semi")
    return once.unionByName(several.dropDuplicates(["doc_id"])).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 tokens."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
