"""Prepare a document corpus for language-model training.

Four stages, each written as Parquet and read again as the next one's input:
documents of poor quality go, one document of each class of near copies stays,
live secrets are blanked out, and the remaining texts are packed into training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakefeeds.llm import near_copies, packing, pieces, quality, queries, secrets
from lakefeeds.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts."""
    model = queries.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(quality.statistics("text")) >= queries.GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.keep_one(docs)


def safe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live secrets blanked out of their texts."""
    return secrets.redact_live(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All texts packed into training sequences of several permitted lengths."""
    return packing.pack_documents(pieces.count_pieces(docs, queries.piece_model()))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("secret scans", safe_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
