"""One function per query over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeeds.llm import (collocations, curve_search, html_text, near_copies, packing, pieces,
                           pivot_search, pseudonyms, quality, recurrent_lm, secrets, url_filters)
from lakefeeds.session import materialize

GOOD = 0.3

# Sites and sections known to be wanted or unwanted.
URL_RULES = [url_filters.Rule("com", "/", "allow"),
             url_filters.Rule("example.com", "/en/", "block"),
             url_filters.Rule("www.example.com", "/en/", "allow"),
             url_filters.Rule("net", "/es/", "block"),
             url_filters.Rule("net", "/fr/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold of a row by the checksum of its id; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def piece_model() -> bytes:
    """The 32k-piece vocabulary of the folder that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded into SentencePiece ids and decoded again, as digests."""
    coded = pieces.round_trip(_table(spark, tables_dir, "documents"), piece_model())
    return coded.select(
        "doc_id", (F.length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.col("covered").alias("covered_bytes"))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit on the labelled documents outside every fifth fold, which is held out."""
    return quality.fit(materialize(quality.labelled(documents, labels, fold("doc_id", 5) != 0)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with the fold kept out of training marked."""
    documents = _table(spark, tables_dir, "documents")
    model = quality_model(documents, _table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                              model.score(quality.statistics("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the named patterns, and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    counts = [F.size(secrets.of_kind(kind)).cast("long").alias(f"n_{kind}")
              for kind in secrets.KINDS]
    live = F.filter("secrets", lambda s: s["verdict"] == "live")
    return found.select(
        "doc_id", *counts,
        F.sha2(secrets.listed(secrets.of_kind(*secrets.KINDS)).cast("binary"), 256)
        .alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"), F.size(live).alias("n_live"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of 512 to 8,192 ids."""
    counted = pieces.count_pieces(_table(spark, tables_dir, "documents"), piece_model())
    return packing.pack_documents(counted)


def private_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses under pseudonyms.

    PSEUDONYM_KEY must hold the secret key.
    """
    found = pseudonyms.pseudonymize(_table(spark, tables_dir, "documents"), os.environ["PSEUDONYM_KEY"])
    counts = [(F.size("kinds") - F.size(F.array_remove("kinds", kind))).alias(f"n_{kind}")
              for kind in pseudonyms.PATTERNS]
    return found.select("doc_id", "text", *counts)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by Euclidean distance."""
    return curve_search.nearest(_table(spark, tables_dir, "embeddings"),
                                F.col("vec_id") % 100 == 0, k=10)


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, in whole numbers."""
    return pivot_search.largest_products(_table(spark, tables_dir, "embeddings"),
                                         F.col("vec_id") % 50 == 0, k=5)


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_copies.join_texts(_table(spark, tables_dir, "documents")).select(
        "doc_id", "class_id", "n_links")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a recurrent model and word frequencies.

    Every tenth fold is held out of training.
    """
    part = F.floor(fold("doc_id", 150) / 10)
    return recurrent_lm.score_documents(_table(spark, tables_dir, "documents"),
                                        fold("doc_id", 10) == 0, part)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every web page, by rules and by path templates."""
    urls = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(urls, URL_RULES).drop("url")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
