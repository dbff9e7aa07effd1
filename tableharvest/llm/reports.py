"""The corpus jobs over a folder of Parquet tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest.llm import (
    contamination, jaccard, language, mixing, neighbours, ngrams, passages, prefixes, quality, secrets, tokens, vectors)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(of: int) -> Column:
    """The part of a fixed split into ``of`` parts that a document belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, data_dir, "documents")
    counted = docs.select("doc_id", tokens.token_counts("text", path).alias("n"))
    return counted.select("doc_id", "n.*", (F.col("n.n_tokens") > 1024).alias("over_limit"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the pattern matches, and all spans."""
    docs = _table(spark, data_dir, "documents")
    ratio = secrets.fit(secrets.samples(docs))
    found = docs.select("doc_id", secrets.secret_spans("text", ratio).alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("found", lambda x: x["kind"] != "random")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"), number("random"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    labels = quality.sample_labels(_table(spark, data_dir, "labels").where(_fold(5) != 0))
    model = quality.fit(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in reordered parts."""
    return contamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of the sources weighted by the square root of their size."""
    return mixing.mix(_table(spark, data_dir, "documents").select("doc_id", "source"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents with nine tenths of their three-word shingles in common."""
    return jaccard.similar_texts(_table(spark, data_dir, "documents"), size=3, percent=90)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of all embedding vectors with a cosine of at least 0.9."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the runs of up to five words of all documents predict each document."""
    return ngrams.backoff_scores(_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least fifty words that a document shares with an earlier one."""
    return passages.shared_passages(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    every = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(every, every.where("vec_id % 20 = 0"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of common beginnings, with a digest of the conversations that end at each node."""
    ended = prefixes.members(turns, conversations)
    digests = prefixes.id_digests(ended)
    return prefixes.prefix_tree(ended).join(digests, "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
