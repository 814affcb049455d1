"""The operators of this package over the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm import (
    byte_pairs,
    exact_dedup,
    language_model,
    packing,
    phrases,
    piece_lattice,
    quality_rules,
    sharding,
    simhash,
    token_lengths,
    whitening,
)
from haulage.llm.scratch import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and groups of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of rules learned from the labels."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, _table(spark, folder, "labels")))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text by a model of four fifths of the documents; a tenth of those sets its weights."""
    digest = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return language_model.score_texts(_table(spark, folder, "documents"), digest % 5 == 1, F.floor(digest / 5) % 10 == 0)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of each source for every context limit."""
    histogram = token_lengths.length_histogram(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], ["source"])
    return token_lengths.limit_totals(stored(histogram), ["source"])


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of the documents by consistent hashing of their ids."""
    return sharding.shard_documents(_table(spark, folder, "documents"), 8)


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every text by the 32k SentencePiece vocabulary, checked by decoding them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return piece_lattice.encode_documents(_table(spark, folder, "documents"), model.read())


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding; a deviation beyond a long is NULL."""
    whitened = whitening.whiten(_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's ids by the 50k byte-level vocabulary, and of what they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
