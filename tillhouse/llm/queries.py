"""Queries that run each operator on a corpus: a directory of `documents`, `labels` and `embeddings` Parquet tables.

Texts and token ids are reported as digests, so that runs can be compared without copying the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from tillhouse.llm.embeddings import group_similar_vectors
from tillhouse.llm.languages import LanguageModel
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.minhash import OddSketches, group_near_duplicates
from tillhouse.llm.packing import split_into_chunks, assign_bucket_positions
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality_model import QualityModel
from tillhouse.llm.quality_rules import apply_rules
from tillhouse.llm.sharding import assign_shards, shard_of
from tillhouse.llm.tasks import utf8
from tillhouse.llm.tokens import decode, encode
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.sources.scratch import materialise

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SHARD_COUNT = 24
QUALITY_THRESHOLD = 0.3


def read_corpus(
    spark: SparkSession, location: str, table: str = "documents"
) -> DataFrame:
    """Read one Parquet table from a corpus."""
    return spark.read.parquet(f"{location}/{table}.parquet")


def token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.read(MULTILINGUAL_VOCABULARY)
    return decode(encode(read_corpus(spark, location), vocabulary), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each vector's near-duplicate group, linking vectors with a cosine similarity of at least 0.9."""
    grouped = group_similar_vectors(read_corpus(spark, location, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    docs = read_corpus(spark, location).select("doc_id", "text")
    model = QualityModel.fit(
        docs, read_corpus(spark, location, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    detail_cols = ["n_passages", "key_passage", "key_attention"]
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *detail_cols
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's shard and slot under equal weights, and its shard if one more shard were added."""
    records = read_corpus(spark, location).select(
        "doc_id",
        (length(utf8()).cast("long") + 8).alias("size"),
        crc32(utf8()).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialise(records), [1] * SHARD_COUNT, ties=["text_crc32", "size"]
    )
    rebalanced_shard = shard_of("doc_id", [1] * (SHARD_COUNT + 1)).alias("grown_shard")
    return sharded.select(
        *records.columns, lit("key").alias("law"), "shard", "slot", rebalanced_shard
    )


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate group, linking those that share at least 80% of their four-word shingles."""
    grouped = group_near_duplicates(
        read_corpus(spark, location), OddSketches(shingle_words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 1 of an earlier line."""
    cleaned = remove_repeated_lines(read_corpus(spark, location))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select(
        "doc_id", "n_lines", n_removed, "removed_lines", col("clean_text").alias("text")
    )


def sequence_layout(spark: SparkSession, location: str) -> DataFrame:
    """Return the source document and token range of each training sequence."""
    sequences = assign_bucket_positions(
        training_pieces(read_corpus(spark, location)).drop("token_ids")
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
        "position",
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise documents with the training vocabulary and split them into chunks, each with a checksum."""
    chunks = split_into_chunks(
        encode(docs, Vocabulary.read(TRAINING_VOCABULARY)), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Identify each document's languages with a model trained without the 20% holdout set."""
    docs = read_corpus(spark, location)
    predictions = LanguageModel.fit(docs.filter(~_is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return whether each document passes the quality rules, along with the underlying metrics."""
    results = apply_rules(read_corpus(spark, location).select("doc_id", "text"))
    return results.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's spans of repeated 200-byte substrings, their total size and a digest of the kept bytes."""
    return remove_repeated_passages(read_corpus(spark, location)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "repeated_spans",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
