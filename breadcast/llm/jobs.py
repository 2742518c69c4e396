"""Corpus jobs: each takes a folder of Parquet tables and returns its operator's full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.llm import (
    filter_audit, language_id, near_duplicates, packing, piece_codec, repeated_passages, similar_vectors, token_counts, token_files,
    toxicity,
)
from breadcast.llm.pieces import tokenizer_path
from breadcast.session import job_folder


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """The quarter of the documents that classifiers never learn from, to measure them on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language and its probability for every document, learned from the labels of those not held out."""
    docs = read_table(spark, tables, "documents")
    network = language_id.learn(docs.where(~held_out()))
    found = language_id.predict(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = toxicity.learn(docs, labels.where(~held_out()))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"))


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document to SentencePiece ids and decodes them again; digests of ids and text."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = piece_codec.encode_texts(read_table(spark, tables, "documents").select("doc_id", "text"), model)
    decoded = piece_codec.decode_ids(encoded, model)
    return decoded.select(
        "doc_id",
        F.size("ids").alias("n_pieces"),
        F.xxhash64("ids").alias("ids_hash"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Writes every document's token ids as memory-mappable files and reads back where each one lies."""
    folder = job_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), folder, tokenizer_path("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Component of every document among those at least 85% alike in their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), n_words=3, percent=85)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 20 words or more that stand earlier."""
    cut = repeated_passages.remove_repeated(read_table(spark, tables, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and component of every embedding among those with a cosine of 0.95 or more."""
    return similar_vectors.similar_vectors(read_table(spark, tables, "embeddings"))


def document_token_counts(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def filter_orders(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove from each source at every step of every order, and each filter's total share."""
    return filter_audit.audit_filters(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
