"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables)`` and works on all documents that the stage before it kept.
Its result is written as Parquet and read again, so a lost executor costs one stage at most.  All but
the last return the columns of ``documents``; extra columns are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadcast.llm import language_id, near_duplicates, packing, repeated_passages, toxicity
from breadcast.llm.jobs import read_table
from breadcast.llm.pieces import tokenizer_path
from breadcast.session import job_folder

#: A document whose language is less certain than this is not kept.
LEAST_LANGUAGE_SCORE = 0.5
#: A document that is toxic with at least this probability is not kept.
REJECTED_TOXICITY = 0.5


def _rows(docs: DataFrame) -> DataFrame:
    """What operators read of ``docs``, with the whole row set aside so that no column of it is replaced."""
    return docs.select("doc_id", "text", F.struct("*").alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents in a language that the labels of ``docs`` name; without any label, all stay."""
    network = language_id.learn(docs)
    if not network.languages:
        return docs
    found = language_id.predict(_rows(docs), network)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("_row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that are not likely toxic, by the labels of the table ``labels``; without any usable label, all stay."""
    model = toxicity.learn(docs, read_table(spark, tables, "labels"))
    return toxicity.score(_rows(docs), model).where(F.col("score") < REJECTED_TOXICITY).select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: five-word shingles, 80% alike."""
    copies = near_duplicates.near_duplicates(docs.select("doc_id", "text")).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages of 20 words or more that an earlier document holds; texts without any stay as they are."""
    cut = repeated_passages.remove_repeated(_rows(docs)).withColumn(
        "_text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    )
    changed = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cut.select([changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    folder, docs = job_folder(spark, "corpus"), read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
