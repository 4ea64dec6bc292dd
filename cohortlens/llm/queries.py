"""Corpus jobs on a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    byte_bpe,
    decontamination,
    filter_audit,
    infilling,
    licences,
    near_duplicates,
    personal_data,
    repeated_lines,
    token_counts,
    toxicity,
)
from cohortlens.llm.storage import read_table, run_folder

#: Texts with more tokens than this do not fit the context of the model they are meant for.
CONTEXT_TOKENS = 4096


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the quarter of documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it overflows the context; the cache starts empty."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"), run_folder(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks_file = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks_file)
    digests = encoded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = byte_bpe.decode(digests, ranks_file)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with the places of the main ones."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return decontamination.contained_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str, documents: DataFrame) -> toxicity.Model:
    return toxicity.train(documents, read_table(spark, folder, "labels").where(~held_out()))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was kept from the model."""
    documents = read_table(spark, folder, "documents")
    scores = toxicity.score_documents(documents, toxicity_model(spark, folder, documents))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted")
    )


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and a list of the personal data found in every document."""
    documents = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(documents, personal_data.learn_selector(documents))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("strict", 256).alias("base_sha256"), "spans"
    )


def repeated_lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses because an earlier one holds them, and a digest of the rest."""
    documents, state = read_table(spark, folder, "documents"), run_folder(spark, "line-index")
    repeated_lines.add_documents(documents, state)
    cleaned = repeated_lines.without_repeated_lines(documents, state)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def infilling_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The form and cuts of every document's infilling, and digests of the output and of the text restored from it."""
    made = infilling.with_infilling(read_table(spark, folder, "documents"))
    restored = infilling.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def filter_audit_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes per source, at every step of every order."""
    return filter_audit.audit_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
