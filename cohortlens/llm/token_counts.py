"""Token counts of texts, kept in a digest cache so that no text is encoded twice.

A text is known by the SHA-256 of its UTF-8 bytes and a tokenizer by the SHA-256
of its model file.  Stored counts are found by a join on both digests; only the
distinct texts without a stored count are encoded, and their counts are appended
to the cache for later runs.

The one normalisation before the digest is that a NULL text counts as the empty
text: tokenizers see case, spaces and composed characters, so anything stronger
could join texts whose counts differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.storage import folder_exists

#: Texts given to the tokenizer at once; it bounds the ids held in a Python worker.
TEXTS_PER_CALL = 64

CACHE_SCHEMA = "text_digest binary, tokenizer string, n_tokens long"


def counter(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """Token counts of texts by the tokenizer in ``model``, without added or special tokens."""
    if kind == "json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]


def _encode_counts(kind: str, model: bytes, tokenizer: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in batches:
            count = count or counter(kind, model)
            counts: list[int] = []
            for at in range(0, batch.num_rows, TEXTS_PER_CALL):
                counts += count(batch.column("text").slice(at, TEXTS_PER_CALL).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_digest"), pa.array([tokenizer] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["text_digest", "tokenizer", "n_tokens"],
            )

    return run


def count_tokens(documents: DataFrame, tokenizer_file: str, cache_folder: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row's whole text, in the order of no column.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece, read on the driver.  ``cache_folder``
    holds the stored counts and need not exist yet.

    NULL and empty texts have 0 bytes.  Repeated rows, repeated ids and NULL ids
    stay as rows of their own, each with the count of its own text.  Other
    columns are ignored, whatever their names.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    tokenizer = hashlib.sha256(model).hexdigest()
    kind = tokenizer_file.rpartition(".")[2]

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_digest", F.unhex(F.sha2("text", 256)))
    digests = texts.select("doc_id", "text_digest", F.octet_length("text").cast("long").alias("n_bytes"))

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_folder).where(F.col("tokenizer") == tokenizer)
        return rows.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One row stands for all copies of a text, so only ids and digests are grouped, not texts.
    misses = digests.groupBy("text_digest").agg(F.min("doc_id").alias("doc_id"))
    if folder_exists(spark, cache_folder):
        misses = misses.join(stored(), "text_digest", "left_anti")
    chosen = misses.select(F.col("text_digest").alias("missing"), F.col("doc_id").alias("chosen_id"))
    to_encode = texts.join(
        chosen.hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_digest") == F.col("missing")),
    )
    (
        to_encode.select("text_digest", "text")
        .mapInArrow(_encode_counts(kind, model, tokenizer), CACHE_SCHEMA)
        .dropDuplicates(["text_digest"])  # rows that repeat with their id
        .write.mode("append")
        .parquet(cache_folder)
    )
    return digests.join(stored(), "text_digest").select("doc_id", "n_bytes", "n_tokens")
