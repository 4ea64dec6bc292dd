"""Test items that occur inside documents, found by MinHash and verified exactly.

Texts are compared as sets of five-word shingles; a document contains an item
when it holds at least a given share of the item's shingles.  Under one random
order of all shingles, an item's first shingle is in a document with exactly that
probability, so a few such minima per item find every document that contains it
with near certainty, however long the document is.  (Comparing minima with
minima would not: the minimum of a 20,000-word document is in a 50-word item once
in hundreds of draws.)

Items of fewer than five words are one shingle as a whole, and documents get further
shingles of just the lengths that such items have.  Sizes are compared while the minima are
joined: a document is only tried on items that are small enough for it to contain.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written

SHINGLE_WORDS = 5
#: The share of an item's shingles that a document must hold.
CONTAINMENT = 0.8
#: Chance of missing a document that contains just that share.
MISS_CHANCE = 1e-6
#: Up to this many minima (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_MINIMA = 500_000


def split_words(texts: DataFrame) -> DataFrame:
    """Replaces ``text`` by its ``words``; case and punctuation don't count."""
    others = [name for name in texts.columns if name != "text"]
    return texts.select(*others, F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "").alias("words"))


def _runs(length: int) -> Column:
    """Hashes of all runs of so many words."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size("words") - length), lambda at: F.xxhash64(*(F.get("words", at + step) for step in range(length)))
    )
    return F.when(F.size("words") >= length, runs).otherwise(F.array().cast("array<bigint>"))


def with_shingles(texts: DataFrame, short: Sequence[int] = ()) -> DataFrame:
    """Replaces ``text`` by ``shingles``: hashes of all runs of five words, and of all runs of each length in ``short``.

    Filters on the result, and a plain ``explode`` of it, would be pushed below and
    split the text again for every word; ``explode_outer`` is not.
    """
    others = [name for name in texts.columns if name != "text"]
    runs = [_runs(length) for length in (SHINGLE_WORDS, *short)]
    return split_words(texts).select(*others, (F.concat(*runs) if short else runs[0]).alias("shingles"))


def item_shingles(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """``item_id, shingles`` of all items, and the lengths of those under five words."""
    words = split_words(items.select("item_id", "text"))
    lengths = words.select(F.size("words").alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct()
    short = sorted(row.n for row in lengths.collect())
    whole = _runs(SHINGLE_WORDS)
    for length in short:
        whole = F.when(F.size("words") == length, _runs(length)).otherwise(whole)
    return words.select("item_id", F.array_distinct(whole).alias("shingles")), short


def item_minima(items: DataFrame, containment: float, miss_chance: float) -> DataFrame:
    """``item_id, item_size, shingle``: each item's first shingle under each of the random orders."""
    orders = max(1, math.ceil(math.log(miss_chance) / math.log(1 - containment))) if containment < 1 else 1
    minima = F.array(
        *(F.array_min(F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(k)), s.alias("s"))))["s"] for k in range(orders))
    )
    return items.select("item_id", "item_size", F.explode_outer(F.array_distinct(minima)).alias("shingle"))


def items_in_texts(documents: DataFrame, items: DataFrame, containment: float, miss_chance: float) -> DataFrame:
    """``doc_id, text_key, item_id, containment`` for every row and item that it contains; repeated rows repeat."""
    items, short = item_shingles(items)
    items = items.withColumn("item_size", F.size("shingles")).withColumn("item_key", F.xxhash64("item_id", "shingles"))
    minima = item_minima(items.drop("item_id").withColumnRenamed("item_key", "item_id"), containment, miss_chance)
    if minima.count() <= BROADCAST_MINIMA:
        minima = F.broadcast(minima)

    texts = documents.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    candidates = (
        with_shingles(texts, short)
        .withColumn("doc_size", F.size("shingles"))  # before the explode, or every row would carry the array
        .select("doc_id", "text_key", "doc_size", F.explode_outer("shingles").alias("shingle"))
        .join(minima, "shingle")
        .where(F.col("doc_size") >= F.lit(containment) * F.col("item_size"))
        .select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), F.col("item_id").alias("item_key"))
        .distinct()
    )
    # Only documents with a candidate are read again for the exact comparison.
    same_row = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return (
        with_shingles(texts.join(candidates.hint("shuffle_hash"), same_row).select("doc_id", "text_key", "item_key", "text"), short)
        .withColumnRenamed("shingles", "doc_shingles")
        .join(items, "item_key")
        .withColumn("containment", F.size(F.array_intersect("shingles", "doc_shingles")) / F.col("item_size"))
        .where(F.col("containment") >= containment)
        .select("doc_id", "text_key", "item_id", "containment")
    )


def contained_items(
    documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT, miss_chance: float = MISS_CHANCE
) -> DataFrame:
    """``doc_id, item_id, containment``: every item that a document contains, once.

    ``items`` has ``item_id, text``.  An item under five words is contained where all of
    its words stand in a row, so very short ones match widely.  NULL and empty texts on
    either side match nothing.  Rows with equal
    ids are judged each by its own text and reported once per id with the largest
    containment; NULL ids form one id.  Other columns are ignored.
    """
    found = items_in_texts(documents, items, containment, miss_chance)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_items(
    documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT, miss_chance: float = MISS_CHANCE
) -> DataFrame:
    """The rows of ``documents`` that contain none of ``items``, with all their columns."""
    found = items_in_texts(documents, items, containment, miss_chance)
    found = written(found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct(), "leaks")
    same_row = documents["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(documents["text"]) == found["found_key"])
    return documents.join(found, same_row, "left_anti")
