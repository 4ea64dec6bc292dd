"""Removes lines that other documents hold too, with an index that can also forget documents.

A line's key is a digest of the line in lower case without white space around it.
A key held by several documents keeps its lines only in the one with the smallest id.

The index is a folder of tables:

* ``held``: the distinct keys of every document;
* ``counts``: the exact number of documents that hold each key, and their smallest and largest id;
* ``filters``: for every shard of the keys a cuckoo filter of those held by several documents.

``add_documents`` and ``delete_documents`` write a new state of the index and leave the old one
as it is, so a run that fails changes nothing, and any earlier state can be used again.  Keys enter a
filter when a second document holds them, and leave it when only one is left.

``without_repeated_lines`` asks the filters first, which spares the exact lookup for most lines, and
then the counts, which sort out what a filter took for repeated by mistake.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.cuckoo import CuckooFilter, FilterFull

#: Shorter keys, in code points, are never removed: they are separators, brackets and the like.
LEAST_CHARS = 10
#: Repeated keys in one filter when its size is chosen; it has room for twice as many.
SHARD_KEYS = 250_000
#: Lines that one task looks up in a filter.
PART_LINES = 200_000
#: A missing id counts as larger than all others.
NO_ID = 2**63 - 1

COUNTS = "key binary, documents long, first_id long, last_id long"


def line_key(line: bytes) -> bytes | None:
    """The key of a line in UTF-8; None if it is too short to count."""
    key = line.strip().lower()  # of bytes: ASCII white space and A-Z
    if len(key) < LEAST_CHARS or (len(key) < 4 * LEAST_CHARS and len(key.decode()) < LEAST_CHARS):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _keys_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [
            list({line_key(line) for line in text.as_buffer().to_pybytes().split(b"\n")} - {None}) for text in batch.column("text")
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.list_(pa.binary()))], ["doc_id", "keys"])


def _known_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def _count_keys(held: DataFrame) -> DataFrame:
    """The rows of ``counts``; a key in very many documents is summed up before it moves."""
    return held.select("doc_id", F.explode("keys").alias("key")).groupBy("key").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _is_repeated(prefix: str = "") -> Column:
    return F.coalesce(F.col(f"{prefix}first_id") < F.col(f"{prefix}last_id"), F.lit(False))


def _as_keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 2)


def _update_filter(shards: int):
    def run(changes: pa.Table, stored: pa.Table) -> pa.Table:
        shard = (changes if changes.num_rows else stored).column("shard")[0].as_py()
        data = stored.column("filter")[0].as_py() if stored.num_rows else CuckooFilter.for_keys(2 * SHARD_KEYS).to_bytes()
        if data is not None and changes.num_rows:
            found, keys = CuckooFilter.from_bytes(data), _as_keys(changes.column("key"))
            enters = changes.column("enters").to_numpy(zero_copy_only=False).astype(bool)
            try:
                found.remove(keys[~enters])
                found.add(keys[enters])
                data = found.to_bytes()
            except FilterFull:
                data = None
        return pa.table({"shard": pa.array([shard], pa.int32()), "shards": pa.array([shards], pa.int32()), "filter": pa.array([data], pa.binary())})

    return run


def _write_filters(spark: SparkSession, previous: str | None, state: str) -> None:
    """Brings the filters up to date with the counts of ``state``.

    With too many keys for the present shards, all filters are made anew in more of them.
    A filter without room for a key is stored as NULL: then every key may be in it.
    """
    counts = spark.read.parquet(f"{state}/counts")
    schema = "shard int, shards int, filter binary"
    stored = spark.read.schema(schema).parquet(f"{previous}/filters") if previous else spark.createDataFrame([], schema)
    first = stored.first()
    repeated = counts.where(_is_repeated()).count()
    if first and repeated <= 1.5 * SHARD_KEYS * first.shards:
        shards = first.shards
        changes = counts.where(_is_repeated() != F.col("was_repeated"))
    else:
        shards = repeated // SHARD_KEYS + 1
        stored, changes = stored.limit(0), counts.where(_is_repeated())
    changes = changes.select(_shard(shards).alias("shard"), "key", _is_repeated().alias("enters"))
    updated = changes.groupBy("shard").cogroup(stored.groupBy("shard")).applyInArrow(_update_filter(shards), schema)
    updated.write.parquet(f"{state}/filters")


def _counts(spark: SparkSession, state: str | None) -> DataFrame:
    if state is None:
        return spark.createDataFrame([], COUNTS)
    return spark.read.parquet(f"{state}/counts").where("documents > 0").drop("was_repeated")


def held_keys(spark: SparkSession, state: str) -> DataFrame:
    """``doc_id, keys`` of all documents in the index."""
    return spark.read.parquet(*(row.folder for row in spark.read.parquet(f"{state}/parts").collect()))


def _write_parts(spark: SparkSession, previous: str | None, state: str) -> None:
    rows = spark.createDataFrame([(f"{state}/held",)], "folder string")
    if previous:
        rows = rows.union(spark.read.parquet(f"{previous}/parts"))
    rows.coalesce(1).write.parquet(f"{state}/parts")


def add_documents(documents: DataFrame, state: str, previous: str | None = None) -> None:
    """Writes to the new folder ``state`` the index in ``previous``, or an empty one, with ``documents`` added.

    A NULL text has no keys.  Rows with equal ids count as parts of one document, and so do all without an id.
    """
    spark = documents.sparkSession
    texts = documents.select(_known_id().alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts.mapInArrow(_keys_of_texts, "doc_id long, keys array<binary>").write.parquet(f"{state}/held")
    _write_parts(spark, previous, state)

    old = _counts(spark, previous).select("key", *(F.col(c).alias(f"old_{c}") for c in ("documents", "first_id", "last_id")))
    added = _count_keys(spark.read.parquet(f"{state}/held"))
    merged = (added.join(old, "key", "full_outer") if previous else added.join(old, "key", "left")).select(
        "key",
        (F.coalesce("documents", F.lit(0)) + F.coalesce("old_documents", F.lit(0))).alias("documents"),
        F.least("first_id", "old_first_id").alias("first_id"),
        F.greatest("last_id", "old_last_id").alias("last_id"),
        _is_repeated("old_").alias("was_repeated"),
    )
    merged.write.parquet(f"{state}/counts")
    _write_filters(spark, previous, state)


def delete_documents(ids: DataFrame, state: str, previous: str) -> None:
    """Writes to the new folder ``state`` the index in ``previous`` without the documents in ``ids`` (``doc_id``).

    Counts are lowered by what these documents held.  Only where a key's first or last document goes are
    its remaining ones looked through again.  Ids that are not in the index change nothing.
    """
    spark = ids.sparkSession
    ids = ids.select(_known_id().alias("doc_id")).distinct()
    held = held_keys(spark, previous)
    held.join(ids, "doc_id", "left_anti").write.parquet(f"{state}/held")
    _write_parts(spark, None, state)

    gone = _count_keys(held.join(ids, "doc_id", "left_semi")).select(
        "key", F.col("documents").alias("lost"), F.col("first_id").alias("lost_first"), F.col("last_id").alias("lost_last")
    )
    lowered = _counts(spark, previous).join(gone, "key", "left").withColumns(
        {
            "was_repeated": _is_repeated(),
            "documents": F.col("documents") - F.coalesce("lost", F.lit(0)),
            "bereft": F.coalesce((F.col("first_id") == F.col("lost_first")) | (F.col("last_id") == F.col("lost_last")), F.lit(False)),
        }
    )
    bereft = lowered.where("bereft AND documents > 0").select("key")
    remaining = spark.read.parquet(f"{state}/held").select("doc_id", F.explode("keys").alias("key"))
    ends = remaining.join(bereft, "key", "left_semi").groupBy("key").agg(
        F.min("doc_id").alias("new_first"), F.max("doc_id").alias("new_last")
    )
    lowered.join(ends, "key", "left").select(
        "key",
        "documents",
        F.when(F.col("bereft"), F.col("new_first")).otherwise(F.col("first_id")).alias("first_id"),
        F.when(F.col("bereft"), F.col("new_last")).otherwise(F.col("last_id")).alias("last_id"),
        "was_repeated",
    ).write.parquet(f"{state}/counts")
    _write_filters(spark, previous, state)


def _possibly_repeated(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.select(["doc_id", "key"])
    if not lines.num_rows or not stored.num_rows:
        return lines.slice(0, 0)
    data = stored.column("filter")[0].as_py()
    return lines if data is None else lines.filter(pa.array(CuckooFilter.from_bytes(data).contains(_as_keys(lines.column("key")))))


def repeated_keys(spark: SparkSession, state: str) -> DataFrame:
    """``doc_id, key``: what every document of the index holds after another one did.

    Lines go to the filter of their shard.  A shard with many lines, such as that of a very common
    line, is dealt by document to several tasks, each with a copy of the filter.  What the filter
    lets through is looked up in the counts by key and document at once: only a key's first
    document is found there, and so is the only holder of a key that the filter is wrong about.
    """
    counts, filters = _counts(spark, state), spark.read.parquet(f"{state}/filters")
    first = filters.first()
    lines = held_keys(spark, state).select("doc_id", F.explode("keys").alias("key"))
    if first is None:
        return lines.limit(0)
    shard = _shard(first.shards).alias("shard")
    # One row per shard, of which there is one for every quarter of a million repeated keys.
    spread = F.broadcast(
        counts.groupBy(shard).agg(F.ceil(F.sum("documents") / PART_LINES).cast("int").alias("parts"))
    )
    dealt = lines.select("doc_id", "key", shard).join(spread, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    copies = filters.join(spread, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    possible = (
        dealt.drop("parts")
        .groupBy("shard", "part")
        .cogroup(copies.select("shard", "part", "filter").groupBy("shard", "part"))
        .applyInArrow(_possibly_repeated, "doc_id long, key binary")
    )
    return possible.join(counts.select("key", F.col("first_id").alias("doc_id")), ["key", "doc_id"], "left_anti")


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept, before, removed = [], [], []
    for text, keys in zip(texts, dropped):
        lines = text.as_buffer().to_pybytes().split(b"\n")
        keys = set(keys.as_py() or ())
        left = [line for line in lines if line_key(line) not in keys] if keys else lines
        kept.append(b"\n".join(left).decode())
        before.append(len(lines))
        removed.append(len(lines) - len(left))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(before), pa.array(removed)], ["text", "n_lines", "n_dropped"])


def without_repeated_lines(documents: DataFrame, state: str) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every row without the lines that a document with a smaller id holds.

    ``documents`` are documents of the index in ``state``; others stay whole.  ``n_lines`` counts the
    lines before; a NULL or empty text has one, which is empty.  Repeated rows stay.  Within a document,
    lines may repeat each other.  A NULL id counts as larger than all others.  Other columns are ignored.
    """
    dropped = repeated_keys(documents.sparkSession, state).groupBy("doc_id").agg(F.collect_set("key").alias("dropped"))
    rows = documents.select(_known_id().alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    clean = F.arrow_udf(_without_lines, "text string, n_lines long, n_dropped long")
    cleaned = rows.join(dropped, "doc_id", "left").select("doc_id", clean("text", "dropped").alias("cleaned"))
    return cleaned.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "cleaned.*")
