"""Groups of documents with nearly equal texts, by consistent weighted sampling.

A text is the weighted set of its five-word shingles: how often each occurs,
times an inverse document frequency that lowers the shingles common to many texts.
Two texts are linked when the weighted Jaccard similarity of their sets reaches a
threshold, and linked texts form a class.

1. Exact copies are folded into one row per distinct text.
2. The common shingles and their frequencies are counted exactly over all texts.
3. Every text gets weighted samples that agree with another text's with the
   chance of their similarity; bands of samples put similar texts in one bucket.
4. Small buckets compare all their members.  In a large one every member is
   compared with the bucket's most central text, and the bucket is split further
   by longer bands, which joins most groups of copies at a fixed number of
   comparisons per text.
5. Candidate pairs are verified on their whole texts.
6. Members of large buckets that are still of different classes are compared with
   each other, by their samples and, where enough of these agree, on their texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import sketches
from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import written

SIMILARITY = 0.8
#: Samples per text and per band: a pair at the threshold shares no band once in 4,500 times.
SAMPLES, BAND = 64, 4
#: Shingles in more than this share of all texts weigh less than 1, down to the least weight.
#: There can't be more of them than the mean number of shingles per text over this share.
COMMON_SHARE, LEAST_WEIGHT = 0.01, 0.5
#: Buckets up to this size compare all members.
SMALL_BUCKET = 24
#: Larger ones are dealt out in blocks of about this many.
BLOCK = 500
#: Bands joined into one key, level by level, to split large buckets.
LEVELS = (1, 2, 4)


def text_key() -> Column:
    """16 bytes of the SHA-256 of the column ``text``; NULL counts as the empty text."""
    return F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)


def distinct_texts(documents: DataFrame) -> DataFrame:
    """``text_key, first_id, row``: every distinct text once, as the whole row with its smallest id."""
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    return (
        documents.select(text_key().alias("text_key"), row.alias("row"))
        .groupBy("text_key")
        .agg(F.min_by("row", F.struct(F.isnull("row.doc_id"), "row.doc_id")).alias("row"))
        .select("text_key", F.col("row.doc_id").alias("first_id"), "row")
    )


def _often_in_part(share: float) -> Callable:
    """Shingles in at least half of ``share`` of one partition's texts, with their counts there.

    A shingle in ``share`` of all texts gathers at least half that from the
    partitions where it is this frequent, so none is missed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found, counts = 0, np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            texts += batch.num_rows
            sets = [np.unique(sketches.shingle_hashes(text.as_py())) for text in batch.column("text")]
            new, times = np.unique(np.concatenate(sets), return_counts=True)
            found, at = np.unique(np.concatenate([found, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times]), len(found)).astype(np.int64)
        often = counts >= max(1, share / 2 * texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]
        )

    return run


def _count_given(given: np.ndarray) -> Callable:
    """How many of a partition's texts hold each of the given shingles (ascending)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(given), np.int64)
        for batch in batches:
            for text in batch.column("text"):
                shingles = np.unique(sketches.shingle_hashes(text.as_py()))
                at = np.minimum(np.searchsorted(given, shingles), len(given) - 1)
                counts[at[given[at] == shingles]] += 1
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(given[held].view(np.int64)), pa.array(counts[held])], ["shingle", "n"])

    return run


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles in over ``COMMON_SHARE`` of all texts, ascending, and their weights."""
    total = texts.count()
    nothing = np.empty(0, np.uint64), np.empty(0)
    part = texts.select("text").mapInArrow(_often_in_part(COMMON_SHARE), "shingle long, n long")
    likely = part.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_SHARE / 2 * total)
    given = np.sort(np.array([row.shingle for row in likely.collect()], np.int64).view(np.uint64))
    if not len(given):
        return nothing
    counted = texts.select("text").mapInArrow(_count_given(given), "shingle long, n long").groupBy("shingle")
    rows = counted.agg(F.sum("n").alias("n")).where(F.col("n") > COMMON_SHARE * total).orderBy("shingle").collect()
    if not rows:
        return nothing
    common = np.array([row.shingle for row in rows], np.int64).view(np.uint64)
    weights = np.log(np.array([row.n for row in rows]) / total) / np.log(COMMON_SHARE)
    order = np.argsort(common)
    return common[order], np.clip(weights, LEAST_WEIGHT, 1.0)[order]


def _bands(common: np.ndarray, weights: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands: list[np.ndarray | None] = []
            marks: list[bytes | None] = []
            for text in batch.column("text"):
                shingles = sketches.weighted_shingles(text.as_py(), common, weights)
                if len(shingles[0]):
                    samples = sketches.weighted_samples(*shingles, SAMPLES).reshape(-1, BAND)
                    places = np.arange(1, len(samples) + 1, dtype=np.uint64)
                    keys = sketches.mixed(samples @ sketches.PLACES[:BAND] + places)
                    bands.append(keys.view(np.int64))
                    marks.append(samples.astype("<u4").tobytes())
                else:
                    bands.append(None)
                    marks.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["text_key", "bands", "samples"],
            )

    return run


def candidate_pairs(banded: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``a, b``: pairs of texts to compare first, from their bands (``text_key, bands``).

    Also the members of large buckets (``at, bucket, text_key, size``), if there are
    any, of which not all pairs are among these.
    """
    pairs, crowded = [], None
    for joined in LEVELS:
        bands = SAMPLES // BAND
        keys = F.array(
            *(F.xxhash64(F.lit(at), *(F.get("bands", F.lit((at + n) % bands)) for n in range(joined))) for at in range(bands))
        )
        members = banded.select("text_key", F.posexplode(keys).alias("at", "bucket"))
        sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        members = written(members.join(sizes, "bucket"), "buckets")

        small = members.where(F.col("size") <= SMALL_BUCKET).select("bucket", "text_key")
        pairs.append(
            small.withColumnRenamed("text_key", "a")
            .join(small.withColumnRenamed("text_key", "b"), "bucket")
            .where("a < b")
            .select("a", "b")
        )
        large = members.where(F.col("size") > SMALL_BUCKET)
        if large.isEmpty():
            break
        crowded = crowded or large
        # The text that shares most buckets with others is the most central one, such as
        # the original of many edited copies.
        central = large.groupBy("text_key").agg(F.sum("size").alias("shared"))
        large = large.join(central, "text_key")
        leaders = large.groupBy("bucket").agg(F.max(F.struct("shared", "text_key"))["text_key"].alias("leader"))
        pairs.append(
            large.join(leaders, "bucket")
            .where("text_key != leader")
            .select(F.least("text_key", "leader").alias("a"), F.greatest("text_key", "leader").alias("b"))
        )
        banded = banded.join(central.select("text_key"), "text_key", "left_semi")
    distinct = pairs[0]
    for more in pairs[1:]:
        distinct = distinct.union(more)
    return distinct.distinct(), crowded


def least_agreement(similarity: float) -> int:
    """So many samples agree at least in a pair of this similarity, but for one pair in a million."""
    chance, agreed = 0.0, -1
    while chance < 1e-6:
        agreed += 1
        chance += math.comb(SAMPLES, agreed) * similarity**agreed * (1 - similarity) ** (SAMPLES - agreed)
    return agreed


def _close_pairs(members: pa.Table, least: int) -> Iterator[tuple[int, int]]:
    """Rows of one block, or of two, that are of different classes and agree in ``least`` samples.

    A pair that shares several bands is given in the first of them.
    """
    samples = np.frombuffer(b"".join(members.column("samples").to_pylist()), "<u4").reshape(-1, SAMPLES)
    classes = np.unique(np.array(members.column("component").to_pylist(), object), return_inverse=True)[1]
    at, low, high = (members.column(name)[0].as_py() for name in ("at", "low", "high"))
    block = members.column("block").to_numpy()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for n, one in enumerate(left):
        others = right[n + 1 :] if low == high else right
        others = others[classes[others] != classes[one]]
        same = samples[others] == samples[one]
        close = np.count_nonzero(same, axis=1) >= least
        others, same = others[close], same[close]
        before = same[:, : at * BAND].reshape(len(others), at, BAND).all(axis=2).any(axis=1)
        for other in others[~before]:
            yield int(one), int(other)


def _in_close_pairs(least: int) -> Callable:
    def run(members: pa.Table) -> pa.Table:
        return members.take(pa.array(sorted({row for pair in _close_pairs(members, least) for row in pair}), pa.int64()))

    return run


def _joining_links(least: int, similarity: float, common: np.ndarray, weights: np.ndarray) -> Callable:
    """Verified links between the classes of a block, or of two, without those that join nothing more."""

    def run(members: pa.Table) -> pa.Table:
        keys, texts = members.column("text_key").to_pylist(), members.column("text")
        classes = members.column("component").to_pylist()
        parent = {name: name for name in classes}
        sets: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        found = []

        def root(name: bytes) -> bytes:
            while parent[name] != name:
                parent[name] = name = parent[parent[name]]
            return name

        for pair in _close_pairs(members, least):
            one, other = (root(classes[row]) for row in pair)
            if one == other:
                continue
            for row in pair:
                if row not in sets:
                    sets[row] = sketches.weighted_shingles(texts[row].as_py(), common, weights)
            likeness = sketches.weighted_jaccard(*(sets[row] for row in pair))
            if likeness >= similarity:
                parent[one] = other
                found.append((*(keys[row] for row in pair), likeness))
        a, b, likeness = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(likeness, pa.float64())], ["a", "b", "similarity"])

    return run


def links_between_classes(
    crowded: DataFrame, banded: DataFrame, texts: DataFrame, links: DataFrame, similarity: float, common: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """``a, b, similarity``: the links in large buckets that join classes which ``links`` leave apart.

    Buckets are dealt out in blocks, and every two blocks are compared: first by
    samples, then the texts of the close pairs.
    """
    classes = connected_components(links.select("a", "b")).withColumnRenamed("node", "text_key")
    members = crowded.join(classes, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    several = members.groupBy("bucket").agg(F.min("component").alias("one"), F.max("component").alias("other"))
    members = members.join(several.where("one != other").select("bucket"), "bucket", "left_semi")
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = (
        members.join(banded.select("text_key", "samples"), "text_key")
        .withColumn("block", F.pmod(F.xxhash64("text_key"), blocks))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
        .select("bucket", "at", "low", "high", "block", "text_key", "component", "samples")
    )
    least, places = least_agreement(similarity), ("bucket", "low", "high")
    close = written(dealt.groupBy(*places).applyInArrow(_in_close_pairs(least), dealt.schema), "close")
    return (
        close.join(texts, "text_key")
        .groupBy(*places)
        .applyInArrow(_joining_links(least, similarity, common, weights), "a binary, b binary, similarity double")
    )


def _similarities(common: np.ndarray, weights: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

        def shingles(key: bytes, text: pa.StringScalar) -> tuple[np.ndarray, np.ndarray]:
            if key not in recent:
                if len(recent) >= 256:
                    recent.clear()
                recent[key] = sketches.weighted_shingles(text.as_py(), common, weights)
            return recent[key]

        for batch in batches:
            a, b = batch.column("a"), batch.column("b")
            similarity = [
                sketches.weighted_jaccard(shingles(x, text_x), shingles(y, text_y))
                for x, y, text_x, text_y in zip(
                    a.to_pylist(), b.to_pylist(), batch.column("text_a"), batch.column("text_b")
                )
            ]
            yield pa.RecordBatch.from_arrays([a, b, pa.array(similarity, pa.float64())], ["a", "b", "similarity"])

    return run


def similar_texts(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``a, b, similarity``: verified links between distinct texts (``text_key, text``).

    They join all texts of a class, but aren't all the pairs in it.
    """
    common, weights = common_shingles(texts)
    banded = texts.select("text_key", "text").mapInArrow(_bands(common, weights), "text_key binary, bands array<long>, samples binary")
    banded = written(banded.where("bands IS NOT NULL"), "bands")
    pairs, crowded = candidate_pairs(banded)
    pairs = written(pairs, "pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    # Hashing the keys spares a sort of the texts.
    compared = compared.hint("shuffle_hash")
    texts = written(texts.select("text_key", "text").join(compared, "text_key", "left_semi"), "compared-texts")
    left, right = (texts.select(F.col("text_key").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    links = (
        pairs.join(left, "a")
        .join(right, "b")
        .mapInArrow(_similarities(common, weights), "a binary, b binary, similarity double")
        .where(F.col("similarity") >= similarity)
    )
    if crowded is None:
        return links
    links = written(links, "first-links")
    return links.union(links_between_classes(crowded, banded, texts, links, similarity, common, weights))


def text_classes(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text_key, class_key, class_id``: every row of ``distinct_texts`` with its class.

    ``class_id`` is the smallest document id of the class, and ``class_key`` the
    text that has it.
    """
    wording = texts.select("text_key", F.coalesce("row.text", F.lit("")).alias("text"))
    links = written(similar_texts(wording, similarity), "similar")
    classes = connected_components(links.select("a", "b")).withColumnRenamed("node", "text_key")
    texts = (
        texts.select("text_key", "first_id")
        .join(classes, "text_key", "left")
        .select("text_key", "first_id", F.coalesce("component", "text_key").alias("component"))
    )
    # NULL ids sort last, so that a class is named by a real id if it has one.
    first = F.min(F.struct(F.isnull("first_id"), "first_id", "text_key")).alias("first")
    named = texts.groupBy("component").agg(first)
    return texts.join(named, "component").select(
        "text_key", F.col("first.text_key").alias("class_key"), F.col("first.first_id").alias("class_id")
    )


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` of every row of ``documents``.

    Documents with equal ``class_id``, the smallest id of the class, are exact or
    near copies.  Case and punctuation don't count.  NULL and empty texts equal
    each other, and texts without any word match exact copies only.  Repeated
    rows, repeated ids and NULL ids stay as rows of their own; other columns are
    ignored.
    """
    keyed = documents.select("doc_id", text_key().alias("text_key"))
    texts = written(distinct_texts(documents.select("doc_id", "text")), "texts")
    classes = written(text_classes(texts, similarity), "classes")
    return keyed.join(classes.select("text_key", "class_id"), "text_key").select("doc_id", "class_id")


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with the smallest id of each class, each once, with all their columns.

    NULL and empty texts are copies of each other.  A NULL id is kept only where its class has no other.
    """
    texts = written(distinct_texts(documents), "texts")
    kept = written(text_classes(texts, similarity), "classes").where("text_key = class_key").select("text_key")
    return texts.join(kept.hint("shuffle_hash"), "text_key", "left_semi").select("row.*")
