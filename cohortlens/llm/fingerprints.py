"""Fingerprints of texts from what follows their common words.

Every common word, such as an article, is an anchor.  An anchor and the next few
content words after it (words that are not common) form a signature.  Running
text has many anchors and menus, lists and boilerplate have few, so the signatures
describe the prose of a page.  A fingerprint is the sorted set of signatures, and
two fingerprints are as alike as the Jaccard similarity of their sets.

Sets of very different length can't be similar.  So a search for all similar
fingerprints joins only neighbouring length classes, on the rarest signatures, and a
comparison with a least similarity stops before it looks at the sets where the
lengths alone rule it out.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.sketches import PLACES, mixed, word_hashes

#: Common words of English, German, Spanish and French.
ANCHORS = (
    "a an and are as at be by for from has have in is it of on or that the this to was were which with "
    "aber auf aus bei das dem den der des die ein eine für im ist mit nicht sich sie und von war zu "
    "al como con de del el en es la las lo los no para por que se su un una y "
    "au aux ce dans du elle est et il le les ne nous ou par pas plus pour qui sur une vous"
)
#: Content words after an anchor in one signature.
CHAIN = 2
#: Sets whose lengths lie two classes apart are less similar than this.
CLASS_RATIO = 0.8

_ANCHOR_HASHES = np.unique(word_hashes(ANCHORS))


def signatures(text: str) -> np.ndarray:
    """The distinct signatures of a text, ascending, as 32-bit integers.

    A text in which no anchor is followed by enough content words has one
    signature, made of all its words, or of its characters if it has no words.
    """
    words = word_hashes(text)
    common = np.isin(words, _ANCHOR_HASHES)
    content = np.flatnonzero(~common)
    after = np.searchsorted(content, np.flatnonzero(common))
    followed = after + CHAIN <= len(content)
    anchors, after = np.flatnonzero(common)[followed], after[followed]
    if not len(anchors):
        whole = mixed(words + np.arange(len(words), dtype=np.uint64)) if len(words) else np.frombuffer(text.encode(), np.uint8)
        position = np.arange(1, len(whole) + 1, dtype=np.uint64)
        return (mixed((whole * position).sum(dtype=np.uint64)[None]) >> np.uint64(32)).astype("<u4")
    total = words[anchors] * PLACES[0]
    for step in range(CHAIN):
        total += words[content[after + step]] * PLACES[1 + step]
    return np.unique((mixed(total) >> np.uint64(32)).astype("<u4"))


def fingerprint(text: str) -> str:
    return base64.b64encode(signatures(text).tobytes()).decode()


def length_class(size: int) -> int:
    return int(math.log(max(size, 1)) / -math.log(CLASS_RATIO))


def likeness(left: str, right: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 where it must be below ``least``."""
    a, b = (np.frombuffer(base64.b64decode(value), "<u4") for value in (left, right))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    similarity = shared / (len(a) + len(b) - shared)
    return similarity if similarity >= least else 0.0


def fingerprint_texts(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replaces text columns by columns of their fingerprints; ``texts`` maps the old names to the new.

    NULL counts as the empty text.  All other columns and all rows stay, but for
    columns that have the name of a new one, which are replaced.
    """
    others = [name for name in rows.columns if name not in texts and name not in texts.values()]
    schema = rows.select(*others).schema
    for name in texts.values():
        schema = schema.add(name, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                pa.array([fingerprint(value.as_py() or "") for value in batch.column(source)], pa.string()) for source in texts
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), *made], [*others, *texts.values()])

    return rows.select(*others, *texts).mapInArrow(run, schema)


def compare_fingerprints(rows: DataFrame, pairs: dict[str, tuple[str, str]], least: float = 0.0) -> DataFrame:
    """Adds for every entry of ``pairs`` a column with the likeness of two fingerprint columns.

    The likeness with a NULL fingerprint is NULL.  All rows stay, repeated ones too, and
    all columns, but for those that have the name of a new one, which are replaced.
    """
    others = [name for name in rows.columns if name not in pairs]
    schema = rows.select(*others).schema
    for name in pairs:
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                pa.array(
                    [
                        None if a is None or b is None else likeness(a, b, least)
                        for a, b in zip(batch.column(left).to_pylist(), batch.column(right).to_pylist())
                    ],
                    pa.float64(),
                )
                for left, right in pairs.values()
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), *made], [*others, *pairs])

    return rows.mapInArrow(run, schema)


def _listed_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(base64.b64decode(value), "<u4").astype(np.int64) for value in batch.column("fingerprint").to_pylist()]
        sizes = [len(held) for held in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(map(length_class, sizes), pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
            ["key", "size", "class", "signatures"],
        )


def similar_fingerprints(rows: DataFrame, least: float) -> DataFrame:
    """``left, right, likeness``: all pairs of different values in the column ``fingerprint`` that are this alike.

    NULL values are left out, and repeated ones count once.  ``least`` is above 0.  Two sets that reach it share one of their rarest
    signatures, if each gives so many that the others alone would be too few.
    """
    sets = rows.select("fingerprint").where("fingerprint IS NOT NULL").distinct().withColumn("key", F.sha2("fingerprint", 256))
    listed = sets.mapInArrow(_listed_signatures, "key string, size long, class long, signatures array<long>")
    each = listed.select("key", "size", "class", F.explode("signatures").alias("signature"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy("count", "signature"))
    rarest = each.join(each.groupBy("signature").count(), "signature").withColumn("rank", rank)
    rarest = rarest.where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1)

    apart = math.ceil(math.log(least) / math.log(CLASS_RATIO))
    near = F.explode(F.sequence(F.col("class") - apart, F.col("class") + apart)).alias("class")
    a = rarest.select("signature", "class", F.col("key").alias("a"), F.col("size").alias("size_a"))
    b = rarest.select("signature", near, F.col("key").alias("b"), F.col("size").alias("size_b"))
    alike = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * least - 1e-9
    pairs = a.join(b, ["signature", "class"]).where((F.col("a") < F.col("b")) & alike).select("a", "b").distinct()
    pairs = pairs.join(sets.select(F.col("key").alias("a"), F.col("fingerprint").alias("left")), "a")
    pairs = pairs.join(sets.select(F.col("key").alias("b"), F.col("fingerprint").alias("right")), "b")
    return compare_fingerprints(pairs.select("left", "right"), {"likeness": ("left", "right")}, least).where(F.col("likeness") >= least)
