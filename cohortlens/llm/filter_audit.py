"""What every quality filter removes, alone and behind the others, for all orders of the filters.

``failed_filters`` applies five filters to every document and keeps the outcome as
a mask: one bit per filter that the document fails.  ``audit_orders`` then works
out every step of every order without running the filters again.

A mask decides in each of the 120 orders at which step its documents are removed.
So every mask stands for one big integer with 600 fields of 64 bits, one per order
and step, that holds a 1 where its documents go.  The sum of these integers over a
part's documents holds all 600 counts at once.  No field can overflow, as none
exceeds the number of documents.  The other columns follow from these counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written

#: A: short.  B: few different words.  C: many capitals.  D: unusual signs.  E: copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SIGNS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

FIELD_BYTES = 8
#: A missing id counts as larger than all others.
NO_ID = 2**63 - 1


def text_failures(text: bytes) -> int:
    """The mask of the filters A to D for one text in UTF-8; words end at ASCII white space."""
    words = text.split()
    points = len(text.decode())
    failures = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * points,
        len(text.translate(None, SIGNS)) < len(text),
    )
    return sum(failed << bit for bit, failed in enumerate(failures))


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_buffer().to_pybytes() for text in batch.column("text")]
        digests = [hashlib.blake2b(text, digest_size=16).digest() for text in texts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("part"),
                pa.array(digests, pa.binary()),
                pa.array([text_failures(text) for text in texts], pa.int32()),
            ],
            ["doc_id", "part", "text_digest", "failed"],
        )


def failed_filters(documents: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id, part, failed``: the mask of every row, bit 0 for filter A.

    A NULL text counts as empty and a NULL part as the empty string.  A row fails E
    if a smaller ``doc_id`` has the same text; repeated rows don't fail it by each
    other.  A NULL id counts as larger than all others.  Other columns are ignored.
    """
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    examined = written(
        rows.mapInArrow(_examine, "doc_id long, part string, text_digest binary, failed int"), "examined-texts"
    )
    # The first holder of each text is found again by text and id, so a text with
    # very many copies isn't gathered in one place.
    firsts = examined.groupBy("text_digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marked = examined.join(firsts, ["text_digest", "doc_id"], "left")
    copied = F.when(F.col("is_first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return marked.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "part", F.col("failed").bitwiseOR(copied).alias("failed")
    )


def removal_fields(filters: str) -> list[int]:
    """For every mask the big integer with a 1 in the field of each order's removing step."""
    packed = [0] * 2 ** len(filters)
    for at, order in enumerate(permutations(range(len(filters)))):
        for mask in range(1, len(packed)):
            step = next(step for step, bit in enumerate(order) if mask >> bit & 1)
            packed[mask] |= 1 << 8 * FIELD_BYTES * (at * len(filters) + step)
    return packed


def _steps(filters: str) -> Callable[[pa.Table], pa.Table]:
    orders = list(permutations(range(len(filters))))
    packed = removal_fields(filters)
    step_filter = np.array(orders)
    places = np.arange(len(orders))[:, None]

    def unpacked(counts: list[int], masks: list[int]) -> np.ndarray:
        """Removed documents by order and step."""
        total = sum(count * packed[mask] for count, mask in zip(counts, masks))
        fields = total.to_bytes(FIELD_BYTES * step_filter.size, "little")
        return np.frombuffer(fields, "<i8").reshape(step_filter.shape)

    def run(part: pa.Table) -> pa.Table:
        masks = part.column("failed").to_pylist()
        removed, good, toxic = (unpacked(part.column(name).to_pylist(), masks) for name in ("n", "good", "toxic"))
        by_filter = np.empty_like(removed)
        by_filter[places, step_filter] = removed
        # A filter that comes first removes all that fail it, and one that comes last what fails only it.
        failing, alone = (
            np.array([removed[step_filter[:, step] == f, step][0] for f in range(len(filters))]) for step in (0, -1)
        )
        columns = {
            "part": np.repeat(part.column("part")[0].as_py(), removed.size),
            "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)),
            "kept": sum(part.column("n").to_pylist()) - np.cumsum(removed, axis=1),
            "removed": removed,
            "redundant": failing[step_filter] - removed,
            "unique_fails": alone[step_filter],
            "good_lost": good,
            "toxic_lost": toxic,
            "shapley": by_filter.sum(axis=0)[step_filter],
        }
        return pa.table({name: np.ravel(values) for name, values in columns.items()})

    return run


def audit_orders(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from rows ``part, failed, good, toxic``.

    ``filters`` names the bits of ``failed``, one letter each, bit 0 first.  ``good`` and
    ``toxic`` are booleans.  Counted are the documents that the step keeps and removes, those
    that fail its filter but were gone already (``redundant``), those that fail no other filter
    (``unique_fails``), and the good and toxic ones that it removes.  ``shapley`` is what the filter
    removes in all orders together; divided by their number it is the filter's fair share.

    Rows are counted by part and mask before they are gathered, so a part arrives as
    ``2 ** len(filters)`` rows at most, however many documents it has.
    """
    counted = failures.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in counts)
    return counted.groupBy("part").applyInArrow(_steps(filters), schema)


def audit_documents(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``audit_orders`` over the five filters, with ``labels`` (``doc_id, quality, toxic``) of some documents.

    A document is good or toxic if any of its labels says so; one without a label is neither.
    """
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    return audit_orders(failed_filters(documents, part).join(marks, "doc_id", "left"))
