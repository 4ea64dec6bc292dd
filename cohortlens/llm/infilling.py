"""Rewrites texts so that a model learns to fill in a missing middle.

A text is cut in two places, between units, and its parts are put in another
order behind marks: ``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle, or the suffix
first.  A share of the texts stays plain.  Where a text is cut and which form it
takes follow from a hash of its id, so a run can be repeated.

To find the cuts, every character becomes one of 16 symbols: its own class and the
class before it.  A unit starts at certain symbols, so the units before any place
are a sum of ranks in a wavelet matrix of the symbols, and a bisection on that sum
finds where a given number of units ends.  One matrix serves a block of texts, all
of whose cuts are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.wavelet import WaveletMatrix

LETTER, LINE_END, SPACE, OTHER = range(4)
#: Pairs of classes, the one before and its own, at which a unit starts.  Tokens are runs of
#: A-Z and a-z, and single other characters.
UNIT_STARTS = {
    "tokens": [(a, b) for a in range(4) for b in range(4) if (a, b) != (LETTER, LETTER)],
    "lines": [(LINE_END, b) for b in range(4)],
}
MARKS = ("<P>", "<S>", "<M>")
#: Per cent of texts that stay plain, and of the others that have their suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Code points in one matrix, unless a single text is longer.
BLOCK_CHARS = 2_000_000


def _symbols(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Every character's symbol; a text starts as if a line had ended before it."""
    classes = np.full(len(points), OTHER, np.uint8)
    lower = points | 32
    classes[(lower >= ord("a")) & (lower <= ord("z"))] = LETTER
    classes[(points == ord(" ")) | ((points >= 9) & (points <= 13))] = SPACE
    classes[points == ord("\n")] = LINE_END
    before = np.empty_like(classes)
    before[1:] = classes[:-1]
    before[starts[starts < len(points)]] = LINE_END
    return before * 4 + classes


class UnitPlaces:
    """Counts and finds the units of a block of texts."""

    def __init__(self, texts: list[str], unit: str):
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        self.starts, self.ends = np.concatenate([[0], ends[:-1]]), ends
        self._matrix = WaveletMatrix(_symbols(points, self.starts), 4)
        symbols = {before * 4 + own for before, own in UNIT_STARTS[unit]}
        # Whichever are fewer are counted: the symbols that start a unit, or the rest.
        self._by_rest = len(symbols) > 8
        self._counted = sorted(set(range(16)) - symbols if self._by_rest else symbols)
        self._before_text = self._units_before(self.starts)
        self.units = self._units_before(ends) - self._before_text

    def _units_before(self, places: np.ndarray) -> np.ndarray:
        counted = sum(self._matrix.rank(symbol, places) for symbol in self._counted)
        return places - counted if self._by_rest else counted

    def end_of(self, units: np.ndarray) -> np.ndarray:
        """Characters of every text up to the end of its first ``units`` units."""
        wanted = self._before_text + units
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self._units_before(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low - self.starts


def _blocks(texts: list[str]) -> Iterator[slice]:
    first, chars = 0, 0
    for at, text in enumerate(texts):
        if chars and chars + len(text) > BLOCK_CHARS:
            yield slice(first, at)
            first, chars = at, 0
        chars += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def unit_cuts(text: Column, one: Column, other: Column, unit: str) -> Column:
    """``n, first, second``: a text's units, and the characters before two cuts between them.

    The cuts stand after ``one % (n + 1)`` and ``other % (n + 1)`` units, the earlier first.
    """

    @F.arrow_udf("n long, first long, second long")
    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        draws = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
        found = np.empty((3, len(texts)), np.int64)
        whole = texts.to_pylist()
        for block in _blocks(whole):
            places = UnitPlaces(whole[block], unit)
            units = np.sort(draws[:, block] % (places.units + 1), axis=0)
            found[:, block] = places.units, places.end_of(units[0]), places.end_of(units[1])
        return pa.StructArray.from_arrays([pa.array(row) for row in found], ["n", "first", "second"])

    return cut(text, one, other)


def with_infilling(documents: DataFrame, seed: int = 1, unit: str = "tokens") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row.

    ``n`` counts the text's units (``tokens`` or ``lines``) and ``output`` is the
    rewritten text.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain``.  Texts that hold a mark already stay plain, and so do
    empty ones; a NULL text counts as empty.  The lengths are NULL for plain texts.

    Rows with equal ids and texts get equal outputs; a NULL id is drawn like an
    empty one.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k + 1}") for k in range(4)]
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    rows = rows.withColumn("cuts", unit_cuts(F.col("text"), F.col("draw1"), F.col("draw2"), unit))

    marked = [F.contains("text", F.lit(mark)) for mark in MARKS]
    plain = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("draw3") % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(F.col("draw4") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "cuts.*", form.alias("form"))

    first, second = F.col("first").cast("int"), F.col("second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text") - second)
    before, after, between = map(F.lit, MARKS)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(before, prefix, after, suffix, between, middle))
        .otherwise(F.concat(after, suffix, before, prefix, between, middle))
    )
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.when(cut, F.col("first")).alias("prefix_chars"),
        F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"),
        output.alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text from which ``with_infilling`` made ``output``; NULL for a NULL output or form."""
    before, after, between = MARKS
    second_mark = F.when(form == "psm", after).otherwise(before)
    # A text that is cut holds no mark of its own, so the first of each is the one put there.
    at, end = F.position(second_mark, output), F.position(F.lit(between), output)
    one = F.substring(output, F.lit(4), at - 4)
    two = F.substring(output, at + 3, end - at - 3)
    middle = F.substring(output, end + 3, F.length(output))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(one, middle, two))
        .when(form == "spm", F.concat(two, middle, one))
    )
