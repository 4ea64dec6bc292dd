"""Infilling against a plain version with regular expressions, and back to the texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cohortlens.llm import infilling
from cohortlens.llm.wavelet import WaveletMatrix
from pyspark.sql import functions as F
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns

UNITS = {"tokens": r"[A-Za-z]+|[^A-Za-z]", "lines": r"[^\n]*\n|[^\n]+"}


def plain_version(doc_id, text, seed, unit):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    pick = random.Random(3)
    pieces = ["word", "née", "\n", "  ", "\t", "42", "漢字", "\U0001f600", "<", "S>", "P", "don't", "\r\n", "Z"]
    made = [(100 + n, "".join(pick.choice(pieces) for _ in range(pick.randrange(60)))) for n in range(300)]
    return [*ODD_ROWS, *made, (9, "holds <M> already"), (10, "x" * 70_000), (11, "a b\n" * 40_000), (12, "\n")]


@pytest.mark.parametrize("unit", ["tokens", "lines"])
def test_equals_the_plain_version_and_restores_the_text(spark, monkeypatch, unit):
    monkeypatch.setattr(infilling, "BLOCK_CHARS", 500)
    documents = with_clashing_columns(documents_df(spark, rows()))
    made = infilling.with_infilling(documents, seed=7, unit=unit)
    found = made.withColumn("restored", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    expected = [(*plain_version(i, text, 7, unit), text or "") for i, text in rows()]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    nothing = documents_df(spark, [(1, "x")]).where("doc_id < 0")
    assert infilling.with_infilling(nothing).count() == 0


def test_ranks_equal_counts():
    symbols = np.random.default_rng(1).integers(0, 16, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(symbols, 4), np.arange(1001)
    for symbol in range(16):
        assert (matrix.rank(symbol, places) == [np.count_nonzero(symbols[:at] == symbol) for at in places]).all()
