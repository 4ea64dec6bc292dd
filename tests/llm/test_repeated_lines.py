"""Repeated lines against a plain version, also after documents were added and deleted."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlens.llm import repeated_lines
from cohortlens.llm.cuckoo import CuckooFilter, FilterFull
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns

SPACE = " \t\n\r\x0b\x0c"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain_version(rows):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(2**63 if i is None else i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == (2**63 if i is None else i)]
        found.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(found, key=repr)


def made_rows():
    pick = random.Random(2)
    lines = [f"A line with the number {n}" for n in range(40)] + ["né né né né", "né né né n", "", "  ", "short", "İİİİİİİİİİ", "ſhould differ"]
    made = []
    for n in range(200):
        chosen = ["one very common line"] * pick.choice([0, 0, 1, 2]) + pick.choices(lines, k=pick.randrange(6)) + [f"only here {n} {pick.random()}"]
        made.append((100 + n, "\n".join(pick.choice(["", " ", "\t\x0b"]) + pick.choice([str, str.upper])(c) + pick.choice(["", "\r"]) for c in chosen)))
    return [*ODD_ROWS, (None, "plain words, and more words."), (None, "A line with the number 3\nanother"), (9, "x" * 100_000 + "\n" * 3000), *made]


def found(rows, state, spark):
    documents = with_clashing_columns(documents_df(spark, rows))
    return sorted(map(tuple, repeated_lines.without_repeated_lines(documents, state).collect()), key=repr)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("lines"))


def test_adding_and_deleting_keeps_results_exact(spark, folder, monkeypatch):
    monkeypatch.setattr(repeated_lines, "PART_LINES", 60)
    rows = made_rows()
    pick = random.Random(1)
    pick.shuffle(rows)
    early, late = rows[:120], rows[120:]
    repeated_lines.add_documents(documents_df(spark, early), f"{folder}/1")
    assert found(early, f"{folder}/1", spark) == plain_version(early)
    repeated_lines.add_documents(documents_df(spark, late), f"{folder}/2", f"{folder}/1")
    assert found(rows, f"{folder}/2", spark) == plain_version(rows)

    deleted = {i for i, _ in rows if i is None or i % 3 == 0}
    ids = spark.createDataFrame([(i,) for i in [*deleted, 99_999]], "doc_id long")
    repeated_lines.delete_documents(ids, f"{folder}/3", f"{folder}/2")
    left = [row for row in rows if row[0] not in deleted]
    assert found(left, f"{folder}/3", spark) == plain_version(left)
    # Back to where it was, in tables and results.
    repeated_lines.add_documents(documents_df(spark, [row for row in rows if row[0] in deleted]), f"{folder}/4", f"{folder}/3")
    assert found(rows, f"{folder}/4", spark) == plain_version(rows)
    counts = [spark.read.parquet(f"{folder}/{n}/counts").where("documents > 0").drop("was_repeated") for n in (2, 4)]
    assert counts[0].exceptAll(counts[1]).isEmpty() and counts[1].exceptAll(counts[0]).isEmpty()


def test_more_shards_when_keys_outgrow_them(spark, folder, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SHARD_KEYS", 20)
    rows = [(n, f"a repeated line {n // 2}") for n in range(200)]
    repeated_lines.add_documents(documents_df(spark, rows[:20]), f"{folder}/a")
    repeated_lines.add_documents(documents_df(spark, rows[20:]), f"{folder}/b", f"{folder}/a")
    assert [spark.read.parquet(f"{folder}/{s}/filters").first().shards for s in "ab"] == [1, 6]
    assert found(rows, f"{folder}/b", spark) == plain_version(rows)


def test_empty_table(spark, folder):
    nothing = documents_df(spark, [(1, "x")]).where("doc_id < 0")
    repeated_lines.add_documents(nothing, f"{folder}/none")
    assert found([(1, "not in the index")], f"{folder}/none", spark) == [(1, "not in the index", 1, 0)]
    assert repeated_lines.without_repeated_lines(nothing, f"{folder}/none").count() == 0


def test_filter_finds_added_keys_and_forgets_removed_ones():
    keys = np.random.default_rng(1).integers(0, 2**64, (30_000, 2), np.uint64)
    filled = CuckooFilter.for_keys(20_000)
    filled.add(keys[:20_000])
    assert filled.contains(keys[:20_000]).all() and filled.contains(keys[20_000:]).mean() < 0.001
    filled.remove(keys[:15_000])
    filled = CuckooFilter.from_bytes(filled.to_bytes())
    assert filled.contains(keys[15_000:20_000]).all() and filled.contains(keys[:15_000]).mean() < 0.001
    with pytest.raises(FilterFull):
        CuckooFilter.for_keys(10).add(keys)
