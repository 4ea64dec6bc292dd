"""Contained test items against a plain comparison of shingle sets."""

from __future__ import annotations

import random
import re

from cohortlens.llm import decontamination
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns


def plain_shingles(text, length=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def plain_item(text):
    """An item's shingles and their length; a short item is one shingle."""
    length = min(5, len(re.findall(r"[^\W_]+", (text or "").lower())))
    return (plain_shingles(text, length), length) if length else (set(), 5)


def made_up_texts():
    """Items of 1 to 60 words, and documents that hold them whole, in part, edited, or not at all."""
    pick = random.Random(11)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(2, 6)))
    items = [[word() for _ in range(n)] for n in (1, 2, 3, 4, 5, 9, 20, 40, 60)]
    documents = []
    for n, item in enumerate(items):
        around = [word() for _ in range(4000)]
        documents.append((100 + n, " ".join([*around[:2000], *item, *around[2000:]])))
        documents.append((200 + n, " ".join(item[: len(item) * 9 // 10]).upper() + "!"))
        documents.append((300 + n, " ".join(item[: len(item) // 2])))
        documents.append((400 + n, "\n".join([*item[: len(item) // 2], "edit", *item[len(item) // 2 + 1 :]])))
    documents += [(500 + n, " ".join(items[-1])) for n in range(50)] + [(500, " ".join(items[-2]))]
    return [(n, " ".join(item)) for n, item in enumerate(items)], documents


def test_contained_items_equal_a_plain_comparison(spark, monkeypatch):
    items, documents = made_up_texts()
    items += [(17, None), (18, ""), (7, items[6][1])]
    documents = ODD_ROWS + documents
    expected = {}
    for doc, text in documents:
        for item, wording in items:
            wanted, length = plain_item(wording)
            share = len(wanted & plain_shingles(text, length)) / len(wanted) if wanted else 0
            if share >= 0.8:
                expected[doc, item] = max(share, expected.get((doc, item), 0))
    assert len(expected) > 60 and {(100 + n, n) for n in range(9)} <= set(expected)
    tables = (
        with_clashing_columns(documents_df(spark, documents)),
        with_clashing_columns(spark.createDataFrame(items, "item_id long, text string")),
    )
    for most in (decontamination.BROADCAST_MINIMA, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_MINIMA", most)
        found = decontamination.contained_items(*tables).collect()
        assert {(r.doc_id, r.item_id): r.containment for r in found} == expected and len(found) == len(expected)


def test_empty_tables(spark):
    documents, items = documents_df(spark, ODD_ROWS), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontamination.contained_items(documents.where("false"), items).count() == 0
    assert decontamination.contained_items(documents, items.where("false")).count() == 0
