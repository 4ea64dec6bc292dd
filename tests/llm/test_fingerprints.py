"""Fingerprints against signatures collected word by word, and their likeness against plain sets."""

from __future__ import annotations

import random

import pytest

from cohortlens.llm import fingerprints
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns


def plain_signatures(text):
    words, common = text.lower().split(), set(fingerprints.ANCHORS.split())
    found = set()
    for at, word in enumerate(words):
        content = [w for w in words[at + 1 :] if w not in common][: fingerprints.CHAIN]
        if word in common and len(content) == fingerprints.CHAIN:
            found.add((word, *content))
    return found


def test_likeness_equals_plain_sets():
    pick = random.Random(4)
    words = ["the", "of", "und", "la", *"abcdefghijklmnop"]
    for _ in range(300):
        base = [pick.choice(words) for _ in range(60)]
        one, two = " ".join(["the", *base]), " ".join(["the", *base[: pick.randint(10, 60)], *pick.choices(words, k=5)])
        a, b = plain_signatures(one), plain_signatures(two)
        assert len(fingerprints.signatures(one)) == len(a)
        found = fingerprints.likeness(fingerprints.fingerprint(one), fingerprints.fingerprint(two))
        assert abs(found - len(a & b) / len(a | b)) < 1e-9
        pruned = fingerprints.likeness(fingerprints.fingerprint(one), fingerprints.fingerprint(two), 0.8)
        assert pruned == (found if found >= 0.8 else 0.0)


def test_texts_without_signatures_equal_only_themselves():
    texts = ["", ".", "..", "one", "two", "one two", "two one", "the", "the the"]
    found = [fingerprints.fingerprint(text) for text in texts]
    assert len(set(found)) == len(texts)
    assert fingerprints.likeness(found[0], found[0]) == 1 and fingerprints.likeness(found[3], found[4]) == 0


@pytest.mark.parametrize("least", [0.4, 0.8])
def test_search_finds_all_similar_pairs(spark, least):
    pick = random.Random(6)
    texts = [text or "" for _, text in ODD_ROWS]
    for _ in range(20):
        base = [pick.choice(["the", "of", *"abcdefghijklmnop"]) for _ in range(pick.choice([20, 200, 400]))]
        texts += [" ".join([*base[: len(base) - pick.randint(0, len(base) // 2)], *pick.choices("qrst", k=3)]) for _ in range(5)]
    made = sorted({fingerprints.fingerprint(text) for text in texts})
    expected = {(a, b) for a in made for b in made if a < b and fingerprints.likeness(a, b) >= least}
    rows = fingerprints.fingerprint_texts(documents_df(spark, list(enumerate(texts))), {"text": "fingerprint"})
    found = [tuple(sorted((r.left, r.right))) for r in fingerprints.similar_fingerprints(rows, least).collect()]
    assert len(expected) > 10 and sorted(found) == sorted(expected)


def test_odd_rows_keep_their_columns(spark):
    documents = with_clashing_columns(documents_df(spark, ODD_ROWS))
    made = fingerprints.fingerprint_texts(documents, {"text": "fingerprint"})
    found = fingerprints.compare_fingerprints(made, {"same": ("fingerprint", "fingerprint")})
    assert found.columns == [*(c for c in documents.columns if c != "text"), "fingerprint", "same"]
    assert found.where("same = 1").count() == len(ODD_ROWS)
    assert fingerprints.fingerprint_texts(documents.where("false"), {"text": "fingerprint"}).count() == 0


def test_null_fingerprints_and_columns_named_like_new_ones(spark):
    one = fingerprints.fingerprint("the quick fox of the deep woods")
    rows = spark.createDataFrame([(1, one, one, "old"), (2, one, None, "old"), (3, None, None, "old")], "id long, a string, b string, same string")
    found = fingerprints.compare_fingerprints(rows, {"same": ("a", "b")})
    assert {r.id: r.same for r in found.collect()} == {1: 1.0, 2: None, 3: None}
    texts = spark.createDataFrame([("the quick fox of the deep woods", "old")], "text string, mark string")
    assert [tuple(r) for r in fingerprints.fingerprint_texts(texts, {"text": "mark"}).collect()] == [(one,)]
