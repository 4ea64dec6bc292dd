"""Near-duplicate classes against a plain comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from cohortlens.llm import near_duplicates, sketches
from cohortlens.llm.components import connected_components
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns


def made_up_rows():
    """Groups of copies with a few words changed, one of them large, among unrelated texts."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7)))
    rows = []
    for group in range(30):
        original = [word() for _ in range(pick.choice([8, 60, 300]))]
        for _ in range(60 if group == 0 else pick.randint(1, 5)):
            copy = list(original)
            for _ in range(pick.randint(0, len(copy) // 40)):
                copy[pick.randrange(len(copy))] = word()
            rows.append((1000 + len(rows), " ".join(copy)))
    return rows


def plain_classes(rows):
    """Class of each row by comparing all pairs; the weights' counts are taken over distinct texts."""
    texts = sorted({text or "" for _, text in rows})
    sets = [Counter(sketches.shingle_hashes(text).tolist()) for text in texts]
    frequency = Counter(shingle for held in sets for shingle in held)
    weight = {
        s: min(1.0, max(0.5, np.log(n / len(texts)) / np.log(0.01))) if n > 0.01 * len(texts) else 1.0
        for s, n in frequency.items()
    }
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            shared = sum(min(n, b[s]) * weight[s] for s, n in a.items() if s in b)
            total = sum(n * weight[s] for s, n in a.items()) + sum(n * weight[s] for s, n in b.items()) - shared
            if total and shared / total >= 0.8:
                parent[root(i)] = root(j)
    return {text: root(i) for i, text in enumerate(texts)}


def test_classes_equal_all_pairs(spark):
    rows = ODD_ROWS + made_up_rows()
    rows += [(9000 + n, rows[-1][1]) for n in range(40)]
    found = near_duplicates.near_duplicate_classes(with_clashing_columns(documents_df(spark, rows))).collect()
    plain = plain_classes(rows)
    smallest = {}
    for doc, text in rows:
        if doc is not None:
            key = plain[text or ""]
            smallest[key] = min(doc, smallest.get(key, doc))
    expected = sorted(((doc or 0), smallest.get(plain[text or ""]) or 0) for doc, text in rows)
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in found) == expected

    kept = near_duplicates.without_near_duplicates(documents_df(spark, rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(smallest.get(key, 0) for key in set(plain.values()))


def test_links_between_edge_members_of_a_large_bucket_join_their_classes(spark, monkeypatch):
    """Edited copies of one text that are mostly too far from the central one, but near to some other."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 3)
    monkeypatch.setattr(near_duplicates, "BLOCK", 40, raising=False)
    pick = random.Random(8)
    original = [f"w{n}" for n in range(400)]
    rows = []
    for family in range(60):
        edited = list(original)
        for at in pick.sample(range(400), 2):
            edited[at] = f"f{family}x{at}"
        for copy in range(3):
            again = list(edited)
            for at in pick.sample(range(400), pick.choice([2, 3])):
                again[at] = f"c{family}y{copy}z{at}"
            rows.append((len(rows), " ".join(again)))
    plain = plain_classes(rows)
    smallest = {}
    for doc, text in rows:
        smallest.setdefault(plain[text], doc)
    found = near_duplicates.near_duplicate_classes(documents_df(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == {doc: smallest[plain[text]] for doc, text in rows}


def test_samples_agree_with_the_chance_of_the_similarity():
    random_ = np.random.default_rng(2)
    ids = np.unique(random_.integers(0, 2**63, 900, dtype=np.uint64))
    weights = random_.choice([0.5, 1.0, 3.0], len(ids))
    a, b = (ids[:600], weights[:600]), (ids[100:], weights[100:] * random_.choice([1, 2], len(ids) - 100))
    agreed = sketches.weighted_samples(*a, 8000) == sketches.weighted_samples(*b, 8000)
    assert abs(agreed.mean() - sketches.weighted_jaccard(a, b)) < 0.025


def test_shingles_ignore_case_and_punctuation_and_keep_order():
    one, two = sketches.shingle_hashes("One two, THREE four five six"), sketches.shingle_hashes("one two three\nfour-five six")
    assert (one == two).all() and len(one) == 2
    assert len(sketches.shingle_hashes("...")) == 0 and len(sketches.shingle_hashes("a b")) == 1
    assert sketches.shingle_hashes("a b") != sketches.shingle_hashes("b a")


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(100, 101), (101, 101)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**{n: 0 for n in range(61)}, 100: 100, 101: 100}


def test_empty_table(spark):
    nothing = documents_df(spark, ODD_ROWS).where("false")
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0
    assert near_duplicates.without_near_duplicates(nothing).count() == 0
