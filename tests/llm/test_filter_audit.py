"""The audit against the filters applied one after another in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from cohortlens.llm import filter_audit
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns


def fails(name, rows, i, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(text == other and (i is None or j < i) for j, other, _ in rows if j is not None),
    }[name]


def plain_version(rows, labels):
    """The rows of the audit, from ``rows`` (id, text, part) and ``labels`` (id: quality, toxic)."""
    failing = [{name for name in "ABCDE" if fails(name, rows, i, text)} for i, text, _ in rows]
    found, shares = {}, Counter()
    for part in {part for *_, part in rows}:
        own = [at for at, row in enumerate(rows) if row[2] == part]
        for order in permutations("ABCDE"):
            kept = own
            for step, name in enumerate(order, 1):
                removed = [at for at in kept if name in failing[at]]
                kept = [at for at in kept if name not in failing[at]]
                quality, toxic = (sum(labels.get(rows[at][0], (0, 0))[k] == 1 for at in removed) for k in (0, 1))
                redundant = sum(name in failing[at] for at in own) - len(removed)
                alone = sum(failing[at] == {name} for at in own)
                shares[part, name] += len(removed)
                found[part, "".join(order), step] = len(kept), len(removed), redundant, alone, quality, toxic
    return sorted((*key, *values, shares[key[0], key[1][key[2] - 1]]) for key, values in found.items())


def made_rows():
    pick = random.Random(4)
    texts = []
    for _ in range(60):
        words = [pick.choice(["alpha", "Beta", "née", "x", " ", "GAMMA"]) + str(pick.randrange(90)) for _ in range(pick.choice([5, 49, 50, 80]))]
        texts.append(pick.choice([" ", "\n", "\t "]).join(words) + pick.choice(["", "", " 5%"]))
    copies = [pick.choice(texts) for _ in range(40)]
    return [*ODD_ROWS, (None, "Plain words, and more words."), *enumerate(texts + copies, 100)]


def test_equals_the_plain_version(spark):
    rows = made_rows()
    parts = [None if n % 3 == 0 else f"s{n % 3}" for n in range(len(rows))]
    documents = spark.createDataFrame([(i, t, s) for (i, t), s in zip(rows, parts)], "doc_id long, text string, source string")
    labels = {i: (n % 2, n % 5 == 0) for n, (i, _) in enumerate(rows) if i is not None and n % 4}
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_documents(with_clashing_columns(documents.repartition(3)), table).collect()
    assert sorted(map(tuple, found)) == plain_version([(i, t or "", s or "") for (i, t), s in zip(rows, parts)], labels)


def test_other_filters_and_large_counts(spark):
    failures = spark.range(100_000).selectExpr("'all' as part", "cast(id % 4 as int) as failed", "true as good", "false as toxic")
    rows = {(r.filter_order, r.step): r for r in filter_audit.audit_orders(failures, "XY").collect()}
    assert len(rows) == 4
    first, second = rows["XY", 1], rows["XY", 2]
    assert (first.kept, first.removed, first.redundant, first.unique_fails, first.good_lost) == (50_000, 50_000, 0, 25_000, 50_000)
    assert (second.kept, second.removed, second.redundant, second.shapley) == (25_000, 25_000, 25_000, 75_000)


def test_empty_table(spark):
    nothing = documents_df(spark, [(1, "x")]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_documents(nothing, labels).count() == 0
