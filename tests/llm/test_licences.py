"""Licence places against a plain search through each text's words."""

from __future__ import annotations

import re

from cohortlens.llm import licences
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns

ROWS = ODD_ROWS + [
    (20, "Released under the MIT License."),
    (21, "mit mit license license MIT\nLICENSE apache-license"),
    (22, "GNU General Public License, then the general-public license and an Apache License, Version 2.0"),
    (23, "MITé license, mit licenseé, general public"),
    (24, "word " * 20000 + "mit license"),
    (25, "All rights reserved. Licensed under CC BY-NC 4.0."),
    (26, "license mit"),
]
PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}


def plain_scan(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(licences.WORD, lowered)
    places = [(i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p)] == p]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_places_equal_a_plain_search(spark):
    found = licences.scan_licences(with_clashing_columns(documents_df(spark, ROWS))).collect()
    assert sorted(repr(tuple(r)[:6]) for r in found) == sorted(repr((i, *plain_scan(t))) for i, t in ROWS)
    for row in found:
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
    by_id = {r.doc_id: r for r in found}
    assert by_id[20].score > 0.999 and by_id[24].score < 1
    assert by_id[25].labels == "all-rights-reserved,cc-by-nc"


def test_empty_table(spark):
    assert licences.scan_licences(documents_df(spark, ROWS).where("false")).count() == 0


def test_whole_notices_are_recognised(spark):
    """Also after a heading, with other line breaks, and with one word changed."""
    rows = []
    for n, name in enumerate(("mit", "isc", "bsd", "apache", "gpl", "unlicense")):
        with open(f"{licences.TEXTS}/{name}.txt", encoding="utf-8") as file:
            text = file.read()
        rows += [(2 * n, f"Copyright 2020 Somebody\n\n{text}"), (2 * n + 1, text.replace("\n", " ").replace("software", "material", 1))]
    found = {row.doc_id: row for row in licences.scan_licences(documents_df(spark, rows)).collect()}
    assert [found[n].labels for n in range(0, 12, 2)] == ["mit", "isc", "bsd", "apache", "gpl", "public-domain"]
    assert all(found[n].score > 0.999 for n in range(0, 12, 2)) and all(0.9 < found[n].score < 1 for n in (1, 5))


def test_many_templates_change_no_places(spark):
    more = tuple(licences.Licence(f"made-{n}", f"made{n} up license", f"under the made{n} up license or{n}") for n in range(200))
    rows = [*ROWS, (30, "Under the Made7 up license or7, under the made8 up-license")]
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    few, many = (licences.scan_licences(documents_df(spark, rows), given).collect() for given in (licences.LICENCES, licences.LICENCES + more))
    assert sorted(repr([row[c] for c in columns]) for row in few) == sorted(repr([row[c] for c in columns]) for row in many)
    (made,) = (row for row in many if row.doc_id == 30)
    assert made.labels == "made-7,made-8" and made.score > 0.999
