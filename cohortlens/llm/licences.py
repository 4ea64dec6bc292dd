"""Licence notices in texts, found through a positional index of the notices' rarest words.

Every template is the text of a notice and a key phrase in it, whose words must stand next
to each other.  How rare each template word is comes from counts over all documents.  The
index holds each phrase's rarest word with its position.  All words of a document are looked
up in it at once, so a text costs the same however many templates there are.  Where a word
is found, the template's second rarest word must stand at its own distance, and then
the whole phrase.  The template words that stand where the template has them give a
score, weighted by rarity.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole notices and standard file headers, one text per file.
TEXTS = os.path.join(os.path.dirname(os.path.abspath(__file__)), "licence_texts")


@dataclass(frozen=True)
class Licence:
    """``notice`` is the text itself, or the name of a file in ``TEXTS``."""

    label: str
    phrase: str
    notice: str


LICENCES = (
    Licence("mit", "mit license", "released under the mit license"),
    Licence("apache", "apache license", "licensed under the apache license version 2 0"),
    Licence("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    Licence("lgpl", "lesser general public license", "licensed under the gnu lesser general public license"),
    Licence("agpl", "affero general public license", "licensed under the gnu affero general public license"),
    Licence("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Licence("epl", "eclipse public license", "made available under the terms of the eclipse public license 2 0"),
    Licence("bsd", "bsd license", "released under the bsd license"),
    Licence("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Licence("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Licence("all-rights-reserved", "all rights reserved", "all rights reserved"),
    Licence("mit", "permission is hereby granted free of charge", "mit.txt"),
    Licence("isc", "permission to use copy modify and or distribute this software", "isc.txt"),
    Licence("bsd", "redistribution and use in source and binary forms", "bsd.txt"),
    Licence("apache", "licensed under the apache license version 2 0", "apache.txt"),
    Licence("gpl", "under the terms of the gnu general public license", "gpl.txt"),
    Licence("public-domain", "released into the public domain", "unlicense.txt"),
)

#: The labels that are reported apart from the others, with the first phrase of each.
BASE_LABELS = ("apache", "gpl", "mit")

#: Everything that separates words: ASCII other than digits and letters (after lower-casing A-Z).
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

INDEX = (
    "word string, number int, at int, second string, distance int, phrase array<string>, "
    "notice array<string>, weights array<double>, offset int"
)


def notice_words(licence: Licence) -> list[str]:
    text = licence.notice
    if text.endswith(".txt"):
        with open(os.path.join(TEXTS, text), encoding="utf-8") as file:
            text = file.read()
    return re.findall(WORD, text.translate(str.maketrans(_UPPER, _LOWER)))


def text_words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def word_rarity(words: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Inverse document frequency over all rows of ``words``, of the words in ``vocabulary`` only."""
    # Every row has the empty word once, which counts the rows.
    known = words.sparkSession.createDataFrame([(word,) for word in sorted({"", *vocabulary})], "word string")
    own = words.select(F.explode_outer(F.concat(F.array(F.lit("")), F.array_distinct("words"))).alias("word"))
    found = {row.word: row["count"] for row in own.join(F.broadcast(known), "word").groupBy("word").count().collect()}
    rows = found.get("", 0)
    return {word: math.log((1 + rows) / (1 + found.get(word, 0))) + 1 for word in vocabulary}


def index_rows(licences: tuple[Licence, ...], notices: list[list[str]], rarity: dict[str, float]) -> list[tuple]:
    """One row per template under the rarest word of its phrase, and one under the empty word."""
    rows: list[tuple] = [("", None, 0, None, None, None, None, None, None)]
    for number, (licence, notice) in enumerate(zip(licences, notices)):
        phrase = licence.phrase.split()
        offset = next(at for at in range(len(notice)) if notice[at : at + len(phrase)] == phrase)
        first, second = sorted(range(len(phrase)), key=lambda at: (-rarity[phrase[at]], at))[:2]
        total = sum(rarity[word] for word in notice)
        weights = [rarity[word] / total for word in notice]
        rows.append((phrase[first], number, first, phrase[second], second, phrase, notice, weights, offset))
    return rows


def scan_licences(documents: DataFrame, licences: tuple[Licence, ...] = LICENCES) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of every row.

    ``n_base`` counts the places of the base labels' first phrases, and
    ``first_word`` and ``last_word`` are the smallest and largest word position
    where one starts (NULL without any).  Label lists are sorted, distinct and
    comma-joined, empty without any.  ``score`` is the best share of a notice
    around a found phrase, from 0 to 1.  Phrases have two words at least.

    A NULL or empty text has no words and no labels.  Repeated rows, repeated
    ids and NULL ids stay as rows of their own; other columns are ignored.
    """
    words = documents.select("doc_id", F.xxhash64("text").alias("text_key"), text_words(F.col("text")).alias("words"))
    notices = [notice_words(licence) for licence in licences]
    rarity = word_rarity(words, {word for notice in notices for word in notice})
    index = documents.sparkSession.createDataFrame(index_rows(licences, notices, rarity), INDEX)

    # The empty word before the others is found once in every row, so rows without a licence stay.
    looked_up = words.select(
        "doc_id", "text_key", "words", F.posexplode_outer(F.concat(F.array(F.lit("")), F.col("words"))).alias("place", "word")
    ).join(F.broadcast(index), "word")  # one row per template
    start = F.col("place") - 1 - F.col("at")
    fits = (
        (start >= 0)
        & (F.get("words", start + F.col("distance")) == F.col("second"))
        & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    )
    found = looked_up.where(F.isnull("number") | fits)
    standing = F.transform(
        "notice", lambda word, at: F.when(F.get("words", start - F.col("offset") + at) == word, F.get("weights", at)).otherwise(0.0)
    )
    places = found.select(
        "doc_id",
        "text_key",
        "number",
        F.when(F.isnull("number"), F.size("words")).alias("n_words"),
        start.alias("start"),
        F.when(F.col("number").isNotNull(), F.aggregate(standing, F.lit(0.0), lambda total, part: total + part)).alias("share"),
    )

    base = [next(n for n, licence in enumerate(licences) if licence.label == label) for label in BASE_LABELS]
    is_base = F.col("number").isin(base)
    label = F.get(F.array(*(F.lit(licence.label) for licence in licences)), F.col("number"))

    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, label))), ",")

    # Rows with equal ids and texts are judged together and then repeated.
    judged = places.groupBy("doc_id", "text_key").agg(
        F.count("n_words").alias("copies"),
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).cast("long").alias("last_word"),
        labels(is_base).alias("base_labels"),
        labels(F.col("number").isNotNull()).alias("labels"),
        F.least(F.coalesce(F.max("share"), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
    return judged.select(
        "doc_id",
        "n_words",
        F.expr("n_base div copies").alias("n_base"),
        *("first_word", "last_word", "base_labels", "labels", "score"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
