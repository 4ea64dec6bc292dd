"""Small tables of documents that the tests build, odd rows included."""

from __future__ import annotations

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents_df(spark, rows):
    """rows: (doc_id, text); the other columns follow from them."""
    filled = [(i, text, "en" if i else None, None, None if text is None else len(text)) for i, text in rows]
    return spark.createDataFrame(filled, DOCUMENT_COLUMNS).repartition(3)


def with_clashing_columns(df):
    """Extra columns named like ones that operators make themselves."""
    for name in ("digest", "k", "ids", "words", "n", "id", "score", "key", "member", "size", "label", "class_id"):
        df = df.selectExpr("*", f"'x' as {name}")
    return df


ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "Plain words, and more words."),
    (4, "Plain words, and more words."),
    (None, "A text without an id"),
    (5, "it's   spaced\n\n out\t "),
    (6, "Ünïcödé – 漢字 \U0001f600 ﬁ ▁x <|endoftext|> </s>"),
    (7, "\x00 control \x7f"),
    (8, "a"),
]
