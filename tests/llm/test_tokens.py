"""Token counts and byte-level BPE against the tokenizer libraries on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest

from cohortlens.llm import byte_bpe, token_counts
from tests.llm.documents import ODD_ROWS, documents_df, with_clashing_columns

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def tokenizer(name):
    return os.path.join(TOKENIZERS, name)


def long_rows():
    """Texts of several chunks: mixed words, one endless word, white space, digits, and blank lines before a chunk."""
    pick = random.Random(5)
    words = ["the", "it's", "  ", "\n", "42", "née", "漢字", "!?", "don't", "x" * 40, "\t\t "]
    return [
        (100, " ".join(pick.choice(words) for _ in range(3000))),
        (101, "z" * 2500),
        (102, " " * 2500 + "end"),
        (103, "".join(pick.choice(words) for _ in range(3000))),
        (104, "a b" * 900),
        (104, "a b" * 900),
        (105, "x" + " word" * 139 + "yz\n\n" + "Next word " * 100),
        (106, "x" + " word" * 139 + "yz\n\t" + "x = 1\n" * 100),
    ]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_the_library_and_a_second_run_encodes_nothing(spark, tmp_path, name):
    rows = ODD_ROWS + [(9, "word " * 3000)]
    documents = with_clashing_columns(documents_df(spark, rows))
    cache = str(tmp_path / "cache")
    count = token_counts.counter(name.rpartition(".")[2], open(tokenizer(name), "rb").read())
    expected = sorted(
        ((i, len((t or "").encode()), count([t or ""])[0]) for i, t in rows), key=lambda row: (row[0] or 0, row[1])
    )
    for _ in range(2):
        found = token_counts.count_tokens(documents, tokenizer(name), cache).collect()
        assert sorted(map(tuple, found), key=lambda row: (row[0] or 0, row[1])) == expected
    distinct = {t or "" for _, t in rows}
    assert spark.read.parquet(cache).count() == len(distinct)


def test_counts_of_another_tokenizer_are_not_mixed(spark, tmp_path):
    documents = documents_df(spark, [(1, "some unusual wording")])
    cache = str(tmp_path / "cache")
    counts = [
        token_counts.count_tokens(documents, tokenizer(name), cache).first().n_tokens
        for name in ("piece_bpe_32k.model", "word_bpe_49k.json", "piece_bpe_32k.model")
    ]
    assert counts[0] == counts[2]
    assert spark.read.parquet(cache).count() == 2


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    import tiktoken

    ranks_file = tokenizer("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.parse_ranks(byte_bpe.read_ranks(ranks_file))
    library = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = ODD_ROWS + long_rows()
    documents = with_clashing_columns(documents_df(spark, rows))
    encoded = byte_bpe.encode(documents, ranks_file, chunk_chars=700, overlap_chars=30)

    def key(row):
        return (row[0] or 0, hashlib.sha256(row[1]).digest())

    def packed(text):
        ids = library.encode_ordinary(text or "")
        return struct.pack(f"<{len(ids)}I", *ids)

    assert sorted(((r.doc_id, bytes(r.ids)) for r in encoded.collect()), key=key) == sorted(
        ((i, packed(t)) for i, t in rows), key=key
    )
    decoded = byte_bpe.decode(encoded, ranks_file).collect()
    assert sorted(((r.doc_id, bytes(r.decoded)) for r in decoded), key=key) == sorted(
        ((i, (t or "").encode()) for i, t in rows), key=key
    )


def test_long_texts_are_cut_into_pieces(spark):
    texts = documents_df(spark, long_rows()[:1]).selectExpr("'d' as digest", "text")
    cuts = byte_bpe.piece_starts(texts, byte_bpe.SPLIT_PATTERN, 700, 30).first().cuts
    assert len(cuts) >= 5


def test_empty_table(spark, tmp_path):
    nothing = documents_df(spark, [(1, "x")]).where("doc_id < 0")
    assert token_counts.count_tokens(nothing, tokenizer("piece_bpe_32k.model"), str(tmp_path / "c")).count() == 0
    assert byte_bpe.encode(nothing, tokenizer("byte_bpe_50k.tiktoken")).count() == 0
