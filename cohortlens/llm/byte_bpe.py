"""Byte-level BPE over whole texts: encoding to token ids and decoding back to bytes.

A text is split into pre-tokens by the tokenizer's pattern and each pre-token is
merged on its own.  Long texts are cut into overlapping chunks whose pre-tokens
are found in parallel.  A chunk starts in the middle of the text, so its first
pre-tokens may be wrong, but after the first boundary that both neighbours find
in their overlap they agree for good.  The text is cut at those boundaries and
the pieces are encoded in parallel; their ids follow each other as if the text
had been encoded whole.  No cut follows white space, as a run of it is split
differently at the end of a text than before a word.  Where an overlap has no common boundary (one very long
word, say), the two chunks stay one piece.

Ids are kept as little-endian unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts over this many code points are cut into chunks; each chunk reads this much into the next.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


def read_ranks(ranks_file: str) -> bytes:
    """The rank file as it is: one base64 token and its rank per line."""
    with open(ranks_file, "rb") as file:
        return file.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


def _encode_texts(ranks: bytes, pattern: str) -> Callable:
    """Maps the column ``text`` to ``ids`` and passes the other columns on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        import tiktoken

        encoding = None
        for batch in batches:
            encoding = encoding or tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=parse_ranks(ranks), special_tokens={}
            )
            ids = [np.array(encoding.encode_ordinary(text.as_py()), "<u4").tobytes() for text in batch.column("text")]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(ids, pa.binary())], [*kept, "ids"]
            )

    return run


def _decode_ids(ranks: bytes) -> Callable:
    """Maps the column ``ids`` to ``decoded`` and passes the other columns on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        token_of: list[bytes] = []
        for batch in batches:
            if not token_of:
                by_rank = {rank: token for token, rank in parse_ranks(ranks).items()}
                token_of = [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
            texts = [
                b"".join(map(token_of.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist()))
                for ids in batch.column("ids")
            ]
            kept = [name for name in batch.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(texts, pa.binary())], [*kept, "decoded"]
            )

    return run


def _chunk_boundaries(pattern: str, chunk: int, overlap: int) -> Callable:
    """Pre-token starts of each chunk inside the overlaps with its two neighbours, as text positions.

    ``tail`` leaves out those after white space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for k, text in zip(batch.column("k").to_pylist(), batch.column("chunk").to_pylist()):
                starts = [match.start() for match in split.finditer(text)]
                heads.append([k * chunk + s for s in starts if s < overlap])
                tails.append([k * chunk + s for s in starts if s >= chunk and not text[s - 1].isspace()])
            positions = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("k"), pa.array(heads, positions), pa.array(tails, positions)],
                ["digest", "k", "head", "tail"],
            )

    return run


def piece_starts(long_texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``digest, cuts``: where each long text (``digest, text``) may be cut between pre-tokens."""
    chunks = (
        long_texts.select("digest", "text", F.explode(F.expr(f"sequence(0L, (length(text) - 1) div {chunk})")).alias("k"))
        .select("digest", "k", F.expr(f"substring(text, cast(k * {chunk} + 1 as int), {chunk + overlap})").alias("chunk"))
        .mapInArrow(
            _chunk_boundaries(pattern, chunk, overlap), "digest string, k long, head array<long>, tail array<long>"
        )
    )
    ends = chunks.select("digest", (F.col("k") + 1).alias("k"), "tail")
    cuts = chunks.drop("tail").join(ends, ["digest", "k"]).select(
        "digest", F.array_min(F.array_intersect("head", "tail")).alias("cut")
    )
    return cuts.groupBy("digest").agg(F.sort_array(F.collect_set("cut")).alias("cuts"))


def encode(
    documents: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``doc_id, ids`` of every row's whole text, without special tokens.

    A NULL or empty text has no ids.  Repeated rows, repeated ids and NULL ids
    stay as rows of their own.  Other columns are ignored.
    """
    ranks = read_ranks(ranks_file)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    to_ids = _encode_texts(ranks, pattern)
    short = texts.where(~is_long).mapInArrow(to_ids, documents.select("doc_id").schema.add("ids", "binary"))

    long_rows = texts.where(is_long).withColumn("digest", F.sha2("text", 256))
    # Copies of a long text are encoded once.
    long_texts = long_rows.select("digest", "text").dropDuplicates(["digest"])
    cuts = piece_starts(long_texts, pattern, chunk_chars, overlap_chars)
    pieces = (
        long_texts.join(cuts, "digest", "left")
        .withColumn("starts", F.expr("array_distinct(concat(array(0L), coalesce(cuts, array())))"))
        .select("digest", "text", "starts", F.posexplode("starts").alias("k", "start"))
        .withColumn("end", F.expr("coalesce(get(starts, k + 1), cast(length(text) as bigint))"))
        .select("digest", "k", F.expr("substring(text, cast(start + 1 as int), cast(end - start as int))").alias("text"))
        .mapInArrow(to_ids, "digest string, k int, ids binary")
    )
    whole = pieces.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("pieces"))
    whole = whole.select("digest", F.expr("aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))").alias("ids"))
    return short.unionByName(long_rows.select("doc_id", "digest").join(whole, "digest").select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Replaces the column ``ids`` by ``decoded``, the bytes of its tokens one after another.

    NULL ids decode to no bytes; all rows stay, repeated ones too.  An id that the file
    does not list fails the task.
    """
    others = [name for name in encoded.columns if name != "ids"]
    schema = encoded.select(*others).schema.add("decoded", "binary")
    return encoded.select(*others, F.coalesce("ids", F.lit(b"")).alias("ids")).mapInArrow(
        _decode_ids(read_ranks(ranks_file)), schema
    )
