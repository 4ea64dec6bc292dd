"""Allow and block verdicts for URLs by a list of canonical hosts and paths.

A listed entry fits its host and every subdomain, for paths that start with its
own.  A blocked Bloom filter holds the listed hosts and the canonical entries.  It is
asked for a URL's host and the domains above it, and, for those that pass, for the URL's
path cut to the lengths listed under that host.  A hash join with the list itself
removes the filter's false positives.  So the work for a URL depends on its own host,
not on how many kinds of entries the list has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is one 64-bit word; every entry sets this many of its bits.
BITS_PER_ENTRY = 4
#: About 16 bits per listed name, in at most this many blocks (16 MB): the filter's size is
#: bounded whatever the list's size, and a fuller filter only lets more through to the join.
ENTRIES_PER_BLOCK = 4
MAX_BLOCKS = 1_000_000
#: Lists up to this many entries are broadcast; longer ones are joined by a shuffled hash join.
BROADCAST_ENTRIES = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER), F.coalesce(path, F.lit(""))


def _labels(host: str) -> Column:
    return F.split(host, r"\.")


def _bits(entry: Column) -> Column:
    """The bits that an entry sets in its block."""
    draw = F.xxhash64(entry, F.lit("bits"))
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftright(draw, 6 * i).bitwiseAND(63).cast("int")) for i in range(BITS_PER_ENTRY)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks))


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``.

    ``listed`` has ``host, path, verdict``.  Of several fitting entries the
    longest host and path together wins, then the longer host, then ``block``.
    Without a fitting entry the rule is NULL and the verdict is ``otherwise``.
    A NULL URL, or one without ``://``, has an empty host and path and fits
    nothing.  Repeated rows, repeated ids and NULL ids stay as rows of their own;
    other columns are ignored; listed entries with a NULL fit nothing.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = (
        listed.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    ).withColumn("entry", F.concat("host", "path"))

    size = listed.agg(F.count("*").alias("entries"), F.max(F.size(_labels("host"))).alias("labels")).first()
    if not size.entries:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    blocks = min(MAX_BLOCKS, 2 * size.entries // ENTRIES_PER_BLOCK + 1)
    held = listed.select(F.explode(F.array("host", "entry")).alias("name"))
    bloom = F.broadcast(held.groupBy(_block(F.col("name"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("name"))).alias("word")))

    def possible(rows: DataFrame, name: Column) -> DataFrame:
        hit = F.col("word").bitwiseAND(_bits(name)) == _bits(name)
        return rows.join(bloom, (_block(name, blocks) == F.col("block")) & hit).drop("block", "word")

    def looked_up(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if size.entries <= BROADCAST_ENTRIES else table.hint("shuffle_hash")

    sites = pages.select(F.col("host").alias("site_host"), F.col("path").alias("site_path")).where("host != ''").distinct()
    depths = F.sequence(F.lit(1), F.least(F.size(_labels("site_host")), F.lit(size.labels)))
    domains = F.transform(depths, lambda depth: F.call_function("substring_index", F.col("site_host"), F.lit("."), -depth))
    named = possible(sites.withColumn("host", F.explode(domains)), F.col("host"))
    # No more lengths than the longest listed path has characters.
    lengths = listed.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths"))
    fitting = F.filter("lengths", lambda length: length <= F.length("site_path"))
    tried = (
        named.join(looked_up(lengths), "host")
        .select("site_host", "site_path", "host", F.explode(fitting).alias("length"))
        .select("site_host", "site_path", "host", F.substring("site_path", F.lit(1), F.col("length")).alias("path"))
    )
    best = F.max(F.struct(F.length("entry"), F.length("host"), "verdict", "entry")).alias("best")
    hits = (
        possible(tried, F.concat("host", "path")).join(looked_up(listed), ["host", "path"]).groupBy("site_host", "site_path").agg(best)
    )
    return pages.join(
        hits, (F.col("host") == F.col("site_host")) & (F.col("path") == F.col("site_path")), "left"
    ).select(
        "page_id", "host", "path", F.col("best.entry").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
