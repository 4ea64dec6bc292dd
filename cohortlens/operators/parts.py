"""Cutting large tables into more parts, so that what one task holds in memory does not grow with them.

A session shuffles into a fixed number of parts.  Sorting and aggregating them
takes memory in proportion to their rows, so large tables need more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a stored table for every part.
ROWS_PER_PART = 250_000


def parts_of(stored: DataFrame) -> int:
    """How many parts a stored table needs; counting its rows reads only the ends of its files."""
    return max(1, -(-stored.count() // ROWS_PER_PART))


def spread(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``rows`` in ``parts`` parts by ``keys`` if these are more than the session makes."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys) if parts > usual else rows


def spread_by_user(rows: DataFrame, stored: DataFrame, uses: int = 1) -> DataFrame:
    """``rows`` parted by ``user_id`` if ``stored``, which they come from, needs more parts than the session makes.

    Joins on the user and aggregations by keys with the user then keep these parts.
    ``uses`` is how many aggregations of the rows one task may hold together.
    """
    return spread(rows, uses * parts_of(stored), "user_id")
