"""How many users channels share, from weekly summaries of a fixed size instead of all conversions.

A summary is a theta sketch of one channel's users in one week.  Sketches of any weeks can be
united, and those of two channels intersected, so one small table answers every range of weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohorts import assign_cohorts

#: Logarithm of the user hashes that a sketch keeps: up to 64 KB, and 1.1% standard error.
SKETCH_SIZE = 13


def weekly_channel_users(conversions: DataFrame) -> DataFrame:
    """``week, channel, users``: a sketch of the distinct users per week and channel; rows without one of these don't count."""
    rows = assign_cohorts(conversions).select("week", "channel", "user_id").dropna()
    return rows.groupBy("week", "channel").agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def merged_summaries(*summaries: DataFrame) -> DataFrame:
    """One table of summaries from several, such as the stored one and one of newly arrived conversions."""
    rows = summaries[0]
    for more in summaries[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("week", "channel").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))


def channel_overlap(summaries: DataFrame, from_week: dt.date, to_week: dt.date) -> DataFrame:
    """Distinct users of every two channels, and of both, from ``from_week`` to ``to_week``, both included.

    ``users_both`` counts users of both channels in any weeks of the range.  The result has a row for every
    two channels by definition, and these one-row-per-channel sketches are all that is paired.
    """
    chosen = summaries.where(F.col("week").between(F.lit(from_week), F.lit(to_week)))
    channels = chosen.groupBy("channel").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    a, b = (channels.select(F.col("channel").alias(f"channel_{x}"), F.col("users").alias(x)) for x in "ab")
    return a.join(b, F.col("channel_a") < F.col("channel_b")).select(
        "channel_a",
        "channel_b",
        F.theta_sketch_estimate("a").alias("users_a"),
        F.theta_sketch_estimate("b").alias("users_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("users_both"),
    )
