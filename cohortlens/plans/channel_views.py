"""Views derived from the channel ranking, and the per-cohort scorecard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metrics import DEFAULT_THRESHOLDS, EQUAL_WEIGHTS, as_double
from cohortlens.operators.attribution import WINDOW_DAYS
from cohortlens.operators.cohorts import COHORT_KEY, assign_cohorts, cohort_conversions, cohort_spend
from cohortlens.plans.reports import channel_prioritization, scored_channels

K = list(COHORT_KEY)


def peer_scores(conversions: DataFrame, orders: DataFrame, spend: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Unrounded min-max scores of ROAS, order frequency, CPA and spend share among peers."""
    scored = scored_channels(conversions, orders, spend, days)
    return scored.select(*K, "roas_score", "order_frequency_score", "cpa_score", "spend_share_score")


def weighted_channel_prioritization(
    conversions: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    weights: Sequence[float] = (0.5, 0.3, 0.2),
    thresholds: Sequence[float] = (0.70, 0.35),
) -> DataFrame:
    """Channel prioritization with caller-chosen metric weights and tier thresholds."""
    return channel_prioritization(conversions, orders, spend, weights=weights, thresholds=thresholds)


def top_channels(ranking: DataFrame, top: int = 3) -> DataFrame:
    """Channels ranked ``top`` or better in their week and country (ties can give more rows)."""
    return ranking.where(F.col("channel_rank") <= top).select(
        *K, "adjusted_composite_score", "channel_rank", "recommendation"
    )


def recommendation_changes(ranking: DataFrame) -> DataFrame:
    """Rows whose recommendation differs from the same series' previous ranked week."""
    series = Window.partitionBy("country", "channel").orderBy("week")
    prev = ranking.select(
        *K,
        "recommendation",
        "adjusted_composite_score",
        F.lag("week").over(series).alias("previous_week"),
        F.lag("recommendation").over(series).alias("previous_recommendation"),
        F.lag("adjusted_composite_score").over(series).alias("_prev_score"),
    )
    changed = prev.where(
        F.col("previous_week").isNotNull() & (F.col("recommendation") != F.col("previous_recommendation"))
    )
    return changed.select(
        *K,
        "previous_week",
        "previous_recommendation",
        "recommendation",
        (F.col("adjusted_composite_score") - F.col("_prev_score")).alias("score_change"),
    )


def tier_history(ranking: DataFrame) -> DataFrame:
    """How often each (country, channel) landed in each recommendation tier."""
    return ranking.groupBy("country", "channel", "recommendation").agg(
        F.count(F.lit(1)).cast("long").alias("weeks"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.avg("channel_rank").alias("mean_rank"),
    )


def cohort_scorecard(
    conversions: DataFrame,
    spend: DataFrame,
    targets: DataFrame,
    profitability: DataFrame,
    ranking: DataFrame,
) -> DataFrame:
    """One wide row per non-NULL cohort key seen in conversions, spend or targets.

    ``profitability`` and ``ranking`` are the post-conversion profitability
    and channel prioritization reports of the same inputs.
    """
    nonnull = F.col("week").isNotNull() & F.col("country").isNotNull() & F.col("channel").isNotNull()
    conv = (
        cohort_conversions(assign_cohorts(conversions))
        .where(nonnull)
        .select(*K, "actual_conversions", F.lit(True).alias("in_conversions"))
    )
    money = (
        cohort_spend(spend.select(*K, "spend"))
        .where(nonnull)
        .select(*K, "spend_total", F.lit(True).alias("in_spend"))
    )
    plan = (
        targets.where(nonnull)
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("target_rows"))
        .withColumn("in_targets", F.lit(True))
    )
    keys = conv.join(money, K, "full_outer").join(plan, K, "full_outer")
    prof = profitability.select(*K, "pct_profitable_users")
    rank = ranking.select(*K, "channel_rank", "recommendation")
    wide = keys.join(prof, K, "left").join(rank, K, "left")
    return wide.select(
        *K,
        F.coalesce(F.col("in_conversions"), F.lit(False)).alias("in_conversions"),
        F.coalesce(F.col("in_spend"), F.lit(False)).alias("in_spend"),
        F.coalesce(F.col("in_targets"), F.lit(False)).alias("in_targets"),
        F.coalesce(F.col("actual_conversions"), F.lit(0)).cast("long").alias("actual_conversions"),
        as_double(F.coalesce(F.col("spend_total"), F.lit(0))).alias("actual_spend"),
        F.coalesce(F.col("target_rows"), F.lit(0)).cast("long").alias("target_rows"),
        "pct_profitable_users",
        "channel_rank",
        "recommendation",
    )


__all__ = [
    "DEFAULT_THRESHOLDS",
    "EQUAL_WEIGHTS",
    "cohort_scorecard",
    "peer_scores",
    "recommendation_changes",
    "tier_history",
    "top_channels",
    "weighted_channel_prioritization",
]
