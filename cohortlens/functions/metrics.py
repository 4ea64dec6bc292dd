"""Scalar formulas shared by the reports.

Each takes and returns a ``Column`` built from Spark built-ins, so it folds
into the surrounding whole-stage codegen.  Money is summed as DECIMAL (exact,
independent of row order) and turned into DOUBLE only for ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels of the channel recommendation, best first.
SCALE_UP = "Scale up"
MAINTAIN = "Maintain / optimize"
SCALE_DOWN = "Scale down / deprioritize"

# Default tier thresholds on the rounded adjusted score: Scale up, Maintain.
DEFAULT_THRESHOLDS = (0.75, 0.40)
# Default metric weights: ROAS, order frequency, CPA, each one third.
EQUAL_WEIGHTS = (1 / 3, 1 / 3, 1 / 3)
# Spend-share multiplier: floor + lift * share score, from 0.90 to 1.00.
SHARE_FLOOR = 0.90
SHARE_LIFT = 0.10

# Week-over-week direction labels.
NO_PRIOR_WEEK = "No Prior Week"
IMPROVING = "Improving"
DECLINING = "Declining"
NO_CHANGE = "No Change"


def as_double(c: Column) -> Column:
    return c.cast("double")


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Fractional division; NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def round_half_away(x: Column, places: int) -> Column:
    """Round a DOUBLE to ``places`` decimals by scaling to an integer first.

    Scaling, rounding half away from zero and unscaling gives the same digits
    as engines that round the scaled binary value, so 1.005 stays 1.0 instead
    of becoming 1.01 through a decimal detour.
    """
    scale = float(10**places)
    return F.round(as_double(x) * F.lit(scale), 0) / F.lit(scale)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def target_variance(actual: Column, target: Column) -> Column:
    """actual - target, a missing actual taken as 0; NULL when the target is NULL."""
    return zero_if_null(actual) - target


def target_attainment(actual: Column, target: Column) -> Column:
    """actual / target as a fraction, a missing actual taken as 0; NULL for a 0 or NULL target."""
    return safe_div(zero_if_null(actual), target)


def cost_per_acquisition(spend: Column, users: Column) -> Column:
    """Cohort spend over distinct converted users; zero spend gives 0."""
    return safe_div(spend, users)


def return_on_ad_spend(revenue: Column, spend: Column) -> Column:
    """Window revenue over cohort spend; zero or missing spend gives NULL."""
    return safe_div(revenue, spend)


def user_profit(revenue: Column, cpa: Column) -> Column:
    """Window revenue less the cohort cost per user; NULL without a CPA."""
    return as_double(revenue) - cpa


def profitability_flag(profit: Column) -> Column:
    """1 when profit >= 0, 0 when negative, NULL without a profit."""
    return (profit >= F.lit(0.0)).cast("int")


def minmax_score(value: Column, peers_min: Column, peers_max: Column, inverted: bool = False) -> Column:
    """Min-max score among peers; 1 for every peer when max equals min.

    A NULL value scores NULL unless max equals min; peers that are all NULL
    score NULL.  With ``inverted`` the lowest value scores 1.
    """
    spread = peers_max - peers_min
    raw = safe_div(peers_max - value, spread) if inverted else safe_div(value - peers_min, spread)
    return F.when(peers_max == peers_min, F.lit(1.0)).otherwise(raw)


def composite_score(scores: Sequence[Column], weights: Sequence[float] = EQUAL_WEIGHTS) -> Column:
    """Weighted sum of scores in order; NULL when any score is NULL."""
    if len(scores) != len(weights):
        raise ValueError("one weight per score is required")
    total = None
    for score, weight in zip(scores, weights):
        term = F.lit(float(weight)) * score
        total = term if total is None else total + term
    return total


def scale_adjusted_score(
    base: Column, share_score: Column, floor: float = SHARE_FLOOR, lift: float = SHARE_LIFT
) -> Column:
    """Unrounded base score times (floor + lift * spend-share score)."""
    return base * (F.lit(floor) + F.lit(lift) * share_score)


def recommendation_tier(score: Column, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> Column:
    """Tier label of a rounded score; a NULL score falls to the lowest tier."""
    scale_up, maintain = thresholds
    return (
        F.when(score >= F.lit(float(scale_up)), F.lit(SCALE_UP))
        .when(score >= F.lit(float(maintain)), F.lit(MAINTAIN))
        .otherwise(F.lit(SCALE_DOWN))
    )


def trend_direction(ratio: Column, previous: Column) -> Column:
    """First match wins: no previous value, rising, falling, otherwise unchanged."""
    return (
        F.when(previous.isNull(), F.lit(NO_PRIOR_WEEK))
        .when(ratio > F.lit(1.0), F.lit(IMPROVING))
        .when(ratio < F.lit(1.0), F.lit(DECLINING))
        .otherwise(F.lit(NO_CHANGE))
    )
