"""The four weekly acquisition reports, built from the operators.

* ``metrics_vs_targets``: did each planned cohort hit its conversion, spend and
  lifetime profit-per-user targets?
* ``post_conversion_profitability``: did a cohort's users repay their share of
  its spend with revenue from the 35 days starting on their conversion day?
* ``trend_momentum``: is attainment rising or falling along each planned
  series, and how much of the budget is used?
* ``channel_prioritization``: which channels of a week and country should be
  scaled up, kept or cut, by ROAS, order frequency and acquisition cost?

Each function takes DataFrames and returns a DataFrame sorted in report order;
writing is left to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metrics import (
    DEFAULT_THRESHOLDS,
    EQUAL_WEIGHTS,
    as_double,
    cost_per_acquisition,
    return_on_ad_spend,
    round_half_away,
    safe_div,
    target_attainment,
    target_variance,
    trend_direction,
)
from cohortlens.operators.attribution import (
    WINDOW_DAYS,
    conversion_steps,
    conversion_groups,
    conversion_window_revenue,
    daily_order_revenue,
    order_facts,
    user_lifetime_revenue,
    window_user_metrics,
    windows_user_metrics,
)
from cohortlens.operators.cohorts import (
    COHORT_KEY,
    PEER_KEY,
    align_to_targets,
    assign_cohorts,
    cohort_conversions,
    spend_actuals,
)
from cohortlens.operators.profitability import allocate_cohort_cost, cohort_cpa, profitability_summary
from cohortlens.operators.scoring import score_channels, spend_share
from cohortlens.operators.trends import (
    previous_value,
    rolling_mean,
    series_window,
    week_over_week_ratio,
)

K = list(COHORT_KEY)


def order_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort, NULLs first."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


# --------------------------------------------------------------------------- R1


def cohort_lifetime_revenue(cohorts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per cohort: distinct users and the lifetime revenue of their conversion rows.

    ``actual_conversions`` counts the non-NULL users of the (user, cohort)
    groups, which equals the distinct count without a second aggregation.
    """
    return user_lifetime_revenue(cohorts, orders).groupBy(*K).agg(
        F.count("user_id").alias("actual_conversions"),
        F.sum("revenue").alias("total_revenue"),
    )


def lifetime_profit_per_user(users: F.Column, revenue: F.Column, spend: F.Column) -> F.Column:
    """(revenue - spend, 0 when missing) / users; 0 for a cohort without users."""
    net = (F.coalesce(revenue, F.lit(0)) - F.coalesce(spend, F.lit(0))).cast("double")
    return F.coalesce(safe_div(net, users), F.lit(0.0))


def cohort_lifetime_profit(cohorts: DataFrame, orders: DataFrame, spend_totals: DataFrame) -> DataFrame:
    """Per converted cohort: users, lifetime revenue, spend and profit per user."""
    with_spend = cohort_lifetime_revenue(cohorts, orders).join(spend_totals, K, "left")
    return with_spend.withColumn(
        "actual_profit_per_user",
        lifetime_profit_per_user(F.col("actual_conversions"), F.col("total_revenue"), F.col("spend_total")),
    )


def metrics_vs_targets(conversions: DataFrame, orders: DataFrame, spend: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per target row with actual, target, variance and attainment of three metrics.

    Revenue is lifetime revenue (orders at any date), spend missing is 0 and
    a cohort without converted users has profit per user 0.  Spend is summed
    once and attached to the target rows, which then derive profit per user.
    """
    actuals = cohort_lifetime_revenue(assign_cohorts(conversions), orders)
    joined = align_to_targets(targets, actuals, spend_actuals(spend))
    conv = F.coalesce(F.col("actual_conversions"), F.lit(0)).cast("long")
    spend_amount = F.coalesce(F.col("spend_total"), F.lit(0))
    ppu = lifetime_profit_per_user(F.col("actual_conversions"), F.col("total_revenue"), F.col("spend_total"))
    report = joined.select(
        *K,
        conv.alias("actual_conversions"),
        F.col("target_conversions"),
        target_variance(conv, F.col("target_conversions")).cast("long").alias("conversions_variance"),
        target_attainment(conv, F.col("target_conversions")).alias("conversions_attainment"),
        as_double(spend_amount).alias("actual_spend"),
        as_double(F.col("target_spend")).alias("target_spend"),
        as_double(target_variance(spend_amount, F.col("target_spend"))).alias("spend_variance"),
        target_attainment(spend_amount, F.col("target_spend")).alias("spend_attainment"),
        ppu.alias("actual_profit_per_user"),
        as_double(F.col("target_profit_per_user")).alias("target_profit_per_user"),
        (ppu - as_double(F.col("target_profit_per_user"))).alias("ppu_variance"),
        target_attainment(ppu, F.col("target_profit_per_user")).alias("ppu_attainment"),
    )
    return order_report(report, K)


# --------------------------------------------------------------------------- R2


def user_profitability_rows(
    conversions: DataFrame, orders: DataFrame, spend: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per (user, conversion day, cohort): window revenue, cohort CPA and spend, profit and flag."""
    groups = conversion_groups(assign_cohorts(conversions))
    revenue = conversion_window_revenue(groups, daily_order_revenue(orders), days)
    costs = cohort_cpa(groups, spend_actuals(spend))
    return allocate_cohort_cost(revenue, costs)


PROFITABILITY_COLUMNS = [
    "converted_users",
    "users_with_cpa",
    "users_missing_cpa",
    "profitable_users",
    "non_profitable_users",
    "pct_profitable_users",
    "total_5week_profit",
    "avg_5week_profit_per_user",
    "total_5week_revenue",
    "cohort_cpa_per_user",
    "cohort_spend",
]


def post_conversion_profitability(
    conversions: DataFrame, orders: DataFrame, spend: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """One row per converted cohort: who repaid their CPA within ``days`` days of converting.

    Each distinct (user, conversion day) of a cohort is charged the full
    cohort CPA, and exact repeated conversion rows multiply revenue.
    """
    report = profitability_columns(profitability_summary(user_profitability_rows(conversions, orders, spend, days)))
    return order_report(report, K)


def profitability_columns(summary: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """The report's columns from a ``profitability_summary`` over ``keys``."""
    return summary.select(
        *keys,
        "converted_users",
        "users_with_cpa",
        "users_missing_cpa",
        "profitable_users",
        "non_profitable_users",
        "pct_profitable_users",
        "total_5week_profit",
        "avg_5week_profit_per_user",
        as_double(F.col("total_revenue")).alias("total_5week_revenue"),
        F.col("cpa").alias("cohort_cpa_per_user"),
        as_double(F.col("spend_total")).alias("cohort_spend"),
    )


# --------------------------------------------------------------------------- R3


def weekly_attainment(conversions: DataFrame, spend: DataFrame, targets: DataFrame) -> DataFrame:
    """Target rows with actual conversions and spend (0 when absent) and their attainment fractions."""
    conv = cohort_conversions(assign_cohorts(conversions)).select(*K, "actual_conversions")
    joined = align_to_targets(targets, conv, spend_actuals(spend))
    actual_conv = F.coalesce(F.col("actual_conversions"), F.lit(0)).cast("long")
    actual_spend = F.coalesce(F.col("spend_total"), F.lit(0))
    return joined.select(
        *K,
        actual_conv.alias("actual_conversions"),
        "target_conversions",
        target_attainment(actual_conv, F.col("target_conversions")).alias("conversion_attainment"),
        as_double(actual_spend).alias("actual_spend"),
        as_double(F.col("target_spend")).alias("target_spend"),
        target_attainment(actual_spend, F.col("target_spend")).alias("budget_utilization"),
    )


def trend_momentum(
    conversions: DataFrame, spend: DataFrame, targets: DataFrame, periods: int = 4
) -> DataFrame:
    """Attainment and budget utilization per target row with rolling means and week-over-week trend.

    Series rows, not calendar weeks, are counted: a missing week stretches the
    frame and the lag.
    """
    base = weekly_attainment(conversions, spend, targets)
    w = series_window()
    a = F.col("conversion_attainment")
    u = F.col("budget_utilization")
    ratio = week_over_week_ratio(a, w)
    report = base.select(
        *K,
        "actual_conversions",
        "target_conversions",
        round_half_away(a * F.lit(100.0), 2).alias("conversion_attainment_pct"),
        round_half_away(rolling_mean(a, periods, w) * F.lit(100.0), 2).alias(
            "rolling_4w_conversion_attainment_pct"
        ),
        round_half_away(ratio, 4).alias("wow_conversion_attainment_ratio"),
        trend_direction(ratio, previous_value(a, w)).alias("wow_direction"),
        "actual_spend",
        "target_spend",
        round_half_away(u * F.lit(100.0), 2).alias("budget_utilization_pct"),
        round_half_away(rolling_mean(u, periods, w) * F.lit(100.0), 2).alias(
            "rolling_4w_budget_utilization_pct"
        ),
    )
    return order_report(report, ["country", "channel", "week"])


# --------------------------------------------------------------------------- R4


def channel_metrics(
    conversions: DataFrame, orders: DataFrame, spend: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Unrounded per-cohort ROAS, CPA, order frequency and spend share of converted cohorts.

    Each input is scanned once: one range join of (user, cohort) day sets
    against order facts yields window revenue and distinct window orders, and
    one aggregation rolls them up per cohort.
    """
    groups = conversion_groups(assign_cohorts(conversions))
    return channel_metrics_from(groups, order_facts(orders), spend_actuals(spend), days)


def channel_metrics_from(
    groups: DataFrame, facts: DataFrame, spend_totals: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Channel metrics from conversion groups, order facts and cohort spend totals."""
    per_user = window_user_metrics(conversion_steps(groups), facts, days)
    return channel_metrics_from_users(per_user, spend_totals)


def channel_metrics_from_users(
    per_user: DataFrame, spend_totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Channel metrics from per-(user, cohort) window revenue and orders, plus cohort spend.

    ``extra_keys`` (such as ``window_days``) lead the cohort key in the
    roll-up; spend and its share do not depend on them.  Users and orders of
    a cohort with a NULL key part are NULL, as a key join would leave them;
    revenue is never NULL.
    """
    rolled = per_user.groupBy(*extra_keys, *K).agg(
        F.sum("revenue_5w").alias("total_5w_revenue"),
        F.count("user_id").alias("_users"),
        F.sum("orders_5w").alias("_orders"),
    )
    known = F.col("week").isNotNull() & F.col("country").isNotNull() & F.col("channel").isNotNull()
    rolled = rolled.withColumns(
        {
            "converted_users": F.when(known, F.col("_users")),
            "total_orders_5w": F.when(known, F.col("_orders")),
        }
    ).withColumn(
        "avg_orders_per_user_5w", safe_div(F.col("total_orders_5w"), F.col("converted_users"))
    )
    shares = spend_share(spend_totals).select(*K, "spend_total", "spend_share")
    combined = rolled.drop("_users", "_orders").join(shares, K, "left")
    return combined.withColumns(
        {
            "roas": return_on_ad_spend(F.col("total_5w_revenue"), F.col("spend_total")),
            "cost_per_conversion": cost_per_acquisition(F.col("spend_total"), F.col("converted_users")),
        }
    )


PRIORITIZATION_COLUMNS = [
    "week",
    "country",
    "channel",
    "roas",
    "cost_per_conversion",
    "avg_orders_per_user_5w",
    "spend_share_pct",
    "total_5w_revenue",
    "total_spend",
    "converted_users",
    "total_orders_5w",
    "roas_score",
    "order_frequency_score",
    "cpa_score",
    "base_composite_score",
    "adjusted_composite_score",
    "channel_rank",
    "recommendation",
]


def scored_channels(
    conversions: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    days: int = WINDOW_DAYS,
    weights: Sequence[float] = EQUAL_WEIGHTS,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Channel metrics with unrounded peer scores, rank and recommendation."""
    return score_channels(channel_metrics(conversions, orders, spend, days), weights, thresholds)


def _rounded(column: str, places: int):
    return round_half_away(F.col(column), places)


def channel_prioritization(
    conversions: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    days: int = WINDOW_DAYS,
    weights: Sequence[float] = EQUAL_WEIGHTS,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rank the converted channels of each week and country and recommend an action.

    Money and the spend-share percentage are rounded to 2 places, ratios and
    scores to 4, halves away from zero.
    """
    return prioritize(channel_metrics(conversions, orders, spend, days), weights, thresholds)


def prioritize(
    metrics: DataFrame,
    weights: Sequence[float] = EQUAL_WEIGHTS,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Score, rank, label, round and sort channel metrics into the prioritization report.

    ``extra_keys`` lead the output and split the peer groups further.
    """
    scored = score_channels(metrics, weights, thresholds, peer_keys=(*extra_keys, *PEER_KEY))
    report = scored.select(
        *extra_keys,
        *K,
        _rounded("roas", 4).alias("roas"),
        _rounded("cost_per_conversion", 2).alias("cost_per_conversion"),
        _rounded("avg_orders_per_user_5w", 4).alias("avg_orders_per_user_5w"),
        round_half_away(F.col("spend_share") * F.lit(100.0), 2).alias("spend_share_pct"),
        round_half_away(as_double(F.col("total_5w_revenue")), 2).alias("total_5w_revenue"),
        round_half_away(as_double(F.col("spend_total")), 2).alias("total_spend"),
        F.col("converted_users").cast("long").alias("converted_users"),
        F.col("total_orders_5w").cast("long").alias("total_orders_5w"),
        _rounded("roas_score", 4).alias("roas_score"),
        _rounded("order_frequency_score", 4).alias("order_frequency_score"),
        _rounded("cpa_score", 4).alias("cpa_score"),
        _rounded("base_score", 4).alias("base_composite_score"),
        "adjusted_composite_score",
        "channel_rank",
        "recommendation",
    )
    return order_report(report, [*extra_keys, "week", "country", "channel_rank", "channel"])


def channel_prioritization_by_window(
    conversions: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    windows: Sequence[int] = (7, 14, 28, 35),
    weights: Sequence[float] = EQUAL_WEIGHTS,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The channel prioritization recomputed for several revenue windows, one block per window.

    Shows how a channel's rank and tier depend on how long revenue is
    observed after conversion.  All windows come from one range join at the
    longest window; peers are ranked within (window_days, week, country), and
    each block equals ``channel_prioritization`` with that window.
    """
    groups = conversion_groups(assign_cohorts(conversions))
    per_user = windows_user_metrics(conversion_steps(groups), order_facts(orders), windows)
    metrics = channel_metrics_from_users(per_user, spend_actuals(spend), extra_keys=["window_days"])
    return prioritize(metrics, weights, thresholds, extra_keys=["window_days"])
