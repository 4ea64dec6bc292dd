"""The weekly reports asked in another way: with other cohorts, or with only what was known at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import monday_of, utc_day
from cohortlens.operators.attribution import (
    WINDOW_DAYS,
    conversion_groups,
    conversion_steps,
    conversion_window_revenue,
    daily_order_revenue,
    order_facts_from_lines,
    window_user_metrics,
)
from cohortlens.operators.cohorts import COHORT_KEY, assign_cohorts, spend_actuals
from cohortlens.operators.parts import parts_of, spread, spread_by_user
from cohortlens.operators.profitability import allocate_cohort_cost, cohort_cpa, profitability_summary
from cohortlens.plans.reports import PROFITABILITY_COLUMNS, channel_metrics_from_users, prioritize, profitability_columns

K = list(COHORT_KEY)

#: From a cohort's Monday to the first Monday on which all its 35-day windows have ended.
DECISION_DAYS = 42


# ------------------------------------------------------------------ other cohorts


def group_revenue(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Window revenue per user, conversion day, country and channel, from which every choice of dimensions is summed."""
    return conversion_window_revenue(conversion_groups(assign_cohorts(conversions)), daily_order_revenue(orders), days)


def profitability_by_dimension(revenue: DataFrame, spend: DataFrame, choices: Sequence[Sequence[str]]) -> DataFrame:
    """The profitability report with cohorts of a week and each of ``choices`` of ``country`` and ``channel``.

    ``revenue`` is a written table of ``group_revenue``: orders are joined once for all choices.  A column that was
    not chosen is NULL, and so is its part in the cohort: spend counts whatever it holds there.
    """
    revenue = spread_by_user(revenue, revenue, uses=len(choices))
    parts = []
    for chosen in choices:
        keys = ["week", *chosen]
        users = revenue.groupBy("user_id", "conversion_day", *keys).agg(F.sum("revenue_5w").alias("revenue_5w"))
        # One row per cohort; broadcast, so that users stay parted by user instead of by their few cohorts.
        costs = cohort_cpa(users, spend_actuals(spend, keys), keys)
        report = profitability_columns(profitability_summary(allocate_cohort_cost(users, F.broadcast(costs), keys), keys), keys)
        columns = [F.col(name) if name in keys else F.lit(None).cast("string").alias(name) for name in K]
        parts.append(report.select(F.lit("+".join(chosen) or "none").alias("dimensions"), *columns, *PROFITABILITY_COLUMNS))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


# ------------------------------------------------------------------ what was known at the time


def ranking_when_due(conversions: DataFrame, orders: DataFrame, spend: DataFrame, decision_days: int = DECISION_DAYS) -> DataFrame:
    """The channel ranking of every week from only the conversions and orders that had arrived ``decision_days`` after its Monday.

    Every week has its own deadline, yet all are ranked at once: a conversion has one week, and orders are
    kept apart by the week of their arrival until they are joined with a cohort.  So ``decision_days`` must be whole weeks.
    """
    if decision_days % 7:
        raise ValueError("decision_days must be a multiple of 7")
    arrived = monday_of(utc_day(F.col("received_at")))
    in_time = arrived < F.date_add(monday_of(utc_day(F.col("conversion_date"))), decision_days)
    groups = conversion_groups(assign_cohorts(conversions.where(in_time)))
    lines = orders.where(F.col("user_id").isNotNull()).select(
        "user_id", "order_id", utc_day(F.col("order_date")).alias("order_day"), arrived.alias("arrived"), "revenue"
    )
    parts = parts_of(orders)
    facts = spread(order_facts_from_lines(lines, also=("arrived",), parts=parts), parts, "user_id")
    per_user = window_user_metrics(conversion_steps(groups), facts, due=F.date_add("week", decision_days))
    return prioritize(channel_metrics_from_users(per_user, spend_actuals(spend)))


def recommendation_backtest(then: DataFrame, now: DataFrame, decision_days: int = DECISION_DAYS) -> DataFrame:
    """What was recommended when each week's decision was due, what is today, and what the channel earned next.

    ``then`` comes from ``ranking_when_due``, and ``now`` is a written table of the channel ranking over all rows.
    ``later_roas`` is the return of the cohort that starts on the decision day, the first that the decision can steer.
    """
    due = then.select(*(F.col(name).alias(f"then_{name}") for name in (*K, "recommendation", "channel_rank")))
    same = [F.col(name).eqNullSafe(F.col(f"then_{name}")) for name in K]
    later = now.select(F.date_sub("week", decision_days).alias("week"), "country", "channel", F.col("roas").alias("later_roas"))
    known = now.where(F.col("week").isNotNull()).join(due, same, "left").join(later, K, "left")
    return known.select(
        *K,
        F.col("then_recommendation").alias("recommendation_then"),
        F.col("then_channel_rank").cast("long").alias("rank_then"),
        F.col("recommendation").alias("recommendation_now"),
        F.col("channel_rank").cast("long").alias("rank_now"),
        "later_roas",
    )
