"""Per-user and per-cohort revenue views around the conversion window.

All of them reuse the pre-aggregated window join of ``operators.attribution``:
conversion groups (user, day, cohort, rows) against order facts (user, day),
so a hot account never multiplies its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.metrics import as_double, safe_div
from cohortlens.operators.attribution import (
    USER_COHORT_KEY,
    WINDOW_DAYS,
    join_order_days,
    cohort_window_revenue,
    conversion_steps,
    conversion_groups,
    conversion_spans,
    conversion_window_revenue,
    conversion_window_revenues,
    daily_order_revenue,
    order_facts,
    order_frequency,
    user_lifetime_revenue,
    user_window_revenue,
    window_user_metrics,
)
from cohortlens.operators.cohorts import COHORT_KEY, assign_cohorts, spend_actuals
from cohortlens.operators.profitability import allocate_cohort_cost, cohort_cpa
from cohortlens.plans.reports import cohort_lifetime_profit

K = list(COHORT_KEY)
UK = list(USER_COHORT_KEY)


def lifetime_revenue_by_user(conversions: DataFrame, orders: DataFrame) -> DataFrame:
    """All-time revenue per (user, cohort), times the user's rows there; 0 without orders."""
    ltv = user_lifetime_revenue(assign_cohorts(conversions), orders)
    return ltv.select(*UK, as_double(F.col("revenue")).alias("revenue"))


def window_revenue_by_conversion_day(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Window revenue per (user, conversion day, cohort), repeated rows multiplying it."""
    groups = conversion_groups(assign_cohorts(conversions))
    rev = conversion_window_revenue(groups, daily_order_revenue(orders), days)
    return rev.select("user_id", "conversion_day", *K, as_double(F.col("revenue_5w")).alias("revenue_5w"))


def window_revenue_by_user(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Window revenue per (user, cohort), summed over the user's conversion rows."""
    groups = conversion_groups(assign_cohorts(conversions))
    rev = user_window_revenue(conversion_window_revenue(groups, daily_order_revenue(orders), days))
    return rev.select(*UK, as_double(F.col("revenue_5w")).alias("revenue_5w"))


def window_orders_by_user(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Distinct window orders per (user, cohort); 0 when none."""
    groups = conversion_groups(assign_cohorts(conversions))
    out = window_user_metrics(conversion_steps(groups), order_facts(orders), days)
    return out.select(*UK, F.col("orders_5w").cast("long"))


def window_revenue_by_cohort(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Total window revenue per converted cohort (0 when none)."""
    groups = conversion_groups(assign_cohorts(conversions))
    rev = cohort_window_revenue(conversion_window_revenue(groups, daily_order_revenue(orders), days))
    return rev.select(*K, as_double(F.col("total_5w_revenue")).alias("total_5w_revenue"))


def window_order_frequency(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Converted users, total distinct window orders and orders per user per cohort."""
    groups = conversion_groups(assign_cohorts(conversions))
    freq = order_frequency(window_user_metrics(conversion_steps(groups), order_facts(orders), days))
    return freq.select(
        *K,
        F.col("converted_users").cast("long"),
        F.col("total_orders_5w").cast("long"),
        "avg_orders_per_user_5w",
    )


def user_profitability(conversions: DataFrame, orders: DataFrame, spend: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per (user, conversion day, cohort): window revenue, cohort CPA, profit and break-even flag."""
    cohorts = assign_cohorts(conversions)
    rev = conversion_window_revenue(conversion_groups(cohorts), daily_order_revenue(orders), days)
    rows = allocate_cohort_cost(rev, cohort_cpa(cohorts, spend_actuals(spend)))
    return rows.select(
        "user_id",
        "conversion_day",
        *K,
        as_double(F.col("revenue_5w")).alias("revenue_5w"),
        "cpa",
        "profit_5w",
        F.col("is_profitable").cast("int"),
    )


def cohort_profit_per_user(conversions: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Lifetime revenue less cohort spend (0 if none), over the cohort's users; cohorts with users only."""
    cohorts = assign_cohorts(conversions)
    prof = cohort_lifetime_profit(cohorts, orders, spend_actuals(spend)).where(F.col("actual_conversions") > 0)
    return prof.select(
        *K,
        F.col("actual_conversions").cast("long").alias("users"),
        as_double(F.col("total_revenue")).alias("total_revenue"),
        as_double(F.coalesce(F.col("spend_total"), F.lit(0))).alias("cohort_spend"),
        "actual_profit_per_user",
    ).withColumnRenamed("actual_profit_per_user", "profit_per_user")


def revenue_reconciliation(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per converted cohort: lifetime revenue against window revenue of the same conversion rows.

    Both sums come from one cohort grouping, joined on the cohort with
    NULL-safe equality so that NULL-keyed cohorts reconcile as well.
    """
    cohorts = assign_cohorts(conversions)
    life = user_lifetime_revenue(cohorts, orders).groupBy(*K).agg(F.sum("revenue").alias("life"))
    groups = conversion_groups(cohorts)
    win = cohort_window_revenue(conversion_window_revenue(groups, daily_order_revenue(orders), days))
    cond = [life[k].eqNullSafe(win[k]) for k in K]
    joined = life.join(win, cond, "inner").select(*[life[k] for k in K], "life", "total_5w_revenue")
    lifetime = as_double(F.col("life"))
    window = as_double(F.col("total_5w_revenue"))
    return joined.select(
        *K,
        lifetime.alias("lifetime_revenue"),
        window.alias("window_revenue"),
        as_double(F.col("life") - F.col("total_5w_revenue")).alias("outside_window"),
        safe_div(window, lifetime).alias("window_share"),
    )


def _window_pairs(conversions: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """Join rows (user, day, cohort, rows) x (order day, revenue) inside the window; non-buyers kept."""
    groups = conversion_groups(assign_cohorts(conversions))
    left = groups.withColumn("_window_end", F.date_add("conversion_day", days - 1))
    return join_order_days(left, daily_order_revenue(orders).select("user_id", "order_day", "revenue"), "conversion_day", "_window_end")


def profitability_by_window(
    conversions: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    windows: Sequence[int] = (7, 14, 21, 28, 35),
) -> DataFrame:
    """Cohort profitability for several window lengths from a single join at the longest one.

    Each (user, day, cohort) group gets one conditional revenue sum per
    window and each cohort one aggregate, which is then split into its windows,
    so no user row is copied.
    """
    cohorts = assign_cohorts(conversions)
    per_group = conversion_window_revenues(conversion_groups(cohorts), daily_order_revenue(orders), windows)
    costs = cohort_cpa(cohorts, spend_actuals(spend)).select(*K, "cpa")
    with_cost = per_group.join(costs, K, "left")
    profitable = lambda d: F.when(as_double(F.col(f"revenue_{d}d")) - F.col("cpa") >= F.lit(0.0), F.lit(1))
    agg = with_cost.groupBy(*K).agg(
        F.count_distinct("user_id").alias("converted_users"),
        F.count("cpa").alias("users_with_cpa"),
        F.max("cpa").alias("_cpa"),
        *[F.count(profitable(d)).alias(f"_profitable_{d}") for d in windows],
        *[F.sum(f"revenue_{d}d").alias(f"_revenue_{d}") for d in windows],
    )
    per_window = F.array(
        *[
            F.struct(
                F.lit(d).alias("days"), F.col(f"_profitable_{d}").alias("profitable"), F.col(f"_revenue_{d}").alias("revenue")
            )
            for d in windows
        ]
    )
    out = agg.select(*K, "converted_users", "users_with_cpa", "_cpa", F.explode(per_window).alias("_w"))
    total_profit = F.when(
        F.col("users_with_cpa") > 0,
        as_double(F.col("_w.revenue")) - F.col("users_with_cpa").cast("double") * F.col("_cpa"),
    )
    return out.select(
        F.col("_w.days").cast("int").alias("window_days"),
        *K,
        F.col("converted_users").cast("long"),
        F.col("users_with_cpa").cast("long"),
        F.col("_w.profitable").cast("long").alias("profitable_users"),
        safe_div(F.col("_w.profitable"), F.col("users_with_cpa")).alias("pct_profitable_users"),
        as_double(F.col("_w.revenue")).alias("total_window_revenue"),
        total_profit.alias("total_window_profit"),
    )


def cumulative_revenue_curve(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Cumulative window revenue per cohort for every day offset 0..days-1, per converted user too.

    Revenue is summed per (cohort, offset) first; the grid of offsets is
    generated per cohort and the running sum is a window over at most
    ``days`` rows per cohort.
    """
    pairs = _window_pairs(conversions, orders, days).where(F.col("user_id").isNotNull())
    offset = F.datediff("order_day", "conversion_day")
    daily = (
        pairs.where(F.col("order_day").isNotNull())
        .groupBy(*K, offset.alias("day_offset"))
        .agg(F.sum(F.col("revenue") * F.col("conversion_rows")).alias("_rev"))
    )
    users = assign_cohorts(conversions).groupBy(*K).agg(F.count_distinct("user_id").alias("converted_users"))
    grid = users.withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    cond = [grid[k].eqNullSafe(daily[k]) for k in K] + [grid["day_offset"] == daily["day_offset"]]
    filled = grid.join(daily, cond, "left").select(*[grid[k] for k in K], grid["day_offset"], "converted_users", "_rev")
    running = Window.partitionBy(*K).orderBy("day_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.coalesce(F.sum("_rev").over(running), F.lit(0))
    return filled.select(
        *K,
        F.col("day_offset").cast("int"),
        as_double(cum).alias("cumulative_revenue"),
        F.col("converted_users").cast("long"),
    ).withColumn("revenue_per_user", safe_div(F.col("cumulative_revenue"), F.col("converted_users")))


def payback_day(conversions: DataFrame, orders: DataFrame, spend: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """First day offset at which a cohort's cumulative window revenue covers its spend."""
    curve = cumulative_revenue_curve(conversions, orders, days)
    spend_totals = spend_actuals(spend)
    joined = curve.join(spend_totals, K, "left")
    spend_d = as_double(F.col("spend_total"))
    covered = F.when(spend_d.isNotNull() & (F.col("cumulative_revenue") >= spend_d), F.col("day_offset"))
    return joined.groupBy(*K).agg(
        F.max(spend_d).alias("cohort_spend"),
        F.max(F.when(F.col("day_offset") == days - 1, F.col("cumulative_revenue"))).alias("revenue_35d"),
        F.min(covered).cast("int").alias("payback_day"),
    )


def weekly_retention(conversions: DataFrame, orders: DataFrame, weeks: int = 5) -> DataFrame:
    """Share of a cohort's users ordering in each of the ``weeks`` weeks after their conversion day.

    The union of a user's weekly slots over its conversion days in one cohort
    (all within one week) is ``[first + 7i, last + 7i + 6]``; each matched
    order day maps to the one or two week indexes whose slot contains it.
    """
    cohorts = assign_cohorts(conversions)
    spans = conversion_spans(conversion_groups(cohorts)).where(F.col("user_id").isNotNull())
    left = spans.withColumn("_window_end", F.date_add("last_day", 7 * weeks - 1))
    facts = daily_order_revenue(orders).select("user_id", "order_day")
    pairs = join_order_days(left, facts, "first_day", "_window_end").where(F.col("order_day").isNotNull())
    k = F.datediff("order_day", "first_day")
    spread = F.datediff("last_day", "first_day")
    lo = F.greatest(F.ceil((k - spread - F.lit(6)) / F.lit(7.0)), F.lit(0)).cast("int")
    hi = F.least(F.floor(k / F.lit(7.0)), F.lit(weeks - 1)).cast("int")
    active = (
        pairs.select(*UK, F.explode(F.sequence(lo, hi)).alias("week_index"))
        .groupBy(*K, "week_index")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    users = cohorts.where(F.col("user_id").isNotNull()).groupBy(*K).agg(
        F.count_distinct("user_id").alias("converted_users")
    )
    grid = users.withColumn("week_index", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    cond = [grid[c].eqNullSafe(active[c]) for c in K] + [grid["week_index"] == active["week_index"]]
    out = grid.join(active, cond, "left").select(
        *[grid[c] for c in K],
        grid["week_index"].cast("int").alias("week_index"),
        F.col("converted_users").cast("long"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users"),
    )
    return out.withColumn("retention", safe_div(F.col("active_users"), F.col("converted_users")))


def monthly_cohort_metrics(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Monthly cohorts: distinct users, window revenue and distinct window orders.

    An order counts once per user and month, however many windows cover it.
    """
    mkey = ["month", "country", "channel"]
    groups = conversion_groups(assign_cohorts(conversions), keys=mkey)
    steps = conversion_steps(groups, keys=("user_id", *mkey))
    per_user = window_user_metrics(steps, order_facts(orders), days, keys=("user_id", *mkey))
    out = per_user.groupBy(*mkey).agg(
        F.count("user_id").alias("users"),
        F.sum("revenue_5w").alias("window_revenue"),
        F.sum("orders_5w").alias("window_orders"),
    )
    return out.select(
        *mkey,
        F.col("users").cast("long"),
        as_double(F.col("window_revenue")).alias("window_revenue"),
        F.col("window_orders").cast("long"),
    )


def cohort_revenue_quantiles(
    conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile of users' window revenue per cohort.

    ``percentile_approx`` keeps a bounded quantile summary per cohort that
    merges map-side, with rank error about 1/accuracy; for small cohorts the
    summary is exact and returns the lower quantile.
    """
    per_user = window_revenue_by_user(conversions, orders, days).where(F.col("user_id").isNotNull())
    q = F.percentile_approx("revenue_5w", [0.5, 0.9, 0.99], accuracy)
    out = per_user.groupBy(*K).agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
    return out.select(
        *K,
        F.col("users").cast("long"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
