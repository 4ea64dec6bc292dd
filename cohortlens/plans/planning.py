"""Planning and modelling views: plan merges, anomalies, forecasts, response curves,
budget shifts, lifetime-value projection and an early profitability model.

These build on the cohort and window operators.  Per-series and per-channel
fits use Spark's regression aggregates (``regr_slope``, ``regr_intercept``,
``regr_r2``), so each fit is one distributed aggregation.  The only Python in
the path is the per-country budget search in ``budget_reallocation``, which
runs with ``applyInPandas`` on groups of one country's channels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import monday_of, utc_day
from cohortlens.functions.metrics import as_double, safe_div
from cohortlens.operators.attribution import (
    conversion_groups,
    conversion_steps,
    order_facts,
    window_user_metrics,
    windows_user_metrics,
)
from cohortlens.operators.cohorts import COHORT_KEY, assign_cohorts, cohort_conversions, spend_actuals
from cohortlens.plans.storage import run_folder, stage

K = list(COHORT_KEY)
SERIES = ["country", "channel"]
VALUE_COLUMNS = ["target_conversions", "target_spend", "target_profit_per_user"]


# ------------------------------------------------------------------ plan merge


def merge_targets(current: DataFrame, updates: DataFrame, order: str = "load_order") -> DataFrame:
    """Upsert plan rows: per cohort, the latest update (by ``order``) replaces the current row.

    ``current`` holds at most one row per cohort; ``updates`` may hold several,
    ordered by ``order``.  Cohorts without updates keep their current row.
    """
    latest = updates.groupBy(*K).agg(
        F.max_by(F.struct(*VALUE_COLUMNS), F.col(order)).alias("_new"),
        F.count(F.lit(1)).alias("_updates"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("_versions"),
    )
    cur = current.select(*K, F.struct(*VALUE_COLUMNS).alias("_old")).alias("cur")
    new = latest.alias("new")
    cond = [F.col(f"cur.{k}").eqNullSafe(F.col(f"new.{k}")) for k in K]
    merged = cur.join(new, cond, "full_outer")
    pick = F.coalesce(F.col("_new"), F.col("_old"))
    return merged.select(
        *[F.coalesce(F.col(f"cur.{k}"), F.col(f"new.{k}")).alias(k) for k in K],
        *[pick[c].alias(c) for c in VALUE_COLUMNS],
        F.coalesce(F.col("_updates"), F.lit(0)).cast("long").alias("rows_merged"),
        (F.coalesce(F.col("_versions"), F.lit(0)) > 1).alias("restated"),
    )


def targets_merge(targets: DataFrame, order: str = "load_order") -> DataFrame:
    """One current plan row per cohort, later-loaded rows (by the column ``order``) replacing earlier ones."""
    empty = targets.limit(0).select(*K, *VALUE_COLUMNS)
    return merge_targets(empty, targets, order)


# ------------------------------------------------------------------ weekly series


def last_complete_week(conversions: DataFrame) -> DataFrame:
    """One row ``last_week``: the Monday of the last week whose Sunday the data reaches."""
    end = conversions.agg(F.max(utc_day(F.col("conversion_date"))).alias("end"))
    return end.select(F.date_sub(monday_of(F.date_add("end", 1)), 7).alias("last_week"))


def weekly_series(conversions: DataFrame) -> DataFrame:
    """``country, channel, week, users, last_week``: distinct converted users, missing weeks filled with 0.

    Each series starts with its first conversion and all end with the same last
    complete week, so one that falls silent goes on with zeros.  The filled
    calendar grows with weeks, not rows.
    """
    users = (
        cohort_conversions(assign_cohorts(conversions))
        .where(F.col("week").isNotNull())
        .select(*K, F.col("actual_conversions").alias("users"))
    )
    spans = (
        users.groupBy(*SERIES)
        .agg(F.min("week").alias("_first"))
        .join(F.broadcast(last_complete_week(conversions)), F.col("_first") <= F.col("last_week"))
    )
    calendar = spans.select(
        *SERIES, "last_week", F.explode(F.sequence("_first", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    cal, got = calendar.alias("cal"), users.alias("got")
    cond = [F.col(f"cal.{c}").eqNullSafe(F.col(f"got.{c}")) for c in [*SERIES, "week"]]
    return cal.join(got, cond, "left").select(
        *[F.col(f"cal.{c}").alias(c) for c in [*SERIES, "week", "last_week"]],
        F.coalesce(F.col("got.users"), F.lit(0)).alias("users"),
    )


def conversion_anomalies(
    conversions: DataFrame,
    history: int = 8,
    threshold: float = 3.0,
    min_history: int = 4,
    min_change: int = 3,
) -> DataFrame:
    """Flag weeks whose converted users depart sharply from the series' previous ``history`` weeks.

    The baseline is the mean and sample standard deviation of the previous
    weeks (zeros included).  A week is an anomaly when it has at least
    ``min_history`` weeks of history and differs from the mean by at least
    ``threshold`` deviations and at least ``min_change`` users, so that
    sparse series do not flag every single conversion.
    """
    series = weekly_series(conversions)
    w = Window.partitionBy(*SERIES).orderBy("week").rowsBetween(-history, -1)
    base = series.withColumns(
        {
            "baseline_mean": F.avg("users").over(w),
            "baseline_std": F.stddev_samp("users").over(w),
            "history_weeks": F.count("users").over(w),
        }
    )
    deviation = F.col("users") - F.col("baseline_mean")
    z = F.when(F.col("baseline_std") > 0, deviation / F.col("baseline_std"))
    enough = F.col("history_weeks") >= min_history
    far = F.abs(deviation) >= F.lit(threshold) * F.coalesce(F.col("baseline_std"), F.lit(0.0))
    flagged = enough & far & (F.abs(deviation) >= F.lit(float(min_change)))
    return base.select(
        "week",
        *SERIES,
        F.col("users").cast("long"),
        "baseline_mean",
        "baseline_std",
        z.alias("z_score"),
        F.coalesce(flagged, F.lit(False)).alias("is_anomaly"),
        F.when(flagged & (deviation > 0), F.lit("spike")).when(flagged & (deviation < 0), F.lit("drop")).alias(
            "direction"
        ),
    )


def conversion_forecast(
    conversions: DataFrame, targets: DataFrame, horizon: int = 4, history: int = 12
) -> DataFrame:
    """Forecast distinct converted users for the next ``horizon`` weeks of each series.

    The weeks follow the last complete week of the data, the same for all series.
    A straight line is fitted to each series' last ``history`` weeks with the
    regression aggregates; forecasts are clipped at 0 and set beside the
    plan's target for that week when one exists (repeated plan rows averaged).
    """
    series = weekly_series(conversions)
    recent = series.where(F.col("week") > F.date_sub("last_week", 7 * history))
    t = F.datediff("week", "last_week") / F.lit(7.0)
    fit = recent.groupBy(*SERIES, "last_week").agg(
        F.regr_slope(F.col("users").cast("double"), t).alias("slope"),
        F.regr_intercept(F.col("users").cast("double"), t).alias("intercept"),
        F.avg("users").alias("mean_users"),
        F.count(F.lit(1)).alias("history_weeks"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    line = F.coalesce(F.col("intercept") + F.col("slope") * F.col("step"), F.col("mean_users"))
    ahead = steps.select(
        *SERIES,
        F.date_add("last_week", F.col("step") * 7).alias("week"),
        F.col("step").cast("int").alias("weeks_ahead"),
        F.greatest(line, F.lit(0.0)).alias("forecast_users"),
        "slope",
        F.col("history_weeks").cast("long"),
    )
    plan = targets.groupBy(*K).agg(F.avg("target_conversions").alias("target_conversions"))
    return ahead.join(plan, K, "left").withColumn(
        "forecast_attainment", safe_div(F.col("forecast_users"), F.col("target_conversions"))
    )


# ------------------------------------------------------------------ spend response and budget


def cohort_users_and_spend(conversions: DataFrame, spend: DataFrame) -> DataFrame:
    """Users and spend of every cohort with non-negative spend in the weeks that conversions cover.

    Spend that brought nobody counts with 0 users.  Spend dated within a week
    belongs to that week.
    """
    users = cohort_conversions(assign_cohorts(conversions)).select(*K, F.col("actual_conversions").alias("users"))
    covered = users.agg(F.min("week").alias("_from"), F.max("week").alias("_to"))
    weekly = spend.withColumn("week", monday_of(F.col("week")))
    money = (
        spend_actuals(weekly)
        .where(F.col("spend_total") >= 0)
        .join(F.broadcast(covered), F.col("week").between(F.col("_from"), F.col("_to")))
    )
    cond = [money[k].eqNullSafe(users[k]) for k in K]
    return money.join(users, cond, "left").select(
        *[money[k] for k in K], F.coalesce("users", F.lit(0)).alias("users"), as_double(F.col("spend_total")).alias("spend")
    )


def spend_response_curve(conversions: DataFrame, spend: DataFrame) -> DataFrame:
    """Per channel, fit weekly users = intercept + slope * ln(1 + weekly spend) over its cohorts.

    The logarithm gives diminishing returns; ``marginal_users_per_unit`` is the
    slope of the curve at the channel's mean weekly spend.
    """
    points = cohort_users_and_spend(conversions, spend)
    x = F.log1p(F.col("spend"))
    y = F.col("users").cast("double")
    fit = points.groupBy("channel").agg(
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
        F.regr_count(y, x).cast("long").alias("points"),
        F.avg("spend").alias("mean_spend"),
        F.avg(y).alias("mean_users"),
    )
    return fit.withColumn("marginal_users_per_unit", F.col("slope") / (F.lit(1.0) + F.col("mean_spend")))


def _value_per_user(conversions: DataFrame, orders: DataFrame, days: int = 35) -> DataFrame:
    """Average window revenue per converted user, per channel."""
    groups = conversion_groups(assign_cohorts(conversions))
    per_user = window_user_metrics(conversion_steps(groups), order_facts(orders), days)
    return per_user.where(F.col("user_id").isNotNull()).groupBy("channel").agg(
        as_double(F.avg("revenue_5w")).alias("value_per_user")
    )


REALLOCATION_SCHEMA = (
    "country string, channel string, current_spend double, planned_budget double, recommended_spend double, "
    "change double, expected_value_current double, expected_value_recommended double"
)


def _shift_budget(pdf: pd.DataFrame, step_share: float, low: float, high: float) -> pd.DataFrame:
    """Greedy budget shifts within one country until no shift raises the expected value."""
    current = pdf["current_spend"].to_numpy(dtype=float)
    planned = float(pdf["planned_budget"].iloc[0])
    spend = current * (planned / current.sum() if planned > 0 else 1.0)
    slope = pdf["slope"].fillna(0.0).to_numpy(dtype=float)
    value = pdf["value_per_user"].fillna(0.0).to_numpy(dtype=float)
    gain = [max(s, 0.0) * v for s, v in zip(slope, value)]
    lo = spend * low
    hi = spend * high
    budget = float(spend.sum())
    step = budget * step_share

    def worth(i: int, s: float) -> float:
        return gain[i] * math.log1p(s)

    improved = budget > 0 and step > 0
    while improved:
        improved = False
        best = None
        for i in range(len(spend)):
            up = min(step, hi[i] - spend[i])
            if up <= 0:
                continue
            for j in range(len(spend)):
                if i == j:
                    continue
                amount = min(up, spend[j] - lo[j])
                if amount <= 0:
                    continue
                delta = (worth(i, spend[i] + amount) - worth(i, spend[i])) - (
                    worth(j, spend[j]) - worth(j, spend[j] - amount)
                )
                if delta > 1e-12 and (best is None or delta > best[0]):
                    best = (delta, i, j, amount)
        if best is not None:
            _, i, j, amount = best
            spend[i] += amount
            spend[j] -= amount
            improved = True
    return pd.DataFrame(
        {
            "country": pdf["country"],
            "channel": pdf["channel"],
            "current_spend": current,
            "planned_budget": planned,
            "recommended_spend": spend,
            "change": spend - current,
            "expected_value_current": [worth(i, s) for i, s in enumerate(current)],
            "expected_value_recommended": [worth(i, s) for i, s in enumerate(spend)],
        }
    )


def budget_reallocation(
    conversions: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    targets: DataFrame,
    weeks: int = 4,
    step_share: float = 0.01,
    limits: Sequence[float] = (0.5, 1.5),
) -> DataFrame:
    """Divide each country's planned weekly budget among its channels for the best expected return.

    The budget is the mean ``target_spend`` per week of the country's next
    ``weeks`` planned weeks after the last complete week of conversions; a country
    without a plan keeps what it spends.

    Expected value of a channel at weekly spend s is slope * ln(1 + s) users
    (the channel's response curve) times its average 35-day revenue per user.
    Starting from the channels' shares of spend in the last ``weeks`` complete
    weeks, the search repeatedly moves ``step_share`` of the budget from
    the channel where it is worth least to the one where it is worth most,
    keeping each channel within ``limits`` times what it starts with, until no
    move improves the total.  Groups are one country's channels, so each
    search is small; countries are searched in parallel.
    """
    totals = spend_actuals(spend).where(
        F.col("week").isNotNull() & F.col("country").isNotNull() & F.col("channel").isNotNull()
    )
    last = F.broadcast(last_complete_week(conversions))
    recent = totals.join(last, F.col("week").between(F.date_sub("last_week", 7 * weeks - 7), F.date_add("last_week", 6)))
    current = recent.groupBy("country", "channel").agg(
        (as_double(F.sum("spend_total")) / F.lit(float(weeks))).alias("current_spend")
    )
    coming = targets.join(
        last, F.col("week").between(F.date_add("last_week", 7), F.date_add("last_week", 7 * weeks + 6))
    )
    plan = coming.groupBy("country").agg(
        (as_double(F.sum("target_spend")) / F.count_distinct(monday_of(F.col("week")))).alias("planned_budget")
    )
    curves = spend_response_curve(conversions, spend).select("channel", "slope")
    values = _value_per_user(conversions, orders)
    inputs = (
        current.where(F.col("current_spend") > 0)
        .join(curves, "channel", "left")
        .join(values, "channel", "left")
        .join(plan, "country", "left")
        .fillna(0.0, ["planned_budget"])
    )
    low, high = limits
    return inputs.groupBy("country").applyInPandas(
        lambda pdf: _shift_budget(pdf, step_share, low, high), REALLOCATION_SCHEMA
    )


# ------------------------------------------------------------------ lifetime value and model


def user_ltv_projection(
    conversions: DataFrame, orders: DataFrame, days: int = 35, horizon: int = 180
) -> DataFrame:
    """Project each converted user's revenue over ``horizon`` days from its first ``days`` days.

    Per channel, the multiplier is total ``horizon``-day revenue over total
    ``days``-day revenue among users whose ``horizon``-day window has fully
    elapsed by the last order day in the data; every user's projection is
    their ``days``-day revenue times that multiplier.  A channel without such users
    takes the multiplier of all channels together.  The users' revenue is written once
    to the session's shared folder, as the multipliers and the projection both read it.
    """
    keys = ["user_id", *K, "last_day"]
    steps = conversion_steps(conversion_groups(assign_cohorts(conversions)).where(F.col("user_id").isNotNull()))
    windows = windows_user_metrics(steps, order_facts(orders), [days, horizon], keys)
    revenue_of = lambda length: F.max(F.when(F.col("window_days") == length, F.col("revenue_5w")))
    users = windows.groupBy(*keys).agg(revenue_of(days).alias("early"), revenue_of(horizon).alias("full"))
    users = stage(users, run_folder(conversions.sparkSession, "user_ltv_projection"))
    data_end = orders.agg(F.max(utc_day(F.col("order_date"))).alias("_end_day"))
    dated = users.crossJoin(F.broadcast(data_end))  # one row
    mature = F.date_add("last_day", horizon - 1) <= F.col("_end_day")
    ratio = safe_div(F.sum("full"), F.sum("early"))
    multipliers = dated.where(mature).groupBy(F.col("channel").alias("_channel")).agg(ratio.alias("_own"))
    overall = dated.where(mature).agg(ratio.alias("_overall"))
    out = (
        dated.join(multipliers, F.col("channel").eqNullSafe(F.col("_channel")), "left")
        .crossJoin(F.broadcast(overall))  # one row
        .withColumn("multiplier", F.coalesce("_own", "_overall"))
    )
    return out.select(
        "user_id",
        *K,
        as_double(F.col("early")).alias("revenue_35d"),
        (as_double(F.col("early")) * F.col("multiplier")).alias("projected_revenue"),
        F.when(mature, as_double(F.col("full"))).alias("observed_revenue"),
        "multiplier",
    )


def _uniform(seed: int, *columns: str):
    """A value in [0, 1) that depends only on the row's key, so every pass splits alike."""
    return F.xxhash64(F.lit(seed), *columns).cast("double") / F.lit(2.0**64) + F.lit(0.5)


def user_profitability_model(
    conversions: DataFrame, orders: DataFrame, spend: DataFrame, test_share: float = 0.2, seed: int = 11
) -> DataFrame:
    """Predict from a user's first 7 days whether they repay their CPA within 35 days.

    Features per (user, conversion day, cohort): 7-day revenue, the cohort CPA
    and 7-day revenue less CPA; label: the 35-day break-even flag.  A
    logistic regression (Spark MLlib, distributed) is trained on the rows of a
    random share of the users and scored on all rows.  ``split`` tells which rows
    were trained on (``train``), which belong to users held out for measuring
    accuracy (``test``), and which have no label yet because orders of their 35
    days can still come in (``open``).  Rows without a user are left out.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from cohortlens.operators.attribution import conversion_window_revenues, daily_order_revenue
    from cohortlens.operators.profitability import allocate_cohort_cost, cohort_cpa

    groups = conversion_groups(assign_cohorts(conversions))
    costs = cohort_cpa(groups, spend_actuals(spend))
    known = groups.where(F.col("user_id").isNotNull())
    data_end = orders.agg(F.max(utc_day(F.col("order_date"))).alias("_end_day"))
    finished = F.date_add("conversion_day", 34) <= F.col("_end_day")
    revenues = conversion_window_revenues(known, daily_order_revenue(orders), [7, 35])
    label_rows = allocate_cohort_cost(revenues.withColumnRenamed("revenue_35d", "revenue_5w"), costs)
    keys = ["user_id", "conversion_day", *K]
    rows = (
        label_rows.where(F.col("is_profitable").isNotNull())
        .crossJoin(F.broadcast(data_end))  # one row
        .select(*keys, "revenue_7d", "cpa", F.when(finished, F.col("is_profitable")).alias("is_profitable"))
        .withColumns(
            {
                "revenue_7d": as_double(F.col("revenue_7d")),
                "margin_7d": as_double(F.col("revenue_7d")) - F.col("cpa"),
                "label": F.col("is_profitable").cast("double"),
                "split": F.when(F.col("is_profitable").isNull(), F.lit("open"))
                .when(_uniform(seed, "user_id") < F.lit(test_share), F.lit("test"))
                .otherwise(F.lit("train")),
            }
        )
    )
    assembler = VectorAssembler(inputCols=["revenue_7d", "cpa", "margin_7d"], outputCol="features")
    data = assembler.transform(rows)
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        *keys,
        "split",
        "revenue_7d",
        "cpa",
        F.col("is_profitable").cast("int").alias("is_profitable"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
    )
