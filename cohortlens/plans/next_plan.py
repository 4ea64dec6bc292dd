"""Drafts the next quarter's rows of the plan from what past cohorts did, spent and earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.metrics import as_double, safe_div
from cohortlens.operators.cohorts import COHORT_KEY, SERIES_KEY, assign_cohorts, attach_cohort_spend, spend_actuals
from cohortlens.plans.reports import cohort_lifetime_revenue

WEEKS = 13
YEAR_DAYS = 364
#: Users a year ago that the growth of all series together counts for, beside a series' own.
COMMON_USERS = 50


def cohort_history(conversions: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """``week, country, channel, users, revenue, spend`` of every cohort with conversions."""
    cohorts = cohort_lifetime_revenue(assign_cohorts(conversions), orders)
    return attach_cohort_spend(cohorts, spend_actuals(spend)).select(
        *COHORT_KEY,
        F.col("actual_conversions").alias("users"),
        as_double(F.coalesce("total_revenue", F.lit(0))).alias("revenue"),
        as_double(F.coalesce("spend_total", F.lit(0))).alias("spend"),
    )


def last_full_week(history: DataFrame) -> dt.date | None:
    """The latest week with at least half as many users as the mean of the 8 before it; what follows is still arriving."""
    weeks = history.where(F.col("week").isNotNull()).groupBy("week").agg(F.sum("users").alias("users")).orderBy("week").collect()
    for at in reversed(range(len(weeks))):
        before = [row.users for row in weeks[max(0, at - 8) : at]]
        if weeks[at].users >= sum(before) / max(1, len(before)) / 2:
            return weeks[at].week
    return None


def next_quarter_plan(history: DataFrame, targets: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """The plan's columns for the ``weeks`` weeks after its last one, for every series that it has.

    Users are those of the same season a year ago (three weeks' mean) times the series' growth since.  A small
    series' growth leans on that of all series.  Spend per user stays as it was in the last quarter, but never
    above what a user brought in, and profit is what then remains.  A series without recent users gets no users and
    no spend, and its profit per user stays open.  ``history`` is a written table of ``cohort_history``.
    """
    last = last_full_week(history)
    planned = targets.agg(F.max("week")).first()[0]
    if last is None or planned is None:
        return targets.limit(0)
    first = planned - dt.timedelta(days=planned.weekday())
    quarter = F.col("week").between(F.lit(last - dt.timedelta(days=7 * (WEEKS - 1))), F.lit(last))
    year_ago = F.date_add("week", YEAR_DAYS).between(F.lit(last - dt.timedelta(days=7 * (WEEKS - 1))), F.lit(last))

    def total(name: str, when: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))

    sums = [total("users", quarter).alias("now"), total("users", year_ago).alias("then")]
    overall = history.agg(*sums).first()
    common = overall.now / overall.then if overall.then else 1.0
    recent = history.groupBy(*SERIES_KEY).agg(*sums, total("revenue", quarter).alias("revenue"), total("spend", quarter).alias("spend"))
    growth = (F.col("now") + COMMON_USERS * common) / (F.col("then") + COMMON_USERS)
    recent = recent.withColumns({"growth": growth, "worth": safe_div(F.col("revenue"), F.col("now")), "cost": safe_div(F.col("spend"), F.col("now"))})

    # A past week speaks for the weeks one year after it, the one before and the one after.
    season = history.select(
        *SERIES_KEY, "users", F.explode(F.array(*(F.date_add("week", YEAR_DAYS + 7 * shift) for shift in (-1, 0, 1)))).alias("week")
    )
    season = season.groupBy(*COHORT_KEY).agg((F.sum("users") / 3).alias("usual"))
    ahead = F.explode(F.array(*(F.lit(first + dt.timedelta(days=7 * n)) for n in range(1, weeks + 1)))).alias("week")
    rows = targets.select(*SERIES_KEY).distinct().select(ahead, *SERIES_KEY).join(season, list(COHORT_KEY), "left").join(recent, list(SERIES_KEY), "left")
    # Without a year of history, the last quarter's mean stands for the season.
    users = F.when(F.col("then") > 0, F.coalesce("usual", F.lit(0)) * F.col("growth")).otherwise(F.coalesce("now", F.lit(0)) / WEEKS)
    paid = F.greatest(F.least("cost", "worth"), F.lit(0.0))
    return rows.withColumn("target_conversions", F.round(F.when(F.col("now") > 0, users).otherwise(0)).cast("long")).select(
        *COHORT_KEY,
        "target_conversions",
        F.coalesce(F.col("target_conversions") * paid, F.lit(0.0)).cast("decimal(18,2)").alias("target_spend"),
        (F.col("worth") - paid).cast("decimal(18,2)").alias("target_profit_per_user"),
    )
