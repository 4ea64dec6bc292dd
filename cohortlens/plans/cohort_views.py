"""Cohort-level views over conversions, spend and the weekly plan.

Every function takes DataFrames and returns a DataFrame with the columns its
docstring names.  Keys are compared exactly as stored; NULL key parts group
together but never join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import is_monday, monday_of
from cohortlens.functions.metrics import (
    as_double,
    round_half_away,
    safe_div,
    target_attainment,
    target_variance,
    trend_direction,
)
from cohortlens.operators.cohorts import (
    COHORT_KEY,
    PEER_KEY,
    align_to_targets,
    assign_cohorts,
    cohort_conversions,
    cohort_spend,
    spend_actuals,
    with_cohort_columns,
)
from cohortlens.operators.profitability import cohort_cpa
from cohortlens.operators.scoring import spend_share

K = list(COHORT_KEY)


def conversion_cohorts(conversions: DataFrame) -> DataFrame:
    """user_id, conversion_day, week, month, country, channel for every conversion row."""
    return assign_cohorts(conversions).select(
        "user_id", "conversion_day", "week", "month", "country", "channel"
    )


def cohort_conversion_counts(conversions: DataFrame) -> DataFrame:
    """Distinct converted users and conversion rows per cohort (NULL keys group)."""
    return cohort_conversions(assign_cohorts(conversions)).select(
        *K, F.col("actual_conversions").cast("long"), F.col("conversion_rows").cast("long")
    )


def approx_cohort_conversions(conversions: DataFrame, log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct converted users per cohort, with a standard error of about 0.8%.

    The sketch is duplicate-insensitive and merges map-side.  It holds single
    values while a cohort is small and grows to at most ``2 ** log2_registers``
    registers, so a hot cohort's size is bounded.
    """
    return (
        assign_cohorts(conversions)
        .groupBy(*K)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_registers)).cast("long").alias("approx_users"))
    )


def channel_mix(conversions: DataFrame) -> DataFrame:
    """Each channel's share of the summed distinct users of its (week, country)."""
    users = cohort_conversions(assign_cohorts(conversions)).select(*K, F.col("actual_conversions").alias("users"))
    peers = F.sum("users").over(Window.partitionBy(*PEER_KEY))
    return users.select(
        *K,
        F.col("users").cast("long"),
        peers.cast("long").alias("peer_users"),
        safe_div(F.col("users"), peers).alias("user_share"),
    )


def cohort_spend_totals(spend: DataFrame) -> DataFrame:
    """Total spend (NULL when all amounts are NULL) and entries per stored spend cohort."""
    return cohort_spend(spend.select(*K, "spend")).select(
        *K, as_double(F.col("spend_total")).alias("actual_spend"), F.col("entries").cast("long")
    )


def spend_share_view(spend: DataFrame) -> DataFrame:
    """Each spend cohort's share of its (week, country) spend, NULL keys forming peer groups."""
    shared = spend_share(spend_actuals(spend))
    return shared.select(
        *K,
        as_double(F.col("spend_total")).alias("cohort_spend"),
        as_double(F.col("peer_spend")).alias("peer_spend"),
        F.col("spend_share"),
    )


def spend_week_over_week(spend: DataFrame) -> DataFrame:
    """Cohort spend against the same series' spend exactly seven days earlier.

    A range frame over the series' day numbers finds the cohort dated 7 days
    before without a self-join; NULL series keys form their own series.
    """
    totals = spend_actuals(spend).withColumn("_day", F.unix_date("week"))
    w = Window.partitionBy("country", "channel").orderBy("_day").rangeBetween(-7, -7)
    # For a NULL week the frame would hold the row itself.
    prior = F.when(F.col("week").isNotNull(), F.sum("spend_total").over(w))
    out = totals.select(
        *K,
        as_double(F.col("spend_total")).alias("spend"),
        as_double(prior).alias("prior_spend"),
    )
    return out.withColumns(
        {
            "change": F.col("spend") - F.col("prior_spend"),
            "change_ratio": safe_div(F.col("spend"), F.col("prior_spend")),
        }
    )


def cohort_cost_per_user(conversions: DataFrame, spend: DataFrame) -> DataFrame:
    """Converted users, their cohort's spend (NULL without a match) and CPA per converted cohort."""
    costs = cohort_cpa(assign_cohorts(conversions), spend_actuals(spend))
    return costs.select(
        *K,
        F.col("converted_users").cast("long"),
        as_double(F.col("spend_total")).alias("cohort_spend"),
        F.col("cpa"),
    )


def conversion_attainment(conversions: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target row: actual distinct users (0 when none), target, variance and attainment."""
    conv = cohort_conversions(assign_cohorts(conversions)).select(*K, "actual_conversions")
    joined = align_to_targets(targets, conv)
    actual = F.coalesce(F.col("actual_conversions"), F.lit(0)).cast("long")
    return joined.select(
        *K,
        actual.alias("actual_conversions"),
        F.col("target_conversions"),
        target_variance(actual, F.col("target_conversions")).cast("long").alias("conversions_variance"),
        target_attainment(actual, F.col("target_conversions")).alias("conversions_attainment"),
    )


def budget_utilization(spend: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target row: actual spend of its exact cohort (0 when none) against target spend."""
    joined = align_to_targets(targets, spend_actuals(spend))
    actual = F.coalesce(F.col("spend_total"), F.lit(0))
    return joined.select(
        *K,
        as_double(actual).alias("actual_spend"),
        as_double(F.col("target_spend")).alias("target_spend"),
        as_double(target_variance(actual, F.col("target_spend"))).alias("spend_variance"),
        target_attainment(actual, F.col("target_spend")).alias("spend_utilization"),
    )


def _series_without_repeated_weeks(rows: DataFrame) -> DataFrame:
    """Drop every (country, channel) series that has two rows for one week."""
    per_week = F.count(F.lit(1)).over(Window.partitionBy("country", "channel", "week"))
    flagged = rows.withColumn("_repeat", (per_week > 1).cast("int"))
    series_has_repeat = F.max("_repeat").over(Window.partitionBy("country", "channel"))
    marked = flagged.withColumn("_series_repeat", series_has_repeat)
    return marked.where(F.col("_series_repeat") == 0).drop("_repeat", "_series_repeat")


def budget_pacing(spend: DataFrame, targets: DataFrame) -> DataFrame:
    """Year-to-date actual against year-to-date target spend for each planned series.

    Series with a repeated week are left out, because their running order
    would be undefined.
    """
    util = budget_utilization(spend, targets).select(*K, "actual_spend", "target_spend")
    clean = _series_without_repeated_weeks(util)
    ytd = (
        Window.partitionBy("country", "channel", F.year("week"))
        .orderBy("week")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return clean.select(
        *K,
        F.sum("actual_spend").over(ytd).alias("ytd_actual"),
        F.coalesce(F.sum("target_spend").over(ytd), F.lit(0.0)).alias("ytd_target"),
    ).withColumn("pacing", safe_div(F.col("ytd_actual"), F.col("ytd_target")))


def worst_target_misses(conversions: DataFrame, targets: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` target rows with the largest conversion shortfall.

    ``orderBy(...).limit(n)`` plans as a distributed top-k; only the final n
    rows meet in one task to receive their rank.
    """
    misses = conversion_attainment(conversions, targets).where(F.col("conversions_variance") < 0)
    ordering = [F.col("conversions_variance").asc()] + [F.col(k).asc_nulls_first() for k in K]
    top_rows = misses.orderBy(*ordering).limit(top)
    rank = F.row_number().over(Window.orderBy(*ordering))
    return top_rows.select(
        rank.alias("shortfall_rank"),
        *K,
        "actual_conversions",
        "target_conversions",
        "conversions_variance",
    ).orderBy("shortfall_rank")


def _conversion_cohort_keys(conversions: DataFrame) -> DataFrame:
    return assign_cohorts(conversions).where(
        F.col("week").isNotNull() & F.col("country").isNotNull() & F.col("channel").isNotNull()
    ).select(*K).distinct()


def unmatched_spend(conversions: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend cohorts into which no conversion falls (or with a NULL key part), with their spend."""
    totals = cohort_spend_totals(spend)
    unmatched = totals.join(_conversion_cohort_keys(conversions), K, "left_anti")
    return unmatched.select(*K, F.col("actual_spend").alias("spend"), "entries")


def untargeted_cohorts(conversions: DataFrame, targets: DataFrame) -> DataFrame:
    """Converted cohorts with no row in the target plan (or with a NULL key part)."""
    counts = cohort_conversion_counts(conversions)
    planned = targets.select(*K).distinct()
    return counts.join(planned, K, "left_anti").select(
        *K, F.col("actual_conversions").alias("converted_users"), "conversion_rows"
    )


def target_coverage(conversions: DataFrame, targets: DataFrame) -> DataFrame:
    """Share of each conversion week's users that fall in planned cohorts."""
    counts = cohort_conversion_counts(conversions).where(F.col("week").isNotNull())
    planned = targets.select(*K).distinct().withColumn("_planned", F.lit(1))
    flagged = counts.join(planned, K, "left")
    return (
        flagged.groupBy("week")
        .agg(
            F.sum("actual_conversions").cast("long").alias("converted_users"),
            F.coalesce(
                F.sum(F.when(F.col("_planned") == 1, F.col("actual_conversions"))), F.lit(0)
            ).cast("long").alias("planned_users"),
        )
        .withColumn("coverage", safe_div(F.col("planned_users"), F.col("converted_users")))
    )


def duplicate_targets(targets: DataFrame) -> DataFrame:
    """Cohorts planned more than once, and whether the repeated rows disagree."""
    version = F.struct("target_conversions", "target_spend", "target_profit_per_user")
    return (
        targets.groupBy(*K)
        .agg(
            F.count(F.lit(1)).alias("target_rows"),
            F.count_distinct(version).alias("distinct_versions"),
        )
        .where(F.col("target_rows") >= 2)
        .select(
            *K,
            F.col("target_rows").cast("long"),
            F.col("distinct_versions").cast("long"),
            (F.col("distinct_versions") > 1).alias("conflicting"),
        )
    )


def off_week_rows(spend: DataFrame, targets: DataFrame) -> DataFrame:
    """Spend and target rows whose week is NULL or not a Monday; they can match no cohort."""

    def quarantine(df: DataFrame, name: str, amount: str) -> DataFrame:
        bad = df.where(F.col("week").isNull() | ~is_monday(F.col("week")))
        return bad.select(
            F.lit(name).alias("table_name"),
            *K,
            as_double(F.col(amount)).alias("amount"),
            monday_of(F.col("week")).alias("expected_week"),
        )

    return quarantine(spend, "spend_table", "spend").unionByName(quarantine(targets, "targets_table", "target_spend"))


def on_week_rows(df: DataFrame) -> DataFrame:
    """Rows whose week is a Monday: the clean complement of ``off_week_rows``."""
    return df.where(F.col("week").isNotNull() & is_monday(F.col("week")))


def country_channel_rollup(conversions: DataFrame, spend: DataFrame) -> DataFrame:
    """Users and spend per (week, country, channel) with subtotals per week and country, per week and overall.

    Both sides roll up separately (an expand of four grouping sets each), and
    the two small results are outer-joined on level and key.
    """
    level = (
        F.when(F.grouping("week") == 1, F.lit("total"))
        .when(F.grouping("country") == 1, F.lit("week"))
        .when(F.grouping("channel") == 1, F.lit("country"))
        .otherwise(F.lit("channel"))
    )
    users = (
        assign_cohorts(conversions)
        .rollup(*K)
        .agg(F.count_distinct("user_id").alias("users"), level.alias("level"))
    )
    money = spend.rollup(*K).agg(F.sum("spend").alias("spend"), level.alias("level"))
    keys = ["level", *K]
    cond = [users[k].eqNullSafe(money[k]) for k in keys]
    joined = users.join(money, cond, "full_outer")
    return joined.select(
        *[F.coalesce(users[k], money[k]).alias(k) for k in keys],
        F.coalesce(users["users"], F.lit(0)).cast("long").alias("users"),
        as_double(F.coalesce(money["spend"], F.lit(0))).alias("spend"),
    )


def calendar_trend_momentum(conversions: DataFrame, targets: DataFrame) -> DataFrame:
    """Conversion attainment trend over calendar weeks, a missing target week being a gap.

    Frames are ranges of days (the last 21 days, exactly 7 days before), so a
    skipped week shortens the frame instead of stretching it.  Series with a
    repeated week are left out.
    """
    att = conversion_attainment(conversions, targets).select(
        *K, F.col("conversions_attainment").alias("a")
    )
    clean = _series_without_repeated_weeks(att).withColumn("_day", F.unix_date("week"))
    series = Window.partitionBy("country", "channel").orderBy("_day")
    rolling = F.when(F.col("week").isNotNull(), F.avg("a").over(series.rangeBetween(-21, 0)))
    prev = F.when(F.col("week").isNotNull(), F.max("a").over(series.rangeBetween(-7, -7)))
    ratio = safe_div(F.col("a"), F.col("prev_week_attainment"))
    return (
        clean.withColumns({"prev_week_attainment": prev, "_rolling": rolling})
        .withColumn("_ratio", ratio)
        .select(
            *K,
            round_half_away(F.col("a") * F.lit(100.0), 2).alias("conversion_attainment_pct"),
            round_half_away(F.col("_rolling") * F.lit(100.0), 2).alias("rolling_4w_attainment_pct"),
            "prev_week_attainment",
            round_half_away(F.col("_ratio"), 4).alias("wow_ratio"),
            trend_direction(F.col("_ratio"), F.col("prev_week_attainment")).alias("wow_direction"),
        )
    )


def late_row_impact(conversions: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """How each cohort's user count changes if rows arriving over ``max_delay_days`` late are ignored.

    A row whose arrival time is unknown isn't late.
    """
    rows = with_cohort_columns(conversions).where(F.col("conversion_date").isNotNull())
    delay = F.unix_micros("received_at") - F.unix_micros("conversion_date")
    late = F.coalesce(delay > F.lit(max_delay_days * 86_400_000_000), F.lit(False))
    flagged = rows.withColumn("_late", late)
    out = flagged.groupBy(*K).agg(
        F.count_distinct("user_id").alias("users_all"),
        F.count_distinct(F.when(~F.col("_late"), F.col("user_id"))).alias("users_on_time"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late_rows"),
    )
    return out.select(
        *K,
        F.col("users_all").cast("long"),
        F.col("users_on_time").cast("long"),
        F.col("late_rows").cast("long"),
        (F.col("users_all") - F.col("users_on_time")).cast("long").alias("missed_users"),
    )


def key_variants(df: DataFrame, table_name: str, columns=("country", "channel")) -> DataFrame:
    """Stored values of ``columns`` that differ only in case or surrounding white space."""
    parts = []
    for column in columns:
        values = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("normalized", F.lower(F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")))
        )
        grouped = values.groupBy("normalized").agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("_rows").alias("rows"),
            F.sort_array(F.collect_list("value")).alias("stored_values"),
        )
        parts.append(
            grouped.where(F.col("variants") >= 2).select(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                "normalized",
                F.col("variants").cast("long"),
                F.col("rows").cast("long"),
                "stored_values",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_key_variants(conversions: DataFrame, spend: DataFrame, targets: DataFrame) -> DataFrame:
    """Country and channel spellings that collide after trimming and lower-casing, per table.

    Values are counted per distinct stored spelling first, so the list of
    spellings per normalized value is bounded by the distinct spellings, not
    by rows.
    """
    return (
        key_variants(conversions, "conversion_table")
        .unionByName(key_variants(spend, "spend_table"))
        .unionByName(key_variants(targets, "targets_table"))
    )
