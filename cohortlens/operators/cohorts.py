"""Weekly cohorts: assignment, per-cohort counts and sums, and alignment to the plan.

A cohort is ``(week, country, channel)`` where ``week`` is the Monday on or
before the UTC day of conversion.  Country and channel are compared exactly as
stored; a NULL part groups with other NULLs but never joins to anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import monday_of, month_of, utc_day

COHORT_KEY = ("week", "country", "channel")
SERIES_KEY = ("country", "channel")
PEER_KEY = ("week", "country")


def with_cohort_columns(conversions: DataFrame) -> DataFrame:
    """Add ``conversion_day``, ``week`` and ``month`` to every conversion row, keeping all columns."""
    day = utc_day(F.col("conversion_date"))
    return conversions.withColumns(
        {"conversion_day": day, "week": monday_of(day), "month": month_of(day)}
    )


def assign_cohorts(conversions: DataFrame) -> DataFrame:
    """One row per conversion row (repeats kept) with its day, week, month and cohort."""
    return with_cohort_columns(conversions).select(
        "user_id", "conversion_day", "week", "month", "country", "channel"
    )


def cohort_conversions(cohorts: DataFrame, keys=COHORT_KEY) -> DataFrame:
    """Distinct non-NULL converted users and conversion rows per cohort.

    A single distinct aggregate plans as two hash aggregations, the first on
    (cohort, user), so a hot cohort is spread over partitions by user before
    its final count.
    """
    return cohorts.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("actual_conversions"),
        F.count(F.lit(1)).alias("conversion_rows"),
    )


def cohort_spend(spend: DataFrame, keys=COHORT_KEY) -> DataFrame:
    """Exact (DECIMAL) total spend and entry count per stored spend cohort.

    ``spend_total`` is NULL when every amount of the cohort is NULL.
    """
    return spend.groupBy(*keys).agg(
        F.sum("spend").alias("spend_total"),
        F.count(F.lit(1)).alias("entries"),
    )


def attach_cohort_spend(cohorts: DataFrame, spend_totals: DataFrame, keys=COHORT_KEY) -> DataFrame:
    """Left-join summed spend onto cohort rows; unmatched or NULL-keyed rows get NULL."""
    return cohorts.join(spend_totals.select(*keys, "spend_total"), list(keys), "left")


def align_to_targets(targets: DataFrame, *actuals: DataFrame) -> DataFrame:
    """Keep every target row (repeats included) and attach cohort-level actuals.

    Each actual must hold at most one row per cohort, so no target row is
    multiplied.  Missing actuals stay NULL for the caller to fill.
    """
    out = targets
    for actual in actuals:
        out = out.join(actual, list(COHORT_KEY), "left")
    return out


def spend_actuals(spend: DataFrame, keys=COHORT_KEY) -> DataFrame:
    """``spend_total`` per stored spend cohort, with column pruning at the scan."""
    return cohort_spend(spend.select(*keys, "spend"), keys).select(*keys, "spend_total")
