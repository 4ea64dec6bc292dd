"""Ordered series windows: rolling means, week-over-week ratios and directions.

Windows run on cohort-level rows (one per planned week of a series), whose
number grows with weeks x countries x channels, not with users or orders.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from cohortlens.functions.metrics import safe_div
from cohortlens.operators.cohorts import SERIES_KEY


def series_window(keys=SERIES_KEY, order: str = "week") -> WindowSpec:
    """Rows of one (country, channel) series ordered by week."""
    return Window.partitionBy(*keys).orderBy(order)


def rolling_mean(value: Column, periods: int = 4, window: WindowSpec | None = None) -> Column:
    """Mean of the non-NULL values of this row and the ``periods - 1`` rows before it."""
    w = (window or series_window()).rowsBetween(1 - periods, Window.currentRow)
    return F.avg(value).over(w)


def previous_value(value: Column, window: WindowSpec | None = None) -> Column:
    return F.lag(value).over(window or series_window())


def week_over_week_ratio(value: Column, window: WindowSpec | None = None) -> Column:
    """value / previous row's value; NULL when the previous value is 0 or NULL."""
    return safe_div(value, previous_value(value, window))
