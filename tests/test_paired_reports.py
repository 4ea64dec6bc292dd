"""Reports from one shared window join equal those that are worked out one by one."""

from __future__ import annotations

import os

import pytest

from cohortlens.operators.attribution import (
    conversion_groups,
    conversion_steps,
    matched_conversion_revenue,
    matched_user_metrics,
    order_facts,
    window_matches,
)
from cohortlens.operators.cohorts import assign_cohorts
from tests.conftest import conversions_df, orders_df


def test_overlapping_windows_and_orders_over_several_days(spark):
    conversions = conversions_df(
        spark,
        [
            (1, "2024-01-01", "US", "paid"), (1, "2024-01-01", "US", "paid"), (1, "2024-01-03", "US", "paid"),
            (2, "2024-01-02", "US", "paid"), (None, "2024-01-02", "US", "paid"),
        ],
    )
    orders = orders_df(
        spark,
        [
            (10, 1, "2024-01-02", 1),  # in the window of the first day only
            (11, 1, "2024-01-05", 10),  # in both
            (12, 1, "2024-01-04", 100), (12, 1, "2024-01-06", 100),  # one order over two days
            (13, 1, "2024-02-05", 1000),  # 35 days after the first day: in the second window only
            (14, 1, "2024-03-05", 5), (None, 1, "2024-01-05", 2),
        ],
    )
    matches = window_matches(conversion_steps(conversion_groups(assign_cohorts(conversions))), order_facts(orders))
    revenue = {(r.user_id, r.conversion_day.day): float(r.revenue_5w) for r in matched_conversion_revenue(matches).collect()}
    assert revenue == {(1, 1): 2 * 213.0, (1, 3): 1212.0, (2, 2): 0.0, (None, 2): 0.0}
    users = {r.user_id: (float(r.revenue_5w), r.orders_5w) for r in matched_user_metrics(matches).collect()}
    assert users == {1: (2 * 213.0 + 1212.0, 4), 2: (0.0, 0), None: (0.0, 0)}
