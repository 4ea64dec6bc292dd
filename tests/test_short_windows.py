"""Distinct orders and revenue for windows of 1, 2 and 7 days, worked out by hand."""

from __future__ import annotations

import pytest

from cohortlens.plans import revenue_views
from tests.conftest import conversions_df, orders_df


# One user converts on Monday the 1st (twice) and on Friday the 5th.
@pytest.mark.parametrize("days, orders, revenue", [(1, 1, 2 * 10), (2, 3, 2 * (10 + 1) + 5), (7, 5, 2 * (10 + 1 + 20 + 5) + 5 + 40)])
def test_orders_between_windows_do_not_count(spark, days, orders, revenue):
    conv = conversions_df(spark, [(1, day, "US", "search") for day in ("2024-01-01", "2024-01-01", "2024-01-05")])
    lines = orders_df(
        spark,
        [
            (1, 1, "2024-01-01", 10),
            (2, 1, "2024-01-02", 1),
            (3, 1, "2024-01-03", 20),
            (4, 1, "2024-01-06", 5),
            (5, 1, "2024-01-11", 40),
            (6, 1, "2024-01-12", 80),
        ],
    )
    assert revenue_views.window_orders_by_user(conv, lines, days).first().orders_5w == orders
    assert revenue_views.window_revenue_by_user(conv, lines, days).first().revenue_5w == revenue
