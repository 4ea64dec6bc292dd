"""Each small view over the same few rows, with results worked out by hand.

User 1 converts twice at the same moment; its order 2 has two lines within 35 days, order 1 comes before
the conversion, and user 2 orders 59 days after converting.  User 9 never converts.
"""

from __future__ import annotations

import pytest

from cohortlens.plans import cohort_views, quality_views, revenue_views
from tests.conftest import conversions_df, orders_df, spend_df, targets_df
from tests.helpers import assert_rows_equal

WEEK, NEXT = "2024-01-01", "2024-01-08"
TV, SEARCH, RADIO, UNNAMED = (WEEK, "US", "tv"), (WEEK, "US", "search"), (WEEK, "US", "radio"), (WEEK, "DE", None)


@pytest.fixture(scope="module")
def tables(spark):
    users = [(1, WEEK, "US", "tv"), (1, WEEK, "US", "tv"), (2, "2024-01-02", "US", "tv"), (3, "2024-01-03", "US", "search")]
    users += [(None, "2024-01-03", "US", "search"), (4, "2024-01-04", "DE", None)]
    orders = [(1, 1, "2023-12-01", 4), (2, 1, "2024-01-05", 10), (2, 1, "2024-01-05", 5), (3, 2, "2024-03-01", 7)]
    orders += [(4, 9, "2024-01-05", 2), (5, None, "2024-01-05", 1)]
    spend = [(*TV, 30), (*SEARCH, 10), (NEXT, "US", "tv", 45), (NEXT, "US", "search", 0)]
    targets = [(*TV, 5, 60, 1), (*SEARCH, 1, 0, 1), (*RADIO, 2, 5, 1), (*RADIO, 3, 5, 1)]
    return {
        "conversions": conversions_df(spark, users),
        "orders": orders_df(spark, orders),
        "spend": spend_df(spark, spend),
        "targets": targets_df(spark, targets),
    }


CASES = [
    (cohort_views.channel_mix, "conversions", [(*TV, 2, 3, 2 / 3), (*SEARCH, 1, 3, 1 / 3), (*UNNAMED, 1, 1, 1)]),
    (
        cohort_views.spend_share_view,
        "spend",
        [(*TV, 30, 40, 0.75), (*SEARCH, 10, 40, 0.25), (NEXT, "US", "tv", 45, 45, 1), (NEXT, "US", "search", 0, 45, 0)],
    ),
    (
        cohort_views.spend_week_over_week,
        "spend",
        [
            (*TV, 30, None, None, None),
            (*SEARCH, 10, None, None, None),
            (NEXT, "US", "tv", 45, 30, 15, 1.5),
            (NEXT, "US", "search", 0, 10, -10, 0),
        ],
    ),
    (cohort_views.worst_target_misses, "conversions targets", [(1, *RADIO, 0, 3, -3), (2, *TV, 2, 5, -3), (3, *RADIO, 0, 2, -2)]),
    (cohort_views.untargeted_cohorts, "conversions targets", [(*UNNAMED, 1, 1)]),
    (cohort_views.target_coverage, "conversions targets", [(WEEK, 4, 3, 0.75)]),
    (cohort_views.duplicate_targets, "targets", [(*RADIO, 2, 2, True)]),
    (
        cohort_views.budget_utilization,
        "spend targets",
        [(*TV, 30, 60, -30, 0.5), (*SEARCH, 10, 0, 10, None), (*RADIO, 0, 5, -5, 0), (*RADIO, 0, 5, -5, 0)],
    ),
    (
        revenue_views.lifetime_revenue_by_user,
        "conversions orders",
        [(1, *TV, 38), (2, *TV, 7), (3, *SEARCH, 0), (None, *SEARCH, 0), (4, *UNNAMED, 0)],
    ),
    (
        revenue_views.cohort_profit_per_user,
        "conversions orders spend",
        [(*TV, 2, 45, 30, 7.5), (*SEARCH, 1, 0, 10, -10), (*UNNAMED, 1, 0, 0, 0)],
    ),
    (
        revenue_views.revenue_reconciliation,
        "conversions orders",
        [(*TV, 45, 30, 15, 2 / 3), (*SEARCH, 0, 0, 0, None), (*UNNAMED, 0, 0, 0, None)],
    ),
    (revenue_views.window_order_frequency, "conversions orders", [(*TV, 2, 1, 0.5), (*SEARCH, 1, 0, 0), (*UNNAMED, 1, 0, 0)]),
    (quality_views.top_buyers, "orders", [(1, 1, 2, 19), (2, 2, 1, 7), (3, 9, 1, 2)]),
    (quality_views.repeat_converters, "conversions", [(1, 2, 1, 1, 1)]),
]


@pytest.mark.parametrize("view, names, expected", CASES, ids=[case[0].__name__ for case in CASES])
def test_view(tables, view, names, expected):
    found = view(*(tables[name] for name in names.split()))
    assert_rows_equal(found.collect(), expected, found.columns, ordered=False)
