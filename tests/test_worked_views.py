"""Views on a few rows each, with results worked out by hand."""

from __future__ import annotations

import pytest

from cohortlens.plans import channel_views, cohort_views, revenue_views
from tests.conftest import conversions_df, day, orders_df, spend_df, targets_df

WEEK = "2024-01-01"


@pytest.fixture(scope="module")
def buyers(spark):
    """User 1 converts twice on Monday and once on Wednesday, user 2 on Sunday; one row has no user."""
    days = [(1, WEEK), (1, WEEK), (1, "2024-01-03"), (2, "2024-01-07"), (None, "2024-01-02")]
    return conversions_df(spark, [(user, when, "US", "search") for user, when in days])


@pytest.fixture(scope="module")
def orders(spark):
    return orders_df(
        spark,
        [
            (5, 1, "2023-12-31", 7),  # before any conversion
            (1, 1, "2024-01-01", 10),
            (2, 1, "2024-01-08", 20),
            (3, 2, "2024-01-07", 5),
            (3, 2, "2024-01-08", 5),  # a second line of the same order, a day later
            (4, 2, "2024-02-12", 100),  # 36 days after the conversion
        ],
    )


def test_cumulative_revenue_repeats_for_repeated_conversions(buyers, orders):
    rows = {r.day_offset: r for r in revenue_views.cumulative_revenue_curve(buyers, orders).collect()}
    assert sorted(rows) == list(range(35))
    found = {offset: rows[offset].cumulative_revenue for offset in (0, 1, 4, 5, 7, 34)}
    assert found == {0: 25, 1: 30, 4: 30, 5: 50, 7: 90, 34: 90}
    assert rows[34].converted_users == 2 and rows[34].revenue_per_user == 45


def test_retention_takes_any_of_a_users_conversion_days(buyers, orders):
    rows = sorted(tuple(r)[3:] for r in revenue_views.weekly_retention(buyers, orders).collect())
    assert rows == [(0, 2, 2, 1.0), (1, 2, 1, 0.5), (2, 2, 0, 0.0), (3, 2, 0, 0.0), (4, 2, 0, 0.0)]


@pytest.mark.parametrize("spent, payback", [(50, 5), (0, 0), (90, 7), (91, None), (None, None)])
def test_payback_is_the_first_day_that_covers_the_spend(spark, buyers, orders, spent, payback):
    spend = spend_df(spark, [(WEEK, "US", "search", spent), (WEEK, "DE", "search", 1)])
    row = revenue_views.payback_day(buyers, orders, spend).first()
    assert (row.payback_day, row.revenue_35d) == (payback, 90)


def test_monthly_orders_count_once_per_user(spark, buyers, orders):
    unnamed = conversions_df(spark, [(3, "2024-01-31", None, "search")])
    rows = revenue_views.monthly_cohort_metrics(buyers.union(unnamed), orders).collect()
    assert sorted((r.country or "", r.users, r.window_revenue, r.window_orders) for r in rows) == [("", 1, 0, 0), ("US", 2, 90, 3)]


def test_pacing_starts_anew_each_year_and_leaves_out_repeated_weeks(spark):
    weeks = ["2024-12-30", "2025-01-06", "2025-01-13"]
    targets = [(w, "US", "search", 1, t, 1) for w, t in zip(weeks, (20, 10, None))]
    targets += [(weeks[0], "US", "tv", 1, 5, 1), (weeks[0], "US", "tv", 1, 6, 1)]
    spend = spend_df(spark, [(w, "US", "search", s) for w, s in zip(weeks, (10, 5, 7))])
    rows = cohort_views.budget_pacing(spend, targets_df(spark, targets)).orderBy("week").collect()
    assert [tuple(r)[2:] for r in rows] == [("search", 10, 20, 0.5), ("search", 5, 10, 0.5), ("search", 12, 10, 1.2)]


def test_rollup_counts_a_user_once_per_group(spark):
    conversions = conversions_df(spark, [(1, WEEK, "US", "search"), (1, WEEK, "US", "social")])
    spend = spend_df(spark, [(WEEK, "US", "tv", 10), (WEEK, "US", None, 5)])
    rows = cohort_views.country_channel_rollup(conversions, spend).collect()
    assert sorted((r.level, r.country or "", r.channel or "", r.users, r.spend) for r in rows) == [
        ("channel", "US", "", 0, 5),
        ("channel", "US", "search", 1, 0),
        ("channel", "US", "social", 1, 0),
        ("channel", "US", "tv", 0, 10),
        ("country", "US", "", 1, 15),
        ("total", "", "", 1, 15),
        ("week", "", "", 1, 15),
    ]


def test_a_changed_recommendation_is_compared_over_gaps(spark):
    ranking = spark.createDataFrame(
        [
            (day("2024-01-01"), "US", "search", 0.75, "Scale up"),
            (day("2024-01-15"), "US", "search", 0.5, "Maintain / optimize"),
            (day("2024-01-22"), "US", "search", 0.45, "Maintain / optimize"),
            (day("2024-01-22"), "DE", "search", 0.1, "Scale down / deprioritize"),
        ],
        "week date, country string, channel string, adjusted_composite_score double, recommendation string",
    )
    (row,) = channel_views.recommendation_changes(ranking).collect()
    assert (row.week, row.previous_week, row.score_change) == (day("2024-01-15"), day("2024-01-01"), -0.25)


def test_a_missing_week_is_a_gap_in_the_trend(spark):
    users = {"2024-01-01": 5, "2024-01-15": 4, "2024-01-22": 8}
    conversions = conversions_df(spark, [(n, week, "US", "search") for week, count in users.items() for n in range(count)])
    targets = targets_df(spark, [(week, "US", "search", 10, 1, 1) for week in users])
    rows = cohort_views.calendar_trend_momentum(conversions, targets).orderBy("week").collect()
    assert [tuple(r)[3:] for r in rows] == [
        (50.0, 50.0, None, None, "No Prior Week"),
        (40.0, 45.0, None, None, "No Prior Week"),
        (80.0, 56.67, 0.4, 2.0, "Improving"),
    ]
