"""Edge cases of the cohort rules, each on a few rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from cohortlens.plans import cohort_views, reports, revenue_views
from tests.conftest import conversions_df, orders_df, spend_df, targets_df, ts
from tests.helpers import assert_rows_equal


def d(s):
    return dt.date.fromisoformat(s)


def test_order_earlier_on_conversion_day_counts(spark):
    conv = conversions_df(spark, [(1, ts("2024-01-03", "18:00:00"), "US", "search")])
    orders = orders_df(spark, [(10, 1, ts("2024-01-03", "09:00:00"), 25)])
    rows = revenue_views.window_revenue_by_user(conv, orders).collect()
    assert [r.revenue_5w for r in rows] == [25.0]


def test_window_is_half_open_over_35_days(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search")])
    orders = orders_df(
        spark,
        [(1, 1, "2023-12-31", 1), (2, 1, "2024-01-01", 10), (3, 1, "2024-02-04", 100), (4, 1, "2024-02-05", 1000)],
    )
    rev = revenue_views.window_revenue_by_user(conv, orders).collect()
    assert rev[0].revenue_5w == 110.0
    n = revenue_views.window_orders_by_user(conv, orders).collect()
    assert n[0].orders_5w == 2


def test_identical_conversion_rows_multiply_revenue_but_not_orders(spark):
    conv = conversions_df(spark, [(1, "2024-01-02", "US", "search"), (1, "2024-01-02", "US", "search")])
    orders = orders_df(spark, [(10, 1, "2024-01-05", 50)])
    per_day = revenue_views.window_revenue_by_conversion_day(conv, orders).collect()
    assert len(per_day) == 1 and per_day[0].revenue_5w == 100.0
    assert revenue_views.window_orders_by_user(conv, orders).collect()[0].orders_5w == 1


def test_user_in_two_weekly_cohorts_credits_both(spark):
    conv = conversions_df(spark, [(1, "2024-01-07", "US", "search"), (1, "2024-01-08", "US", "search")])
    orders = orders_df(spark, [(10, 1, "2024-01-09", 40)])
    rows = revenue_views.window_revenue_by_cohort(conv, orders).orderBy("week").collect()
    assert [(r.week, r.total_5w_revenue) for r in rows] == [(d("2024-01-01"), 40.0), (d("2024-01-08"), 40.0)]


def test_negative_target_flips_attainment(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search")])
    orders = orders_df(spark, [(10, 1, "2024-01-02", 20)])
    spend = spend_df(spark, [])
    targets = targets_df(spark, [("2024-01-01", "US", "search", 1, 10, -10)])
    row = reports.metrics_vs_targets(conv, orders, spend, targets).collect()[0]
    assert row.actual_profit_per_user == 20.0
    assert row.ppu_variance == 30.0 and row.ppu_attainment == -2.0


def test_repeated_target_rows_repeat_output(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search")])
    targets = targets_df(spark, [("2024-01-01", "US", "search", 2, 10, 1)] * 2)
    out = reports.metrics_vs_targets(conv, orders_df(spark, []), spend_df(spark, []), targets)
    assert out.count() == 2
    assert reports.trend_momentum(conv, spend_df(spark, []), targets).count() == 2


def test_tiny_rise_is_improving_but_rounds_to_one(spark):
    rows = [(1, "2024-01-01", "US", "search")] + [(100 + i, "2024-01-08", "US", "search") for i in range(100001)]
    conv = conversions_df(spark, rows)
    targets = targets_df(
        spark, [("2024-01-01", "US", "search", 1, 1, 1), ("2024-01-08", "US", "search", 100000, 1, 1)]
    )
    out = reports.trend_momentum(conv, spend_df(spark, []), targets).collect()
    assert out[1].wow_conversion_attainment_ratio == 1.0
    assert out[1].wow_direction == "Improving"


def test_cohort_whose_only_user_is_null(spark):
    conv = conversions_df(spark, [(None, "2024-01-01", "US", "search")])
    spend = spend_df(spark, [("2024-01-01", "US", "search", 50)])
    row = reports.post_conversion_profitability(conv, orders_df(spark, []), spend).collect()[0]
    assert row.converted_users == 0
    assert row.users_missing_cpa == 1 and row.users_with_cpa == 0


def test_spend_on_a_tuesday_matches_no_cohort(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search")])
    spend = spend_df(spark, [("2024-01-02", "US", "search", 50)])
    row = cohort_views.cohort_cost_per_user(conv, spend).collect()[0]
    assert row.cohort_spend is None and row.cpa is None
    unmatched = cohort_views.unmatched_spend(conv, spend).collect()
    assert [(r.week, r.spend) for r in unmatched] == [(d("2024-01-02"), 50.0)]
    off = cohort_views.off_week_rows(spend, targets_df(spark, [])).collect()
    assert [(r.week, r.expected_week) for r in off] == [(d("2024-01-02"), d("2024-01-01"))]


def test_new_year_day_belongs_to_the_previous_monday(spark):
    conv = conversions_df(spark, [(1, "2025-01-01", "US", "search")])
    row = cohort_views.conversion_cohorts(conv).collect()[0]
    assert row.week == d("2024-12-30") and row.month == d("2025-01-01")


def test_repeated_order_id_sums_revenue_and_counts_once(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search")])
    orders = orders_df(spark, [(10, 1, "2024-01-02", 30), (10, 1, "2024-01-02", 20)])
    assert revenue_views.window_revenue_by_user(conv, orders).collect()[0].revenue_5w == 50.0
    assert revenue_views.window_orders_by_user(conv, orders).collect()[0].orders_5w == 1


def test_order_with_lines_on_two_days_counts_once_when_either_day_is_inside(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search"), (2, "2024-01-01", "US", "search")])
    orders = orders_df(
        spark,
        [
            (10, 1, "2024-01-02", 5),
            (10, 1, "2024-03-01", 7),
            (11, 1, "2024-01-03", 1),
            (12, 2, "2023-12-01", 3),
            (12, 2, "2024-01-04", 4),
        ],
    )
    got = {r.user_id: r.orders_5w for r in revenue_views.window_orders_by_user(conv, orders).collect()}
    assert got == {1: 2, 2: 1}
    rev = {r.user_id: r.revenue_5w for r in revenue_views.window_revenue_by_user(conv, orders).collect()}
    assert rev == {1: 6.0, 2: 4.0}


def test_no_conversions(spark):
    empty = conversions_df(spark, [])
    targets = targets_df(spark, [("2024-01-01", "US", "search", 1, 1, 1)])
    orders, spend = orders_df(spark, []), spend_df(spark, [])
    assert reports.post_conversion_profitability(empty, orders, spend).count() == 0
    assert reports.channel_prioritization(empty, orders, spend).count() == 0
    assert reports.metrics_vs_targets(empty, orders, spend, targets).count() == 1
    assert reports.trend_momentum(empty, spend, targets).count() == 1


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_days_do_not_depend_on_the_session_time_zone(spark, zone):
    conv = conversions_df(
        spark,
        [(1, ts("2024-01-07", "23:30:00"), "US", "search"), (2, ts("2024-01-08", "00:15:00"), "US", "search")],
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = cohort_views.conversion_cohorts(conv).orderBy("user_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.conversion_day, r.week) for r in rows] == [
        (d("2024-01-07"), d("2024-01-01")),
        (d("2024-01-08"), d("2024-01-08")),
    ]


def test_result_does_not_depend_on_partitioning(spark):
    from tests import golden

    conv = conversions_df(spark, golden.CONVERSIONS)
    orders = orders_df(spark, golden.ORDERS)
    spend = spend_df(spark, golden.SPEND)
    base = reports.channel_prioritization(conv, orders, spend).collect()
    spread = reports.channel_prioritization(conv.repartition(7), orders.repartition(5), spend.repartition(3)).collect()
    assert_rows_equal(spread, base)


def test_lines_without_an_order_id_are_no_orders(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search")])
    one_day = [(None, 1, "2024-01-03", 5), (None, 1, "2024-01-03", 5), (7, 1, "2024-01-03", 1)]
    for lines in (one_day, [*one_day, (None, 1, "2024-01-04", 5), (7, 1, "2024-01-05", 1)]):
        orders = orders_df(spark, lines)
        assert [r.orders_5w for r in revenue_views.window_orders_by_user(conv, orders).collect()] == [1]
        row = reports.channel_prioritization(conv, orders, spend_df(spark, [])).first()
        assert (row.total_orders_5w, row.total_5w_revenue) == (1, sum(line[3] for line in lines))


def test_a_row_of_unknown_arrival_is_not_late(spark):
    rows = [(1, "2024-01-01", "US", "search", None), (2, "2024-01-01", "US", "search", ts("2024-02-01"))]
    (row,) = cohort_views.late_row_impact(conversions_df(spark, rows)).collect()
    assert (row.users_all, row.users_on_time, row.late_rows, row.missed_users) == (2, 1, 1, 1)


def test_a_plan_row_without_a_week_has_no_rolling_mean(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search")])
    targets = targets_df(spark, [(None, "US", "search", 2, 1, 1), ("2024-01-01", "US", "search", 2, 1, 1)])
    rows = cohort_views.calendar_trend_momentum(conv, targets).orderBy("week").collect()
    assert [(r.conversion_attainment_pct, r.rolling_4w_attainment_pct) for r in rows] == [(0.0, None), (50.0, 50.0)]
