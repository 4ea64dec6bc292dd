"""Large tables are cut into more parts than the session's own number, with the same results."""

from __future__ import annotations

import re

import pytest

from cohortlens.operators import parts
from cohortlens.operators.attribution import conversion_groups, conversion_steps, daily_order_revenue, order_facts, windows_user_metrics
from cohortlens.operators.cohorts import assign_cohorts
from cohortlens.plans import quality_views, report_variants
from tests.conftest import conversions_df, orders_df, spend_df


@pytest.fixture
def inputs(spark):
    conversions = [(n % 40 or None, f"2024-01-{1 + n % 9:02d}", "DE" if n % 3 else "FR", "email" if n % 2 else None) for n in range(120)]
    orders = [(n // 2, n % 50, f"2024-01-{1 + n % 28:02d}", n) for n in range(300)]
    spend = [("2024-01-01", "DE", "email", 100), ("2024-01-08", "FR", "email", 50)]
    return conversions_df(spark, conversions), orders_df(spark, orders), spend_df(spark, spend)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_parts_of_the_window_join_grow_with_the_orders(inputs, monkeypatch):
    conversions, orders, _ = inputs
    steps = conversion_steps(conversion_groups(assign_cohorts(conversions)))
    want = rows(windows_user_metrics(steps, order_facts(orders), [7, 35]))
    monkeypatch.setattr(parts, "ROWS_PER_PART", 10)
    assert order_facts(orders).rdd.getNumPartitions() == daily_order_revenue(orders).rdd.getNumPartitions() == 30
    assert rows(windows_user_metrics(steps, order_facts(orders), [7, 35])) == want


def test_parts_in_which_orders_are_sorted_grow_with_the_orders(inputs, monkeypatch):
    orders = inputs[1]
    want = rows(order_facts(orders))
    monkeypatch.setattr(parts, "ROWS_PER_PART", 10)
    plan = order_facts(orders)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+L?, order_id#\d+L?, 30\)", plan)
    assert rows(order_facts(orders)) == want


def test_parts_of_chosen_dimensions_grow_with_the_revenue(inputs, monkeypatch):
    conversions, orders, spend = inputs
    revenue, choices = report_variants.group_revenue(conversions, orders).localCheckpoint(), [["channel"], ["country"], []]
    want = rows(report_variants.profitability_by_dimension(revenue, spend, choices))
    monkeypatch.setattr(parts, "ROWS_PER_PART", 10)
    assert parts.spread_by_user(revenue, revenue, uses=3).rdd.getNumPartitions() == 3 * parts.parts_of(revenue) > 8
    assert rows(report_variants.profitability_by_dimension(revenue, spend, choices)) == want


def test_parts_of_counted_values_grow_with_the_table(inputs, monkeypatch):
    orders = inputs[1]
    want = rows(quality_views.column_profile(orders, "orders"))
    monkeypatch.setattr(parts, "ROWS_PER_PART", 10)
    assert quality_views.value_counts(orders).rdd.getNumPartitions() == 30
    assert rows(quality_views.column_profile(orders, "orders")) == want
