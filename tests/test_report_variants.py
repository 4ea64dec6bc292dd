"""Reports with other cohorts, or with only what had arrived, against the full reports on tables cut to fit."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import report_variants, reports
from cohortlens.sources.tables import load_inputs
from tests.conftest import conversions_df, orders_df, spend_df, ts
from tests.helpers import assert_rows_equal

K = ["week", "country", "channel"]


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return load_inputs(spark, os.path.join(data_dir, "odd"))


@pytest.mark.parametrize("chosen", [(), ("country",), ("channel",), ("country", "channel")])
def test_a_choice_equals_the_report_on_tables_without_the_rest(inputs, chosen):
    """With the other columns set to one value everywhere, the plain report forms the same cohorts."""
    blank = {name: F.lit("all") for name in ("country", "channel") if name not in chosen}
    flat = [frame.withColumns(blank) if blank else frame for frame in (inputs.conversions, inputs.spend)]
    expected = reports.post_conversion_profitability(flat[0], inputs.orders, flat[1])
    expected = expected.withColumns({name: F.lit(None) for name in blank}) if blank else expected
    revenue = report_variants.group_revenue(inputs.conversions, inputs.orders)
    found = report_variants.profitability_by_dimension(revenue, inputs.spend, [chosen])
    assert {row.dimensions for row in found.collect()} == {"+".join(chosen) or "none"}
    assert_rows_equal(found.drop("dimensions").collect(), expected.collect(), expected.columns, ordered=False)


def test_backtest_equals_rankings_of_the_rows_known_at_the_time(inputs):
    """For some weeks the ranking is made anew from the rows that had arrived by then."""
    now = reports.channel_prioritization(inputs.conversions, inputs.orders, inputs.spend).persist()
    then = report_variants.ranking_when_due(inputs.conversions, inputs.orders, inputs.spend).persist()
    found = report_variants.recommendation_backtest(then, now).persist()
    assert found.count() == now.where("week IS NOT NULL").count()
    roas = {(row.week, row.country, row.channel): row.roas for row in now.collect()}
    assert all(row.later_roas == roas.get((row.week + dt.timedelta(days=42), row.country, row.channel)) for row in found.collect())
    assert found.where("recommendation_then != recommendation_now OR rank_then != rank_now").count() > 0
    for week in (dt.date(2023, 6, 5), dt.date(2024, 11, 25)):
        due = F.lit(dt.datetime.combine(week, dt.time(), dt.timezone.utc) + dt.timedelta(days=42))
        known = [frame.where(F.col("received_at") < due) for frame in (inputs.conversions, inputs.orders)]
        expected = reports.channel_prioritization(*known, inputs.spend).where(F.col("week") == week)
        assert_rows_equal(then.where(F.col("week") == week).collect(), expected.collect(), expected.columns, ordered=False)


def test_rows_that_arrive_on_the_decision_day_are_too_late(spark):
    day, last, due = ts("2024-01-01"), ts("2024-02-11", "23:59:59"), ts("2024-02-12", "00:00:00")
    conversions = conversions_df(spark, [(1, day, "US", "tv", last), (2, day, "US", "search", due), (3, "2024-02-12", "US", "tv")])
    orders = orders_df(spark, [(1, 1, day, 5, last), (1, 1, day, 50, due), (2, 1, day, 500, due), (3, 3, "2024-02-12", 8)])
    spend = spend_df(spark, [(w, "US", h, 10) for w in ("2024-01-01", "2024-02-12") for h in ("tv", "search")])
    then = report_variants.ranking_when_due(conversions, orders, spend)
    known = {(str(r.week), r.channel): (r.total_5w_revenue, r.total_orders_5w) for r in then.collect()}
    assert known == {("2024-01-01", "tv"): (5, 1), ("2024-02-12", "tv"): (8, 1)}
    found = report_variants.recommendation_backtest(then, reports.channel_prioritization(conversions, orders, spend)).collect()
    assert {(str(r.week), r.channel): (r.rank_then, r.later_roas) for r in found} == {
        ("2024-01-01", "tv"): (1, 0.8),
        ("2024-01-01", "search"): (None, None),
        ("2024-02-12", "tv"): (1, None),
    }
