"""The four reports on the hand-built fixture, compared value by value and in order."""

from __future__ import annotations

import pytest

from cohortlens.plans import reports
from tests import golden
from tests.conftest import conversions_df, orders_df, spend_df, targets_df
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def inputs(spark):
    return (
        conversions_df(spark, golden.CONVERSIONS),
        orders_df(spark, golden.ORDERS),
        spend_df(spark, golden.SPEND),
        targets_df(spark, golden.TARGETS),
    )


def test_metrics_vs_targets(inputs):
    conv, orders, spend, targets = inputs
    df = reports.metrics_vs_targets(conv, orders, spend, targets)
    assert df.columns[:5] == ["week", "country", "channel", "actual_conversions", "target_conversions"]
    assert len(df.columns) == 15
    assert_rows_equal(df.collect(), golden.METRICS_VS_TARGETS, df.columns)


def test_post_conversion_profitability(inputs):
    conv, orders, spend, _ = inputs
    df = reports.post_conversion_profitability(conv, orders, spend)
    assert len(df.columns) == 14
    assert_rows_equal(df.collect(), golden.POST_CONVERSION_PROFITABILITY, df.columns)


def test_trend_momentum(inputs):
    conv, _, spend, targets = inputs
    df = reports.trend_momentum(conv, spend, targets)
    assert len(df.columns) == 13
    assert_rows_equal(df.collect(), golden.TREND_MOMENTUM, df.columns)


def test_channel_prioritization(inputs):
    conv, orders, spend, _ = inputs
    df = reports.channel_prioritization(conv, orders, spend)
    assert df.columns == reports.PRIORITIZATION_COLUMNS
    assert_rows_equal(df.collect(), golden.CHANNEL_PRIORITIZATION, df.columns)
