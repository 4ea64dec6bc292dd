"""The reports agree with the smaller views that work out one of their columns alone, on larger tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.metrics import round_half_away
from cohortlens.plans import jobs
from tests.helpers import assert_rows_equal

K = ["week", "country", "channel"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def same(left, right):
    assert left.columns == right.columns
    assert_rows_equal(left.collect(), right.collect(), left.columns, ordered=False)


def test_target_metrics(spark, folder):
    report = jobs.metrics_vs_targets(spark, folder)
    users = jobs.conversion_attainment(spark, folder)
    same(report.select(*users.columns), users)
    spent = jobs.budget_utilization(spark, folder)
    same(report.select(*K, "actual_spend", "target_spend"), spent.select(*K, "actual_spend", "target_spend"))
    profit = jobs.cohort_profit_per_user(spark, folder).select(*K, "profit_per_user")
    joined = report.join(profit, K, "left").fillna(0.0, ["profit_per_user"])
    same(joined.select("actual_profit_per_user"), joined.select(F.col("profit_per_user").alias("actual_profit_per_user")))


def test_profitability(spark, folder):
    windows = jobs.profitability_by_window(spark, folder).where("window_days = 35").drop("window_days")
    windows = windows.withColumnsRenamed({"total_window_revenue": "total_5week_revenue", "total_window_profit": "total_5week_profit"})
    same(jobs.post_conversion_profitability(spark, folder).select(*windows.columns), windows)


def test_trend(spark, folder):
    report = jobs.trend_momentum(spark, folder)
    users = jobs.conversion_attainment(spark, folder)
    percent = round_half_away(F.col("conversions_attainment") * 100.0, 2).alias("conversion_attainment_pct")
    columns = [*K, "actual_conversions", "target_conversions", "conversion_attainment_pct"]
    same(report.select(*columns), users.select(*columns[:-1], percent))
