"""The drafted plan against a quarter that is known, and on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import next_plan
from cohortlens.sources.tables import TARGETS_SCHEMA, load_inputs
from tests.conftest import targets_df


def test_draft_comes_close_to_a_quarter_that_is_known(spark, data_dir, tmp_path):
    """Drafted at the end of September from what was there then; the season's peak lies ahead."""
    inputs, until = load_inputs(spark, os.path.join(data_dir, "sf0.1")), dt.date(2024, 9, 23)
    next_plan.cohort_history(inputs.conversions, inputs.orders, inputs.spend).write.parquet(str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    targets = inputs.targets.where(F.col("week") <= until)
    plan = next_plan.next_quarter_plan(history.where(F.col("week") <= until), targets).persist()
    assert plan.schema.simpleString() == TARGETS_SCHEMA.simpleString()
    series = targets.select("country", "channel").distinct().count()
    assert plan.count() == 13 * series and plan.agg(F.min("week"), F.max("week")).first()[:] == (dt.date(2024, 9, 30), dt.date(2024, 12, 23))
    both = plan.join(history, ["week", "country", "channel"]).agg(
        F.sum("target_conversions"), F.sum("users"), F.sum(F.abs(F.col("target_conversions") - F.col("users")))
    )
    planned, real, missed = both.first()
    last_quarter = history.where(F.col("week").between(until - dt.timedelta(days=84), until)).join(targets.select("country", "channel").distinct(), ["country", "channel"])
    unchanged = last_quarter.agg(F.sum("users")).first()[0]
    assert abs(planned - real) < min(0.1 * real, abs(unchanged - real)), (planned, real, unchanged)
    assert missed < 0.4 * real


def test_spend_per_user_stays_below_what_a_user_brings(spark):
    weeks = [dt.date(2023, 1, 2) + dt.timedelta(days=7 * n) for n in range(104)]
    rows = [(w, "US", h, 100 + 100 * (w.year - 2023), worth * (100 + 100 * (w.year - 2023)), 9.0 * (100 + 100 * (w.year - 2023))) for w in weeks for h, worth in (("tv", 5.0), ("search", 20.0))]
    rows.append((weeks[-1] + dt.timedelta(days=7), "US", "tv", 3, 0.0, 0.0))  # a week that is still arriving
    history = spark.createDataFrame(rows, "week date, country string, channel string, users long, revenue double, spend double")
    assert next_plan.last_full_week(history) == weeks[-1]
    targets = targets_df(spark, [("2024-12-31", "US", h, 1, 1, 1) for h in ("tv", "search", "podcast")])
    plan = {r.channel: tuple(map(float, r[3:5])) + (r[5],) for r in next_plan.next_quarter_plan(history, targets, weeks=2).where("week = '2025-01-13'").collect()}
    assert plan["tv"][:2] == pytest.approx((400, 2000)) and plan["tv"][2] == 0
    assert plan["search"][:2] == pytest.approx((400, 3600)) and plan["search"][2] == 11
    assert plan["podcast"] == (0, 0, None)
    assert next_plan.next_quarter_plan(history, targets.limit(0)).count() == 0
