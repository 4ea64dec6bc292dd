"""Planning and model views on small inputs built here, checked against known answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import jobs, planning
from tests.conftest import conversions_df, orders_df, spend_df, targets_df


def _weekly_users(counts, country="US", channel="search", start="2024-01-01"):
    import datetime as dt

    rows, uid = [], 1
    monday = dt.date.fromisoformat(start)
    for i, n in enumerate(counts):
        for k in range(n):
            day = (monday + dt.timedelta(days=7 * i + (6 - k) % 7)).isoformat()  # Sunday first, so every week is complete
            rows.append((uid, day, country, channel))
            uid += 1
    return rows


def test_later_plan_rows_replace_earlier_ones(spark):
    targets = targets_df(
        spark,
        [
            ("2024-01-01", "US", "search", 5, 100, 10),
            ("2024-01-01", "US", "search", 7, 120, 10),
            ("2024-01-08", "US", "search", 3, 50, 10),
            ("2024-01-08", "US", "search", 3, 50, 10),
        ],
    ).coalesce(1).withColumn("load_order", F.monotonically_increasing_id())
    rows = {r.week.isoformat(): r for r in planning.targets_merge(targets).collect()}
    assert rows["2024-01-01"].target_conversions == 7 and rows["2024-01-01"].restated
    assert rows["2024-01-08"].rows_merged == 2 and not rows["2024-01-08"].restated


def test_the_file_written_last_wins_whatever_its_size(spark, tmp_path):
    folder = tmp_path / "targets_table.parquet"
    old = [("2024-01-01", "US", f"c{n}", 5, 100, 10) for n in range(500)]
    for n, rows in enumerate([[old[0]], old, [("2024-01-01", "US", "c0", 9, 1, 1)]]):
        targets_df(spark, rows).coalesce(1).write.mode("append").parquet(str(folder))
        for file in folder.glob("*.parquet"):
            if not file.name.startswith("load"):
                file = file.rename(folder / f"load{9 - n}.parquet")
                os.utime(file, (1_700_000_000 + n, 1_700_000_000 + n))
    merged = {r.channel: r for r in jobs.targets_merge(spark, str(tmp_path)).collect()}
    assert merged["c0"].target_conversions == 9 and merged["c0"].rows_merged == 3
    assert merged["c1"].target_conversions == 5


def test_merge_keeps_cohorts_without_updates(spark):
    current = targets_df(spark, [("2024-01-01", "US", "search", 5, 100, 10)])
    updates = targets_df(spark, [("2024-01-08", "US", "search", 1, 1, 1)]).withColumn("load_order", F.lit(1))
    merged = planning.merge_targets(current, updates).orderBy("week").collect()
    assert [(r.week.isoformat(), r.target_conversions) for r in merged] == [("2024-01-01", 5), ("2024-01-08", 1)]


def test_spike_is_flagged_and_quiet_weeks_are_not(spark):
    conv = conversions_df(spark, _weekly_users([10, 11, 9, 10, 10, 11, 9, 10, 40, 10]))
    out = planning.conversion_anomalies(conv).orderBy("week").collect()
    flags = [(r.users, r.is_anomaly, r.direction) for r in out]
    assert flags[8] == (40, True, "spike")
    assert not any(f[1] for i, f in enumerate(flags) if i != 8)


def test_linear_series_is_extrapolated(spark):
    conv = conversions_df(spark, _weekly_users([2, 4, 6, 8, 10, 12]))
    targets = targets_df(spark, [("2024-02-12", "US", "search", 28, 1, 1)])
    out = planning.conversion_forecast(conv, targets, horizon=2).orderBy("week").collect()
    assert [round(r.forecast_users, 9) for r in out] == [14.0, 16.0]
    assert out[0].target_conversions == 28 and out[0].forecast_attainment == pytest.approx(0.5)


def test_silent_and_unnamed_series_go_on_to_the_common_last_week(spark):
    rows = _weekly_users([9] * 12, channel="steady")
    rows += [(u + 1000, *rest) for u, *rest in _weekly_users([9] * 9, channel="silent")]
    rows += [(u + 2000, *rest) for u, *rest in _weekly_users([9] * 12, country=None, channel=None)]
    rows.append((5000, "2024-03-25", "US", "steady"))  # the week after, which has only begun
    conv = conversions_df(spark, rows)
    flags = {(r.channel, r.week.isoformat()): r.direction for r in planning.conversion_anomalies(conv).collect() if r.is_anomaly}
    assert flags.pop(("silent", "2024-03-04")) == "drop" and {channel for channel, _ in flags} <= {"silent"}
    ahead = planning.conversion_forecast(conv, targets_df(spark, []), horizon=1).collect()
    assert {(r.channel, r.week.isoformat()) for r in ahead} == {(c, "2024-03-25") for c in ("steady", "silent", None)}
    forecast = {r.channel: r.forecast_users for r in ahead}
    assert forecast["steady"] == forecast[None] == pytest.approx(9.0) and forecast["silent"] < 4


def test_spend_that_brought_nobody_counts_as_a_point(spark):
    conv = conversions_df(spark, _weekly_users([5, 5, 5]))
    spend = spend_df(spark, [("2024-01-01", "US", "search", 10), ("2024-01-08", "US", "tv", 20), ("2024-03-04", "US", "tv", 30)])
    points = planning.cohort_users_and_spend(conv, spend).collect()
    assert sorted((r.channel, r.users, r.spend) for r in points) == [("search", 5, 10.0), ("tv", 0, 20.0)]


def test_a_changed_plan_changes_the_budget(spark):
    rows = _weekly_users([8, 2, 8, 2, 8]) + [(u + 100, *rest) for u, *rest in _weekly_users([2, 8, 3, 8, 2], channel="social")]
    weeks = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22", "2024-01-29"]
    spend = [(w, "US", c, 50 * (1 + (n + k) % 2)) for n, w in enumerate(weeks) for k, c in enumerate(("search", "social"))]
    inputs = conversions_df(spark, rows), orders_df(spark, [(1, 1, "2024-01-09", 20)]), spend_df(spark, spend)
    for planned in (400, 900):
        plan = targets_df(spark, [("2024-02-05", "US", "search", 1, planned, 1), ("2024-02-12", "US", "search", 1, planned, 1)])
        found = planning.budget_reallocation(*inputs, plan).collect()
        assert len(found) == 2 and sum(r.recommended_spend for r in found) == pytest.approx(planned)


def test_response_curve_recovers_a_log_curve(spark):
    rows, spend_rows, uid = [], [], 1
    for i, amount in enumerate([0, 100, 400, 1600, 6400]):
        users = 2 + round(3 * math.log1p(amount))
        week = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22", "2024-01-29"][i]
        for _ in range(users):
            rows.append((uid, week, "US", "search"))
            uid += 1
        spend_rows.append((week, "US", "search", amount))
    fit = planning.spend_response_curve(conversions_df(spark, rows), spend_df(spark, spend_rows)).collect()[0]
    assert fit.points == 5
    assert fit.slope == pytest.approx(3.0, abs=0.2)
    assert fit.r2 > 0.99


def test_budget_moves_toward_the_better_channel_within_limits(spark):
    import pandas as pd

    pdf = pd.DataFrame(
        {
            "country": ["US", "US"],
            "channel": ["good", "poor"],
            "current_spend": [100.0, 100.0],
            "planned_budget": [0.0, 0.0],
            "slope": [10.0, 1.0],
            "value_per_user": [5.0, 5.0],
        }
    )
    out = planning._shift_budget(pdf, 0.01, 0.5, 1.5)
    assert out["recommended_spend"].sum() == pytest.approx(200.0)
    good, poor = out["recommended_spend"].tolist()
    assert good == pytest.approx(150.0) and poor == pytest.approx(50.0)
    assert out["expected_value_recommended"].sum() > out["expected_value_current"].sum()


def test_ltv_multiplier_from_mature_users(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search"), (2, "2024-09-02", "US", "search")])
    orders = orders_df(
        spark,
        [(1, 1, "2024-01-02", 10), (2, 1, "2024-03-01", 30), (3, 2, "2024-09-03", 20), (4, 9, "2024-12-31", 1)],
    )
    rows = {r.user_id: r for r in planning.user_ltv_projection(conv, orders).collect()}
    assert rows[1].multiplier == pytest.approx(4.0)
    assert rows[1].observed_revenue == 40.0
    assert rows[2].projected_revenue == pytest.approx(80.0)
    assert rows[2].observed_revenue is None


def test_a_channel_without_mature_users_takes_the_common_multiplier(spark):
    conv = conversions_df(spark, [(1, "2024-01-01", "US", "search"), (2, "2024-09-02", "US", None), (None, "2024-01-01", "US", None)])
    orders = orders_df(
        spark, [(1, 1, "2024-01-02", 10), (2, 1, "2024-03-01", 30), (3, 2, "2024-09-03", 20), (4, 9, "2024-12-31", 1)]
    )
    rows = {r.user_id: r for r in planning.user_ltv_projection(conv, orders).collect()}
    assert set(rows) == {1, 2} and rows[2].projected_revenue == pytest.approx(80.0)


def test_no_user_is_on_both_sides_and_unfinished_windows_stay_open(spark):
    conv = [(u, day, "US", "search") for u in range(200) for day in ("2024-01-01", "2024-01-09")]
    conv += [(500, "2024-03-01", "US", "search"), (None, "2024-01-01", "US", "search")]
    orders = [(u, u, "2024-01-10", 90 * (u % 2)) for u in range(200)] + [(900, 1, "2024-03-10", 1)]
    spend = spend_df(spark, [(w, "US", "search", 4000) for w in ("2024-01-01", "2024-01-08", "2024-02-26")])
    rows = planning.user_profitability_model(conversions_df(spark, conv), orders_df(spark, orders), spend).collect()
    sides = {}
    for row in rows:
        sides.setdefault(row.user_id, set()).add(row.split)
    assert None not in sides and sides.pop(500) == {"open"}
    assert all(len(side) == 1 for side in sides.values()) and {"train"} in sides.values() and {"test"} in sides.values()


def test_model_beats_the_majority_class_on_held_out_rows(spark):
    conv_rows, order_rows, uid, oid = [], [], 1, 1
    for i in range(400):
        profitable = i % 3 == 0
        conv_rows.append((uid, "2024-01-01", "US", "search"))
        order_rows.append((oid, uid, "2024-01-03", 90 if profitable else 5))
        oid += 1
        if profitable:
            order_rows.append((oid, uid, "2024-01-20", 30))
            oid += 1
        uid += 1
    order_rows.append((oid, None, "2024-03-01", 1))  # the data reach past the 35 days
    spend = spend_df(spark, [("2024-01-01", "US", "search", 400 * 50)])
    out = planning.user_profitability_model(conversions_df(spark, conv_rows), orders_df(spark, order_rows), spend)
    test = out.where(F.col("split") == "test")
    acc = test.agg(F.avg((F.col("predicted") == F.col("is_profitable")).cast("double"))).first()[0]
    base = test.agg(F.avg("is_profitable")).first()[0]
    assert acc > max(base, 1 - base)
