"""Shared Spark session and small input builders for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from cohortlens.sources.tables import (
    CONVERSIONS_SCHEMA,
    ORDERS_SCHEMA,
    SPEND_SCHEMA,
    TARGETS_SCHEMA,
)

UTC = dt.timezone.utc

# Collected timestamps are rendered in the process time zone; pin it to UTC.
os.environ["TZ"] = "UTC"
if hasattr(time, "tzset"):
    time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cohortlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cohortlens-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


def ts(value: str | None, time: str = "12:00:00") -> dt.datetime | None:
    """A UTC instant on a calendar day (``YYYY-MM-DD``), at ``time``."""
    if value is None:
        return None
    return dt.datetime.fromisoformat(f"{value}T{time}").replace(tzinfo=UTC)


def day(value: str | None) -> dt.date | None:
    return None if value is None else dt.date.fromisoformat(value)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def conversions_df(spark, rows):
    """rows: (user_id, day or instant, country, channel[, received_at])."""
    out = []
    for r in rows:
        user, when, country, channel = r[:4]
        instant = when if isinstance(when, dt.datetime) or when is None else ts(when)
        received = r[4] if len(r) > 4 else (instant or ts("2030-01-01"))
        out.append((user, instant, country, channel, received))
    return spark.createDataFrame(out, CONVERSIONS_SCHEMA)


def orders_df(spark, rows):
    """rows: (order_id, user_id, day or instant, revenue[, received_at])."""
    out = []
    for r in rows:
        order, user, when, revenue = r[:4]
        instant = when if isinstance(when, dt.datetime) or when is None else ts(when)
        received = r[4] if len(r) > 4 else (instant or ts("2030-01-01"))
        out.append((order, user, instant, money(revenue), received))
    return spark.createDataFrame(out, ORDERS_SCHEMA)


def spend_df(spark, rows):
    """rows: (week, country, channel, spend[, spend_id[, campaign]])."""
    out = []
    for i, r in enumerate(rows):
        week, country, channel, amount = r[:4]
        spend_id = r[4] if len(r) > 4 else 1000 + i
        campaign = r[5] if len(r) > 5 else None
        out.append((spend_id, day(week), country, channel, money(amount), campaign))
    return spark.createDataFrame(out, SPEND_SCHEMA)


def targets_df(spark, rows):
    """rows: (week, country, channel, target_conversions, target_spend, target_profit_per_user)."""
    out = [(day(w), c, ch, tc, money(tsp), money(tp)) for (w, c, ch, tc, tsp, tp) in rows]
    return spark.createDataFrame(out, TARGETS_SCHEMA)
