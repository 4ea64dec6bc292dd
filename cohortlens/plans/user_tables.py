"""Conversions and orders stored by user, so that reports on users join them without moving any rows.

Both inputs are summed per user and day and written once to tables with the same buckets of users.
Every later join and sum per user then runs bucket by bucket; only the first write shuffles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.metrics import as_double
from cohortlens.operators.attribution import (
    USER_COHORT_KEY,
    conversion_groups,
    conversion_steps,
    order_facts,
    windows_user_metrics,
)
from cohortlens.operators.cohorts import assign_cohorts

#: Buckets of users; choose so many that one bucket of the summed rows fits a task.
BUCKETS = 64


def _store(rows: DataFrame, name: str, folder: str, buckets: int) -> None:
    # One file per bucket, not one per bucket and task.
    by_user = rows.repartition(buckets, "user_id")
    by_user.write.bucketBy(buckets, "user_id").sortBy("user_id").option("path", os.path.join(folder, name)).saveAsTable(name)


def store_by_user(conversions: DataFrame, orders: DataFrame, folder: str, prefix: str, buckets: int = BUCKETS) -> None:
    """Writes the tables ``<prefix>_conversion_days`` and ``<prefix>_order_days`` below the new ``folder``."""
    _store(conversion_groups(assign_cohorts(conversions)), f"{prefix}_conversion_days", folder, buckets)
    _store(order_facts(orders), f"{prefix}_order_days", folder, buckets)


def user_metrics_by_window(spark: SparkSession, prefix: str, windows: list[int]) -> DataFrame:
    """Revenue and distinct orders of every user and cohort within each number of days, from tables of ``store_by_user``."""
    steps = conversion_steps(spark.table(f"{prefix}_conversion_days"))
    # Merging keeps what the buckets give: rows that are already together and in order.
    facts = spark.table(f"{prefix}_order_days").hint("merge")
    metrics = windows_user_metrics(steps, facts, windows)
    return metrics.select(
        "window_days", *USER_COHORT_KEY, as_double(F.col("revenue_5w")).alias("revenue"), F.col("orders_5w").cast("long").alias("orders")
    )
