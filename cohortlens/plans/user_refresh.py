"""Keeps 35-day revenue per user and cohort current by looking only at users with new rows.

Conversions and orders arrive in numbered batches.  Per batch the job

1. skips the batch if it is committed already;
2. stores its rows, summed per user and day, in folders by batch and bucket of users;
3. reads the stored days of the users in the batch, and only from their buckets, and
   works out their revenue anew;
4. writes these users' results as a further layer, and records the batch as committed.

The current table takes every user and cohort from the last layer that has them.  A batch's cost
thus follows the number of its users and not that of all users.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.metrics import as_double
from cohortlens.operators.attribution import (
    GROUP_KEY,
    USER_COHORT_KEY,
    WINDOW_DAYS,
    conversion_groups,
    conversion_window_revenue,
    daily_order_revenue,
    user_window_revenue,
)
from cohortlens.operators.cohorts import assign_cohorts
from cohortlens.plans.storage import folder_exists

#: Folders that the users of every batch are dealt to.
BUCKETS = 64
GROUPS = "user_id long, conversion_day date, week date, country string, channel string, conversion_rows long"
ORDER_DAYS = "user_id long, order_day date, revenue decimal(28,2)"
RESULT = "user_id long, week date, country string, channel string, revenue_5w decimal(38,2)"


def _bucket(user: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(buckets)).cast("int")


def _store(rows: DataFrame, schema: str, state: str, table: str, batch: int, buckets: int) -> None:
    typed = rows.select(*(F.col(name).cast(kind).alias(name) for name, kind in (field.split(" ", 1) for field in schema.split(", "))))
    path = os.path.join(state, table, f"batch={batch}")
    typed.withColumn("bucket", _bucket(F.col("user_id"), buckets)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def _stored(spark: SparkSession, schema: str, state: str, table: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch INT, bucket INT").parquet(os.path.join(state, table))


def refresh_user_revenue(
    spark: SparkSession,
    state: str,
    batch: int,
    new_conversions: DataFrame,
    new_orders: DataFrame,
    days: int = WINDOW_DAYS,
    buckets: int = BUCKETS,
) -> bool:
    """Applies one batch to the tables in ``state``; returns False if it was committed before.

    Every batch must come with the same ``buckets``.
    """
    commit = os.path.join(state, "_commits", f"batch={batch}")
    if folder_exists(spark, commit):
        return False
    _store(conversion_groups(assign_cohorts(new_conversions)), GROUPS, state, "conversion_days", batch, buckets)
    _store(daily_order_revenue(new_orders), ORDER_DAYS, state, "order_days", batch, buckets)

    groups, order_days = _stored(spark, GROUPS, state, "conversion_days"), _stored(spark, ORDER_DAYS, state, "order_days")
    changed = groups.where(F.col("batch") == batch).select("user_id", "bucket").union(
        order_days.where(F.col("batch") == batch).select("user_id", "bucket")
    ).distinct()
    # At most ``buckets`` numbers; with them, the folders of other buckets are not opened.
    touched = F.col("bucket").isin([row.bucket for row in changed.select("bucket").distinct().collect()])
    users = changed.select(F.col("user_id").alias("changed"))
    own = F.col("user_id").eqNullSafe(F.col("changed"))
    groups = groups.where(touched).join(users, own, "left_semi").groupBy(*GROUP_KEY).agg(F.sum("conversion_rows").alias("conversion_rows"))
    order_days = order_days.where(touched).join(users, own, "left_semi")
    revenue = user_window_revenue(conversion_window_revenue(groups, order_days, days))
    _store(revenue, RESULT, state, "user_window_revenue", batch, buckets)
    spark.createDataFrame([(batch,)], "batch int").write.mode("overwrite").parquet(commit)
    return True


def read_user_revenue(spark: SparkSession, state: str) -> DataFrame:
    """``user_id, week, country, channel, revenue_5w`` after all committed batches."""
    committed = spark.read.schema("batch INT").parquet(os.path.join(state, "_commits"))
    layers = _stored(spark, RESULT, state, "user_window_revenue").join(F.broadcast(committed), "batch", "left_semi")
    current = layers.groupBy(*USER_COHORT_KEY).agg(F.max_by("revenue_5w", "batch").alias("revenue_5w"))
    return current.select(*USER_COHORT_KEY, as_double(F.col("revenue_5w")).alias("revenue_5w"))
