"""An as-of join: what was a user's latest conversion on any day of theirs?

Joining every order with all earlier conversions of its user and then keeping the
latest would multiply a guest account's rows.  Instead, days with a conversion and
days with an order form one timeline per user, along which the latest conversion is
carried forward.  A user has at most one row per calendar day on it, however many
conversions and orders there are, and every order is then matched with its own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_day
from cohortlens.operators.attribution import WINDOW_DAYS


def _latest_first(*names: str) -> Column:
    """A struct whose minimum is the latest conversion; at equal times the smallest text, NULLs last."""
    ties = [part for name in names for part in (F.isnull(name).alias(f"no_{name}"), F.col(name))]
    return F.struct((-F.unix_micros("conversion_date")).alias("age"), *ties)


def last_touches(conversions: DataFrame, order_days: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``user_id, order_day, touch_day, country, channel`` for the order days that follow a conversion.

    The conversion is the user's latest one up to the end of the order day, if it lies at
    most ``days - 1`` days back.  ``order_days`` holds distinct ``user_id, order_day``.
    """
    timed = conversions.where(F.col("user_id").isNotNull() & F.col("conversion_date").isNotNull())
    touches = timed.groupBy("user_id", utc_day(F.col("conversion_date")).alias("day")).agg(
        F.min(_latest_first("country", "channel")).alias("touch")
    )
    ordered = order_days.where(F.col("user_id").isNotNull()).select("user_id", F.col("order_day").alias("day"))
    timeline = touches.select("user_id", "day", F.struct("day", "touch.country", "touch.channel").alias("touch"), F.lit(False).alias("ordered"))
    timeline = timeline.unionByName(ordered.select("user_id", "day", F.lit(True).alias("ordered")), allowMissingColumns=True)
    # On equal days the conversion comes first.
    so_far = Window.partitionBy("user_id").orderBy("day", "ordered").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = timeline.withColumn("touch", F.last("touch", ignorenulls=True).over(so_far))
    return carried.where(F.col("ordered") & (F.date_diff("day", "touch.day") < days)).select(
        "user_id",
        F.col("day").alias("order_day"),
        F.col("touch.day").alias("touch_day"),
        F.col("touch.country").alias("country"),
        F.col("touch.channel").alias("channel"),
    )
