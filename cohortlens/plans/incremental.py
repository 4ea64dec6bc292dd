"""Incremental refresh of the written post-conversion profitability report.

New rows of conversions, orders and spend arrive in numbered batches.  For
each batch the job

1. skips the batch if its id is already committed (a rerun after a stop);
2. appends the new rows to the accumulated inputs under ``state``, one folder
   per batch, overwriting that folder so a half-written retry is replaced; within
   it, rows lie in one folder per week of their conversion, order or spend;
3. finds the cohort weeks the new rows can change: weeks of new conversions,
   the weeks whose conversion days lie within the window before a new order,
   and weeks of new spend;
4. recomputes the report for those weeks only, reading just the stored weeks
   that can matter to them, and overwrites just those ``week`` partitions of the
   report table;
5. records the batch id as committed.

After the last batch the table equals the report over all rows.  The affected
weeks are a few hundred dates at most, whatever the number of rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import monday_of, utc_day
from cohortlens.operators.attribution import WINDOW_DAYS
from cohortlens.operators.cohorts import with_cohort_columns
from cohortlens.plans.reports import PROFITABILITY_COLUMNS, post_conversion_profitability
from cohortlens.plans.storage import folder_exists
from cohortlens.sources.tables import CONVERSIONS, ORDERS, SCHEMAS, SPEND

REPORT = "post_conversion_profitability"


def _inputs_path(state: str, table: str) -> str:
    return os.path.join(state, "inputs", table)


def _commit_path(state: str, batch_id: int) -> str:
    return os.path.join(state, "_commits", f"batch={batch_id}")


def is_committed(spark: SparkSession, state: str, batch_id: int) -> bool:
    return folder_exists(spark, _commit_path(state, batch_id))


def affected_weeks(new_conversions: DataFrame, new_orders: DataFrame, new_spend: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Distinct cohort weeks (NULL included) whose report rows the new rows can change."""
    conv_weeks = with_cohort_columns(new_conversions).select("week")
    order_days = new_orders.where(F.col("user_id").isNotNull()).select(utc_day(F.col("order_date")).alias("d")).distinct()
    order_weeks = order_days.where(F.col("d").isNotNull()).select(
        F.explode(
            F.sequence(
                monday_of(F.date_sub("d", days - 1)), monday_of(F.col("d")), F.expr("INTERVAL 7 DAYS")
            )
        ).alias("week")
    )
    spend_weeks = new_spend.select("week")
    return conv_weeks.unionByName(order_weeks).unionByName(spend_weeks).distinct()


def event_week(table: str) -> Column:
    """The week under which a row of a table is stored."""
    if table == SPEND:
        return monday_of(F.col("week"))
    return monday_of(utc_day(F.col("conversion_date" if table == CONVERSIONS else "order_date")))


def _store(df: DataFrame, state: str, table: str, batch_id: int) -> None:
    rows = df.select(*SCHEMAS[table].fieldNames(), event_week(table).alias("event_week"))
    path = os.path.join(_inputs_path(state, table), f"batch={batch_id}")
    rows.repartition("event_week").write.mode("overwrite").partitionBy("event_week").parquet(path)


def _in_weeks(weeks: set[dt.date | None]) -> Column:
    named = F.col("event_week").isin(sorted(week for week in weeks if week is not None))
    return named | F.col("event_week").isNull() if None in weeks else named


def stored_rows(spark: SparkSession, state: str, table: str, weeks: set[dt.date | None]) -> DataFrame:
    """The accumulated rows of some weeks; the folders of other weeks are not read."""
    schema = SCHEMAS[table]
    stored = spark.read.schema(f"{schema.toDDL()}, event_week DATE").parquet(_inputs_path(state, table))
    return stored.where(_in_weeks(weeks)).select(*schema.fieldNames())


def order_weeks(weeks: set[dt.date | None], days: int) -> set[dt.date | None]:
    """The weeks of all orders within ``days`` days of a conversion in ``weeks``."""
    return {week + dt.timedelta(days=ahead) for week in weeks if week is not None for ahead in range(0, days + 6, 7)}


def refresh_profitability(
    spark: SparkSession,
    state: str,
    batch_id: int,
    new_conversions: DataFrame,
    new_orders: DataFrame,
    new_spend: DataFrame,
    days: int = WINDOW_DAYS,
) -> bool:
    """Apply one batch of new rows; returns False when the batch was already committed."""
    if is_committed(spark, state, batch_id):
        return False
    for table, df in ((CONVERSIONS, new_conversions), (ORDERS, new_orders), (SPEND, new_spend)):
        _store(df, state, table, batch_id)
    changed = affected_weeks(
        _accumulated_batch(spark, state, CONVERSIONS, batch_id),
        _accumulated_batch(spark, state, ORDERS, batch_id),
        _accumulated_batch(spark, state, SPEND, batch_id),
        days,
    )
    weeks = {row.week for row in changed.collect()}  # bounded by the calendar
    report = post_conversion_profitability(
        stored_rows(spark, state, CONVERSIONS, weeks),
        stored_rows(spark, state, ORDERS, order_weeks(weeks, days)),
        stored_rows(spark, state, SPEND, {week and week - dt.timedelta(days=week.weekday()) for week in weeks}),
        days,
    )
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week")
        .parquet(os.path.join(state, REPORT))
    )
    spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("overwrite").parquet(
        _commit_path(state, batch_id)
    )
    return True


def _accumulated_batch(spark: SparkSession, state: str, table: str, batch_id: int) -> DataFrame:
    path = os.path.join(_inputs_path(state, table), f"batch={batch_id}")
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_profitability(spark: SparkSession, state: str) -> DataFrame:
    """The written report with its columns in report order."""
    table = spark.read.parquet(os.path.join(state, REPORT))
    return table.select("week", "country", "channel", *PROFITABILITY_COLUMNS)
