"""Clean copies of the input tables, with every row that can't be used set apart under its reason.

Each distinct row gets one outcome, and one write deals a table's rows to a folder per outcome.
Exact copies are in none of them.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import is_monday
from cohortlens.functions.metrics import as_double
from cohortlens.plans.storage import stage
from cohortlens.sources.tables import CONVERSIONS, ORDERS, SCHEMAS, SPEND, TARGETS

CLEAN, COPY = "clean", "copy"
WHITE_SPACE = " \t\n\r\f\v"
#: The amount that a table's summary adds up.
AMOUNTS = {ORDERS: "revenue", SPEND: "spend", TARGETS: "target_spend"}


def clean_text(column: str) -> Column:
    """A country in upper or a channel in lower case, without white space around it; empty text is NULL."""
    change_case = F.upper if column == "country" else F.lower
    return F.nullif(change_case(F.btrim(F.col(column), F.lit(WHITE_SPACE))), F.lit(""))


def outcome(table: str) -> Column:
    """Why a row can't be used, by the first reason that holds, or that it is clean."""
    found = F
    if table == CONVERSIONS:
        found = found.when(F.isnull("conversion_date"), "no_time")
    if table in (CONVERSIONS, ORDERS):
        found = found.when(F.isnull("user_id"), "no_user")
    if table in (SPEND, TARGETS):
        found = found.when(F.isnull("week") | ~is_monday(F.col("week")), "off_week")
    if table != ORDERS:
        found = found.when(clean_text("country").isNull() | clean_text("channel").isNull(), "no_key")
    return found.otherwise(CLEAN)


def sorted_out(rows: DataFrame, table: str) -> DataFrame:
    """Every distinct row with its ``outcome``; clean rows have clean text, the others stay as stored."""
    marked = rows.select(*SCHEMAS[table].fieldNames()).distinct().withColumn("outcome", outcome(table))
    if table == ORDERS:
        return marked
    return marked.withColumns(
        {name: F.when(F.col("outcome") == CLEAN, clean_text(name)).otherwise(F.col(name)) for name in ("country", "channel")}
    )


def read_outcomes(spark: SparkSession, run: str, table: str) -> DataFrame:
    """All rows that a run wrote for a table, with their ``outcome``; a filter on it reads only that folder."""
    return spark.read.schema(f"{SCHEMAS[table].toDDL()}, outcome STRING").parquet(os.path.join(run, table))


def read_clean(spark: SparkSession, run: str, table: str) -> DataFrame:
    return read_outcomes(spark, run, table).where(F.col("outcome") == CLEAN).drop("outcome")


def _totals(rows: DataFrame, table: str, kind: Column, sign: int) -> DataFrame:
    """Rows and amount per outcome, country and channel, to be added or taken away."""
    keys = [F.lit(None).cast("string") if table == ORDERS else clean_text(name) for name in ("country", "channel")]
    amount = F.coalesce(AMOUNTS[table], F.lit(0)) if table in AMOUNTS else F.lit(None).cast("decimal(18,2)")
    grouped = rows.groupBy(kind.alias("outcome"), keys[0].alias("country"), keys[1].alias("channel"))
    return grouped.agg((sign * F.count("*")).alias("rows"), (sign * F.sum(amount)).alias("amount"))


def summary(stored: DataFrame, written: DataFrame, table: str) -> DataFrame:
    """Rows and amount per outcome and clean country and channel; copies are what is stored but not written."""
    copies = _totals(stored, table, F.lit(COPY), 1).unionAll(_totals(written, table, F.lit(COPY), -1))
    copies = copies.groupBy("outcome", "country", "channel").agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
    counted = _totals(written, table, F.col("outcome"), 1).unionAll(copies.where("rows > 0"))
    return counted.select(F.lit(table).alias("table_name"), "outcome", "country", "channel", "rows", as_double(F.col("amount")).alias("amount"))


def clean_inputs(tables: dict[str, DataFrame], run: str) -> DataFrame:
    """Writes every table's rows by outcome to the new folder ``run`` and returns what became of all stored rows."""
    parts = []
    for table, rows in tables.items():
        sorted_out(rows, table).write.partitionBy("outcome").parquet(os.path.join(run, table))
        parts.append(summary(rows, read_outcomes(rows.sparkSession, run, table), table))
    return stage(reduce(DataFrame.unionAll, parts), os.path.join(run, "summary"))
