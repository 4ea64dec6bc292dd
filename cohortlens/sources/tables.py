"""Declared schemas and readers for the four acquisition input tables.

Every reader applies the declared schema, so a file whose physical types do
not match fails at read time instead of silently changing a result.  Readers
select only the columns a caller asks for, which lets Catalyst prune the
Parquet scan (the spend table carries a long free-text ``campaign`` column
that no report needs).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CONVERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("conversion_date", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("revenue", MONEY),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SPEND_SCHEMA = T.StructType(
    [
        T.StructField("spend_id", T.LongType()),
        T.StructField("week", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("spend", MONEY),
        T.StructField("campaign", T.StringType()),
    ]
)

TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("week", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("target_conversions", T.LongType()),
        T.StructField("target_spend", MONEY),
        T.StructField("target_profit_per_user", MONEY),
    ]
)

# Table names as they are stored (one ``<name>.parquet`` per table).
CONVERSIONS = "conversion_table"
ORDERS = "orders_table"
SPEND = "spend_table"
TARGETS = "targets_table"

SCHEMAS: dict[str, T.StructType] = {
    CONVERSIONS: CONVERSIONS_SCHEMA,
    ORDERS: ORDERS_SCHEMA,
    SPEND: SPEND_SCHEMA,
    TARGETS: TARGETS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared column types."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def validate_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Compare the stored Parquet schema with the declared one.

    Only file footers are read.  Timestamps may be stored with or without a
    UTC adjustment flag; both read back as instants, so both are accepted.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        have = stored.get(field.name)
        if have is None:
            problems.append(f"missing column {field.name}")
        elif have != field.dataType and not (
            isinstance(field.dataType, T.TimestampType)
            and isinstance(have, T.TimestampNTZType)
        ):
            problems.append(f"{field.name}: stored {have.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, folder: str, name: str, columns: list[str] | None = None, validate: bool = False
) -> DataFrame:
    """Read one input table with its declared schema, optionally pruned to ``columns``."""
    schema = SCHEMAS[name]
    path = table_path(folder, name)
    if validate:
        validate_schema(spark, path, schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def scan_conversions(spark: SparkSession, folder: str, validate: bool = False) -> DataFrame:
    return read_table(spark, folder, CONVERSIONS, validate=validate)


def scan_orders(spark: SparkSession, folder: str, validate: bool = False) -> DataFrame:
    return read_table(spark, folder, ORDERS, validate=validate)


def scan_spend(spark: SparkSession, folder: str, validate: bool = False) -> DataFrame:
    return read_table(spark, folder, SPEND, validate=validate)


def scan_targets(spark: SparkSession, folder: str, validate: bool = False) -> DataFrame:
    return read_table(spark, folder, TARGETS, validate=validate)


@dataclass(frozen=True)
class Inputs:
    """The four raw inputs of the weekly reports."""

    conversions: DataFrame
    orders: DataFrame
    spend: DataFrame
    targets: DataFrame


def load_inputs(spark: SparkSession, folder: str, validate: bool = False) -> Inputs:
    return Inputs(
        conversions=scan_conversions(spark, folder, validate),
        orders=scan_orders(spark, folder, validate),
        spend=scan_spend(spark, folder, validate),
        targets=scan_targets(spark, folder, validate),
    )
