"""Tables that a run writes between its steps, under the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.storage import new_run_id, shared_folder, stage


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder of this run below ``spark.checkpoint.dir``."""
    return f"{shared_folder(spark).rstrip('/')}/cohortlens-llm/{purpose}-{new_run_id()}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back, which cuts its lineage.

    A lost executor costs no more than the steps since the last written table.
    """
    return stage(df, run_folder(df.sparkSession, purpose))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
