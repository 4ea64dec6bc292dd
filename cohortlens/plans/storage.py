"""Where jobs write, and how a finished run becomes the published one.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (or, where that is unset, under the session's warehouse
folder) unless the caller passes a folder.  Every run writes to a new folder of
its own, so earlier results stay readable whatever happens to a later run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A folder of the session that all executors share."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return folder or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "cohortlens-work")


def job_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Folder that holds a job's runs: ``<output_dir or shared folder>/cohortlens/<job>``."""
    base = output_dir or shared_folder(spark)
    return os.path.join(base, "cohortlens", job)


def run_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A new folder for one run of a job."""
    return os.path.join(job_folder(spark, job, output_dir), f"run-{new_run_id()}")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and return it read back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def publish_run(spark: SparkSession, folder: str, run: str, through: dict[str, int] | None = None) -> None:
    """Makes ``run`` the current run of the job in ``folder``, as the last step of the run.

    One small row is added beside the earlier ones, and a file appears whole or
    not at all, so readers see either the previous run or this one.  ``through``
    notes the last batch of every stream that the run's result includes.
    """
    row = spark.createDataFrame([(run, through)], "run string, through map<string,bigint>")
    row = row.withColumn("published_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(os.path.join(folder, "published"))


def last_published(spark: SparkSession, folder: str) -> Row | None:
    """``run, through, published_at`` of the run that was published last, if there is one."""
    records = os.path.join(folder, "published")
    if not folder_exists(spark, records):
        return None
    rows = spark.read.schema("run string, through map<string,bigint>, published_at timestamp").parquet(records)
    return rows.orderBy(F.desc("published_at"), F.desc("run")).first()


def published_run(spark: SparkSession, folder: str) -> str:
    """The folder of the run that was published last."""
    last = last_published(spark, folder)
    if last is None:
        raise FileNotFoundError(f"no run has been published in {folder}")
    return last.run


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
