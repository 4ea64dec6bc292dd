"""Exact ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Distinct values that one task sorts.
RANGE_VALUES = 500_000


def rows_above(counted: DataFrame, range_values: int = RANGE_VALUES) -> tuple[DataFrame, int]:
    """Every distinct ``value`` with the number of rows that have a higher one, and the number of all rows.

    ``counted`` holds ``value, rows``: values with how many rows have them, so a value that
    most rows share is a few rows here.  It is read several times and should be a written table.

    Approximate quantiles cut the values into ranges of about ``range_values``; a running total
    over the few ranges and one within each range give exact numbers, wherever the cuts lie.
    """
    distinct = counted.where(F.col("value").isNotNull()).groupBy("value").agg(F.sum("rows").alias("rows"))
    distinct = distinct.withColumn("as_double", F.col("value").cast("double"))
    ranges = distinct.count() // range_values + 1
    cuts = distinct.agg(F.percentile_approx("as_double", [n / ranges for n in range(1, ranges)] or [0.5], 10 * ranges)).first()[0]
    splits = [-float("inf"), *sorted(set(cuts or [0.0])), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="as_double", outputCol="range").transform(distinct)
    above, before = [], 0
    for total in placed.groupBy("range").agg(F.sum("rows").alias("rows")).orderBy(F.desc("range")).collect():
        above.append((total["range"], before))
        before += total["rows"]
    offsets = counted.sparkSession.createDataFrame(above, "range double, above long")
    higher = Window.partitionBy("range").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.join(F.broadcast(offsets), "range").select(
        "value", (F.col("above") + F.coalesce(F.sum("rows").over(higher), F.lit(0))).alias("rows_above")
    )
    return ranked, before
