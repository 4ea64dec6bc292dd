"""Input quality, duplicates, late arrivals and order-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.dates import utc_day
from cohortlens.functions.metrics import as_double, safe_div
from cohortlens.operators.cohorts import COHORT_KEY, with_cohort_columns
from cohortlens.operators.parts import parts_of

K = list(COHORT_KEY)
MICROS_PER_HOUR = 3_600_000_000.0


def _shortened(text: F.Column) -> F.Column:
    """Texts longer than a digest as their digest, which is as distinct and cheaper to shuffle."""
    return F.when(F.length(text) > 64, F.sha2(text, 256)).otherwise(text)


def table_row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows over all columns (NULLs equal) and exact duplicates of one table."""
    texts = {field.name: _shortened(F.col(field.name)) for field in df.schema if isinstance(field.dataType, T.StringType)}
    copies = df.withColumns(texts).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.sum("_copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def input_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: total, distinct and duplicate rows."""
    parts = [table_row_counts(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _comparable_text(df: DataFrame, column: str) -> F.Column:
    """A string form of a value that is injective for its type (instants as epoch microseconds)."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("string")
    return _shortened(F.col(column).cast("string"))


def value_counts(df: DataFrame) -> DataFrame:
    """``column_name, value, _n``: how many rows hold each value of each column, as text.

    Values are counted within parts of the table first, so a value that most rows share is no
    burden to any task, then over all parts.  The number of parts grows with the table, so
    what a task counts at once does not.
    """
    parts = parts_of(df)
    values = [F.struct(F.lit(c).alias("column_name"), _comparable_text(df, c).alias("value")) for c in df.columns]
    dealt = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int")).repartitionById(parts, "_part")
    long_form = dealt.select("_part", F.explode(F.array(*values)).alias("_v")).select("_part", "_v.*")
    per_part = long_form.groupBy("_part", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_part.repartition(parts, "column_name", "value").groupBy("column_name", "value").agg(F.sum("_n").alias("_n"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null and distinct counts of every column of one table.

    All columns are counted together as rows of (column, value), instead of with one
    distinct aggregate per column.
    """
    per_value = value_counts(df)
    out = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_values"),
        F.count("value").alias("distinct_values"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("total_rows").cast("long"),
        F.col("null_values").cast("long"),
        F.col("distinct_values").cast("long"),
        safe_div(F.col("null_values"), F.col("total_rows")).alias("null_share"),
    )


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [column_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deduplicated_conversions(conversions: DataFrame) -> DataFrame:
    """Each distinct conversion row once with its number of copies (NULLs equal to NULLs)."""
    cols = ["user_id", "conversion_date", "country", "channel", "received_at"]
    return conversions.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("copies"))


def first_conversion_per_user(conversions: DataFrame) -> DataFrame:
    """Each user's earliest conversion, its cohort, and the user's number of timed conversions.

    ``min`` over a struct picks the earliest row, ties broken by country then
    channel with NULLs last; it is a plain aggregate, so it merges map-side
    and a hot user costs one row per partition.
    """
    rows = conversions.where(F.col("user_id").isNotNull() & F.col("conversion_date").isNotNull())
    pick = F.min(
        F.struct(
            F.col("conversion_date").alias("t"),
            F.col("country").isNull().alias("cn"),
            F.col("country").alias("c"),
            F.col("channel").isNull().alias("hn"),
            F.col("channel").alias("h"),
        )
    )
    first = rows.groupBy("user_id").agg(pick.alias("_first"), F.count(F.lit(1)).alias("conversions"))
    day = utc_day(F.col("_first.t"))
    return first.select(
        "user_id",
        F.col("_first.t").alias("first_conversion"),
        F.trunc(day, "week").alias("week"),
        F.col("_first.c").alias("country"),
        F.col("_first.h").alias("channel"),
        F.col("conversions").cast("long"),
    )


def repeat_converters(conversions: DataFrame) -> DataFrame:
    """Users with two or more conversion rows and the days, cohorts and channels they span."""
    rows = with_cohort_columns(conversions).where(F.col("user_id").isNotNull())
    # The three distinct counts multiply what they read, so repeated days are folded first.
    days = rows.groupBy("user_id", "conversion_day", *K).agg(F.count(F.lit(1)).alias("_rows"))
    out = days.groupBy("user_id").agg(
        F.sum("_rows").alias("conversion_rows"),
        F.count_distinct("conversion_day").alias("distinct_days"),
        F.count_distinct(F.struct(*K)).alias("distinct_cohorts"),
        F.count_distinct("channel").alias("distinct_channels"),
    )
    return out.where(F.col("conversion_rows") >= 2).select(
        "user_id",
        *[F.col(c).cast("long") for c in ["conversion_rows", "distinct_days", "distinct_cohorts", "distinct_channels"]],
    )


def late_arrivals(conversions: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows per table and UTC arrival day, with late (over 24 hours), early and the largest lateness."""

    def lateness(df: DataFrame, name: str, event: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"),
            utc_day(F.col("received_at")).alias("arrival_day"),
            (F.unix_micros("received_at") - F.unix_micros(event)).alias("_late_us"),
        )

    rows = lateness(conversions, "conversion_table", "conversion_date").unionByName(
        lateness(orders, "orders_table", "order_date")
    )
    out = rows.groupBy("table_name", "arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_late_us") > F.lit(24 * 3_600_000_000), F.lit(1))).alias("late_rows"),
        F.count(F.when(F.col("_late_us") < F.lit(0), F.lit(1))).alias("early_rows"),
        F.max("_late_us").alias("_max_us"),
    )
    return out.select(
        "table_name",
        "arrival_day",
        F.col("rows").cast("long"),
        F.col("late_rows").cast("long"),
        F.col("early_rows").cast("long"),
        (F.col("_max_us").cast("double") / F.lit(MICROS_PER_HOUR)).alias("max_lateness_hours"),
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """One row per order: lines, revenue, buyer, first order time and refund lines."""
    return orders.groupBy("order_id").agg(
        F.max("user_id").alias("user_id"),
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        as_double(F.sum("revenue")).alias("revenue"),
        F.count(F.when(F.col("revenue") < 0, F.lit(1))).cast("long").alias("refund_lines"),
    ).select("order_id", "user_id", "order_date", "lines", "revenue", "refund_lines")


def buyer_stats(orders: DataFrame) -> DataFrame:
    """Per known buyer: lines, distinct orders, revenue and first and last order time.

    The distinct count plans as an aggregation on (buyer, order) first, so a
    guest account is spread over partitions by order before it is counted.
    """
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def orphan_orders(conversions: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers who never appear in the conversions, with their order summary.

    Orders are summarized per buyer before the anti-join, so the join has one
    row per buyer on the left whatever the size of a guest account.
    """
    converted = conversions.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    stats = buyer_stats(orders).join(converted, "user_id", "left_anti")
    return stats.select(
        "user_id",
        F.col("order_lines").cast("long"),
        F.col("orders").cast("long"),
        as_double(F.col("revenue")).alias("revenue"),
        "first_order",
        "last_order",
    )


def top_buyers(orders: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` buyers by distinct orders, then revenue, then user id, with their rank."""
    stats = buyer_stats(orders).select(
        "user_id", F.col("orders").cast("long"), as_double(F.col("revenue")).alias("revenue")
    )
    ordering = [F.col("orders").desc(), F.col("revenue").desc_nulls_last(), F.col("user_id").asc()]
    best = stats.orderBy(*ordering).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).alias("buyer_rank"), "user_id", "orders", "revenue"
    ).orderBy("buyer_rank")


def heavy_buyer_accounts(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all order rows with a known buyer.

    Counts are exact: rows per buyer merge map-side, so a hot account adds one
    partial row per input partition.  The grand total is a one-row aggregate,
    attached to every buyer by a broadcast join on a constant key.
    """
    known = orders.where(F.col("user_id").isNotNull()).select("user_id")
    per_user = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("approx_rows")).withColumn("_one", F.lit(1))
    total = known.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    shares = per_user.join(F.broadcast(total), "_one")
    return shares.where(F.col("approx_rows") >= F.lit(min_share) * F.col("_n")).select(
        "user_id",
        F.col("approx_rows").cast("long"),
        safe_div(F.col("approx_rows"), F.col("_n")).alias("approx_share"),
    )


def stratified_conversion_sample(
    conversions: DataFrame, fraction: float = 0.01, seed: int = 7, rows_per_bucket: int = 50_000
) -> DataFrame:
    """Exactly max(1, round(fraction * rows)) random rows of every cohort, without replacement.

    Each row gets a uniform random key; a cohort's sample is its rows with
    the smallest keys.  Rows are first pre-filtered with a per-cohort
    threshold comfortably above the needed fraction (cohorts whose
    pre-filter falls short keep all their rows, so the result is exact
    either way).  The pool of a cohort is then cut into key buckets of about
    ``rows_per_bucket`` rows; a per-cohort histogram of the buckets finds the
    one holding the k-th smallest key.  Buckets below it are taken whole and
    only that bucket is ranked, so no task ranks more than about one bucket
    however large a cohort is.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    if rows_per_bucket < 1:
        raise ValueError("rows_per_bucket must be positive")
    per_hundred = int(round(fraction * 100))
    rows = with_cohort_columns(conversions).withColumn("_u", F.rand(seed))
    counts = rows.groupBy(*K).agg(F.count(F.lit(1)).alias("_r"))
    if abs(per_hundred / 100 - fraction) < 1e-12:
        need = F.greatest(F.lit(1), F.floor((F.col("_r") * per_hundred + 50) / 100)).cast("long")
    else:
        need = F.greatest(F.lit(1), F.round(F.col("_r") * F.lit(fraction))).cast("long")
    margin = F.col("_k") + F.lit(6.0) * F.sqrt(F.col("_k")) + F.lit(20.0)
    plan = counts.withColumn("_k", need).withColumn("_p", F.least(F.lit(1.0), margin / F.col("_r")))
    cond = [rows[c].eqNullSafe(plan[c]) for c in K]
    candidates = rows.join(plan, cond, "inner").select(rows["*"], "_k", "_p")
    got = candidates.where(F.col("_u") < F.col("_p")).groupBy(*K).agg(F.count(F.lit(1)).alias("_got"))
    short = plan.join(got, [plan[c].eqNullSafe(got[c]) for c in K], "left").where(
        F.coalesce(F.col("_got"), F.lit(0)) < F.col("_k")
    ).select(*[plan[c] for c in K]).withColumn("_short", F.lit(True))
    flagged = candidates.join(short, [candidates[c].eqNullSafe(short[c]) for c in K], "left").select(
        candidates["*"], F.when(F.col("_short").isNotNull(), F.lit(1.0)).otherwise(F.col("_p")).alias("_pe")
    )
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(float(rows_per_bucket)))).cast("long")
    bucket = F.least(F.col("_nb") - 1, F.floor(F.col("_u") / F.col("_pe") * F.col("_nb"))).cast("long")
    pool = flagged.where(F.col("_u") < F.col("_pe")).withColumn("_nb", buckets).withColumn("_b", bucket)
    hist = pool.groupBy(*K, "_k", "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(
        Window.partitionBy(*K).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = hist.withColumn("_cum", running)
    cuts = cum.where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        *K, F.col("_b").alias("_cut"), (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_take")
    )
    placed = pool.join(cuts, [pool[c].eqNullSafe(cuts[c]) for c in K], "inner").select(
        pool["*"], "_cut", "_take"
    )
    whole = placed.where(F.col("_b") < F.col("_cut"))
    edge = placed.where(F.col("_b") == F.col("_cut"))
    order = Window.partitionBy(*K, "_b").orderBy("_u")
    ranked = edge.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= F.col("_take"))
    columns = ["user_id", "conversion_date", "country", "channel", "received_at", "week"]
    return whole.select(*columns).unionByName(ranked.select(*columns))
