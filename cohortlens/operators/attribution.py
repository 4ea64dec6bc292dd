"""Attributing orders to conversions: lifetime and post-conversion windows.

The large join is conversions to orders on the user.  A placeholder or guest
account can hold a large share of both tables, and joining raw rows would make
its cost the product of its two row counts.  Both sides are therefore
pre-aggregated before the join, with map-side partial aggregation:

* orders collapse to one row per (user, UTC order day) carrying revenue and a
  count of orders that fall on that single day;
* conversions collapse to one row per (user, conversion day, cohort) carrying
  the number of conversion rows.

A hot user then has at most one row per calendar day on the order side and
one per (day, cohort) on the conversion side, however many rows it has, and
the window join is a sort-merge join on the user with the day range as a
residual condition.  Orders whose lines fall on different days (not expected,
but not excluded by the data) are kept as explicit (user, day, order) rows so
that distinct order counts stay exact.

The order side of large tables is cut by user into parts whose number grows with the
table.  The join and the aggregations by user after it take over these parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_day
from cohortlens.operators.cohorts import COHORT_KEY
from cohortlens.operators.parts import parts_of, spread, spread_by_user

WINDOW_DAYS = 35
GROUP_KEY = ("user_id", "conversion_day", *COHORT_KEY)
USER_COHORT_KEY = ("user_id", *COHORT_KEY)


def conversion_groups(cohorts: DataFrame, keys=COHORT_KEY) -> DataFrame:
    """One row per distinct (user, conversion day, cohort), NULL user included.

    ``conversion_rows`` counts the rows collapsed into the group, so exact
    repeats multiply window revenue later without being joined twice.
    """
    return cohorts.groupBy("user_id", "conversion_day", *keys).agg(
        F.count(F.lit(1)).alias("conversion_rows")
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """Order lines of known buyers with their UTC order day."""
    return orders.where(F.col("user_id").isNotNull()).select(
        "user_id", "order_id", utc_day(F.col("order_date")).alias("order_day"), "revenue"
    )


def daily_order_revenue(orders: DataFrame) -> DataFrame:
    """Exact revenue per (user, order day); enough when only revenue is needed."""
    revenue = order_lines(orders).groupBy("user_id", "order_day").agg(F.sum("revenue").alias("revenue"))
    revenue = revenue.withColumns({"orders": F.lit(0).cast("long"), "order_id": F.lit(None).cast("long")})
    return spread_by_user(revenue, orders)


def order_facts(orders: DataFrame) -> DataFrame:
    """Revenue and distinct-order facts per (user, order day), from one scan of the orders.

    Columns: ``user_id, order_day, revenue, orders, order_id``.  A row with a
    NULL ``order_id`` aggregates every order whose lines all fall on that day
    (``orders`` counts them).  Orders spanning several days appear as one row
    per (day, order) with ``orders`` 0 and their ``order_id`` set, to be
    counted distinctly.  Lines without an order id bring revenue but no order.

    Lines are first summed per (user, order, day) with map-side partial
    aggregation, so exact copies of a line, however many, collapse before any
    shuffle and a guest account is spread by order id.  The day count per
    order is then a window over those aggregated rows, and the final per-day
    aggregation merges map-side before it shuffles.
    """
    parts = parts_of(orders)
    return spread(order_facts_from_lines(order_lines(orders), parts=parts), parts, "user_id")


def order_facts_from_lines(lines: DataFrame, also: tuple[str, ...] = (), parts: int = 1) -> DataFrame:
    """``order_facts`` from rows ``user_id, order_id, order_day, revenue`` (known buyers only).

    Facts are kept apart by the columns ``also``; an order is then counted as if these were part of its day.
    Orders are sorted in ``parts`` parts if these are more than the session makes.
    """
    per_order_day = lines.groupBy("user_id", "order_id", "order_day", *also).agg(F.sum("revenue").alias("revenue"))
    per_order_day = spread(per_order_day, parts, "user_id", "order_id")
    days_of_order = F.count(F.lit(1)).over(Window.partitionBy("user_id", "order_id"))
    flagged = per_order_day.withColumn("_days", days_of_order)
    single = F.col("_days") == 1
    return flagged.groupBy(
        "user_id", "order_day", *also, F.when(~single, F.col("order_id")).alias("order_id")
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.when(single, F.col("order_id"))).alias("orders"),
    )


def join_order_days(left: DataFrame, facts: DataFrame, start: str, end: str, due: Column | None = None) -> DataFrame:
    """Left range join: same user and ``start <= order_day <= end`` (both inclusive).

    With ``due``, a date worked out from columns of ``left``, only facts that ``arrived`` before it are joined.
    """
    f = facts.withColumnRenamed("user_id", "_buyer")
    cond = (
        (left["user_id"] == f["_buyer"])
        & (f["order_day"] >= left[start])
        & (f["order_day"] <= left[end])
    )
    if due is not None:
        cond = cond & (f["arrived"] < due)
    return left.join(f, cond, "left").drop("_buyer")


def conversion_window_revenue(
    groups: DataFrame, facts: DataFrame, days: int = WINDOW_DAYS, keys=GROUP_KEY
) -> DataFrame:
    """Window revenue per conversion group: rows x revenue of days [d, d + days - 1].

    ``revenue_5w`` is DECIMAL and 0 without window orders or without a user.
    The day range stays in the join condition so that non-buyers are kept.
    """
    left = groups.withColumn("_window_end", F.date_add("conversion_day", days - 1))
    joined = join_order_days(left, facts.select("user_id", "order_day", "revenue"), "conversion_day", "_window_end")
    return joined.groupBy(*keys, "conversion_rows").agg(
        (F.coalesce(F.sum("revenue"), F.lit(0)) * F.col("conversion_rows")).alias("revenue_5w")
    )


def conversion_window_revenues(groups: DataFrame, facts: DataFrame, windows, keys=GROUP_KEY) -> DataFrame:
    """Window revenue per conversion group for several windows from one range join at the longest.

    Adds ``revenue_<d>d`` (DECIMAL, 0 without orders) for every ``d`` in
    ``windows``: rows x revenue of order days ``[day, day + d - 1]``.
    """
    windows = sorted({int(d) for d in windows})
    if not windows or windows[0] < 1:
        raise ValueError("windows must be positive day counts")
    left = groups.withColumn("_window_end", F.date_add("conversion_day", windows[-1] - 1))
    joined = join_order_days(left, facts.select("user_id", "order_day", "revenue"), "conversion_day", "_window_end")
    offset = F.datediff("order_day", "conversion_day")
    return joined.groupBy(*keys, "conversion_rows").agg(
        *[
            (F.coalesce(F.sum(F.when(offset < d, F.col("revenue"))), F.lit(0)) * F.col("conversion_rows")).alias(
                f"revenue_{d}d"
            )
            for d in windows
        ]
    )


def user_window_revenue(group_revenue: DataFrame, keys=USER_COHORT_KEY) -> DataFrame:
    """Window revenue per (user, cohort), summed over the user's conversion days."""
    return group_revenue.groupBy(*keys).agg(F.sum("revenue_5w").alias("revenue_5w"))


def conversion_spans(groups: DataFrame, keys=USER_COHORT_KEY) -> DataFrame:
    """First and last conversion day per (user, cohort)."""
    return groups.groupBy(*keys).agg(
        F.min("conversion_day").alias("first_day"), F.max("conversion_day").alias("last_day")
    )


def conversion_steps(groups: DataFrame, keys=USER_COHORT_KEY) -> DataFrame:
    """Each conversion day of a (user, cohort) with the one before it, and the last of all.

    A weekly cohort has at most 7 conversion days (a monthly one 31), so the window
    is bounded by the calendar, not by the number of rows.
    """
    own = Window.partitionBy(*keys)
    return groups.select(
        *keys,
        "conversion_day",
        "conversion_rows",
        F.lag("conversion_day").over(own.orderBy("conversion_day")).alias("previous_day"),
        F.max("conversion_day").over(own).alias("last_day"),
    )


def window_user_metrics(
    steps: DataFrame, facts: DataFrame, days: int = WINDOW_DAYS, keys=USER_COHORT_KEY, due: Column | None = None
) -> DataFrame:
    """Window revenue and distinct window orders per (user, cohort) from a single range join.

    ``steps`` comes from ``conversion_steps``.  Revenue counts once for every
    conversion row whose own window covers the order day (so repeated rows and
    overlapping windows multiply revenue), while an order counts once per
    (user, cohort) when some conversion day's window covers it.
    """
    return windows_user_metrics(steps, facts, [days], keys, due).drop("window_days")


def windows_user_metrics(
    steps: DataFrame, facts: DataFrame, windows, keys=USER_COHORT_KEY, due: Column | None = None
) -> DataFrame:
    """``window_user_metrics`` for several window lengths from one range join at the longest.

    Returns one row per (window_days, user, cohort).  Every order day is joined to
    the conversion days whose window covers it.  Its revenue adds up over them;
    its orders count only at the first of them, the one whose previous conversion
    day's window does not reach the order day.  All windows are conditional
    aggregates of the same joined rows, so the join and its shuffle happen once.
    ``due``, a date worked out from ``keys``, leaves out facts that arrived on it or later.
    """
    windows = sorted({int(d) for d in windows})
    if not windows or windows[0] < 1:
        raise ValueError("windows must be positive day counts")
    left = steps.withColumn("_window_end", F.date_add("conversion_day", windows[-1] - 1))
    joined = join_order_days(left, facts, "conversion_day", "_window_end", due)
    # Distinct orders without one distinct aggregate per window (which would
    # expand every joined row once per window): first one row per
    # (user, cohort, order_id), where rows of single-day orders share a NULL
    # order_id and carry their counts, then one row per (user, cohort).
    per_order, per_user_sums = [], []
    for d in windows:
        inside = F.col("order_day") < F.date_add("conversion_day", d)
        covered_before = F.coalesce(F.col("order_day") < F.date_add("previous_day", d), F.lit(False))
        per_order += [
            F.sum(F.when(inside, F.col("revenue") * F.col("conversion_rows"))).alias(f"_rev_{d}"),
            F.sum(F.when(inside & ~covered_before, F.col("orders"))).alias(f"_single_{d}"),
            F.max(inside).alias(f"_hit_{d}"),
        ]
        per_user_sums += [
            F.coalesce(F.sum(f"_rev_{d}"), F.lit(0)).alias(f"_rev_{d}"),
            (
                F.coalesce(F.sum(f"_single_{d}"), F.lit(0))
                + F.count(F.when(F.col("order_id").isNotNull() & F.col(f"_hit_{d}"), F.lit(1)))
            ).alias(f"_ord_{d}"),
        ]
    per_user = joined.groupBy(*keys, "order_id").agg(*per_order).groupBy(*keys).agg(*per_user_sums)
    if len(windows) == 1:
        # As plain columns, so that a caller who needs only the orders reads no revenue.
        (d,) = windows
        return per_user.select(
            F.lit(d).alias("window_days"), *keys, F.col(f"_rev_{d}").alias("revenue_5w"), F.col(f"_ord_{d}").alias("orders_5w")
        )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("window_days"),
                    F.col(f"_rev_{d}").alias("revenue_5w"),
                    F.col(f"_ord_{d}").alias("orders_5w"),
                )
                for d in windows
            ]
        )
    )
    return per_user.select(*keys, stacked.alias("_w")).select(
        "_w.window_days", *keys, "_w.revenue_5w", "_w.orders_5w"
    )


def window_matches(steps: DataFrame, facts: DataFrame, days: int = WINDOW_DAYS, keys=USER_COHORT_KEY) -> DataFrame:
    """Conversion days with the orders in their windows, for several results from one range join.

    One row per (user, cohort, conversion day) for its single-day orders together, with
    their ``revenue`` and the number of ``orders`` that no earlier conversion day of the
    cohort covers, and one per ``order_id`` spread over several days.  A conversion day
    without orders has one row of NULLs.
    """
    left = steps.withColumn("_window_end", F.date_add("conversion_day", days - 1))
    joined = join_order_days(left, facts, "conversion_day", "_window_end")
    covered_before = F.coalesce(F.col("order_day") < F.date_add("previous_day", days), F.lit(False))
    return joined.groupBy(*keys, "conversion_day", "conversion_rows", "order_id").agg(
        F.sum("revenue").alias("revenue"), F.sum(F.when(~covered_before, F.col("orders"))).alias("orders")
    )


def matched_conversion_revenue(matches: DataFrame, keys=GROUP_KEY) -> DataFrame:
    """``conversion_window_revenue`` from ``window_matches``."""
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)) * F.col("conversion_rows")
    return matches.groupBy(*keys, "conversion_rows").agg(revenue.alias("revenue_5w"))


def matched_user_metrics(matches: DataFrame, keys=USER_COHORT_KEY) -> DataFrame:
    """``window_user_metrics`` from ``window_matches``."""
    per_order = matches.groupBy(*keys, "order_id").agg(
        F.sum(F.col("revenue") * F.col("conversion_rows")).alias("revenue"), F.sum("orders").alias("orders")
    )
    return per_order.groupBy(*keys).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue_5w"),
        (F.coalesce(F.sum("orders"), F.lit(0)) + F.count("order_id")).alias("orders_5w"),
    )


def user_lifetime_revenue(cohorts: DataFrame, orders: DataFrame, keys=COHORT_KEY) -> DataFrame:
    """All-time revenue per (user, cohort) times the user's rows in the cohort; 0 without orders.

    Orders are summed per user first (partial aggregation absorbs hot users),
    so the join is one row per user on the order side.
    """
    per_user = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("revenue").alias("lifetime_revenue"))
    )
    groups = cohorts.groupBy("user_id", *keys).agg(F.count(F.lit(1)).alias("conversion_rows"))
    return groups.join(per_user, "user_id", "left").select(
        "user_id",
        *keys,
        "conversion_rows",
        (F.coalesce(F.col("lifetime_revenue"), F.lit(0)) * F.col("conversion_rows")).alias("revenue"),
    )


def cohort_window_revenue(user_revenue: DataFrame, keys=COHORT_KEY) -> DataFrame:
    """Window revenue summed per cohort (DECIMAL)."""
    return user_revenue.groupBy(*keys).agg(F.sum("revenue_5w").alias("total_5w_revenue"))


def order_frequency(user_orders: DataFrame, keys=COHORT_KEY) -> DataFrame:
    """Distinct users, total window orders and orders per user per cohort."""
    return (
        user_orders.groupBy(*keys)
        .agg(
            F.count_distinct("user_id").alias("converted_users"),
            F.sum("orders_5w").alias("total_orders_5w"),
        )
        .withColumn(
            "avg_orders_per_user_5w",
            F.try_divide(F.col("total_orders_5w").cast("double"), F.col("converted_users").cast("double")),
        )
    )
