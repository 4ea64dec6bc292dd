"""Users' ways from conversion to order: who gets the credit, how long it takes, and who brings the best buyers.

Everything per user works on distinct days of conversions and orders, whose number the
calendar bounds, so a guest account with a large share of all rows stays small.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import monday_of, utc_day
from cohortlens.functions.metrics import as_double, return_on_ad_spend, safe_div
from cohortlens.operators.attribution import WINDOW_DAYS, daily_order_revenue
from cohortlens.operators.cohorts import COHORT_KEY, assign_cohorts, attach_cohort_spend, spend_actuals
from cohortlens.operators.last_touch import last_touches
from cohortlens.operators.ranking import rows_above
from cohortlens.plans.quality_views import first_conversion_per_user

K = list(COHORT_KEY)


# ------------------------------------------------------------------ last touch


def last_touch_attribution(conversions: DataFrame, orders: DataFrame, spend: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Orders, revenue and return on spend per cohort, every order row credited to one conversion at most.

    An order belongs to its buyer's latest conversion up to the end of the order day, if that
    lies less than ``days`` days back.  One more row (``credited`` false) holds all other orders, so
    revenue over all rows is the revenue of the table.  Cohorts without orders have 0.
    """
    lines = orders.groupBy("order_id", "user_id", utc_day(F.col("order_date")).alias("order_day")).agg(F.sum("revenue").alias("revenue"))
    touches = last_touches(conversions, lines.select("user_id", "order_day").distinct(), days)
    credited = lines.join(touches, ["user_id", "order_day"], "left").select(
        F.col("touch_day").isNotNull().alias("credited"), monday_of(F.col("touch_day")).alias("week"), "country", "channel", "order_id", "revenue"
    )
    # Rows without an order, for the cohorts that sold nothing.
    cohorts = assign_cohorts(conversions.where(F.col("conversion_date").isNotNull())).select(F.lit(True).alias("credited"), *K).distinct()
    rest = conversions.sparkSession.range(1).select(F.lit(False).alias("credited"))
    rows = credited.unionByName(cohorts, allowMissingColumns=True).unionByName(rest, allowMissingColumns=True)
    totals = rows.groupBy("credited", *K).agg(
        F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    return attach_cohort_spend(totals, spend_actuals(spend)).select(
        "credited",
        *K,
        "orders",
        as_double(F.col("revenue")).alias("revenue"),
        as_double(F.col("spend_total")).alias("spend"),
        return_on_ad_spend(F.col("revenue"), F.col("spend_total")).alias("roas"),
    )


# ------------------------------------------------------------------ the most valuable users


def user_values(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``channel, value, rows``: users by first channel and by revenue in the ``days`` days from their first conversion."""
    first = first_conversion_per_user(conversions).select("user_id", "channel", utc_day(F.col("first_conversion")).alias("day"))
    revenue = daily_order_revenue(orders).select(F.col("user_id").alias("buyer"), "order_day", "revenue")
    in_window = (F.col("user_id") == F.col("buyer")) & F.col("order_day").between(F.col("day"), F.date_add("day", days - 1))
    spent = first.join(revenue, in_window, "left").groupBy("user_id", "channel").agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("value"))
    return spent.groupBy("channel", "value").agg(F.count("*").alias("rows"))


def value_deciles(values: DataFrame) -> DataFrame:
    """Users and revenue per channel and tenth of all users, 1 being the best, from a written table of ``user_values``.

    Users of equal revenue share a tenth, so some tenths may be missing.
    """
    ranked, users = rows_above(values)
    decile = (F.floor(F.col("rows_above") * 10 / F.lit(max(users, 1))) + 1).cast("int")
    totals = (
        values.join(ranked.select("value", decile.alias("decile")), "value")
        .groupBy("channel", "decile")
        .agg(F.sum("rows").alias("users"), F.sum(as_double(F.col("value")) * F.col("rows")).alias("revenue"))
    )
    return totals.withColumns(
        {f"{key}_share": safe_div(F.col("users"), F.sum("users").over(Window.partitionBy(key))) for key in ("channel", "decile")}
    )


# ------------------------------------------------------------------ time to the first order


def time_to_first_order(conversions: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per channel and wait in days: users who ordered after exactly that wait, users who could have, and who still waits.

    Users without an order count only for the days from their first conversion to ``as_of``, so
    recent users don't make a channel look slow.  ``share_waiting`` is the estimated share of users
    that has not ordered yet after that wait.
    """
    day = utc_day(F.col("first_conversion"))
    first = first_conversion_per_user(conversions).select("user_id", "channel", day.alias("day")).where(F.col("day") < F.lit(as_of))
    order_days = orders.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("buyer"), utc_day(F.col("order_date")).alias("order_day"))
    order_days = order_days.where(F.col("order_day") < F.lit(as_of)).distinct()
    waits = (
        first.join(order_days, (F.col("user_id") == F.col("buyer")) & (F.col("order_day") >= F.col("day")), "left")
        .groupBy("user_id", "channel", "day")
        .agg(F.min("order_day").alias("order_day"))
    )
    # The last wait at which a user was still watched; it is that of the order where there is one.
    last = F.coalesce(F.date_diff("order_day", "day"), F.date_diff(F.lit(as_of), "day") - 1)
    counts = waits.groupBy("channel", last.alias("wait_days")).agg(F.count("*").alias("users"), F.count("order_day").alias("users_ordering"))
    longest_first = Window.partitionBy("channel").orderBy(F.desc("wait_days"))
    shortest_first = Window.partitionBy("channel").orderBy("wait_days")
    curve = counts.withColumn("users_at_risk", F.sum("users").over(longest_first)).where("users_ordering > 0")
    still = F.product(1 - F.col("users_ordering") / F.col("users_at_risk")).over(shortest_first)
    return curve.select("channel", "wait_days", "users_at_risk", "users_ordering", still.alias("share_waiting"))


# ------------------------------------------------------------------ credit along the path

START, BOUGHT, LOST = "start", "bought", "lost"
#: Channels are steps under their name behind a mark, so that none is taken for one of the above; the one without a name sorts last.
NAMED, UNNAMED = "=", "~"


def path_steps(conversions: DataFrame, orders: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``user_id, day, conversion_date, step, bought``: the channels that users converted through.

    A path ends with the day of the first order that lies less than ``days`` days after a conversion.
    """
    step = F.coalesce(F.concat(F.lit(NAMED), "channel"), F.lit(UNNAMED))
    timed = conversions.where(F.col("user_id").isNotNull() & F.col("conversion_date").isNotNull())
    steps = timed.select("user_id", utc_day(F.col("conversion_date")).alias("day"), "conversion_date", step.alias("step")).distinct()
    own_days = steps.select("user_id", "day").distinct()
    order_days = orders.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("buyer"), utc_day(F.col("order_date")).alias("order_day")).distinct()
    in_window = (F.col("user_id") == F.col("buyer")) & F.col("order_day").between(F.col("day"), F.date_add("day", days - 1))
    first_order = F.min("order_day").over(Window.partitionBy("user_id"))
    reached = own_days.join(order_days, in_window, "left").groupBy("user_id", "day").agg(F.min("order_day").alias("order_day"))
    on_path = reached.withColumn("end", first_order).where("end IS NULL OR day <= end")
    return steps.join(on_path.select("user_id", "day", F.col("end").isNotNull().alias("bought")), ["user_id", "day"])


def path_moves(steps: DataFrame) -> DataFrame:
    """``from, to, moves``: how often one step follows another on all paths.

    Steps are put in order within each day, and then the days of each user, so no
    task sorts more than one day of an account.
    """
    in_day = Window.partitionBy("user_id", "day").orderBy("conversion_date", "step")
    within = steps.select(F.lag("step").over(in_day).alias("from"), F.col("step").alias("to")).where(F.col("from").isNotNull())
    at = F.struct("conversion_date", "step")
    per_day = steps.groupBy("user_id", "day", "bought").agg(F.min(at)["step"].alias("first"), F.max(at)["step"].alias("last"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    arrivals = per_day.select(F.coalesce(F.lag("last").over(by_day), F.lit(START)).alias("from"), F.col("first").alias("to"))
    ends = per_day.groupBy("user_id", "bought").agg(F.max_by("last", "day").alias("from"))
    ends = ends.select("from", F.when(F.col("bought"), BOUGHT).otherwise(LOST).alias("to"))
    return within.unionAll(arrivals).unionAll(ends).groupBy("from", "to").agg(F.count("*").alias("moves"))


def removal_effects(moves: list[tuple[str, str, int]]) -> dict[str, float | None]:
    """For every step the share of purchases that would be lost if all who arrive there were lost.

    The chance to buy by way of a step is the chance to ever arrive there times the chance to
    buy from there.  Both follow from the expected visits, so one matrix is inverted once.
    """
    steps = sorted({to for _, to, _ in moves} - {BOUGHT, LOST})
    at = {name: n for n, name in enumerate([*steps, START, BOUGHT, LOST])}
    chances = np.zeros((len(at), len(at)))
    for source, target, count in moves:
        chances[at[source], at[target]] = count
    inner = len(steps) + 1
    chances = chances[:inner] / np.maximum(chances[:inner].sum(axis=1, keepdims=True), 1)
    visits = np.linalg.inv(np.eye(inner) - chances[:, :inner])
    buys = visits @ chances[:, at[BOUGHT]]
    start = at[START]
    if not steps or buys[start] <= 0:
        return dict.fromkeys(steps)
    return {name: float(visits[start, n] / visits[n, n] * buys[n] / buys[start]) for n, name in enumerate(steps)}


def channel_path_credit(steps: DataFrame) -> DataFrame:
    """Users, removal effect and credited buyers of every channel, from a written table of ``path_steps``.

    The buyers are shared out in proportion to the removal effects, so the credits add up to all of
    them.  Only the moves between channels, one row per pair, reach the driver.
    """
    users = {row.step: row.users for row in steps.groupBy("step").agg(F.count_distinct("user_id").alias("users")).collect()}
    moves = [tuple(row) for row in path_moves(steps).collect()]
    effects = removal_effects(moves)
    buyers, total = sum(n for _, to, n in moves if to == BOUGHT), sum(effect or 0.0 for effect in effects.values())
    rows = [
        (None if step == UNNAMED else step[len(NAMED) :], users[step], effect, None if effect is None else buyers * effect / total)
        for step, effect in effects.items()
    ]
    return steps.sparkSession.createDataFrame(rows, "channel string, users long, removal_effect double, credited_users double")
