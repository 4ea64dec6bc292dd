"""Views from conversion to order against plain loops, on rows built here and on the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from cohortlens.operators.ranking import rows_above
from cohortlens.plans import journey_views
from cohortlens.sources.tables import load_inputs
from tests.conftest import conversions_df, orders_df, spend_df, ts
from tests.helpers import assert_rows_equal

DAY = dt.timedelta(days=1)


def text(value):
    return (value is None, (value or "").encode())


def monday(day):
    return day - dt.timedelta(days=day.weekday())


def made_inputs(spark):
    """Few users, days and times, so that ties, gaps and NULLs are frequent."""
    pick = random.Random(6)
    times = [ts(f"2024-0{m}-0{d}", t) for m in (1, 2, 3) for d in (1, 4, 7) for t in ("00:00:00", "12:00:00", "23:59:59")]
    conversions = [
        (pick.choice([None, *range(1, 30)]), pick.choice([None, *times]), pick.choice([None, "US", "DE"]), pick.choice([None, "tv", "TV", "search", "start"]))
        for _ in range(90)
    ]
    orders = [(pick.randrange(60), pick.choice([None, *range(1, 40)]), pick.choice(times), pick.choice([None, 0, 5, 5, 70, -3])) for _ in range(150)]
    spend = [(w, c, h, pick.choice([None, 0, 10])) for w in ("2024-01-01", "2024-02-05", "2024-03-04") for c in ("US", None) for h in ("tv", "search")]
    return conversions_df(spark, conversions * 2), orders_df(spark, orders + orders[:20]), spend_df(spark, spend)


@pytest.fixture(scope="module", params=["made", "odd"])
def tables(request, spark):
    """The DataFrames, and their rows as plain tuples."""
    if request.param == "made":
        frames = made_inputs(spark)
    else:
        inputs = load_inputs(spark, os.path.join(request.getfixturevalue("data_dir"), "odd"))
        frames = inputs.conversions, inputs.orders, inputs.spend
    columns = (["user_id", "conversion_date", "country", "channel"], ["order_id", "user_id", "order_date", "revenue"], ["week", "country", "channel", "spend"])
    return frames, tuple([tuple(row) for row in frame.select(*names).collect()] for frame, names in zip(frames, columns))


def timed_by_user(conversions):
    found = defaultdict(set)
    for user, when, country, channel in conversions:
        if user is not None and when is not None:
            found[user].add((when, country, channel))
    return found


def firsts(conversions):
    """The day and channel of every user's first conversion."""
    found = {user: min(rows, key=lambda r: (r[0], text(r[1]), text(r[2]))) for user, rows in timed_by_user(conversions).items()}
    return {user: (when.date(), channel) for user, (when, _, channel) in found.items()}


def test_last_touch(tables):
    frames, (conversions, orders, spend) = tables
    touches = {user: sorted(rows, key=lambda r: (-r[0].timestamp(), text(r[1]), text(r[2]))) for user, rows in timed_by_user(conversions).items()}
    ids, revenue = defaultdict(set), defaultdict(Decimal)
    cohorts = {(True, monday(when.date()), country, channel) for _, when, country, channel in conversions if when is not None}
    for order, user, when, amount in orders:
        fits = (r for r in touches.get(user, ()) if 0 <= (when.date() - r[0].date()).days <= 34)
        touch = next(fits, None)
        key = (False, None, None, None) if touch is None else (True, monday(touch[0].date()), *touch[1:])
        ids[key].add(order)
        revenue[key] += amount or 0
    spent = {}
    for week, country, channel, amount in spend:
        if amount is not None:
            spent[week, country, channel] = spent.get((week, country, channel), 0) + amount
    expected = []
    for key in cohorts | {(False, None, None, None)}:
        money = None if None in key[1:] else spent.get(key[1:])
        expected.append((*key, len(ids[key]), revenue[key], money, float(revenue[key]) / float(money) if money else None))
    found = journey_views.last_touch_attribution(*frames)
    assert_rows_equal(found.collect(), expected, found.columns, ordered=False)
    assert sum(Decimal(str(row.revenue)) for row in found.collect()) == pytest.approx(sum(r[3] or 0 for r in orders))


def test_value_deciles(tables, tmp_path):
    (conversion_rows, order_rows, _), (conversions, orders, _) = tables
    first = firsts(conversions)
    value = dict.fromkeys(first, Decimal(0))
    for _, user, when, amount in orders:
        if user in first and 0 <= (when.date() - first[user][0]).days <= 34:
            value[user] += amount or 0
    ordered = sorted(-v for v in value.values())
    users, revenue = Counter(), Counter()
    for user, spent in value.items():
        key = first[user][1], 1 + 10 * bisect_left(ordered, -spent) // len(ordered)
        users[key] += 1
        revenue[key] += spent
    per = [Counter(), Counter()]
    for key, n in users.items():
        per[0][key[0]] += n
        per[1][key[1]] += n
    expected = [(*key, n, revenue[key], n / per[0][key[0]], n / per[1][key[1]]) for key, n in users.items()]
    journey_views.user_values(conversion_rows, order_rows).write.parquet(str(tmp_path / "values"))
    found = journey_views.value_deciles(conversion_rows.sparkSession.read.parquet(str(tmp_path / "values")))
    assert_rows_equal(found.collect(), expected, found.columns, ordered=False)


@pytest.mark.parametrize("range_values", [1, 7, 1000])
def test_ranks_do_not_depend_on_the_ranges(spark, range_values):
    values = [pick % 13 - 4 for pick in range(100)] + [3] * 500
    counted = spark.createDataFrame([(v, 1) for v in values], "value int, rows long")
    ranked, rows = rows_above(counted, range_values)
    assert rows == 600 and {r["value"]: r.rows_above for r in ranked.collect()} == {v: sum(w > v for w in values) for v in values}


def test_time_to_first_order(tables):
    (conversion_rows, order_rows, _), (conversions, orders, _) = tables
    as_of = dt.date(2024, 3, 5)
    order_days = defaultdict(set)
    for _, user, when, _ in orders:
        order_days[user].add(when.date())
    waits, seen = defaultdict(list), defaultdict(list)
    for user, (day, channel) in firsts(conversions).items():
        if day < as_of:
            own = [(o - day).days for o in order_days[user] if day <= o < as_of]
            waits[channel].append(min(own, default=None))
            seen[channel].append((as_of - day).days)
    expected = []
    for channel, own in waits.items():
        share = 1.0
        for wait in sorted(set(own) - {None}):
            at_risk = sum(s > wait and (w is None or w >= wait) for s, w in zip(seen[channel], own))
            share *= 1 - own.count(wait) / at_risk
            expected.append((channel, wait, at_risk, own.count(wait), share))
    found = journey_views.time_to_first_order(conversion_rows, order_rows, as_of)
    assert_rows_equal(found.collect(), expected, found.columns, ordered=False)


def chance_to_buy(moves, removed=None):
    """By walking the chain until next to nobody is on the way."""
    out = Counter()
    for (source, _), n in moves.items():
        out[source] += n
    there, bought = {"start": 1.0}, 0.0
    while sum(there.values()) > 1e-13:
        step = Counter()
        for (source, target), n in moves.items():
            if source in there and target != removed:
                step[target] += there[source] * n / out[source]
        bought += step.pop("bought", 0.0)
        step.pop("lost", None)
        there = step
    return bought


def test_path_credit(tables, tmp_path):
    (conversion_rows, order_rows, _), (conversions, orders, _) = tables
    order_days = defaultdict(set)
    for _, user, when, _ in orders:
        order_days[user].add(when.date())
    moves, users, buyers = Counter(), defaultdict(set), 0
    for user, rows in timed_by_user(conversions).items():
        days = {when.date() for when, *_ in rows}
        reached = [o for o in order_days[user] if any(d <= o <= d + 34 * DAY for d in days)]
        path = [(h,) for when, h in sorted({(w, h) for w, _, h in rows}, key=lambda r: (r[0], text(r[1]))) if not reached or when.date() <= min(reached)]
        buyers += bool(reached)
        for step in path:
            users[step].add(user)
        moves.update(zip(["start", *path], [*path, "bought" if reached else "lost"]))
    chance = chance_to_buy(moves)
    effects = {step: 1 - chance_to_buy(moves, step) / chance for step in users}
    expected = [(step[0], len(users[step]), effect, buyers * effect / sum(effects.values())) for step, effect in effects.items()]
    journey_views.path_steps(conversion_rows, order_rows).write.parquet(str(tmp_path / "steps"))
    found = journey_views.channel_path_credit(conversion_rows.sparkSession.read.parquet(str(tmp_path / "steps")))
    assert_rows_equal(found.collect(), expected, found.columns, tol=1e-8, ordered=False)
    assert sum(row.credited_users for row in found.collect()) == pytest.approx(buyers)


def test_no_credit_without_buyers():
    assert journey_views.removal_effects([("start", "=tv", 3), ("=tv", "lost", 3)]) == {"=tv": None}
    assert journey_views.removal_effects([]) == {}
    half = journey_views.removal_effects([("start", "=tv", 1), ("start", "~", 1), ("=tv", "bought", 1), ("~", "bought", 1)])
    assert np.allclose([half["=tv"], half["~"]], 0.5)
