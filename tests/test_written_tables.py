"""Jobs that write tables: cleaned inputs, weekly summaries of channels, and reports of a range of weeks."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import jobs, overlap, reports
from cohortlens.sources.tables import CONVERSIONS, ORDERS, SCHEMAS, SPEND, TARGETS, read_table
from tests.conftest import conversions_df, spend_df, targets_df
from tests.helpers import assert_rows_equal

SPACE = " \t\n\r\f\v"


# ------------------------------------------------------------------ cleaned inputs


def outcome(table, row):
    if table == CONVERSIONS and row["conversion_date"] is None:
        return "no_time"
    if table in (CONVERSIONS, ORDERS) and row["user_id"] is None:
        return "no_user"
    if table in (SPEND, TARGETS) and (row["week"] is None or row["week"].weekday()):
        return "off_week"
    return "clean" if table == ORDERS or all(cleaned(row)) else "no_key"


def cleaned(row):
    country, channel = row["country"], row["channel"]
    return (country or "").strip(SPACE).upper() or None, (channel or "").strip(SPACE).lower() or None


def check_cleaning(spark, folder, out):
    found = jobs.clean_inputs(spark, folder, out)
    expected = []
    for table, amount in ((CONVERSIONS, None), (ORDERS, "revenue"), (SPEND, "spend"), (TARGETS, "target_spend")):
        stored = Counter(read_table(spark, folder, table).collect())
        rows, amounts, clean = Counter(), defaultdict(Decimal), Counter()
        for row, times in stored.items():
            keys = (None, None) if table == ORDERS else cleaned(row)
            for kind, n in ((outcome(table, row), 1), ("copy", times - 1)):
                rows[table, kind, *keys] += n
                amounts[table, kind, *keys] += n * (row[amount] or 0) if amount else 0
            if outcome(table, row) == "clean":
                clean[tuple(row) if table == ORDERS else tuple({**row.asDict(), "country": keys[0], "channel": keys[1]}.values())] += 1
        expected += [(*key, n, amounts[key] if amount else None) for key, n in rows.items() if n]
        table_rows = jobs.read_clean_table(spark, table, out)
        assert table_rows.columns == SCHEMAS[table].fieldNames()
        assert Counter(map(tuple, table_rows.collect())) == clean
    assert_rows_equal(found.collect(), expected, found.columns, ordered=False)


def test_cleaning_the_odd_tables(spark, data_dir, tmp_path):
    check_cleaning(spark, os.path.join(data_dir, "odd"), str(tmp_path))


def test_cleaning_variants_that_become_equal(spark, tmp_path):
    """Rows that differ only in spelling are no copies of each other; a table may also end up without clean rows."""
    names = [("US", "tv"), ("US", "tv"), (" us\t", "TV "), ("us", " \n"), (None, "tv"), ("", "tv")]
    conversions_df(spark, [(1, "2024-01-01", *name) for name in names] + [(None, None, None, None)] * 2).write.parquet(f"{tmp_path}/{CONVERSIONS}.parquet")
    spark.createDataFrame([], SCHEMAS[ORDERS]).write.parquet(f"{tmp_path}/{ORDERS}.parquet")
    spend_df(spark, [("2024-01-01", "US", "tv", 5, 1), ("2024-01-01", "US", "tv", 5, 1), ("2024-01-02", "US", "tv", None)]).write.parquet(f"{tmp_path}/{SPEND}.parquet")
    targets_df(spark, [("2024-01-02", "US", "tv", 5, 1, 1), (None, "US", "tv", 5, 1, 1)]).write.parquet(f"{tmp_path}/{TARGETS}.parquet")
    check_cleaning(spark, str(tmp_path), str(tmp_path / "out"))


# ------------------------------------------------------------------ users shared between channels


def test_overlap_from_merged_weekly_summaries(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * n) for n in range(4)]
    users = {"a": range(0, 60_000), "b": range(30_000, 90_000), "c": range(200_000, 200_010)}
    rows = spark.createDataFrame([(h, own.start, own.stop) for h, own in users.items()], "channel string, low long, high long")
    rows = rows.select("channel", F.explode(F.sequence("low", F.col("high") - 1)).alias("user_id"))
    # Users are spread over three weeks; in the fourth, outside the range, everybody converts everywhere.
    day = F.date_add(F.lit(weeks[0]), (F.col("user_id") % 3 * 7).cast("int"))
    early = rows.select("user_id", day.cast("timestamp").alias("conversion_date"), F.lit("US").alias("country"), "channel")
    late = early.crossJoin(rows.select(F.col("channel").alias("other")).distinct()).select(
        "user_id", F.lit(weeks[3]).cast("timestamp").alias("conversion_date"), "country", F.col("other").alias("channel")
    )
    stored = overlap.weekly_channel_users(early.where("user_id % 2 = 0"))
    new = overlap.weekly_channel_users(early.unionByName(late))
    summaries = overlap.merged_summaries(stored, new).persist()
    assert summaries.count() == 12 and summaries.agg(F.max(F.octet_length("users"))).first()[0] < 70_000
    found = {(r.channel_a, r.channel_b): tuple(r)[2:] for r in overlap.channel_overlap(summaries, weeks[0], weeks[2]).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")}
    for (a, b), (in_a, in_b, both) in found.items():
        exact = set(users[a]), set(users[b])
        assert in_a == pytest.approx(len(exact[0]), rel=0.05) and in_b == pytest.approx(len(exact[1]), rel=0.05)
        assert abs(both - len(exact[0] & exact[1])) <= 0.05 * len(exact[0] | exact[1])


# ------------------------------------------------------------------ reports of a range of weeks


def full_reports(i):
    return {
        "metrics_vs_targets": reports.metrics_vs_targets(i.conversions, i.orders, i.spend, i.targets),
        "post_conversion_profitability": reports.post_conversion_profitability(i.conversions, i.orders, i.spend),
        "trend_momentum": reports.trend_momentum(i.conversions, i.spend, i.targets),
        "channel_prioritization": reports.channel_prioritization(i.conversions, i.orders, i.spend),
    }
