"""Approximate, sampled and writing queries against exact DuckDB brute force on the stored tables.

These queries have no single exact result, so each test checks the
guarantees that define them: error bounds of sketches, rank error of
quantiles, sample sizes and membership, and idempotent writes.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from cohortlens.plans import jobs
from cohortlens.plans.expected_sql import expected_sql
from cohortlens.plans.quality_views import stratified_conversion_sample
from tests.conftest import conversions_df

TABLES = ("conversion_table", "orders_table", "spend_table", "targets_table")


def _plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return float(value)
    return value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    yield folder, con
    con.close()


def _key(row, n=3):
    return tuple(row[:n])


def test_approx_users_within_bounds(spark, duck):
    folder, con = duck
    exact = {_key(r): r[3] for r in con.execute(expected_sql("cohort_conversions")).fetchall()}
    got = {_key(r): r[3] for r in jobs.approx_cohort_conversions(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(2, 0.05 * n), (key, got[key], n)


def test_heavy_buyers_meet_share_bounds(spark, duck):
    folder, con = duck
    counts = dict(con.execute("SELECT user_id, COUNT(*) FROM orders_table WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r["user_id"]: r for r in jobs.heavy_buyer_accounts(spark, folder).collect()}
    for user, rows in counts.items():
        if rows >= 0.01 * n:
            assert user in got, user
        if rows < 0.005 * n:
            assert user not in got, user
    for user, row in got.items():
        assert abs(row["approx_rows"] - counts[user]) <= 0.001 * n
        assert row["approx_share"] == pytest.approx(row["approx_rows"] / n)


def test_stratified_sample_sizes_and_membership(spark, duck):
    folder, con = duck
    source = con.execute(
        "SELECT user_id, conversion_date, country, channel, received_at, "
        "CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week FROM conversion_table"
    ).fetchall()
    available = Counter(tuple(_plain(v) for v in r) for r in source)
    per_cohort = Counter((r[5], r[2], r[3]) for r in source)
    sample = [tuple(_plain(v) for v in r) for r in jobs.stratified_conversion_sample(spark, folder).collect()]
    taken = Counter(sample)
    for row, k in taken.items():
        assert k <= available[row], row
    sizes = Counter((r[5], r[2], r[3]) for r in sample)
    assert set(sizes) == set(per_cohort)
    for cohort, r in per_cohort.items():
        assert sizes[cohort] == max(1, math.floor(0.01 * r + 0.5)), (cohort, r, sizes[cohort])


def test_report_bundle_replaces_its_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="bundle-test-")
    first = {r["report_name"]: r["rows_written"] for r in jobs.report_bundle(spark, folder, out).collect()}
    second = {r["report_name"]: r["rows_written"] for r in jobs.report_bundle(spark, folder, out).collect()}
    assert list(first) == list(jobs.BUNDLE)
    assert first == second
    for name in jobs.BUNDLE:
        written = jobs.read_bundle_table(spark, name, out)
        want = getattr(jobs, name)(spark, folder)
        assert written.count() == first[name] == want.count()
        assert written.columns == want.columns
        assert written.exceptAll(want).count() == 0
        assert want.exceptAll(written).count() == 0


def test_sample_is_exact_when_cohorts_span_many_buckets(spark):
    # One large cohort with exact repeats, one small cohort, and a NULL-keyed cohort.
    rows = [(i % 700, "2024-01-01", "US", "paid") for i in range(3000)]
    rows += [(5, "2024-01-02", "DE", "organic")] * 40
    rows += [(None, None, None, None)] * 3
    df = conversions_df(spark, rows)
    for per_bucket in (1, 3, 50_000):
        for fraction in (0.01, 0.3):
            got = stratified_conversion_sample(df, fraction=fraction, rows_per_bucket=per_bucket).collect()
            sizes = Counter((r["week"], r["country"], r["channel"]) for r in got)
            for (country, n) in (("US", 3000), ("DE", 40), (None, 3)):
                want = max(1, math.floor(fraction * n + 0.5))
                match = [v for (w, c, h), v in sizes.items() if c == country]
                assert match == [want], (per_bucket, fraction, country, sizes)
