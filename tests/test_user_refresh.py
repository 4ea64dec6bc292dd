"""Revenue per user from batches and from tables stored by user equals the plain queries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlens.functions.metrics import as_double
from cohortlens.operators.attribution import conversion_groups, conversion_steps, order_facts, windows_user_metrics
from cohortlens.operators.cohorts import assign_cohorts
from cohortlens.plans import revenue_views, user_refresh, user_tables
from cohortlens.sources.tables import load_inputs
from tests.conftest import conversions_df, orders_df
from tests.helpers import assert_rows_equal


def check(spark, state, conversions, orders):
    want = revenue_views.window_revenue_by_user(conversions, orders)
    found = user_refresh.read_user_revenue(spark, state)
    assert_rows_equal(found.select(*want.columns).collect(), want.collect(), want.columns, ordered=False)


def test_batches_equal_the_query_over_all_rows(spark, data_dir, tmp_path):
    inputs = load_inputs(spark, os.path.join(data_dir, "odd"))
    late = F.col("received_at") > F.lit("2024-06-01").cast("timestamp")
    state = str(tmp_path)
    for batch, part in enumerate((~late, late)):
        new = inputs.conversions.where(part), inputs.orders.where(part)
        assert user_refresh.refresh_user_revenue(spark, state, batch, *new, buckets=4)
        assert not user_refresh.refresh_user_revenue(spark, state, batch, *new, buckets=4)
    check(spark, state, inputs.conversions, inputs.orders)


def test_unchanged_users_are_not_read(spark, tmp_path):
    """Files of the other buckets may even be unreadable."""
    state = str(tmp_path)
    conversions = conversions_df(spark, [(n, "2024-01-01", "US", "tv") for n in range(40)] + [(None, "2024-01-01", "US", "tv")])
    orders = orders_df(spark, [(n, n, "2024-01-02", n) for n in range(40)])
    user_refresh.refresh_user_revenue(spark, state, 0, conversions, orders, buckets=8)
    new = orders_df(spark, [(99, 7, "2024-01-03", 5), (98, 7, "2024-03-03", 500)])
    bucket = new.select(user_refresh._bucket(F.col("user_id"), 8)).first()[0]
    hidden = {}
    for table in ("conversion_days", "order_days"):
        for file in (tmp_path / table).glob("batch=0/bucket=*/*.parquet"):
            if file.parent.name != f"bucket={bucket}":
                hidden[file] = file.read_bytes()
                file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
                file.write_bytes(b"unreadable")
    assert len(hidden) > 4
    user_refresh.refresh_user_revenue(spark, state, 1, conversions.limit(0), new, buckets=8)
    for file, data in hidden.items():
        file.write_bytes(data)
    check(spark, state, conversions, orders.union(new))


def test_tables_stored_by_user_join_without_a_shuffle(spark, data_dir, tmp_path):
    inputs = load_inputs(spark, os.path.join(data_dir, "odd"))
    user_tables.store_by_user(inputs.conversions, inputs.orders, str(tmp_path), "odd_rows", buckets=4)
    found = user_tables.user_metrics_by_window(spark, "odd_rows", [7, 35])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    steps = conversion_steps(conversion_groups(assign_cohorts(inputs.conversions)))
    want = windows_user_metrics(steps, order_facts(inputs.orders), [7, 35]).withColumn("revenue_5w", as_double(F.col("revenue_5w")))
    assert_rows_equal(found.collect(), want.collect(), found.columns, ordered=False)
    for name in ("odd_rows_conversion_days", "odd_rows_order_days"):
        spark.sql(f"DROP TABLE {name}")
