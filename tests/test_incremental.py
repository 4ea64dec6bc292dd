"""The incremental report equals the report over all rows and reads only the weeks that can change."""

from __future__ import annotations

import re

from cohortlens.plans import incremental
from cohortlens.plans.reports import post_conversion_profitability
from cohortlens.sources.tables import ORDERS
from tests.conftest import conversions_df, day, orders_df, spend_df


def test_batches_add_up_and_other_weeks_are_not_read(spark, tmp_path):
    state = str(tmp_path)
    batches = [
        (
            conversions_df(spark, [(1, "2024-01-03", "US", "tv"), (2, "2024-05-01", "US", "tv"), (3, None, "US", "tv")]),
            orders_df(spark, [(1, 1, "2024-02-06", 10), (2, 2, "2024-05-02", 30), (3, 9, "2023-01-01", 1)]),
            spend_df(spark, [("2024-01-01", "US", "tv", 8), ("2024-04-29", "US", "tv", 90)]),
        ),
        (
            conversions_df(spark, [(4, "2024-01-07", "US", "tv")]),
            orders_df(spark, [(4, 4, "2024-02-10", 50), (5, 4, "2024-02-11", 500)]),
            spend_df(spark, [("2024-01-02", "US", "tv", 1)]),
        ),
    ]
    for number, batch in enumerate(batches):
        assert incremental.refresh_profitability(spark, state, number, *batch)
        assert not incremental.refresh_profitability(spark, state, number, *batch)
    together = [first.union(second) for first, second in zip(*batches)]
    want = post_conversion_profitability(*together)
    got = incremental.read_profitability(spark, state).select(*want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))

    weeks = incremental.order_weeks({day("2024-01-01"), None}, 35)
    assert max(weeks) == day("2024-02-05") and min(weeks) == day("2024-01-01")
    orders = incremental.stored_rows(spark, state, ORDERS, weeks)
    plan = orders._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*event_week", plan)
    assert {row.order_id for row in orders.collect()} == {1, 4, 5}
