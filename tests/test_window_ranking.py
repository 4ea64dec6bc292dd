"""The channel ranking per revenue window equals the single-window ranking run for each window."""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import reports
from cohortlens.sources.tables import load_inputs
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_each_window_block_equals_its_own_ranking(spark, data_dir, folder_name):
    i = load_inputs(spark, os.path.join(data_dir, folder_name))
    windows = (1, 7, 14, 35)
    stacked = reports.channel_prioritization_by_window(i.conversions, i.orders, i.spend, windows)
    assert stacked.columns == ["window_days", *reports.PRIORITIZATION_COLUMNS]
    rows = stacked.collect()
    for d in windows:
        block = [tuple(r)[1:] for r in rows if r["window_days"] == d]
        alone = reports.channel_prioritization(i.conversions, i.orders, i.spend, days=d)
        assert_rows_equal(block, alone.collect(), alone.columns, tol=1e-9, ordered=True)
