"""Writing jobs: every run has its own folder, and a failed run changes nothing that was published."""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import jobs


def test_results_of_two_inputs_stay_readable(spark, data_dir):
    folders = [os.path.join(data_dir, name) for name in ("sf0.001", "sf0.01")]
    results = [jobs.deduplicated_conversions(spark, folder) for folder in folders]
    for folder, result in zip(folders, results):
        stored = spark.read.parquet(os.path.join(folder, "conversion_table.parquet"))
        assert result.count() == stored.distinct().count()


def test_a_failed_bundle_leaves_the_published_tables(spark, data_dir, tmp_path, monkeypatch):
    folder, out = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    jobs.report_bundle(spark, folder, out)
    before = {name: sorted(map(repr, jobs.read_bundle_table(spark, name, out).collect())) for name in jobs.BUNDLE}
    written, stage = [], jobs.stage

    def fails_on_the_second(df, path):
        written.append(path)
        if len(written) == 2:
            raise OSError("disk full")
        return stage(df.limit(0), path)

    def fails_to_publish(*_):
        raise OSError("disk full")

    for name, broken in (("stage", fails_on_the_second), ("publish_run", fails_to_publish)):
        with monkeypatch.context() as patch:
            patch.setattr(jobs, name, broken)
            with pytest.raises(OSError):
                jobs.report_bundle(spark, folder, out)
        for report in jobs.BUNDLE:
            assert sorted(map(repr, jobs.read_bundle_table(spark, report, out).collect())) == before[report]
