"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

A job reads ``conversion_table``, ``orders_table``, ``spend_table`` and
``targets_table`` (``<name>.parquet`` in the folder) with their declared
schemas, builds its plan from the library's DataFrame functions and returns
the result DataFrame without collecting it.  Jobs whose purpose is a written
table (the report bundle, the scorecard, the deduplicated conversions, the
week quarantine) write it under ``output_dir`` or the session's
``spark.checkpoint.dir`` and return the written rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import (
    backfill,
    channel_views,
    cleaning,
    cohort_views,
    journey_views,
    next_plan,
    overlap,
    planning,
    quality_views,
    report_variants,
    reports,
    revenue_views,
    user_tables,
)
from cohortlens.plans.paired_reports import profitability_and_ranking
from cohortlens.plans.storage import job_folder, new_run_id, publish_run, published_run, run_folder, stage
from cohortlens.sources.tables import CONVERSIONS, ORDERS, SPEND, TARGETS, Inputs, load_inputs, read_table


def _inputs(spark: SparkSession, folder: str, validate: bool = False) -> Inputs:
    return load_inputs(spark, folder, validate=validate)


# ------------------------------------------------------------------ the four reports


def metrics_vs_targets(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, validate=True)
    return reports.metrics_vs_targets(i.conversions, i.orders, i.spend, i.targets)


def post_conversion_profitability(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder, validate=True)
    return reports.post_conversion_profitability(i.conversions, i.orders, i.spend)


def trend_momentum(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return reports.trend_momentum(i.conversions, i.spend, i.targets)


def channel_prioritization(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return reports.channel_prioritization(i.conversions, i.orders, i.spend)


def channel_prioritization_weighted(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return channel_views.weighted_channel_prioritization(
        i.conversions, i.orders, i.spend, weights=(0.5, 0.3, 0.2), thresholds=(0.70, 0.35)
    )


def profitability_by_dimension(
    spark: SparkSession, folder: str, choices: Sequence[Sequence[str]] = (("channel",), ("country",), ())
) -> DataFrame:
    """The profitability report for cohorts of a week and channel, a week and country, and a week alone."""
    i = _inputs(spark, folder)
    revenue = stage(report_variants.group_revenue(i.conversions, i.orders), run_folder(spark, "group_revenue"))
    return report_variants.profitability_by_dimension(revenue, i.spend, choices)


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Channel recommendations as they were when due beside today's, and what the channels earned next."""
    i = _inputs(spark, folder)
    now = stage(reports.channel_prioritization(i.conversions, i.orders, i.spend), run_folder(spark, "recommendation_backtest"))
    return report_variants.recommendation_backtest(report_variants.ranking_when_due(i.conversions, i.orders, i.spend), now)


# ------------------------------------------------------------------ cohorts, spend and plan


def channel_prioritization_by_revenue_window(spark: SparkSession, folder: str) -> DataFrame:
    """The channel ranking for 7, 14, 28 and 35 days of post-conversion revenue."""
    i = _inputs(spark, folder)
    return reports.channel_prioritization_by_window(i.conversions, i.orders, i.spend)


def conversion_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_views.conversion_cohorts(read_table(spark, folder, CONVERSIONS, validate=True))


def cohort_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_views.cohort_conversion_counts(read_table(spark, folder, CONVERSIONS))


def approx_cohort_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_views.approx_cohort_conversions(read_table(spark, folder, CONVERSIONS))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_views.channel_mix(read_table(spark, folder, CONVERSIONS))


def cohort_spend(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_views.cohort_spend_totals(read_table(spark, folder, SPEND))


def spend_share(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_views.spend_share_view(read_table(spark, folder, SPEND))


def spend_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_views.spend_week_over_week(read_table(spark, folder, SPEND))


def cohort_cpa(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.cohort_cost_per_user(i.conversions, i.spend)


def conversion_attainment(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.conversion_attainment(i.conversions, i.targets)


def budget_utilization(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.budget_utilization(i.spend, i.targets)


def budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.budget_pacing(i.spend, i.targets)


def worst_target_misses(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.worst_target_misses(i.conversions, i.targets)


def unmatched_spend(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.unmatched_spend(i.conversions, i.spend)


def untargeted_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.untargeted_cohorts(i.conversions, i.targets)


def target_coverage(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.target_coverage(i.conversions, i.targets)


def duplicate_targets(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_views.duplicate_targets(read_table(spark, folder, TARGETS))


def country_channel_rollup(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.country_channel_rollup(i.conversions, i.spend)


def calendar_trend_momentum(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.calendar_trend_momentum(i.conversions, i.targets)


def cohort_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.cohort_key_variants(i.conversions, i.spend, i.targets)


def late_row_impact(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_views.late_row_impact(read_table(spark, folder, CONVERSIONS))


def off_week_rows(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cohort_views.off_week_rows(i.spend, i.targets)


def quarantine_off_week_rows(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write off-week spend and target rows to ``quarantine`` and the clean rows beside it."""
    i = _inputs(spark, folder)
    run = run_folder(spark, "week_quarantine", output_dir)
    stage(cohort_views.on_week_rows(i.spend), os.path.join(run, "clean", SPEND))
    stage(cohort_views.on_week_rows(i.targets), os.path.join(run, "clean", TARGETS))
    return stage(cohort_views.off_week_rows(i.spend, i.targets), os.path.join(run, "quarantine"))


# ------------------------------------------------------------------ revenue and windows


def user_lifetime_revenue(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.lifetime_revenue_by_user(i.conversions, i.orders)


def conversion_window_revenue(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.window_revenue_by_conversion_day(i.conversions, i.orders)


def user_window_revenue(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.window_revenue_by_user(i.conversions, i.orders)


def user_window_orders(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.window_orders_by_user(i.conversions, i.orders)


def cohort_window_revenue(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.window_revenue_by_cohort(i.conversions, i.orders)


def order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.window_order_frequency(i.conversions, i.orders)


def user_profitability(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.user_profitability(i.conversions, i.orders, i.spend)


def cohort_profit_per_user(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.cohort_profit_per_user(i.conversions, i.orders, i.spend)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.revenue_reconciliation(i.conversions, i.orders)


def profitability_by_window(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.profitability_by_window(i.conversions, i.orders, i.spend)


def cumulative_revenue_curve(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.cumulative_revenue_curve(i.conversions, i.orders)


def payback_day(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.payback_day(i.conversions, i.orders, i.spend)


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.weekly_retention(i.conversions, i.orders)


def monthly_cohort_metrics(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.monthly_cohort_metrics(i.conversions, i.orders)


def cohort_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return revenue_views.cohort_revenue_quantiles(i.conversions, i.orders)


def user_metrics_by_window(
    spark: SparkSession, folder: str, windows: Sequence[int] = (7, 14, 28, 35), output_dir: str | None = None
) -> DataFrame:
    """Store both inputs by user once, and take every user's revenue and orders in several windows from there."""
    i = _inputs(spark, folder)
    prefix = f"users_{new_run_id()}"
    user_tables.store_by_user(i.conversions, i.orders, run_folder(spark, "user_tables", output_dir), prefix)
    return user_tables.user_metrics_by_window(spark, prefix, list(windows))


# ------------------------------------------------------------------ from conversion to order


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every order credited to its buyer's latest conversion only, so that cohorts add up to real revenue."""
    i = _inputs(spark, folder)
    return journey_views.last_touch_attribution(i.conversions, i.orders, i.spend)


def user_value_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Which channels bring the users that spend most."""
    i = _inputs(spark, folder)
    values = stage(journey_views.user_values(i.conversions, i.orders), run_folder(spark, "user_values"))
    return journey_views.value_deciles(values)


def time_to_first_order(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """How long the converted users of each channel take to order, seen from the day ``as_of``."""
    i = _inputs(spark, folder)
    return journey_views.time_to_first_order(i.conversions, i.orders, as_of)


def channel_path_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers shared out among all channels that they converted through."""
    i = _inputs(spark, folder)
    return journey_views.channel_path_credit(stage(journey_views.path_steps(i.conversions, i.orders), run_folder(spark, "channel_paths")))


def channel_overlap(
    spark: SparkSession,
    folder: str,
    from_week: dt.date = dt.date(2024, 1, 1),
    to_week: dt.date = dt.date(2024, 12, 23),
    output_dir: str | None = None,
) -> DataFrame:
    """Write a summary per week and channel, and tell from these how many users each two channels share."""
    summaries = overlap.weekly_channel_users(read_table(spark, folder, CONVERSIONS))
    stored = stage(summaries, os.path.join(run_folder(spark, "channel_overlap", output_dir), "weekly_channel_users"))
    return overlap.channel_overlap(stored, from_week, to_week)


# ------------------------------------------------------------------ channel ranking views


def peer_scores(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return channel_views.peer_scores(i.conversions, i.orders, i.spend)


def _ranking(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return reports.channel_prioritization(i.conversions, i.orders, i.spend)


def top_channels(spark: SparkSession, folder: str) -> DataFrame:
    return channel_views.top_channels(_ranking(spark, folder))


def recommendation_changes(spark: SparkSession, folder: str) -> DataFrame:
    return channel_views.recommendation_changes(_ranking(spark, folder))


def tier_history(spark: SparkSession, folder: str) -> DataFrame:
    return channel_views.tier_history(_ranking(spark, folder))


def cohort_scorecard(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Build the per-cohort scorecard, write it as a table and return the written rows."""
    i = _inputs(spark, folder)
    profitability, ranking = profitability_and_ranking(i.conversions, i.orders, i.spend)
    card = channel_views.cohort_scorecard(i.conversions, i.spend, i.targets, profitability, ranking)
    return stage(card, os.path.join(run_folder(spark, "cohort_scorecard", output_dir), "scorecard"))


# ------------------------------------------------------------------ input quality


def _all_tables(spark: SparkSession, folder: str, validate: bool = False) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name, validate=validate) for name in (CONVERSIONS, ORDERS, SPEND, TARGETS)}


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality_views.input_quality_report(_all_tables(spark, folder, validate=True))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality_views.column_null_profile(_all_tables(spark, folder))


def deduplicated_conversions(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write conversions without exact copies (with their copy count) and return the written rows."""
    dedup = quality_views.deduplicated_conversions(read_table(spark, folder, CONVERSIONS))
    return stage(dedup, os.path.join(run_folder(spark, "deduplicated_conversions", output_dir), CONVERSIONS))


def clean_inputs(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write clean copies of all inputs and the unusable rows apart; return what became of every stored row."""
    run = run_folder(spark, "clean_inputs", output_dir)
    found = cleaning.clean_inputs(_all_tables(spark, folder, validate=True), run)
    publish_run(spark, job_folder(spark, "clean_inputs", output_dir), run)
    return found


def read_clean_table(spark: SparkSession, name: str, output_dir: str | None = None) -> DataFrame:
    """The clean copy of an input table that was published last."""
    return cleaning.read_clean(spark, published_run(spark, job_folder(spark, "clean_inputs", output_dir)), name)


def first_conversion_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return quality_views.first_conversion_per_user(read_table(spark, folder, CONVERSIONS))


def repeat_converters(spark: SparkSession, folder: str) -> DataFrame:
    return quality_views.repeat_converters(read_table(spark, folder, CONVERSIONS))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return quality_views.late_arrivals(i.conversions, i.orders)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality_views.order_totals(read_table(spark, folder, ORDERS))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return quality_views.orphan_orders(i.conversions, i.orders)


def top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return quality_views.top_buyers(read_table(spark, folder, ORDERS))


def heavy_buyer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_views.heavy_buyer_accounts(read_table(spark, folder, ORDERS))


def stratified_conversion_sample(spark: SparkSession, folder: str) -> DataFrame:
    return quality_views.stratified_conversion_sample(read_table(spark, folder, CONVERSIONS))


# ------------------------------------------------------------------ planning and models


def targets_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The current plan; rows count as loaded in the order of their files' times, and by position in a file."""
    stored = read_table(spark, folder, TARGETS)
    loaded = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return planning.targets_merge(stored.withColumn("load_order", loaded))


def conversion_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return planning.conversion_anomalies(read_table(spark, folder, CONVERSIONS))


def conversion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return planning.conversion_forecast(i.conversions, i.targets)


def spend_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return planning.spend_response_curve(i.conversions, i.spend)


def budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return planning.budget_reallocation(i.conversions, i.orders, i.spend, i.targets)


def user_ltv_projection(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return planning.user_ltv_projection(i.conversions, i.orders)


def user_profitability_model(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return planning.user_profitability_model(i.conversions, i.orders, i.spend)


def next_quarter_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan rows for the 13 weeks after the last planned one."""
    i = _inputs(spark, folder)
    history = stage(next_plan.cohort_history(i.conversions, i.orders, i.spend), run_folder(spark, "cohort_history"))
    return next_plan.next_quarter_plan(history, i.targets)


# ------------------------------------------------------------------ the report bundle

BUNDLE = ("metrics_vs_targets", "post_conversion_profitability", "trend_momentum", "channel_prioritization")


def report_bundle(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Run the four weekly reports on one snapshot of the inputs and write each as its own table.

    The columns that the reports need are read once and kept (memory, then disk)
    for all four.  Each run writes to a folder of its own and is published as its
    last step, so a failed run leaves the previous tables as they were.
    """
    base = job_folder(spark, "report_bundle", output_dir)
    run = run_folder(spark, "report_bundle", output_dir)
    snapshot = _inputs(spark, folder, validate=True)
    kept = Inputs(
        snapshot.conversions.select("user_id", "conversion_date", "country", "channel").persist(),
        snapshot.orders.select("order_id", "user_id", "order_date", "revenue").persist(),
        snapshot.spend.select("week", "country", "channel", "spend").persist(),
        snapshot.targets.persist(),
    )
    try:
        profitability, ranking = profitability_and_ranking(kept.conversions, kept.orders, kept.spend)
        built = {
            "metrics_vs_targets": reports.metrics_vs_targets(kept.conversions, kept.orders, kept.spend, kept.targets),
            "post_conversion_profitability": profitability,
            "trend_momentum": reports.trend_momentum(kept.conversions, kept.spend, kept.targets),
            "channel_prioritization": ranking,
        }
        rows = [(name, stage(built[name], os.path.join(run, name)).count()) for name in BUNDLE]
    finally:
        for df in (kept.conversions, kept.orders, kept.spend, kept.targets):
            df.unpersist()
    publish_run(spark, base, run)
    return spark.createDataFrame(rows, "report_name string, rows_written bigint")


def report_backfill(
    spark: SparkSession,
    folder: str,
    from_week: dt.date = dt.date(2024, 9, 30),
    to_week: dt.date = dt.date(2024, 12, 23),
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute the four weekly reports for some weeks and replace only these in the written tables."""
    tables = job_folder(spark, "report_backfill", output_dir)
    return backfill.backfill_reports(_inputs(spark, folder, validate=True), from_week, to_week, tables)


def read_bundle_table(spark: SparkSession, name: str, output_dir: str | None = None) -> DataFrame:
    """A report of the bundle that was published last."""
    return spark.read.parquet(os.path.join(published_run(spark, job_folder(spark, "report_bundle", output_dir)), name))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"annotations", "dt", "os", "F", "Sequence"}]
