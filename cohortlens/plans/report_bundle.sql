-- Rows of each of the four weekly reports: two have one per planned row, the others one per cohort with conversions.
WITH cohorts AS (
  SELECT DISTINCT date_trunc('week', timezone('UTC', conversion_date)), country, channel FROM conversion_table
), sizes AS (SELECT (SELECT COUNT(*) FROM targets_table) AS planned, (SELECT COUNT(*) FROM cohorts) AS converted)
SELECT unnest(['metrics_vs_targets', 'post_conversion_profitability', 'trend_momentum', 'channel_prioritization']) AS report_name,
       unnest([planned, converted, planned, converted]) AS rows_written
FROM sizes
