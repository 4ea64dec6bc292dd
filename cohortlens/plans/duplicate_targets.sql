-- Cohorts planned more than once and whether their rows disagree.
SELECT week, country, channel, CAST(COUNT(*) AS BIGINT) AS target_rows,
       CAST(COUNT(DISTINCT (target_conversions, target_spend, target_profit_per_user)) AS BIGINT) AS distinct_versions,
       COUNT(DISTINCT (target_conversions, target_spend, target_profit_per_user)) > 1 AS conflicting
FROM targets_table GROUP BY week, country, channel HAVING COUNT(*) >= 2
