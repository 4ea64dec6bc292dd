-- Per target row: actual spend of the exact cohort against target spend.
WITH sa AS (SELECT week, country, channel, SUM(spend) AS s FROM spend_table GROUP BY week, country, channel)
SELECT t.week, t.country, t.channel, CAST(COALESCE(sa.s, 0) AS DOUBLE) AS actual_spend,
       CAST(t.target_spend AS DOUBLE) AS target_spend,
       CAST(COALESCE(sa.s, 0) - t.target_spend AS DOUBLE) AS spend_variance,
       CAST(COALESCE(sa.s, 0) AS DOUBLE) / NULLIF(CAST(t.target_spend AS DOUBLE), 0) AS spend_utilization
FROM targets_table t
LEFT JOIN sa ON t.week = sa.week AND t.country = sa.country AND t.channel = sa.channel
