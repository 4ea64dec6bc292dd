-- Spend cohorts with a null key or without any conversion in exactly the same cohort.
WITH conv AS (SELECT DISTINCT CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table)
SELECT s.week, s.country, s.channel, CAST(SUM(s.spend) AS DOUBLE) AS spend, CAST(COUNT(*) AS BIGINT) AS entries
FROM spend_table s
WHERE NOT EXISTS (SELECT 1 FROM conv c WHERE c.week = s.week AND c.country = s.country AND c.channel = s.channel)
GROUP BY s.week, s.country, s.channel
