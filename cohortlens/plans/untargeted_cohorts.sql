-- Converted cohorts with a null key or without a target row of exactly the same cohort.
WITH conv AS (SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table)
SELECT c.week, c.country, c.channel, CAST(COUNT(DISTINCT c.user_id) AS BIGINT) AS converted_users,
       CAST(COUNT(*) AS BIGINT) AS conversion_rows
FROM conv c
WHERE NOT EXISTS (SELECT 1 FROM targets_table t WHERE t.week = c.week AND t.country = c.country AND t.channel = c.channel)
GROUP BY c.week, c.country, c.channel
