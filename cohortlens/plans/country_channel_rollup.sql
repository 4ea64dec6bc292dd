-- Converted users and spend per (week, country, channel), (week, country), (week) and overall.
WITH rows AS (
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel,
         user_id, CAST(NULL AS DECIMAL(18, 2)) AS spend
  FROM conversion_table
  UNION ALL
  SELECT week, country, channel, CAST(NULL AS BIGINT) AS user_id, spend FROM spend_table
)
SELECT CASE GROUPING(week, country, channel) WHEN 0 THEN 'channel' WHEN 1 THEN 'country' WHEN 3 THEN 'week' ELSE 'total' END
         AS level,
       week, country, channel,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COALESCE(SUM(spend), 0) AS DOUBLE) AS spend
FROM rows
GROUP BY GROUPING SETS ((week, country, channel), (week, country), (week), ())
