-- Converted users per cohort with and without rows that arrive more than seven days late.
WITH conv AS (
  SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel,
         received_at - conversion_date > INTERVAL 7 DAY AS late
  FROM conversion_table WHERE conversion_date IS NOT NULL
)
SELECT week, country, channel,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users_all,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE NOT late) AS BIGINT) AS users_on_time,
       CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(COUNT(DISTINCT user_id) - COUNT(DISTINCT user_id) FILTER (WHERE NOT late) AS BIGINT) AS missed_users
FROM conv GROUP BY week, country, channel
