-- Users with two or more conversion rows and the days, cohorts and channels they span.
WITH conv AS (
  SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d,
         CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel
  FROM conversion_table WHERE user_id IS NOT NULL
)
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS conversion_rows, CAST(COUNT(DISTINCT d) AS BIGINT) AS distinct_days,
       CAST(COUNT(DISTINCT (week, country, channel)) AS BIGINT) AS distinct_cohorts,
       CAST(COUNT(DISTINCT channel) AS BIGINT) AS distinct_channels
FROM conv GROUP BY user_id HAVING COUNT(*) >= 2
