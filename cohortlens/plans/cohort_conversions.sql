-- Distinct converted users and conversion rows per weekly cohort.
WITH conv AS (SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS d, CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week, country, channel FROM conversion_table)
SELECT week, country, channel, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS actual_conversions,
       CAST(COUNT(*) AS BIGINT) AS conversion_rows
FROM conv GROUP BY week, country, channel
