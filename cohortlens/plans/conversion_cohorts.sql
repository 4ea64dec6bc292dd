-- Every conversion row with its UTC conversion day, Monday week and first day of month.
SELECT user_id, CAST(timezone('UTC', conversion_date) AS DATE) AS conversion_day,
       CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week,
       CAST(date_trunc('month', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS month,
       country, channel
FROM conversion_table
