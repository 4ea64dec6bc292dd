-- Each user's earliest conversion and its cohort; ties by country then channel, NULLs last.
WITH r AS (
  SELECT user_id, conversion_date, country, channel,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY conversion_date, country NULLS LAST, channel NULLS LAST) AS pos,
         COUNT(*) OVER (PARTITION BY user_id) AS n
  FROM conversion_table WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL
)
SELECT user_id, conversion_date AS first_conversion,
       CAST(date_trunc('week', CAST(timezone('UTC', conversion_date) AS DATE)) AS DATE) AS week,
       country, channel, CAST(n AS BIGINT) AS conversions
FROM r WHERE pos = 1
