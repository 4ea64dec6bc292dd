-- Distinct conversion rows over all five columns with how often each occurs.
SELECT user_id, conversion_date, country, channel, received_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM conversion_table GROUP BY ALL
