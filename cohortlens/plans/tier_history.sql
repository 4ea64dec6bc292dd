-- Weeks, first and last week and mean rank per (country, channel, recommendation tier).
SELECT country, channel, recommendation, CAST(COUNT(*) AS BIGINT) AS weeks, MIN(week) AS first_week, MAX(week) AS last_week,
       AVG(channel_rank) AS mean_rank
FROM ({{channel_prioritization}}) cp
GROUP BY country, channel, recommendation
