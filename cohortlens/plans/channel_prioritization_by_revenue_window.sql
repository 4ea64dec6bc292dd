-- The channel ranking with equal weights for 7, 14, 28 and 35 days of revenue.
SELECT * EXCLUDE (setting) FROM ({{parts/channel_report}}) report
WHERE setting = 'equal'
ORDER BY window_days, week NULLS FIRST, country NULLS FIRST, channel_rank, channel NULLS FIRST
