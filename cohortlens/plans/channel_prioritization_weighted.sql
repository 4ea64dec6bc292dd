-- The channel ranking with weights 0.5, 0.3, 0.2 and thresholds 0.70, 0.35.
SELECT * EXCLUDE (setting, window_days) FROM ({{parts/channel_report}}) report
WHERE setting = 'weighted' AND window_days = 35
ORDER BY week NULLS FIRST, country NULLS FIRST, channel_rank, channel NULLS FIRST
