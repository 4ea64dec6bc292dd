-- Spend and target rows whose week is null or not a Monday, repeats kept.
SELECT 'spend_table' AS table_name, week, country, channel, CAST(spend AS DOUBLE) AS amount,
       CAST(date_trunc('week', week) AS DATE) AS expected_week
FROM spend_table WHERE week IS NULL OR isodow(week) <> 1
UNION ALL
SELECT 'targets_table' AS table_name, week, country, channel, CAST(target_spend AS DOUBLE) AS amount,
       CAST(date_trunc('week', week) AS DATE) AS expected_week
FROM targets_table WHERE week IS NULL OR isodow(week) <> 1
