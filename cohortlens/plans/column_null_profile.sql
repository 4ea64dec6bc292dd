-- Rows, nulls and distinct non-null values of every declared column of the four input tables.
WITH p AS (
SELECT 'conversion_table' AS table_name, 'user_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(user_id) AS null_values, COUNT(DISTINCT user_id) AS distinct_values FROM conversion_table
UNION ALL
SELECT 'conversion_table' AS table_name, 'conversion_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(conversion_date) AS null_values, COUNT(DISTINCT conversion_date) AS distinct_values FROM conversion_table
UNION ALL
SELECT 'conversion_table' AS table_name, 'country' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(country) AS null_values, COUNT(DISTINCT country) AS distinct_values FROM conversion_table
UNION ALL
SELECT 'conversion_table' AS table_name, 'channel' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(channel) AS null_values, COUNT(DISTINCT channel) AS distinct_values FROM conversion_table
UNION ALL
SELECT 'conversion_table' AS table_name, 'received_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(received_at) AS null_values, COUNT(DISTINCT received_at) AS distinct_values FROM conversion_table
UNION ALL
SELECT 'orders_table' AS table_name, 'order_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_id) AS null_values, COUNT(DISTINCT order_id) AS distinct_values FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'user_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(user_id) AS null_values, COUNT(DISTINCT user_id) AS distinct_values FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'order_date' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(order_date) AS null_values, COUNT(DISTINCT order_date) AS distinct_values FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'revenue' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(revenue) AS null_values, COUNT(DISTINCT revenue) AS distinct_values FROM orders_table
UNION ALL
SELECT 'orders_table' AS table_name, 'received_at' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(received_at) AS null_values, COUNT(DISTINCT received_at) AS distinct_values FROM orders_table
UNION ALL
SELECT 'spend_table' AS table_name, 'spend_id' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(spend_id) AS null_values, COUNT(DISTINCT spend_id) AS distinct_values FROM spend_table
UNION ALL
SELECT 'spend_table' AS table_name, 'week' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(week) AS null_values, COUNT(DISTINCT week) AS distinct_values FROM spend_table
UNION ALL
SELECT 'spend_table' AS table_name, 'country' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(country) AS null_values, COUNT(DISTINCT country) AS distinct_values FROM spend_table
UNION ALL
SELECT 'spend_table' AS table_name, 'channel' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(channel) AS null_values, COUNT(DISTINCT channel) AS distinct_values FROM spend_table
UNION ALL
SELECT 'spend_table' AS table_name, 'spend' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(spend) AS null_values, COUNT(DISTINCT spend) AS distinct_values FROM spend_table
UNION ALL
SELECT 'spend_table' AS table_name, 'campaign' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(campaign) AS null_values, COUNT(DISTINCT campaign) AS distinct_values FROM spend_table
UNION ALL
SELECT 'targets_table' AS table_name, 'week' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(week) AS null_values, COUNT(DISTINCT week) AS distinct_values FROM targets_table
UNION ALL
SELECT 'targets_table' AS table_name, 'country' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(country) AS null_values, COUNT(DISTINCT country) AS distinct_values FROM targets_table
UNION ALL
SELECT 'targets_table' AS table_name, 'channel' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(channel) AS null_values, COUNT(DISTINCT channel) AS distinct_values FROM targets_table
UNION ALL
SELECT 'targets_table' AS table_name, 'target_conversions' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(target_conversions) AS null_values, COUNT(DISTINCT target_conversions) AS distinct_values FROM targets_table
UNION ALL
SELECT 'targets_table' AS table_name, 'target_spend' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(target_spend) AS null_values, COUNT(DISTINCT target_spend) AS distinct_values FROM targets_table
UNION ALL
SELECT 'targets_table' AS table_name, 'target_profit_per_user' AS column_name, COUNT(*) AS total_rows, COUNT(*) - COUNT(target_profit_per_user) AS null_values, COUNT(DISTINCT target_profit_per_user) AS distinct_values FROM targets_table
)
SELECT table_name, column_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_values AS BIGINT) AS null_values,
       CAST(distinct_values AS BIGINT) AS distinct_values,
       CAST(null_values AS DOUBLE) / NULLIF(CAST(total_rows AS DOUBLE), 0) AS null_share
FROM p
