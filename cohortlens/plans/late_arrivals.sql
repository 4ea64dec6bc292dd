-- Rows per table and UTC arrival day, with late (over 24 hours) and early rows and the largest lateness.
WITH r AS (
  SELECT 'conversion_table' AS table_name, CAST(timezone('UTC', received_at) AS DATE) AS arrival_day,
         epoch_us(received_at) - epoch_us(conversion_date) AS us
  FROM conversion_table
  UNION ALL
  SELECT 'orders_table', CAST(timezone('UTC', received_at) AS DATE), epoch_us(received_at) - epoch_us(order_date)
  FROM orders_table
)
SELECT table_name, arrival_day, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE us > 86400000000) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE us < 0) AS BIGINT) AS early_rows,
       MAX(us) / 3600000000.0 AS max_lateness_hours
FROM r GROUP BY table_name, arrival_day
