-- One row per order: buyer, first time, lines, revenue and refund lines.
SELECT order_id, MAX(user_id) AS user_id, MIN(order_date) AS order_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(revenue) AS DOUBLE) AS revenue, CAST(COUNT(*) FILTER (WHERE revenue < 0) AS BIGINT) AS refund_lines
FROM orders_table GROUP BY order_id
