-- Order rows of known buyers that never converted, summarized per buyer.
SELECT o.user_id, CAST(COUNT(*) AS BIGINT) AS order_lines, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(SUM(o.revenue) AS DOUBLE) AS revenue, MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order
FROM orders_table o
WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM conversion_table c WHERE c.user_id = o.user_id)
GROUP BY o.user_id
