-- The 100 known buyers with the most distinct orders, ties by revenue then user id.
WITH b AS (
  SELECT user_id, COUNT(DISTINCT order_id) AS orders, CAST(SUM(revenue) AS DOUBLE) AS revenue
  FROM orders_table WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY orders DESC, revenue DESC NULLS LAST, user_id) AS INTEGER) AS buyer_rank,
       user_id, CAST(orders AS BIGINT) AS orders, revenue
FROM b ORDER BY buyer_rank LIMIT 100
