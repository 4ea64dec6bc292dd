-- Rows, distinct rows and exact duplicates per input table.
SELECT 'conversion_table' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM conversion_table)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM conversion_table)) AS BIGINT) AS duplicate_rows
FROM conversion_table
UNION ALL
SELECT 'orders_table', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM orders_table)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM orders_table)) FROM orders_table
UNION ALL
SELECT 'spend_table', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM spend_table)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM spend_table)) FROM spend_table
UNION ALL
SELECT 'targets_table', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM targets_table)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM targets_table)) FROM targets_table
