-- Country and channel spellings per table that agree after trimming white space and lower-casing.
WITH v AS (
  SELECT 'conversion_table' AS table_name, 'country' AS column_name, country AS value FROM conversion_table
  UNION ALL SELECT 'conversion_table', 'channel', channel FROM conversion_table
  UNION ALL SELECT 'spend_table', 'country', country FROM spend_table
  UNION ALL SELECT 'spend_table', 'channel', channel FROM spend_table
  UNION ALL SELECT 'targets_table', 'country', country FROM targets_table
  UNION ALL SELECT 'targets_table', 'channel', channel FROM targets_table
), n AS (
  SELECT table_name, column_name, value, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normalized
  FROM v WHERE value IS NOT NULL
)
SELECT table_name, column_name, normalized, CAST(COUNT(DISTINCT value) AS BIGINT) AS variants,
       CAST(COUNT(*) AS BIGINT) AS rows, list_sort(list(DISTINCT value)) AS stored_values
FROM n GROUP BY table_name, column_name, normalized HAVING COUNT(DISTINCT value) >= 2
