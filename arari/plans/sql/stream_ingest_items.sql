WITH t AS (
  SELECT 'sales_daily_report_items' AS table_name, id, size, quantity, price, amount FROM sales_daily_report_items
  UNION ALL
  SELECT 'cost_daily_report_items', id, size, quantity, cost_price, cost_amount FROM cost_daily_report_items),
ids AS (
  SELECT table_name, id,
         bool_or(quantity IS NULL OR price IS NULL OR amount IS NULL OR COALESCE(length(size) > 16, FALSE)) AS bad
  FROM t GROUP BY table_name, id)
SELECT table_name,
       CAST((SELECT COUNT(*) FROM t WHERE t.table_name = ids.table_name) AS BIGINT) AS rows_seen,
       CAST((SELECT COUNT(*) FROM t WHERE t.table_name = ids.table_name) - COUNT(*) AS BIGINT) AS rows_duplicate,
       CAST(SUM(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS rows_quarantined,
       CAST(SUM(CASE WHEN bad THEN 0 ELSE 1 END) AS BIGINT) AS rows_written
FROM ids GROUP BY table_name
