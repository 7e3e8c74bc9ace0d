SELECT DISTINCT * FROM (
  SELECT 'sales_daily_report_items' AS table_name, id, amount AS amount_before,
         CAST(CASE WHEN amount > 100000 THEN 100000 WHEN amount < 0 THEN 0 ELSE amount END AS DECIMAL(13,3)) AS amount_after
  FROM sales_daily_report_items
  UNION ALL
  SELECT 'cost_daily_report_items', id, cost_amount,
         CAST(CASE WHEN cost_amount > 100000 THEN 100000 WHEN cost_amount < 0 THEN 0 ELSE cost_amount END AS DECIMAL(13,3))
  FROM cost_daily_report_items)
