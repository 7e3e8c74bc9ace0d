SELECT DISTINCT * FROM (
  SELECT 'sales_daily_report_items' AS table_name, id, amount,
         CASE WHEN amount > 1000000 THEN 'high' ELSE 'negative' END AS reason
  FROM sales_daily_report_items WHERE amount > 1000000 OR amount < 0
  UNION ALL
  SELECT 'cost_daily_report_items', id, cost_amount, CASE WHEN cost_amount > 1000000 THEN 'high' ELSE 'negative' END
  FROM cost_daily_report_items WHERE cost_amount > 1000000 OR cost_amount < 0)
