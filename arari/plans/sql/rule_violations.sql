SELECT DISTINCT * FROM (
  SELECT 'sales_daily_reports' AS table_name, id AS row_id, 'future_date' AS rule
  FROM sales_daily_reports WHERE target_date > DATE '$as_of'
  UNION ALL SELECT 'cost_daily_reports', id, 'future_date' FROM cost_daily_reports WHERE target_date > DATE '$as_of'
  UNION ALL SELECT 'sales_daily_report_items', id, 'negative_amount' FROM sales_daily_report_items WHERE amount < 0
  UNION ALL SELECT 'cost_daily_report_items', id, 'negative_amount' FROM cost_daily_report_items WHERE cost_amount < 0
  UNION ALL SELECT 'sales_daily_report_items', id, 'amount_mismatch' FROM sales_daily_report_items
    WHERE amount <> quantity * price
  UNION ALL SELECT 'cost_daily_report_items', id, 'amount_mismatch' FROM cost_daily_report_items
    WHERE cost_amount <> quantity * cost_price)
