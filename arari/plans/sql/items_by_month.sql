WITH i AS (
  SELECT 'sales' AS side, sales_daily_report_id AS hid, amount, h.target_date FROM sales_daily_report_items i LEFT JOIN sales_daily_reports h ON h.id = i.sales_daily_report_id
  UNION ALL
  SELECT 'cost', cost_daily_report_id, cost_amount, h.target_date FROM cost_daily_report_items i LEFT JOIN cost_daily_reports h ON h.id = i.cost_daily_report_id)
SELECT side, CAST(date_trunc('month', target_date) AS DATE), COUNT(*), COUNT(DISTINCT hid), CAST(COALESCE(SUM(amount), 0) AS DECIMAL(23,3)) FROM i GROUP BY 1, 2
