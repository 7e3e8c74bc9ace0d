-- One row per header of either side with its amounts, month and lower-case title code.
ti AS (SELECT DISTINCT id, sales_daily_report_id AS hid, amount FROM sales_daily_report_items),
tj AS (SELECT DISTINCT id, cost_daily_report_id AS hid, cost_amount AS amount FROM cost_daily_report_items),
tsum AS (SELECT hid, SUM(amount) AS a FROM ti GROUP BY 1),
tcum AS (SELECT hid, SUM(amount) AS a FROM tj GROUP BY 1),
titled AS (
  SELECT 'sales' AS side, h.company_id, h.warehouse_base_id, h.target_date, CAST(date_trunc('month', h.target_date) AS DATE) AS month,
         lower(t.code) AS title_code, COALESCE(x.a, 0) AS sales, 0 AS cost
  FROM sales_daily_reports h LEFT JOIN sales_account_titles t ON t.id = h.sales_account_title_id LEFT JOIN tsum x ON x.hid = h.id
  UNION ALL
  SELECT 'cost', h.company_id, h.warehouse_base_id, h.target_date, CAST(date_trunc('month', h.target_date) AS DATE),
         lower(t.code), 0, COALESCE(x.a, 0)
  FROM cost_daily_reports h LEFT JOIN cost_account_titles t ON t.id = h.cost_account_title_id LEFT JOIN tcum x ON x.hid = h.id)
