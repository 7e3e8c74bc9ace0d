WITH h AS (
  SELECT 'sales' AS side, id, company_id, warehouse_base_id, target_date, sales_account_title_id AS title_id FROM sales_daily_reports
  UNION ALL SELECT 'cost', id, company_id, warehouse_base_id, target_date, cost_account_title_id FROM cost_daily_reports),
k AS (SELECT *, MIN(id) OVER w AS kept_id, COUNT(*) OVER w AS n FROM h
      WINDOW w AS (PARTITION BY side, company_id, warehouse_base_id, target_date, title_id)),
i AS (
  SELECT DISTINCT 'sales' AS side, id, sales_daily_report_id AS hid, amount FROM sales_daily_report_items
  UNION ALL SELECT DISTINCT 'cost', id, cost_daily_report_id, cost_amount FROM cost_daily_report_items)
SELECT k.side, company_id, warehouse_base_id, target_date, title_id, kept_id, MAX(n) - 1,
       COUNT(DISTINCT i.id) FILTER (i.hid <> kept_id), CAST(COALESCE(SUM(i.amount), 0) AS DECIMAL(23,3))
FROM k LEFT JOIN i ON i.side = k.side AND i.hid = k.id WHERE n > 1 GROUP BY 1, 2, 3, 4, 5, 6
