WITH h AS (
  SELECT 'sales' AS side, id, company_id, warehouse_base_id, sales_account_title_id AS title_id, year(target_date) AS y FROM sales_daily_reports
  UNION ALL SELECT 'cost', id, company_id, warehouse_base_id, cost_account_title_id, year(target_date) FROM cost_daily_reports),
i AS (
  SELECT DISTINCT 'sales' AS side, id, sales_daily_report_id AS hid, quantity, amount FROM sales_daily_report_items
  UNION ALL SELECT DISTINCT 'cost', id, cost_daily_report_id, quantity, cost_amount FROM cost_daily_report_items),
g AS (
  SELECT h.side, company_id, warehouse_base_id, title_id,
         COALESCE(SUM(amount) FILTER (y = 2023), 0) AS ba, COALESCE(SUM(amount) FILTER (y = 2024), 0) AS a,
         COALESCE(SUM(quantity) FILTER (y = 2023), 0) AS bq, COALESCE(SUM(quantity) FILTER (y = 2024), 0) AS q
  FROM h LEFT JOIN i ON i.side = h.side AND i.hid = h.id WHERE y IN (2023, 2024) GROUP BY 1, 2, 3, 4),
v AS (SELECT *, CASE WHEN q > 0 AND bq > 0 THEN CAST(ba AS DOUBLE) * CAST(q - bq AS DOUBLE) / CAST(bq AS DOUBLE) ELSE CAST(a - ba AS DOUBLE) END AS volume FROM g)
SELECT side, company_id, warehouse_base_id, title_id, CAST(ba AS DECIMAL(23,3)), CAST(a AS DECIMAL(23,3)), CAST(bq AS BIGINT), CAST(q AS BIGINT),
       CASE side WHEN 'cost' THEN -volume ELSE volume END,
       CASE side WHEN 'cost' THEN -1 ELSE 1 END * (CAST(a - ba AS DOUBLE) - volume)
FROM v
