WITH h AS (
  SELECT 'sales' AS side, id, company_id AS c, warehouse_base_id AS w, target_date AS d, created_at FROM sales_daily_reports
  UNION ALL SELECT 'cost', id, company_id, warehouse_base_id, target_date, created_at FROM cost_daily_reports),
i AS (
  SELECT DISTINCT 'sales' AS side, id, sales_daily_report_id AS hid, amount, created_at FROM sales_daily_report_items
  UNION ALL SELECT DISTINCT 'cost', id, cost_daily_report_id, cost_amount, created_at FROM cost_daily_report_items),
now AS (
  SELECT c, w, d, COALESCE(SUM(amount) FILTER (h.side = 'sales'), 0) AS s, COALESCE(SUM(amount) FILTER (h.side = 'cost'), 0) AS k
  FROM h LEFT JOIN i ON i.side = h.side AND i.hid = h.id GROUP BY 1, 2, 3),
old AS (
  SELECT c, w, d, COALESCE(SUM(amount) FILTER (h.side = 'sales'), 0) AS s, COALESCE(SUM(amount) FILTER (h.side = 'cost'), 0) AS k
  FROM h LEFT JOIN i ON i.side = h.side AND i.hid = h.id AND i.created_at <= TIMESTAMP '2024-07-01'
  WHERE h.created_at <= TIMESTAMP '2024-07-01' GROUP BY 1, 2, 3)
SELECT now.c, now.w, now.d, CAST(old.s AS DECIMAL(23,3)), CAST(old.k AS DECIMAL(23,3)), CAST(now.s AS DECIMAL(23,3)), CAST(now.k AS DECIMAL(23,3)),
       CAST(now.s - now.k - COALESCE(old.s - old.k, 0) AS DECIMAL(25,3))
FROM now LEFT JOIN old USING (c, w, d) WHERE old.s IS NULL OR old.s <> now.s OR old.k <> now.k
