-- Each line in the first month, from its own on, that was open at its entry, found by trying the months in turn.
WITH l AS (
  SELECT DISTINCT 'sales' AS side, i.id, h.company_id, h.warehouse_base_id, h.target_date, i.amount, GREATEST(i.created_at, h.created_at) AS entered
  FROM sales_daily_report_items i JOIN sales_daily_reports h ON h.id = i.sales_daily_report_id
  UNION ALL
  SELECT DISTINCT 'cost', i.id, h.company_id, h.warehouse_base_id, h.target_date, i.cost_amount, GREATEST(i.created_at, h.created_at)
  FROM cost_daily_report_items i JOIN cost_daily_reports h ON h.id = i.cost_daily_report_id),
m AS (SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH + INTERVAL 10 DAY AS closes
      FROM generate_series(TIMESTAMP '1980-01-01', TIMESTAMP '2060-12-01', INTERVAL 1 MONTH) s(m)),
e AS (SELECT entered, target_date, MIN(month) AS month FROM (SELECT DISTINCT entered, target_date FROM l) x
      JOIN m ON m.month >= date_trunc('month', x.target_date) AND m.closes > x.entered GROUP BY 1, 2),
b AS (SELECT l.*, e.month, e.month > date_trunc('month', l.target_date) AS late FROM l JOIN e USING (entered, target_date))
SELECT month, company_id, warehouse_base_id, CAST(COALESCE(SUM(amount) FILTER (side = 'sales'), 0) AS DECIMAL(23,3)) AS s,
       CAST(COALESCE(SUM(amount) FILTER (side = 'cost'), 0) AS DECIMAL(23,3)) AS c, CAST(s - c AS DECIMAL(24,3)),
       CAST(COALESCE(SUM(amount) FILTER (side = 'sales' AND late), 0) AS DECIMAL(23,3)),
       CAST(COALESCE(SUM(amount) FILTER (side = 'cost' AND late), 0) AS DECIMAL(23,3))
FROM b GROUP BY 1, 2, 3
