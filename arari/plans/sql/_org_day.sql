-- Org-day rows over [params.lo, params.hi]: each side summed per key, then a full outer
-- join of the two sides and an inner join to both dimensions.
si AS (SELECT DISTINCT id, sales_daily_report_id AS hid, amount FROM sales_daily_report_items),
ci AS (SELECT DISTINCT id, cost_daily_report_id AS hid, cost_amount AS amount FROM cost_daily_report_items),
sh AS (
  SELECT h.id, h.company_id, h.warehouse_base_id, h.target_date, COALESCE(SUM(i.amount), 0) AS amt
  FROM sales_daily_reports h LEFT JOIN si i ON i.hid = h.id
  WHERE h.target_date BETWEEN (SELECT lo FROM params) AND (SELECT hi FROM params)
  GROUP BY h.id, h.company_id, h.warehouse_base_id, h.target_date),
ch AS (
  SELECT h.id, h.company_id, h.warehouse_base_id, h.target_date, COALESCE(SUM(i.amount), 0) AS amt
  FROM cost_daily_reports h LEFT JOIN ci i ON i.hid = h.id
  WHERE h.target_date BETWEEN (SELECT lo FROM params) AND (SELECT hi FROM params)
  GROUP BY h.id, h.company_id, h.warehouse_base_id, h.target_date),
s AS (SELECT company_id, warehouse_base_id, target_date, SUM(amt) AS sales FROM sh GROUP BY 1, 2, 3),
c AS (SELECT company_id, warehouse_base_id, target_date, SUM(amt) AS cost FROM ch GROUP BY 1, 2, 3),
od AS (
  SELECT COALESCE(s.company_id, c.company_id) AS company_id,
         COALESCE(s.warehouse_base_id, c.warehouse_base_id) AS warehouse_base_id,
         COALESCE(s.target_date, c.target_date) AS target_date,
         CAST(COALESCE(s.sales, 0) AS DECIMAL(23,3)) AS sales_amount,
         CAST(COALESCE(c.cost, 0) AS DECIMAL(23,3)) AS cost_amount
  FROM s FULL OUTER JOIN c
    ON s.company_id = c.company_id AND s.warehouse_base_id = c.warehouse_base_id AND s.target_date = c.target_date),
odn AS (
  SELECT od.company_id, co.name AS company_name, od.warehouse_base_id, wb.name AS warehouse_name, od.target_date,
         od.sales_amount, od.cost_amount,
         CAST(od.sales_amount - od.cost_amount AS DECIMAL(24,3)) AS profit_amount,
         CASE WHEN od.sales_amount > 0
              THEN CAST(od.sales_amount - od.cost_amount AS DOUBLE) / CAST(od.sales_amount AS DOUBLE) * 100
              ELSE 0.0 END AS profit_margin
  FROM od
  JOIN companies co ON co.id = od.company_id
  JOIN warehouse_bases wb ON wb.id = od.warehouse_base_id)
