-- Literal legacy semantics: every in-range sales line of an organisation meets every
-- in-range cost line of that organisation (headers without lines count as one line).
WITH si AS (SELECT DISTINCT id, sales_daily_report_id AS hid, amount FROM sales_daily_report_items),
ci AS (SELECT DISTINCT id, cost_daily_report_id AS hid, cost_amount AS amount FROM cost_daily_report_items),
sl AS (SELECT h.company_id, h.warehouse_base_id, h.target_date, COALESCE(i.amount, 0) AS amount
       FROM sales_daily_reports h LEFT JOIN si i ON i.hid = h.id
       WHERE h.target_date BETWEEN DATE '$start' AND DATE '$end'),
cl AS (SELECT h.company_id, h.warehouse_base_id, h.target_date, COALESCE(i.amount, 0) AS amount
       FROM cost_daily_reports h LEFT JOIN ci i ON i.hid = h.id
       WHERE h.target_date BETWEEN DATE '$start' AND DATE '$end'),
sorgs AS (SELECT DISTINCT company_id, warehouse_base_id FROM sl),
sd AS (SELECT company_id, warehouse_base_id, target_date, SUM(amount) AS s, COUNT(*) AS n FROM sl GROUP BY 1, 2, 3),
co AS (SELECT company_id, warehouse_base_id, SUM(amount) AS k, COUNT(*) AS m FROM cl GROUP BY 1, 2),
with_sales AS (
  SELECT sd.company_id, sd.warehouse_base_id, sd.target_date,
         CAST(sd.s * GREATEST(COALESCE(co.m, 0), 1) AS DECIMAL(23,3)) AS sales_amount,
         CAST(COALESCE(co.k, 0) * sd.n AS DECIMAL(23,3)) AS cost_amount
  FROM sd LEFT JOIN co USING (company_id, warehouse_base_id)),
cost_only AS (
  SELECT company_id, warehouse_base_id, target_date, CAST(0 AS DECIMAL(23,3)) AS sales_amount,
         CAST(SUM(amount) AS DECIMAL(23,3)) AS cost_amount
  FROM cl WHERE (company_id, warehouse_base_id) NOT IN (SELECT (company_id, warehouse_base_id) FROM sorgs)
  GROUP BY 1, 2, 3),
r AS (SELECT * FROM with_sales UNION ALL SELECT * FROM cost_only)
SELECT r.company_id, c.name AS company_name, r.warehouse_base_id, w.name AS warehouse_name, r.target_date,
       r.sales_amount, r.cost_amount, CAST(r.sales_amount - r.cost_amount AS DECIMAL(24,3)) AS profit_amount,
       CASE WHEN r.sales_amount > 0 THEN CAST(r.sales_amount - r.cost_amount AS DOUBLE) / CAST(r.sales_amount AS DOUBLE) * 100
            ELSE 0.0 END AS profit_margin
FROM r JOIN companies c ON c.id = r.company_id JOIN warehouse_bases w ON w.id = r.warehouse_base_id
