WITH st AS (SELECT id FROM sales_account_titles WHERE lower(code) = lower('$title')),
ct AS (SELECT id FROM cost_account_titles WHERE lower(code) = lower('$title')),
si AS (SELECT DISTINCT id, sales_daily_report_id AS hid, quantity, amount FROM sales_daily_report_items),
ci AS (SELECT DISTINCT id, cost_daily_report_id AS hid, quantity, cost_amount AS amount FROM cost_daily_report_items),
sh AS (
  SELECT h.id, h.company_id, h.warehouse_base_id, h.target_date,
         COALESCE(SUM(i.amount), 0) AS amt, COALESCE(SUM(CAST(i.quantity AS BIGINT)), 0) AS qty
  FROM sales_daily_reports h LEFT JOIN si i ON i.hid = h.id
  WHERE h.sales_account_title_id IN (SELECT id FROM st)
  GROUP BY 1, 2, 3, 4),
ch AS (
  SELECT h.id, h.company_id, h.warehouse_base_id, h.target_date,
         COALESCE(SUM(i.amount), 0) AS amt, COALESCE(SUM(CAST(i.quantity AS BIGINT)), 0) AS qty
  FROM cost_daily_reports h LEFT JOIN ci i ON i.hid = h.id
  WHERE h.cost_account_title_id IN (SELECT id FROM ct)
  GROUP BY 1, 2, 3, 4),
s AS (SELECT company_id, warehouse_base_id, target_date, SUM(amt) AS a, SUM(qty) AS q FROM sh GROUP BY 1, 2, 3),
c AS (SELECT company_id, warehouse_base_id, target_date, SUM(amt) AS a, SUM(qty) AS q FROM ch GROUP BY 1, 2, 3),
j AS (
  SELECT COALESCE(s.company_id, c.company_id) AS company_id,
         COALESCE(s.warehouse_base_id, c.warehouse_base_id) AS warehouse_base_id,
         COALESCE(s.target_date, c.target_date) AS target_date,
         CAST(COALESCE(s.a, 0) AS DECIMAL(23,3)) AS sales_amount, CAST(COALESCE(c.a, 0) AS DECIMAL(23,3)) AS cost_amount,
         CAST(COALESCE(s.q, 0) AS BIGINT) AS sales_quantity, CAST(COALESCE(c.q, 0) AS BIGINT) AS cost_quantity
  FROM s FULL OUTER JOIN c
    ON s.company_id = c.company_id AND s.warehouse_base_id = c.warehouse_base_id AND s.target_date = c.target_date),
tr AS (
SELECT j.target_date, j.company_id, co.name AS company_name, j.warehouse_base_id, wb.name AS warehouse_name,
       j.sales_amount, j.cost_amount, CAST(j.sales_amount - j.cost_amount AS DECIMAL(24,3)) AS profit_amount,
       CASE WHEN j.sales_amount > 0 THEN CAST(j.sales_amount - j.cost_amount AS DOUBLE) / CAST(j.sales_amount AS DOUBLE) * 100
            ELSE 0.0 END AS profit_margin,
       j.sales_quantity, j.cost_quantity
FROM j JOIN companies co ON co.id = j.company_id JOIN warehouse_bases wb ON wb.id = j.warehouse_base_id)
SELECT target_date, company_id, warehouse_base_id,
       CASE WHEN length(company_name) <= 15 THEN company_name ELSE substring(company_name, 1, 12) || '...' END AS company_text,
       CASE WHEN length(warehouse_name) <= 10 THEN warehouse_name ELSE substring(warehouse_name, 1, 7) || '...' END AS warehouse_text,
       '¥' || format('{:,}', CAST(round_even(sales_amount, 0) AS HUGEINT)) AS sales_text,
       '¥' || format('{:,}', CAST(round_even(cost_amount, 0) AS HUGEINT)) AS cost_text,
       '¥' || format('{:,}', CAST(round_even(profit_amount, 0) AS HUGEINT)) AS profit_text,
       CASE WHEN sales_amount <= 0 THEN 'N/A' ELSE printf('%.1f', round_even(profit_margin, 1) + 0.0) || '%' END AS margin_text
FROM tr
