WITH i AS (SELECT DISTINCT id, sales_daily_report_id, quantity, amount FROM sales_daily_report_items),
per AS (
  SELECT h.id, h.company_id, h.warehouse_base_id, h.target_date,
         COALESCE(SUM(i.amount), 0) AS amt, COALESCE(SUM(CAST(i.quantity AS BIGINT)), 0) AS qty
  FROM sales_daily_reports h LEFT JOIN i ON i.sales_daily_report_id = h.id
  GROUP BY 1, 2, 3, 4)
SELECT company_id, warehouse_base_id, target_date, CAST(SUM(amt) AS DECIMAL(23,3)) AS amount_total,
       CAST(SUM(qty) AS BIGINT) AS quantity_total
FROM per GROUP BY 1, 2, 3
