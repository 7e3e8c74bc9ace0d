WITH i AS (SELECT DISTINCT id, sales_daily_report_id AS hid, quantity, amount FROM sales_daily_report_items),
l AS (
  SELECT CAST(date_trunc('month', h.target_date) AS DATE) AS month, h.company_id, co.name AS company_name, h.warehouse_base_id, wb.name AS warehouse_name,
         t.id AS title_id, t.name AS title_name, CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS quantity,
         CAST(COALESCE(SUM(i.amount), 0) AS DECIMAL(23,3)) AS amount
  FROM sales_daily_reports h JOIN companies co ON co.id = h.company_id JOIN warehouse_bases wb ON wb.id = h.warehouse_base_id
  JOIN sales_account_titles t ON t.id = h.sales_account_title_id LEFT JOIN i ON i.hid = h.id
  GROUP BY ALL)
SELECT month, company_id, company_name,
       LIST({'warehouse_base_id': warehouse_base_id, 'warehouse_name': warehouse_name, 'title_id': title_id, 'title_name': title_name,
             'quantity': quantity, 'amount': amount} ORDER BY warehouse_base_id, title_id), CAST(SUM(amount) AS DECIMAL(34,3))
FROM l GROUP BY 1, 2, 3
