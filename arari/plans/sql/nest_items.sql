WITH h AS (
  SELECT id, target_date, sales_account_title_id FROM sales_daily_reports
  WHERE company_id = $org_company AND warehouse_base_id = $org_warehouse
    AND target_date BETWEEN DATE '$nest_start' AND DATE '$nest_end'),
i AS (SELECT DISTINCT id, sales_daily_report_id, size, quantity, price, amount FROM sales_daily_report_items)
SELECT h.id AS header_id, h.target_date, h.sales_account_title_id AS title_id,
       COALESCE(list({'id': i.id, 'size': i.size, 'quantity': i.quantity, 'price': i.price, 'amount': i.amount}
                     ORDER BY i.id) FILTER (WHERE i.id IS NOT NULL), []) AS items,
       CAST(COALESCE(SUM(i.amount), 0) AS DECIMAL(23,3)) AS item_total
FROM h LEFT JOIN i ON i.sales_daily_report_id = h.id
GROUP BY h.id, h.target_date, h.sales_account_title_id
