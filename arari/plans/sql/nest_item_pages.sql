WITH i AS (SELECT DISTINCT id, sales_daily_report_id AS header_id, size, quantity, price, amount FROM sales_daily_report_items),
p AS (
  SELECT header_id, id // 1000 AS page, sum(amount) AS total,
         list({'id': id, 'size': size, 'quantity': quantity, 'price': price, 'amount': amount} ORDER BY id) AS items
  FROM i GROUP BY ALL
)
SELECT h.id AS header_id, h.target_date, h.sales_account_title_id AS title_id, p.page, coalesce(p.items, []) AS items,
       coalesce(p.total, 0) AS page_total
FROM sales_daily_reports h LEFT JOIN p ON p.header_id = h.id
WHERE h.company_id = $org_company AND h.warehouse_base_id = $org_warehouse
  AND h.target_date BETWEEN DATE '$nest_start' AND DATE '$nest_end'
