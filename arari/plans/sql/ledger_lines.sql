WITH i AS (SELECT DISTINCT id, sales_daily_report_id, size, quantity, price, amount FROM sales_daily_report_items)
SELECT h.id AS header_id, h.company_id, h.warehouse_base_id, h.target_date, h.sales_account_title_id AS title_id,
       i.id AS item_id, i.size, i.quantity, i.price, i.amount
FROM sales_daily_reports h LEFT JOIN i ON i.sales_daily_report_id = h.id
