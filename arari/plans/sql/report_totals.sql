WITH i AS (SELECT DISTINCT id, sales_daily_report_id, amount FROM sales_daily_report_items)
SELECT h.id AS header_id, CAST(COALESCE(SUM(i.amount), 0) AS DECIMAL(23,3)) AS total_amount,
       CAST(COUNT(i.id) AS BIGINT) AS item_count
FROM sales_daily_reports h LEFT JOIN i ON i.sales_daily_report_id = h.id
GROUP BY h.id
