-- New headers: one per distinct key of the in-range lines (no null measure, size within the limit);
-- ids continue after the largest existing id, following the first original header of each key.
WITH inside AS (
  SELECT * FROM sales_daily_reports WHERE target_date BETWEEN DATE '$change_start' AND DATE '$change_end'),
lines AS (SELECT DISTINCT id, sales_daily_report_id AS hid, size, quantity, price, amount FROM sales_daily_report_items),
bl AS (
  SELECT l.*, x.company_id, x.warehouse_base_id, x.target_date, x.sales_account_title_id
  FROM lines l JOIN inside x ON x.id = l.hid
  WHERE l.quantity IS NOT NULL AND l.price IS NOT NULL AND l.amount IS NOT NULL
    AND NOT COALESCE(length(l.size) > 16, FALSE)),
keyed AS (
  SELECT company_id, warehouse_base_id, target_date, sales_account_title_id, MIN(hid) AS first_header,
         COUNT(*) AS item_count, SUM(CAST(quantity AS BIGINT)) AS q, SUM(amount) AS a
  FROM bl GROUP BY 1, 2, 3, 4)
SELECT company_id, warehouse_base_id, target_date, sales_account_title_id,
       CAST((SELECT MAX(id) FROM sales_daily_reports) + 1 + first_header - (SELECT MIN(id) FROM inside) AS BIGINT) AS header_id,
       CAST(item_count AS BIGINT) AS item_count, CAST(COALESCE(q, 0) AS BIGINT) AS quantity_total,
       CAST(COALESCE(a, 0) AS DECIMAL(23,3)) AS amount_total
FROM keyed
