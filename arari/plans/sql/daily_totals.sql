WITH i AS (SELECT DISTINCT id, sales_daily_report_id, amount FROM sales_daily_report_items),
per AS (
  SELECT h.id, h.target_date, COALESCE(SUM(i.amount), 0) AS amt
  FROM sales_daily_reports h LEFT JOIN i ON i.sales_daily_report_id = h.id
  WHERE h.target_date BETWEEN DATE '$start' AND DATE '$end'
  GROUP BY h.id, h.target_date)
SELECT target_date, CAST(SUM(amt) AS DECIMAL(23,3)) AS total_amount FROM per GROUP BY target_date
