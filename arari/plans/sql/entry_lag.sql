WITH h AS (
  SELECT 'sales' AS side, target_date, created_at FROM sales_daily_reports
  UNION ALL SELECT 'cost', target_date, created_at FROM cost_daily_reports),
l AS (
  SELECT side, target_date, date_diff('day', target_date, CAST(created_at AS DATE)) AS lag
  FROM h WHERE target_date BETWEEN DATE '$start' AND DATE '$end')
SELECT side, target_date, CAST(COUNT(*) AS BIGINT) AS headers,
       CAST(SUM(CASE WHEN lag > 1 THEN 1 ELSE 0 END) AS BIGINT) AS late_headers,
       AVG(lag) AS avg_lag_days, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY side, target_date ORDER BY side, target_date
