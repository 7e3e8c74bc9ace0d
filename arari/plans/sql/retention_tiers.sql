WITH b AS (
  SELECT DATE '$as_of' - INTERVAL 1 YEAR AS y1, DATE '$as_of' - INTERVAL 5 YEAR AS y5, DATE '$as_of' - INTERVAL 7 YEAR AS y7),
h AS (
  SELECT 'sales_daily_reports' AS table_name, target_date FROM sales_daily_reports
  UNION ALL SELECT 'cost_daily_reports', target_date FROM cost_daily_reports)
SELECT table_name,
       CASE WHEN target_date > (SELECT y1 FROM b) THEN 'active' WHEN target_date > (SELECT y5 FROM b) THEN 'archive'
            WHEN target_date > (SELECT y7 FROM b) THEN 'backup' ELSE 'beyond' END AS tier,
       CAST(COUNT(*) AS BIGINT) AS header_count
FROM h GROUP BY 1, 2
