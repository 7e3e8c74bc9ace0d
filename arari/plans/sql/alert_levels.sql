WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($alert_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series,
ov AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS org_count, CAST(SUM(total_profit) AS DECIMAL(38,3)) AS total_profit,
         CAST(SUM(total_profit) AS DOUBLE) / (COUNT(*) * ANY_VALUE(days_count)) AS avg_profit
  FROM stats HAVING COUNT(*) > 0),
best AS (SELECT * FROM stats ORDER BY max_profit DESC, company_name, warehouse_name, company_id, warehouse_base_id LIMIT 1),
worst AS (SELECT * FROM stats ORDER BY min_profit, company_name, warehouse_name, company_id, warehouse_base_id LIMIT 1),
lv AS (
  SELECT 'organisation' AS scope, company_id, warehouse_base_id, avg_profit, min_profit FROM stats
  UNION ALL
  SELECT 'overall', NULL, NULL, ov.avg_profit, worst.min_profit FROM ov, worst)
SELECT scope, CAST(company_id AS BIGINT) AS company_id, CAST(warehouse_base_id AS BIGINT) AS warehouse_base_id, avg_profit,
       CAST(min_profit AS DECIMAL(24,3)) AS min_profit,
       CASE WHEN avg_profit < 5000 THEN 'CRITICAL' WHEN avg_profit < 15000 THEN 'WARNING'
            WHEN min_profit < 10000 THEN 'INFO' ELSE 'NORMAL' END AS level
FROM lv
