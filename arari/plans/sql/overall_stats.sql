WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($trend_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series,
ov AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS org_count, CAST(SUM(total_profit) AS DECIMAL(38,3)) AS total_profit,
         CAST(SUM(total_profit) AS DOUBLE) / (COUNT(*) * ANY_VALUE(days_count)) AS avg_profit
  FROM stats HAVING COUNT(*) > 0),
best AS (SELECT * FROM stats ORDER BY max_profit DESC, company_name, warehouse_name, company_id, warehouse_base_id LIMIT 1),
worst AS (SELECT * FROM stats ORDER BY min_profit, company_name, warehouse_name, company_id, warehouse_base_id LIMIT 1)
SELECT ov.org_count, ov.total_profit, ov.avg_profit,
       best.max_profit AS best_profit, best.max_date AS best_date, best.company_id AS best_company_id,
       best.warehouse_base_id AS best_warehouse_base_id,
       worst.min_profit AS worst_profit, worst.min_date AS worst_date, worst.company_id AS worst_company_id,
       worst.warehouse_base_id AS worst_warehouse_base_id
FROM ov, best, worst
