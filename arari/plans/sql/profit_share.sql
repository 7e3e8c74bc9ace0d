WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($trend_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series
SELECT company_id, company_name, warehouse_base_id, warehouse_name, total_profit, avg_profit,
       CASE WHEN (SELECT SUM(total_profit) FROM stats) <> 0
            THEN CAST(total_profit AS DOUBLE) / CAST((SELECT SUM(total_profit) FROM stats) AS DOUBLE) END AS profit_ratio
FROM stats
