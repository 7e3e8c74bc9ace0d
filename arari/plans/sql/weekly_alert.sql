WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL 6 DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series,
pc_rows AS (
  SELECT company_id, warehouse_base_id, target_date, profit_amount,
         target_date >= CAST(DATE '$as_of' - INTERVAL 6 DAY AS DATE) AS cur
  FROM (WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL 13 DAY AS DATE) AS lo, DATE '$as_of' AS hi),
        $org_day
        SELECT * FROM odn)),
m AS (
  SELECT (SELECT CASE WHEN COUNT(DISTINCT (company_id, warehouse_base_id)) > 0
                 THEN CAST(SUM(profit_amount) AS DOUBLE) / (COUNT(DISTINCT (company_id, warehouse_base_id)) * 7) END
          FROM pc_rows WHERE cur) AS current_avg,
         (SELECT CASE WHEN COUNT(DISTINCT (company_id, warehouse_base_id)) > 0
                 THEN CAST(SUM(profit_amount) AS DOUBLE) / (COUNT(DISTINCT (company_id, warehouse_base_id)) * 7) END
          FROM pc_rows WHERE NOT cur) AS prior_avg),
r AS (SELECT current_avg, prior_avg,
             CASE WHEN prior_avg <> 0 THEN (current_avg - prior_avg) / prior_avg * 100 END AS change_rate FROM m),
ov AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS org_count, CAST(COALESCE(SUM(total_profit), 0) AS DECIMAL(38,3)) AS total_profit,
         CAST(MIN(min_profit) AS DECIMAL(24,3)) AS worst_profit,
         CAST(SUM(total_profit) AS DOUBLE) / (COUNT(*) * 7) AS avg_profit
  FROM stats)
SELECT r.current_avg, r.prior_avg, r.change_rate,
       CASE WHEN r.change_rate IS NULL THEN 'データ不足' WHEN r.change_rate > 0 THEN '改善'
            WHEN r.change_rate < -5 THEN '悪化' ELSE '横ばい' END AS trend,
       ov.org_count, ov.total_profit, ov.worst_profit,
       CASE WHEN ov.org_count = 0 THEN 'NO_DATA' WHEN ov.avg_profit < 5000 THEN 'CRITICAL'
            WHEN ov.avg_profit < 15000 THEN 'WARNING' WHEN ov.worst_profit < 10000 THEN 'INFO' ELSE 'NORMAL' END AS level
FROM r, ov
