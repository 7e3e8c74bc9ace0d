WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL 13 DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
wk AS (SELECT *, target_date >= CAST(DATE '$as_of' - INTERVAL 6 DAY AS DATE) AS cur FROM odn),
m AS (
  SELECT (SELECT CASE WHEN COUNT(DISTINCT (company_id, warehouse_base_id)) > 0
                 THEN CAST(SUM(profit_amount) AS DOUBLE) / (COUNT(DISTINCT (company_id, warehouse_base_id)) * 7) END
          FROM wk WHERE cur) AS current_avg,
         (SELECT CASE WHEN COUNT(DISTINCT (company_id, warehouse_base_id)) > 0
                 THEN CAST(SUM(profit_amount) AS DOUBLE) / (COUNT(DISTINCT (company_id, warehouse_base_id)) * 7) END
          FROM wk WHERE NOT cur) AS prior_avg),
r AS (SELECT current_avg, prior_avg,
             CASE WHEN prior_avg <> 0 THEN (current_avg - prior_avg) / prior_avg * 100 END AS change_rate FROM m)
SELECT current_avg, prior_avg, change_rate,
       CASE WHEN change_rate IS NULL THEN 'データ不足' WHEN change_rate > 0 THEN '改善'
            WHEN change_rate < -5 THEN '悪化' ELSE '横ばい' END AS trend
FROM r
