WITH params AS (SELECT CAST(DATE '$start' - INTERVAL 30 DAY AS DATE) AS lo, DATE '$end' AS hi),
$org_day,
scored AS (
  SELECT company_id, company_name, warehouse_base_id, warehouse_name, target_date, profit_amount,
         AVG(CAST(profit_amount AS DOUBLE)) OVER w AS baseline_mean,
         STDDEV_SAMP(CAST(profit_amount AS DOUBLE)) OVER w AS baseline_stddev,
         CAST(COUNT(profit_amount) OVER w AS INTEGER) AS baseline_days
  FROM odn
  WINDOW w AS (PARTITION BY company_id, company_name, warehouse_base_id, warehouse_name
               ORDER BY target_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
z AS (
  SELECT *, (CAST(profit_amount AS DOUBLE) - baseline_mean) / baseline_stddev AS z_score
  FROM scored WHERE target_date >= DATE '$start' AND baseline_days >= 7 AND baseline_stddev > 0)
SELECT *, CASE WHEN z_score > 0 THEN 'high' ELSE 'low' END AS direction FROM z WHERE abs(z_score) >= 3
