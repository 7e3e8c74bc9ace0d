WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL 364 DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series,
pts AS (
  SELECT company_id, company_name, warehouse_base_id, warehouse_name, target_date,
         CAST(target_date - (SELECT lo FROM params) AS DOUBLE) AS t,
         CAST(sales_amount AS DOUBLE) AS ys, CAST(profit_amount AS DOUBLE) AS yp
  FROM ser),
m AS (
  SELECT company_id, company_name, warehouse_base_id, warehouse_name, COUNT(*) AS n,
         regr_intercept(ys, t) AS a_s, regr_slope(ys, t) AS b_s, regr_intercept(yp, t) AS a_p, regr_slope(yp, t) AS b_p
  FROM pts GROUP BY 1, 2, 3, 4),
e AS (
  SELECT pts.company_id, pts.warehouse_base_id, dayofweek(pts.target_date) AS dow,
         AVG(pts.ys - (m.a_s + m.b_s * pts.t)) AS e_s, AVG(pts.yp - (m.a_p + m.b_p * pts.t)) AS e_p
  FROM pts JOIN m USING (company_id, warehouse_base_id) GROUP BY 1, 2, 3),
f AS (
  SELECT m.*, CAST(d AS DATE) AS target_date
  FROM m, generate_series(DATE '$as_of' + INTERVAL 1 DAY, DATE '$as_of' + INTERVAL 30 DAY, INTERVAL 1 DAY) g(d))
SELECT f.company_id, f.company_name, f.warehouse_base_id, f.warehouse_name, f.target_date,
       f.a_s + f.b_s * CAST(f.target_date - (SELECT lo FROM params) AS DOUBLE) + COALESCE(e.e_s, 0) AS forecast_sales,
       f.a_p + f.b_p * CAST(f.target_date - (SELECT lo FROM params) AS DOUBLE) + COALESCE(e.e_p, 0) AS forecast_profit,
       f.b_p AS profit_slope_per_day, CAST(f.n AS INTEGER) AS history_days
FROM f LEFT JOIN e ON e.company_id = f.company_id AND e.warehouse_base_id = f.warehouse_base_id
                  AND e.dow = dayofweek(f.target_date)
