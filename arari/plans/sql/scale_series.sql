WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($trend_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series,
b AS (
  SELECT company_id, warehouse_base_id, MIN(CAST(profit_amount AS DOUBLE)) AS mn, MAX(CAST(profit_amount AS DOUBLE)) AS mx,
         COUNT(*) AS n
  FROM ser GROUP BY 1, 2),
bb AS (
  SELECT *, CASE WHEN mn <> mx THEN mn - (mx - mn) * 0.1 WHEN mn = 0 THEN -100.0 ELSE LEAST(mn * 0.9, mn * 1.1) END AS lo,
            CASE WHEN mn <> mx THEN mx + (mx - mn) * 0.1 WHEN mn = 0 THEN 100.0 ELSE GREATEST(mn * 0.9, mn * 1.1) END AS hi
  FROM b),
p AS (
  SELECT ser.company_id, ser.warehouse_base_id, ser.target_date, ser.profit_amount,
         CAST(ser.target_date - (SELECT lo FROM params) AS INTEGER) AS point_index, bb.n, bb.lo, bb.hi
  FROM ser JOIN bb USING (company_id, warehouse_base_id))
SELECT company_id, warehouse_base_id, target_date, profit_amount, point_index,
       CAST(CASE WHEN n = 1 THEN 30 ELSE floor(CAST(point_index AS DOUBLE) / (n - 1) * 59) END AS INTEGER) AS x,
       CAST(floor((hi - CAST(profit_amount AS DOUBLE)) / (hi - lo) * 14) AS INTEGER) AS y,
       CASE WHEN profit_amount > 0 THEN '●' WHEN profit_amount = 0 THEN '○' ELSE '▼' END AS sign,
       lo, hi
FROM p
