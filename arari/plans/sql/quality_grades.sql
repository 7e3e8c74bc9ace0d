WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL 29 DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series,
lag AS (
  SELECT (epoch_us(TIMESTAMP '$now') - epoch_us(MAX(created_at))) / 3.6e9 AS v
  FROM (SELECT created_at FROM sales_daily_reports UNION ALL SELECT created_at FROM cost_daily_reports)),
missing AS (SELECT CASE WHEN COUNT(*) > 0 THEN SUM(CASE WHEN filled THEN 1 ELSE 0 END) * 100.0 / COUNT(*) END AS v FROM ser),
items AS (
  SELECT DISTINCT 's' AS t, id, amount FROM sales_daily_report_items
  UNION ALL SELECT DISTINCT 'c', id, cost_amount FROM cost_daily_report_items),
outliers AS (
  SELECT CASE WHEN COUNT(DISTINCT (t, id)) > 0
         THEN COUNT(DISTINCT CASE WHEN amount > 1000000 OR amount < 0 THEN (t, id) END) * 100.0 / COUNT(DISTINCT (t, id)) END AS v
  FROM items),
keys AS (
  SELECT COUNT(*) AS n FROM sales_daily_reports GROUP BY company_id, warehouse_base_id, target_date, sales_account_title_id
  UNION ALL
  SELECT COUNT(*) FROM cost_daily_reports GROUP BY company_id, warehouse_base_id, target_date, cost_account_title_id),
dups AS (SELECT CASE WHEN SUM(n) > 0 THEN SUM(CASE WHEN n > 1 THEN n ELSE 0 END) * 100.0 / SUM(n) END AS v FROM keys),
m AS (
  SELECT 'lag' AS metric, CAST(v AS DOUBLE) AS value, 2.0 AS w, 6.0 AS e FROM lag
  UNION ALL SELECT 'missing', CAST(v AS DOUBLE), 5.0, 10.0 FROM missing
  UNION ALL SELECT 'outliers', CAST(v AS DOUBLE), 1.0, 5.0 FROM outliers
  UNION ALL SELECT 'duplicates', CAST(v AS DOUBLE), 0.1, 1.0 FROM dups)
SELECT metric, value,
       CASE WHEN value IS NULL THEN 'ok' WHEN value >= e THEN 'error' WHEN value >= w THEN 'warning' ELSE 'ok' END AS grade
FROM m
