WITH params AS (SELECT DATE '$start' AS lo, DATE '$end' AS hi),
$org_day,
per AS (
  SELECT company_id, company_name, FALSE AS is_total,
         CAST(SUM(sales_amount) AS DECIMAL(34,3)) AS total_sales, CAST(SUM(cost_amount) AS DECIMAL(34,3)) AS total_cost,
         CAST(SUM(profit_amount) AS DECIMAL(34,3)) AS total_profit, CAST(COUNT(*) AS BIGINT) AS row_count
  FROM odn GROUP BY company_id, company_name),
tot AS (
  SELECT CAST(NULL AS BIGINT) AS company_id, CAST(NULL AS VARCHAR) AS company_name, TRUE AS is_total,
         CAST(SUM(sales_amount) AS DECIMAL(34,3)), CAST(SUM(cost_amount) AS DECIMAL(34,3)),
         CAST(SUM(profit_amount) AS DECIMAL(34,3)), CAST(COUNT(*) AS BIGINT)
  FROM odn HAVING COUNT(*) > 0),
u AS (SELECT * FROM per UNION ALL SELECT * FROM tot)
SELECT company_id, company_name, is_total, total_sales, total_cost, total_profit,
       CASE WHEN total_sales > 0 THEN CAST(total_profit AS DOUBLE) / CAST(total_sales AS DOUBLE) * 100 ELSE 0.0 END AS total_margin,
       row_count
FROM u
