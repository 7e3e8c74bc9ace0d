WITH params AS (SELECT DATE '$start' AS lo, DATE '$end' AS hi),
$org_day,
hs AS (SELECT target_date, SUM(amt) AS v FROM sh GROUP BY 1),
hc AS (SELECT target_date, SUM(amt) AS v FROM ch GROUP BY 1),
days AS (SELECT CAST(d AS DATE) AS target_date
         FROM generate_series((SELECT lo FROM params), (SELECT hi FROM params), INTERVAL 1 DAY) g(d)),
pr AS (
  SELECT d.target_date,
         CAST(COALESCE(hs.v, 0) AS DECIMAL(23,3)) AS sales_amount,
         CAST(COALESCE(hc.v, 0) AS DECIMAL(23,3)) AS cost_amount
  FROM days d LEFT JOIN hs USING (target_date) LEFT JOIN hc USING (target_date)),
pd AS (
  SELECT target_date, sales_amount, cost_amount, CAST(sales_amount - cost_amount AS DECIMAL(24,3)) AS profit_amount,
         CASE WHEN sales_amount > 0 THEN CAST(sales_amount - cost_amount AS DOUBLE) / CAST(sales_amount AS DOUBLE) * 100
              ELSE 0.0 END AS profit_margin
  FROM pr),
t AS (SELECT CAST(SUM(sales_amount) AS DECIMAL(34,3)) AS total_sales, CAST(SUM(cost_amount) AS DECIMAL(34,3)) AS total_cost FROM pd)
SELECT '全社' AS company_label, '全倉庫' AS warehouse_label, DATE '$start' AS start_date, DATE '$end' AS end_date,
       total_sales, total_cost, CAST(total_sales - total_cost AS DECIMAL(35,3)) AS total_profit,
       CASE WHEN total_sales > 0 THEN CAST(total_sales - total_cost AS DOUBLE) / CAST(total_sales AS DOUBLE) * 100
            ELSE 0.0 END AS total_margin,
       (SELECT list({'target_date': target_date, 'sales_amount': sales_amount, 'cost_amount': cost_amount,
                     'profit_amount': profit_amount, 'profit_margin': profit_margin} ORDER BY target_date)
        FROM pd WHERE target_date > CAST(DATE '$end' - INTERVAL 10 DAY AS DATE)) AS latest
FROM t
