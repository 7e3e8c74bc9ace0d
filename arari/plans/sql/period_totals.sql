WITH params AS (SELECT DATE '$start' AS lo, DATE '$end' AS hi),
$org_day,
t AS (SELECT CAST(COALESCE((SELECT SUM(amt) FROM sh), 0) AS DECIMAL(34,3)) AS total_sales,
             CAST(COALESCE((SELECT SUM(amt) FROM ch), 0) AS DECIMAL(34,3)) AS total_cost)
SELECT total_sales, total_cost, CAST(total_sales - total_cost AS DECIMAL(35,3)) AS total_profit,
       CASE WHEN total_sales > 0 THEN CAST(total_sales - total_cost AS DOUBLE) / CAST(total_sales AS DOUBLE) * 100
            ELSE 0.0 END AS total_margin,
       CAST(DATE '$end' - DATE '$start' + 1 AS INTEGER) AS day_count
FROM t
