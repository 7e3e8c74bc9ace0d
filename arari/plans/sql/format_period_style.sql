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
m AS (
  SELECT target_date, sales_amount, cost_amount, sales_amount - cost_amount AS profit_amount,
         CASE WHEN sales_amount > 0 THEN CAST(sales_amount - cost_amount AS DOUBLE) / CAST(sales_amount AS DOUBLE) * 100
              ELSE 0.0 END AS profit_margin
  FROM pr)
SELECT target_date,
       strftime(target_date, '%Y-%m-%d') AS date_text,
       '¥' || format('{:,}', CAST(trunc(sales_amount) AS HUGEINT)) AS sales_text,
       '¥' || format('{:,}', CAST(trunc(cost_amount) AS HUGEINT)) AS cost_text,
       '¥' || format('{:,}', CAST(trunc(profit_amount) AS HUGEINT)) AS profit_text,
       printf('%.2f', round_even(profit_margin, 2) + 0.0) || '%' AS margin_text
FROM m ORDER BY target_date
