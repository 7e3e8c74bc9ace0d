WITH params AS (SELECT DATE '$start' AS lo, DATE '$end' AS hi),
$org_day,
m AS (
  SELECT company_id, company_name, warehouse_base_id, warehouse_name, CAST(date_trunc('month', target_date) AS DATE) AS month,
         CAST(SUM(sales_amount) AS DECIMAL(34,3)) AS sales_amount, CAST(SUM(cost_amount) AS DECIMAL(34,3)) AS cost_amount,
         CAST(COUNT(*) AS INTEGER) AS active_days
  FROM odn GROUP BY 1, 2, 3, 4, 5)
SELECT company_id, company_name, warehouse_base_id, warehouse_name, month, sales_amount, cost_amount,
       CAST(sales_amount - cost_amount AS DECIMAL(35,3)) AS profit_amount,
       CASE WHEN sales_amount > 0 THEN CAST(sales_amount - cost_amount AS DOUBLE) / CAST(sales_amount AS DOUBLE) * 100
            ELSE 0.0 END AS profit_margin,
       active_days
FROM m ORDER BY company_name, warehouse_name, month, company_id, warehouse_base_id
