WITH params AS (SELECT DATE '$start' AS lo, DATE '$end' AS hi),
$org_day
SELECT company_id, 'Company-' || CAST(company_id AS VARCHAR) AS company_name,
       warehouse_base_id, 'Warehouse-' || CAST(warehouse_base_id AS VARCHAR) AS warehouse_name, target_date,
       CAST(sign(sales_amount) * floor(abs(sales_amount) / 1000 + 0.5) * 1000 AS DECIMAL(23,0)) AS sales_amount,
       CAST(sign(cost_amount) * floor(abs(cost_amount) / 1000 + 0.5) * 1000 AS DECIMAL(23,0)) AS cost_amount
FROM odn
