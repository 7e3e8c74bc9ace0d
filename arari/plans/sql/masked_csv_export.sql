WITH params AS (SELECT DATE '$start' AS lo, DATE '$end' AS hi),
$org_day
SELECT CAST(company_id AS VARCHAR) AS company_id, 'Company-' || CAST(company_id AS VARCHAR) AS company_name,
       CAST(warehouse_base_id AS VARCHAR) AS warehouse_base_id,
       'Warehouse-' || CAST(warehouse_base_id AS VARCHAR) AS warehouse_name, strftime(target_date, '%Y-%m-%d') AS target_date,
       CAST(CAST(sign(sales_amount) * floor(abs(sales_amount) / 1000 + 0.5) * 1000 AS DECIMAL(23,0)) AS VARCHAR) AS sales_amount,
       CAST(CAST(sign(cost_amount) * floor(abs(cost_amount) / 1000 + 0.5) * 1000 AS DECIMAL(23,0)) AS VARCHAR) AS cost_amount
FROM odn
