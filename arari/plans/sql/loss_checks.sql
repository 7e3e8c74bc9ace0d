WITH params AS (SELECT DATE '$start' AS lo, DATE '$end' AS hi),
$org_day
SELECT company_id, warehouse_base_id, target_date,
       CAST(sales_amount < 0 AS BIGINT) AS negative_sales, CAST(cost_amount < 0 AS BIGINT) AS negative_costs,
       CAST(sales_amount < cost_amount AS BIGINT) AS loss_days
FROM odn WHERE sales_amount < 0 OR cost_amount < 0 OR sales_amount < cost_amount
