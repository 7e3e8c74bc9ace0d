WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($trend_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series
SELECT company_id, company_name, warehouse_base_id, warehouse_name, target_date, sales_amount, cost_amount,
       profit_amount, profit_margin
FROM ser ORDER BY company_name, warehouse_name, company_id, warehouse_base_id, target_date
