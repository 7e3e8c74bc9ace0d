WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($trend_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, company_id, warehouse_base_id) AS INTEGER) AS rank,
       company_id, company_name, warehouse_base_id, warehouse_name, total_profit
FROM stats ORDER BY total_profit DESC, company_id, warehouse_base_id LIMIT 3
