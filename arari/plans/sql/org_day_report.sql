WITH params AS (SELECT DATE '$start' AS lo, DATE '$end' AS hi),
$org_day
SELECT * FROM odn ORDER BY company_name, warehouse_name, target_date, company_id, warehouse_base_id
