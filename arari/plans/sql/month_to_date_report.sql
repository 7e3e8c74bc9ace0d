WITH params AS (SELECT CAST(date_trunc('month', DATE '$as_of') AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day
SELECT * FROM odn ORDER BY company_name, warehouse_name, target_date, company_id, warehouse_base_id
