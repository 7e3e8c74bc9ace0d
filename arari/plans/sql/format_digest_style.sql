WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($trend_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series
SELECT company_id, warehouse_base_id, company_name || ' - ' || warehouse_name AS label,
       format('{:,}', CAST(trunc(total_profit) AS HUGEINT)) || '円' AS total_text,
       format('{:,}', CAST(trunc(max_profit) AS HUGEINT)) || '円' AS max_text,
       strftime(max_date, '%m/%d') AS max_date_text,
       format('{:,}', CAST(trunc(min_profit) AS HUGEINT)) || '円' AS min_text,
       strftime(min_date, '%m/%d') AS min_date_text
FROM stats
