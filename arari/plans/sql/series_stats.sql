WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($trend_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series
SELECT * FROM stats
