WITH params AS (SELECT DATE '0001-01-01' AS lo, DATE '9999-12-31' AS hi),
$org_day
SELECT * FROM odn
