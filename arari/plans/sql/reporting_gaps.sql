-- Every missing day after an organisation's first report day, from a calendar, gathered into runs.
WITH d AS (
  SELECT company_id, warehouse_base_id, target_date AS day FROM sales_daily_reports WHERE target_date BETWEEN DATE '$start' AND DATE '$end'
  UNION SELECT company_id, warehouse_base_id, target_date FROM cost_daily_reports WHERE target_date BETWEEN DATE '$start' AND DATE '$end'),
o AS (SELECT company_id, warehouse_base_id, MIN(day) AS lo, MAX(day) AS hi FROM d GROUP BY 1, 2),
missing AS (
  SELECT o.company_id, o.warehouse_base_id, o.hi, CAST(c.day AS DATE) AS day
  FROM o JOIN generate_series(TIMESTAMP '$start', TIMESTAMP '$end', INTERVAL 1 DAY) c(day) ON c.day > o.lo
  ANTI JOIN d ON d.company_id = o.company_id AND d.warehouse_base_id = o.warehouse_base_id AND d.day = c.day),
runs AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY company_id, warehouse_base_id ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT r.company_id, co.name, r.warehouse_base_id, wb.name, MIN(day), MAX(day), CAST(COUNT(*) AS INTEGER), MIN(day) > MAX(hi)
FROM runs r JOIN companies co ON co.id = r.company_id JOIN warehouse_bases wb ON wb.id = r.warehouse_base_id
GROUP BY r.company_id, co.name, r.warehouse_base_id, wb.name, run HAVING COUNT(*) >= 7
