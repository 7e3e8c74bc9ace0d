WITH params AS (SELECT CAST(DATE '$as_of' - INTERVAL ($trend_days - 1) DAY AS DATE) AS lo, DATE '$as_of' AS hi),
$org_day,
$series,
ov AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS org_count, CAST(SUM(total_profit) AS DECIMAL(38,3)) AS total_profit,
         CAST(SUM(total_profit) AS DOUBLE) / (COUNT(*) * ANY_VALUE(days_count)) AS avg_profit
  FROM stats HAVING COUNT(*) > 0),
best AS (SELECT * FROM stats ORDER BY max_profit DESC, company_name, warehouse_name, company_id, warehouse_base_id LIMIT 1),
worst AS (SELECT * FROM stats ORDER BY min_profit, company_name, warehouse_name, company_id, warehouse_base_id LIMIT 1),
top3 AS (
  SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, company_id, warehouse_base_id) AS INTEGER) AS rank,
         company_id, company_name, warehouse_base_id, warehouse_name, total_profit
  FROM stats ORDER BY total_profit DESC, company_id, warehouse_base_id LIMIT 3)
SELECT (SELECT lo FROM params) AS start_date, (SELECT hi FROM params) AS end_date,
       ov.org_count, ov.total_profit, ov.avg_profit,
       best.max_profit AS best_profit, best.max_date AS best_date, best.company_name || ' - ' || best.warehouse_name AS best_label,
       worst.min_profit AS worst_profit, worst.min_date AS worst_date,
       worst.company_name || ' - ' || worst.warehouse_name AS worst_label,
       CASE WHEN ov.org_count >= 2 THEN
         (SELECT list({'rank': rank, 'company_id': company_id, 'company_name': company_name,
                       'warehouse_base_id': warehouse_base_id, 'warehouse_name': warehouse_name,
                       'total_profit': total_profit} ORDER BY rank) FROM top3)
       ELSE [] END AS top
FROM ov, best, worst
