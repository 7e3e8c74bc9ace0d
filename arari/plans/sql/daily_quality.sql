WITH k AS (
  SELECT company_id, warehouse_base_id, target_date, MAX(s) AS has_sales, MAX(c) AS has_cost FROM (
    SELECT company_id, warehouse_base_id, target_date, 1 AS s, 0 AS c FROM sales_daily_reports
    UNION ALL SELECT company_id, warehouse_base_id, target_date, 0, 1 FROM cost_daily_reports)
  WHERE target_date >= CAST(DATE '$quality_as_of' - INTERVAL 7 DAY AS DATE)
  GROUP BY 1, 2, 3)
SELECT target_date, CAST(COUNT(*) AS BIGINT) AS total_records,
       CAST(COUNT(DISTINCT company_id) AS BIGINT) AS unique_companies,
       CAST(COUNT(DISTINCT warehouse_base_id) AS BIGINT) AS unique_warehouses,
       CAST(SUM(1 - has_sales) AS BIGINT) AS null_sales, CAST(SUM(1 - has_cost) AS BIGINT) AS null_costs
FROM k GROUP BY target_date ORDER BY target_date DESC
