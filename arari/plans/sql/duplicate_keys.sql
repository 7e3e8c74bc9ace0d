SELECT 'sales' AS side, company_id, warehouse_base_id, target_date, sales_account_title_id AS title_id,
       CAST(COUNT(*) AS BIGINT) AS header_count, MIN(id) AS min_id, MAX(id) AS max_id
FROM sales_daily_reports GROUP BY 2, 3, 4, 5 HAVING COUNT(*) > 1
UNION ALL
SELECT 'cost', company_id, warehouse_base_id, target_date, cost_account_title_id,
       CAST(COUNT(*) AS BIGINT), MIN(id), MAX(id)
FROM cost_daily_reports GROUP BY 2, 3, 4, 5 HAVING COUNT(*) > 1
