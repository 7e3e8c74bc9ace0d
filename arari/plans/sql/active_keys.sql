SELECT company_id, warehouse_base_id, target_date FROM sales_daily_reports
UNION
SELECT company_id, warehouse_base_id, target_date FROM cost_daily_reports
