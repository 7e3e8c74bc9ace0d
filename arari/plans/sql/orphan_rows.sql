SELECT DISTINCT * FROM (
  SELECT 'sales_daily_reports' AS table_name, 'company_id' AS fk_column, id AS row_id, company_id AS missing_value
  FROM sales_daily_reports WHERE company_id NOT IN (SELECT id FROM companies)
  UNION ALL SELECT 'sales_daily_reports', 'warehouse_base_id', id, warehouse_base_id
  FROM sales_daily_reports WHERE warehouse_base_id NOT IN (SELECT id FROM warehouse_bases)
  UNION ALL SELECT 'sales_daily_reports', 'sales_account_title_id', id, sales_account_title_id
  FROM sales_daily_reports WHERE sales_account_title_id NOT IN (SELECT id FROM sales_account_titles)
  UNION ALL SELECT 'cost_daily_reports', 'company_id', id, company_id
  FROM cost_daily_reports WHERE company_id NOT IN (SELECT id FROM companies)
  UNION ALL SELECT 'cost_daily_reports', 'warehouse_base_id', id, warehouse_base_id
  FROM cost_daily_reports WHERE warehouse_base_id NOT IN (SELECT id FROM warehouse_bases)
  UNION ALL SELECT 'cost_daily_reports', 'cost_account_title_id', id, cost_account_title_id
  FROM cost_daily_reports WHERE cost_account_title_id NOT IN (SELECT id FROM cost_account_titles)
  UNION ALL SELECT 'sales_daily_report_items', 'sales_daily_report_id', id, sales_daily_report_id
  FROM sales_daily_report_items WHERE sales_daily_report_id NOT IN (SELECT id FROM sales_daily_reports)
  UNION ALL SELECT 'cost_daily_report_items', 'cost_daily_report_id', id, cost_daily_report_id
  FROM cost_daily_report_items WHERE cost_daily_report_id NOT IN (SELECT id FROM cost_daily_reports))
