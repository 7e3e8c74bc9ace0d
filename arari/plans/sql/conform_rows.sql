SELECT DISTINCT * FROM (
  SELECT 'sales_daily_reports' AS table_name, id AS row_id, 'null:id' AS reason FROM sales_daily_reports WHERE id IS NULL
  UNION ALL
  SELECT 'sales_daily_reports' AS table_name, id AS row_id, 'null:company_id' AS reason FROM sales_daily_reports WHERE company_id IS NULL
  UNION ALL
  SELECT 'sales_daily_reports' AS table_name, id AS row_id, 'null:warehouse_base_id' AS reason FROM sales_daily_reports WHERE warehouse_base_id IS NULL
  UNION ALL
  SELECT 'sales_daily_reports' AS table_name, id AS row_id, 'null:target_date' AS reason FROM sales_daily_reports WHERE target_date IS NULL
  UNION ALL
  SELECT 'sales_daily_reports' AS table_name, id AS row_id, 'null:sales_account_title_id' AS reason FROM sales_daily_reports WHERE sales_account_title_id IS NULL
  UNION ALL
  SELECT 'sales_daily_report_items' AS table_name, id AS row_id, 'null:id' AS reason FROM sales_daily_report_items WHERE id IS NULL
  UNION ALL
  SELECT 'sales_daily_report_items' AS table_name, id AS row_id, 'null:sales_daily_report_id' AS reason FROM sales_daily_report_items WHERE sales_daily_report_id IS NULL
  UNION ALL
  SELECT 'sales_daily_report_items' AS table_name, id AS row_id, 'null:quantity' AS reason FROM sales_daily_report_items WHERE quantity IS NULL
  UNION ALL
  SELECT 'sales_daily_report_items' AS table_name, id AS row_id, 'null:price' AS reason FROM sales_daily_report_items WHERE price IS NULL
  UNION ALL
  SELECT 'sales_daily_report_items' AS table_name, id AS row_id, 'null:amount' AS reason FROM sales_daily_report_items WHERE amount IS NULL
  UNION ALL
  SELECT 'sales_daily_report_items', id, 'length:size' FROM sales_daily_report_items WHERE length(size) > 16
  UNION ALL
  SELECT 'cost_daily_reports' AS table_name, id AS row_id, 'null:id' AS reason FROM cost_daily_reports WHERE id IS NULL
  UNION ALL
  SELECT 'cost_daily_reports' AS table_name, id AS row_id, 'null:company_id' AS reason FROM cost_daily_reports WHERE company_id IS NULL
  UNION ALL
  SELECT 'cost_daily_reports' AS table_name, id AS row_id, 'null:warehouse_base_id' AS reason FROM cost_daily_reports WHERE warehouse_base_id IS NULL
  UNION ALL
  SELECT 'cost_daily_reports' AS table_name, id AS row_id, 'null:target_date' AS reason FROM cost_daily_reports WHERE target_date IS NULL
  UNION ALL
  SELECT 'cost_daily_reports' AS table_name, id AS row_id, 'null:cost_account_title_id' AS reason FROM cost_daily_reports WHERE cost_account_title_id IS NULL
  UNION ALL
  SELECT 'cost_daily_report_items' AS table_name, id AS row_id, 'null:id' AS reason FROM cost_daily_report_items WHERE id IS NULL
  UNION ALL
  SELECT 'cost_daily_report_items' AS table_name, id AS row_id, 'null:cost_daily_report_id' AS reason FROM cost_daily_report_items WHERE cost_daily_report_id IS NULL
  UNION ALL
  SELECT 'cost_daily_report_items' AS table_name, id AS row_id, 'null:quantity' AS reason FROM cost_daily_report_items WHERE quantity IS NULL
  UNION ALL
  SELECT 'cost_daily_report_items' AS table_name, id AS row_id, 'null:cost_price' AS reason FROM cost_daily_report_items WHERE cost_price IS NULL
  UNION ALL
  SELECT 'cost_daily_report_items' AS table_name, id AS row_id, 'null:cost_amount' AS reason FROM cost_daily_report_items WHERE cost_amount IS NULL
  UNION ALL
  SELECT 'cost_daily_report_items', id, 'length:size' FROM cost_daily_report_items WHERE length(size) > 16)
