SELECT 'pk' AS check_name, 'companies' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM companies GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'pk' AS check_name, 'warehouse_bases' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM warehouse_bases GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'pk' AS check_name, 'sales_account_titles' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM sales_account_titles GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'pk' AS check_name, 'cost_account_titles' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM cost_account_titles GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'pk' AS check_name, 'sales_daily_reports' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM sales_daily_reports GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'pk' AS check_name, 'sales_daily_report_items' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM sales_daily_report_items GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'pk' AS check_name, 'cost_daily_reports' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM cost_daily_reports GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'pk' AS check_name, 'cost_daily_report_items' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM cost_daily_report_items GROUP BY id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'code' AS check_name, 'companies' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM companies GROUP BY code HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'code' AS check_name, 'warehouse_bases' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM warehouse_bases GROUP BY code HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'code' AS check_name, 'sales_account_titles' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM sales_account_titles GROUP BY code HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'code' AS check_name, 'cost_account_titles' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM cost_account_titles GROUP BY code HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'natural_key' AS check_name, 'sales_daily_reports' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM sales_daily_reports GROUP BY company_id, warehouse_base_id, target_date, sales_account_title_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'natural_key' AS check_name, 'cost_daily_reports' AS table_name, CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM cost_daily_reports GROUP BY company_id, warehouse_base_id, target_date, cost_account_title_id HAVING COUNT(*) > 1)), 0) AS BIGINT) AS violating_rows
  UNION ALL
  SELECT 'fk:company_id', 'sales_daily_reports', CAST((SELECT COUNT(*) FROM sales_daily_reports x WHERE x.company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies y WHERE y.id = x.company_id)) AS BIGINT)
  UNION ALL
  SELECT 'fk:warehouse_base_id', 'sales_daily_reports', CAST((SELECT COUNT(*) FROM sales_daily_reports x WHERE x.warehouse_base_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse_bases y WHERE y.id = x.warehouse_base_id)) AS BIGINT)
  UNION ALL
  SELECT 'fk:sales_account_title_id', 'sales_daily_reports', CAST((SELECT COUNT(*) FROM sales_daily_reports x WHERE x.sales_account_title_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_account_titles y WHERE y.id = x.sales_account_title_id)) AS BIGINT)
  UNION ALL
  SELECT 'fk:company_id', 'cost_daily_reports', CAST((SELECT COUNT(*) FROM cost_daily_reports x WHERE x.company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM companies y WHERE y.id = x.company_id)) AS BIGINT)
  UNION ALL
  SELECT 'fk:warehouse_base_id', 'cost_daily_reports', CAST((SELECT COUNT(*) FROM cost_daily_reports x WHERE x.warehouse_base_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse_bases y WHERE y.id = x.warehouse_base_id)) AS BIGINT)
  UNION ALL
  SELECT 'fk:cost_account_title_id', 'cost_daily_reports', CAST((SELECT COUNT(*) FROM cost_daily_reports x WHERE x.cost_account_title_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cost_account_titles y WHERE y.id = x.cost_account_title_id)) AS BIGINT)
  UNION ALL
  SELECT 'fk:sales_daily_report_id', 'sales_daily_report_items', CAST((SELECT COUNT(*) FROM sales_daily_report_items x WHERE x.sales_daily_report_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_daily_reports y WHERE y.id = x.sales_daily_report_id)) AS BIGINT)
  UNION ALL
  SELECT 'fk:cost_daily_report_id', 'cost_daily_report_items', CAST((SELECT COUNT(*) FROM cost_daily_report_items x WHERE x.cost_daily_report_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cost_daily_reports y WHERE y.id = x.cost_daily_report_id)) AS BIGINT)
